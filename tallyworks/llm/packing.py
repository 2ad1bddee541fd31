"""Pack tokenised documents into training sequences with little padding."""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyworks.llm import arrays
from tallyworks.llm.corpus import doc_id, valid_utf8_text
from tallyworks.llm.pack_plan import PackingPattern, plan_sequences
from tallyworks.llm.token_ids import TextEncoder, infer_word_rules
from tallyworks.operators.ordering import sort_and_number
from tallyworks.workspace import checkpoint_dataframe

CONTEXT_WINDOW = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class PackingLayout:
    """A piece placement plan. ``places`` has a few rows per length, regardless of piece count."""

    window: int
    places: pa.Table
    cuts_pieces: bool


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the ids into full windows and a remainder.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (packed as little-endian uint32). A document that fits in one window is not split. A null or
    empty text gives one piece containing only ``end_id``. Rows are processed independently, so
    duplicate rows and null ids pass through. Other columns are ignored, and an empty input gives
    an empty result.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    rules = infer_word_rules(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
            encoder = encoder or TextEncoder(Tokenizer.from_str(tokenizer_json), rules)
            ids = arrays.add_prefix_suffix(encoder.encode(batch["text"]), [], [end_id])
            doc_offsets = ids.offsets.to_numpy().astype(np.int64)
            piece_counts = -(-np.diff(doc_offsets) // window)
            doc_idx = arrays.segment_ids(arrays.lengths_to_offsets(piece_counts))
            starts = arrays.concat_ranges(0, piece_counts) * window
            piece_offsets = np.append(doc_offsets[doc_idx] + starts, doc_offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "ids": arrays.pack_binary(
                        ids.values.to_numpy().astype(_TOKEN_ID_DTYPE), piece_offsets
                    ),
                    "doc_tokens": np.diff(doc_offsets)[doc_idx],
                }
            )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return docs.select(doc_id(), valid_utf8_text().alias("text")).mapInArrow(
        tokenize_batches, schema
    )


def plan_layout(
    pieces: DataFrame,
    window: int = CONTEXT_WINDOW,
    depth: int = 3,
    max_padding: float = 0.03,
) -> PackingLayout:
    """Plan the packing layout, collecting only a histogram of piece lengths to the driver.

    Some length distributions pack poorly, such as when most pieces are just over half a window. If
    the plan wastes more than ``max_padding``, the contents of its underfilled sequences are
    concatenated instead, and pieces are split at sequence boundaries.
    """
    length = col("length")
    histogram = np.zeros(window + 1, np.int64)
    for size, count in (
        pieces.groupBy(when(length.between(1, window), length)).count().collect()
    ):
        if size is None:
            raise ValueError(f"Every piece must have a length from 1 to {window}")
        histogram[size] = count
    patterns = plan_sequences(histogram, depth)
    min_sequences = -(-int(histogram @ np.arange(window + 1)) // window)
    exceeds_max_padding = min_sequences < (1 - max_padding) * sum(
        pattern.repeats for pattern in patterns
    )
    max_free = max_padding * window if exceeds_max_padding else window
    return PackingLayout(
        window, _places(patterns, window, max_free), exceeds_max_padding
    )


def place_pieces(pieces: DataFrame, layout: PackingLayout) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    The input is read twice, so it should be checkpointed. The ``ids`` column is required only if
    the layout splits pieces, and other columns pass through. Pieces of equal length are assigned
    to slots in hash order, which avoids skew on common lengths and shuffles the documents.
    """
    placements = pieces.sparkSession.createDataFrame(layout.places)
    pieces = pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    length = col("piece.length")
    piece_hash = xxhash64("piece.doc_id", "piece.start")
    slot = col("rank") - col("first_rank")
    join_condition = (length == col("length")) & slot.between(0, col("pieces") - 1)
    slot_offset = (
        call_function("div", slot, "copies") * col("stride")
        + slot % col("copies") * length
    )
    placed = (
        sort_and_number(pieces, [length, piece_hash], "rank")
        .join(broadcast(placements), join_condition)
        .select("piece", (col("first_position") + slot_offset).alias("position"))
    )
    if layout.cuts_pieces:
        placed = _split_at_sequence_boundaries(placed, layout.window)
    return placed.select(
        "piece.*",
        call_function("div", "position", lit(layout.window)).alias("sequence_id"),
        (col("position") % layout.window).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    pad_id: int,
    window: int = CONTEXT_WINDOW,
) -> DataFrame:
    """Run the full packing pipeline on documents and return the ``assemble_sequences`` output."""
    pieces = checkpoint_dataframe(
        tokenize_and_split(docs, tokenizer_path, end_id, window)
    )
    return assemble_sequences(
        place_pieces(pieces, plan_layout(pieces, window)), pad_id, window
    )


def assemble_sequences(
    placed: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` is padded to the window size. A sequence whose length is a power of two is left
    unpadded, so it can be batched with others of the same length.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            ids, (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _places(patterns: list[PackingPattern], window: int, max_free: float) -> pa.Table:
    """Map each length in each pattern to a range of piece ranks, with pieces sorted by length.

    Positions are global token offsets across all sequences. Patterns with more than ``max_free``
    unused tokens come last, and are concatenated without padding.
    """
    rows, start = [], 0
    for pattern in sorted(patterns):
        position = start
        stride = window - pattern.free if pattern.free > max_free else window
        for length, copies in pattern.contents:
            rows.append((length, position, stride, copies, copies * pattern.repeats))
            position += length * copies
        start += stride * pattern.repeats
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    names = ["length", "first_position", "stride", "copies", "pieces", "first_rank"]
    return pa.table([*columns, 1 + arrays.lengths_to_offsets(columns[-1])[:-1]], names)


def _split_at_sequence_boundaries(placed: DataFrame, window: int) -> DataFrame:
    """Split each piece that crosses a sequence boundary into two."""
    skip = col("skip")
    capacity = window - col("position") % window
    length = col("piece.length")
    part_length = when(skip == 0, least(length, capacity)).otherwise(length - skip)
    ids = substring(
        "piece.ids",
        skip * _TOKEN_ID_DTYPE.itemsize + 1,
        part_length * _TOKEN_ID_DTYPE.itemsize,
    )
    piece = col("piece").withField("start", col("piece.start") + skip)
    return (
        placed.withColumn("skip", explode(array(lit(0), capacity)))
        .filter(part_length > 0)
        .select(
            piece.withField("length", part_length).withField("ids", ids).alias("piece"),
            (col("position") + skip).alias("position"),
        )
    )
