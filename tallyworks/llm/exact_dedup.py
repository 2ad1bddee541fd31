"""Exact text deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In every round, merge groups (the ``team`` column) of
``fan_in`` partitions exchange runs so that each member merges one slice of the group's digest
range. Each slice is thus reduced along its own binomial tree, no task holds more than one
partition's share of the data, and even a text with a billion duplicates takes one entry per run.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)

from tallyworks.llm import arrays
from tallyworks.llm.corpus import doc_id, select_by_row_key, row_key, text_or_empty
from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import checkpoint_dataframe

# An entry represents ``size`` rows with identical text. The smallest ``(rank, row)`` identifies the
# row to keep. ``proof`` is the text's SHA-256, which must match for two entries to be merged.
_ENTRY_DTYPE = np.dtype(
    [("digest", ">u8"), ("proof", "V32"), ("rank", "i8"), ("row", "i8"), ("size", "i8")]
)
_SORT_KEY_DTYPE = np.dtype(
    {"names": ["text"], "formats": ["S40"], "itemsize": _ENTRY_DTYPE.itemsize}
)
_RUNS_SCHEMA = "team long, slice long, entries binary"
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    fan_in: int = 8,
    digest: Column | None = None,
) -> DataFrame:
    """Group identical texts and mark the smallest id as kept, or the largest if ``keep_largest``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``row_key``. Runs are sorted by a 64-bit ``digest`` of the text, but entries
    are merged only if their SHA-256 matches, so a weak digest can cause skew but not wrong results.

    Null texts are treated as empty. Exactly one row per group is kept, even among duplicate rows.
    A row with a null id is kept only if all ids in its group are null. Texts are compared in full
    regardless of length, other columns are ignored, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    rank_func = bitwise_not if keep_largest else col
    digests = checkpoint_dataframe(
        docs.select(
            doc_id(),
            row_key().alias("row_key"),
            (xxhash64(text_or_empty()) if digest is None else digest)
            .cast("long")
            .alias("digest"),
            unhex(sha2(text_or_empty(), 256)).alias("proof"),
            monotonically_increasing_id().alias("row"),
            spark_partition_id().cast("long").alias("team"),
        )
    )
    rank = coalesce(rank_func("doc_id"), lit(_NULL_ID_SENTINEL)).alias("rank")
    num_partitions = (digests.agg(F.max("team")).first()[0] or 0) + 1
    duplicate_groups = _tree_merge(
        digests.select("team", "digest", "proof", rank, "row"), num_partitions, fan_in
    )
    is_unique = col("size").isNull()
    return lookup_join(digests, duplicate_groups, ["proof"]).select(
        "doc_id",
        when(is_unique, col("doc_id"))
        .when(col("rank") != _NULL_ID_SENTINEL, rank_func("rank"))
        .otherwise(col("doc_id"))
        .alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("keep_row"))).alias("kept"),
        lower(F.hex("proof")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return select_by_row_key(
        docs, find_exact_duplicates(docs, keep_largest).filter("kept")
    )


def _tree_merge(digests: DataFrame, num_groups: int, fan_in: int) -> DataFrame:
    """Return ``proof``, ``rank``, ``keep_row`` and ``size`` for each duplicated text."""
    fan = num_slices = min(fan_in, num_groups)
    runs = digests.mapInArrow(partial(_build_initial_runs, fan), _RUNS_SCHEMA)
    while (num_groups := -(-num_groups // fan)) > 1:
        fan = min(fan_in, num_groups)
        num_slices *= fan
        runs = _merge_round(runs, fan, num_slices)
    schema = "proof binary, rank long, keep_row long, size long"
    return runs.groupBy("team", "slice").applyInArrow(_final_merge, schema)


def _build_initial_runs(
    fan: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.empty(len(batch), _ENTRY_DTYPE)
        entries["digest"] = batch["digest"].to_numpy().view(np.uint64)
        entries["proof"] = arrays.unpack_binary(batch["proof"], "V32")[0]
        entries["rank"], entries["row"], entries["size"] = (
            batch["rank"],
            batch["row"],
            1,
        )
        yield from _partition_run(
            _merge_entries(entries), batch["team"][0].as_py() // fan, fan
        ).to_batches()


def _merge_round(runs: DataFrame, fan: int, num_slices: int) -> DataFrame:
    """Merge each slice's runs and repartition them across a merge group ``fan`` times as large."""

    def merge_and_partition(received: pa.Table) -> pa.Table:
        run = _merge_entries(arrays.unpack_binary(received["entries"], _ENTRY_DTYPE)[0])
        return _partition_run(run, received["team"][0].as_py() // fan, num_slices)

    return runs.groupBy("team", "slice").applyInArrow(merge_and_partition, _RUNS_SCHEMA)


def _final_merge(received: pa.Table) -> pa.Table:
    run = _merge_entries(arrays.unpack_binary(received["entries"], _ENTRY_DTYPE)[0])
    run = run[run["size"] > 1]
    sha256_hashes = arrays.pack_binary(run["proof"], np.arange(len(run) + 1))
    return pa.table(
        {
            "proof": sha256_hashes,
            "rank": run["rank"],
            "keep_row": run["row"],
            "size": run["size"],
        }
    )


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one sorted run with one entry per distinct text.

    NumPy's stable string sort detects the presorted runs in its input and merges them.
    """
    entries = entries[np.argsort(entries.view(_SORT_KEY_DTYPE)["text"], kind="stable")]
    offsets = arrays.run_offsets(entries.view(_SORT_KEY_DTYPE)["text"])
    starts = offsets[:-1]
    is_min_rank = entries["rank"] == arrays.run_minimum(entries["rank"], offsets)
    run = entries[starts]
    run["rank"] = np.minimum.reduceat(entries["rank"], starts)
    run["row"] = np.minimum.reduceat(
        np.where(is_min_rank, entries["row"], _NULL_ID_SENTINEL), starts
    )
    run["size"] = np.add.reduceat(entries["size"], starts)
    return run


def _partition_run(run: np.ndarray, group_id: int, num_slices: int) -> pa.Table:
    """Range-partition a run into equal-width digest slices, one per member of the merge group."""
    slice_ids = ((run["digest"] >> 32) * np.uint64(num_slices) >> 32).astype(np.int64)
    offsets = arrays.run_offsets(slice_ids)
    group_ids = np.full(len(offsets) - 1, group_id)
    return pa.table(
        {
            "team": group_ids,
            "slice": slice_ids[offsets[:-1]],
            "entries": arrays.pack_binary(run, offsets),
        }
    )
