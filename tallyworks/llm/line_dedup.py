"""Line-level deduplication: remove blocks shared with earlier documents, using patience diff."""

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyworks.filesystem import HadoopPath
from tallyworks.llm.corpus import doc_id, materialize_parquet, text_or_empty
from tallyworks.operators.joins import broadcast_if_small, lookup_join, tiled_join
from tallyworks.workspace import checkpoint_dataframe, scratch_folder

_MAX_ID = (1 << 63) - 1
# Composite keys that identify a document and its alignment partner, even with null or repeated ids.
_DOCUMENT_KEYS = ["rank", "text_hash"]
_PARTNER_KEYS = ["partner_id", "partner_text_hash"]
# A block's hash, and the lines that aligning with another document containing it may delete.
# ``lines`` is null if the block is indexed only for other documents to match against.
_BLOCK_TYPE = pa.struct([("hash", pa.binary()), ("lines", pa.list_(pa.int32()))])
# Each pass covers this many times more of the documents containing a frequent block than the last.
_PASS_GROWTH_FACTOR = 32


def remove_shared_lines(
    docs: DataFrame, min_block_bytes: int = 40, rare_count: int = 100
) -> DataFrame:
    """Align each document with earlier overlapping documents and delete the common blocks.

    Texts are split on line feeds, and lines are compared by a 128-bit hash. A block of aligned
    lines is deleted if it has at least ``min_block_bytes``, excluding blank lines, or is the later
    document's entire text. An all-blank text is deleted only if it is an exact duplicate. The
    deleted lines are the same as if each document were aligned with every earlier one. An alignment
    preserves order and uses each line once, so a moved or repeated block is kept if no earlier
    document aligns with it.

    Only pairs that could still delete a line are aligned. A document is first aligned with the
    earliest document containing each of its blocks. Remaining blocks are then checked against the
    other documents containing them: in one pass if there are at most ``rare_count``, otherwise in
    increasingly large passes until the block is deleted or no candidates remain. ``rare_count``
    thus controls batching and does not affect which lines are deleted.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``,
    ``removed_lines`` (zero-based) and the ``partner_ids`` of the documents they were matched in.
    Alignments use the original texts. A null text stays null and, like an empty one, has no lines.
    Rows with the same id are never aligned with each other, and null ids sort last. Texts are
    aligned in full regardless of length, other columns are ignored, and empty input produces empty
    output.
    """
    texts = docs.select(
        doc_id(),
        col("text").cast("string"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("rank"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    with scratch_folder(docs.sparkSession, "lines") as folder:
        fingerprints = materialize_parquet(
            _build_fingerprints(texts, min_block_bytes), folder / "outlines"
        )
        duplicate_lines = _find_duplicate_lines(
            fingerprints, folder, min_block_bytes, rare_count
        )
        deletions = duplicate_lines.groupBy(*_DOCUMENT_KEYS).agg(
            sort_array(collect_set("line")).alias("removed_lines"),
            sort_array(collect_set("partner_id")).alias("partner_ids"),
        )
        deletions = broadcast_if_small(checkpoint_dataframe(deletions))
    return _delete_lines(lookup_join(texts, deletions, _DOCUMENT_KEYS))


def patience_matches(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the ``(old_index, new_index)`` pairs that patience diff aligns, in ascending order.

    The common prefix and suffix are matched first. The longest common subsequence of the lines
    unique on both sides is matched next, and the gaps between those anchors are aligned the same
    way. If no line is unique, the nth occurrences of each line on both sides are paired instead.
    """
    matches, gaps = [], [(0, len(old), 0, len(new))]
    while gaps:
        old_start, old_end, new_start, new_end = gaps.pop()
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_start] == new[new_start]
        ):
            matches.append((old_start, new_start))
            old_start, new_start = old_start + 1, new_start + 1
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_end - 1] == new[new_end - 1]
        ):
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        anchors = _longest_increasing_subsequence(
            _find_anchors(old[old_start:old_end], new[new_start:new_end])
        )
        if anchors:
            anchors = [(old_start + left, new_start + right) for left, right in anchors]
            matches += anchors
            boundaries = [(old_start - 1, new_start - 1), *anchors, (old_end, new_end)]
            gaps += [
                (a + 1, c, b + 1, d)
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(matches)


def _find_anchors(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int]]:
    common = set(old).intersection(new)
    if not common:
        return []
    old_positions = defaultdict(list)
    new_positions = defaultdict(list)
    for lines, positions in ((old, old_positions), (new, new_positions)):
        for i, line in enumerate(lines):
            if line in common:
                positions[line].append(i)
    unique = [
        line
        for line in common
        if len(old_positions[line]) == len(new_positions[line]) == 1
    ]
    return sorted(
        pair
        for line in unique or common
        for pair in zip(old_positions[line], new_positions[line])
    )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest, node = [], chains[-1] if chains else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _group_contiguous_matches(matches: list[tuple[int, int]]) -> Iterator[list[int]]:
    """Yield the later document's matched line numbers in blocks contiguous in both documents."""
    block = []
    for match, next_match in zip(matches, [*matches[1:], None]):
        block.append(match[1])
        if next_match != (match[0] + 1, match[1] + 1):
            yield block
            block = []


def _split_lines() -> Column:
    return when(text_or_empty() != "", split(text_or_empty(), "\n")).otherwise(array())


def _build_fingerprints(texts: DataFrame, min_block_bytes: int) -> DataFrame:
    """Compute the line hashes, line sizes and block hashes used to find and align candidates."""

    @arrow_udf("array<struct<hash: binary, lines: array<int>>>")
    def extract_blocks(hashes: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = (
            (row_hashes.as_py(), row_sizes.as_py())
            for row_hashes, row_sizes in zip(hashes, sizes)
        )
        blocks = [_find_minimal_blocks(*row, min_block_bytes) for row in rows]
        return pa.array(blocks, pa.list_(_BLOCK_TYPE))

    def line_size(line: Column) -> Column:
        return when(btrim(line, lit(" \t\r")) == "", 0).otherwise(octet_length(line))

    fingerprints = texts.withColumn("lines", _split_lines()).select(
        *_DOCUMENT_KEYS,
        transform("lines", lambda line: unhex(md5(line))).alias("hashes"),
        transform("lines", line_size).alias("sizes"),
    )
    fingerprints = fingerprints.dropDuplicates(_DOCUMENT_KEYS)
    return fingerprints.withColumn("blocks", extract_blocks("hashes", "sizes"))


def _find_minimal_blocks(
    hashes: list[bytes], sizes: list[int], min_bytes: int
) -> list[tuple]:
    """Return the shortest blocks that start or end at each line, as ``_BLOCK_TYPE`` tuples.

    Every line of a longer block is either inside a minimal block within it or among the blank lines
    adjacent to one, so only documents containing those blocks can cause its deletion. A text under
    ``min_bytes`` forms a single block, which may match any short segment of another text.
    """
    offsets, spans = [0, *accumulate(sizes)], set()
    for line, size in enumerate(sizes):
        if 0 < size < min_bytes:
            spans.add((line, bisect_left(offsets, offsets[line] + min_bytes)))
            spans.add(
                (bisect_right(offsets, offsets[line + 1] - min_bytes) - 1, line + 1)
            )
        elif size:
            spans.add((line, line + 1))
    blocks = defaultdict(list)
    block_counts = Counter()
    for start, end in spans:
        if start >= 0 and end <= len(sizes):
            block_hash = _block_hash(hashes[start:end])
            first = bisect_left(offsets, offsets[start])
            last = bisect_right(offsets, offsets[end])
            blocks[block_hash] += range(first, last - 1)
            block_counts[block_hash] += 1
    if 0 < offsets[-1] < min_bytes:
        blocks[_block_hash(list(compress(hashes, sizes)))] += range(len(sizes))
    # These signatures cover no lines. They save passes by finding the likeliest partners first:
    # an exact duplicate of the text, and a document that repeats a block the same number of times.
    for signature in (
        hashes,
        *(
            [block_hash] * count
            for block_hash, count in block_counts.items()
            if count > 1
        ),
    ):
        blocks.setdefault(_block_hash(signature), [])
    for segment in _find_short_segments(hashes, sizes, min_bytes):
        blocks.setdefault(_block_hash(segment), None)
    return list(blocks.items()) if hashes else []


def _find_short_segments(
    hashes: list[bytes], sizes: list[int], min_bytes: int
) -> Iterator[list]:
    """Yield the line hashes of each segment under ``min_bytes``, excluding blank lines."""
    non_blank_hashes = list(compress(hashes, sizes))
    offsets = [0, *accumulate(filter(None, sizes))]
    for start in range(len(non_blank_hashes)):
        for end in range(start + 1, bisect_left(offsets, offsets[start] + min_bytes)):
            yield non_blank_hashes[start:end]


def _block_hash(hashes: list[bytes]) -> bytes:
    if len(hashes) == 1:
        return hashes[0]
    return hashlib.md5(b"".join(hashes), usedforsecurity=False).digest()


def _find_shared_blocks(fingerprints: DataFrame) -> DataFrame:
    """Return each document's shared blocks, with their document count and earliest document."""
    blocks = fingerprints.select(*_DOCUMENT_KEYS, inline("blocks"))
    partner_key = struct(
        *(col(key).alias(alias) for key, alias in zip(_DOCUMENT_KEYS, _PARTNER_KEYS))
    )
    block_stats = (
        blocks.groupBy("hash")
        .agg(F.min(partner_key).alias("earliest"), F.count("*").alias("count"))
        .filter(col("count") > 1)
        .select("hash", "count", "earliest.*")
    )
    return lookup_join(blocks, block_stats, ["hash"], "inner")


def _find_duplicate_lines(
    fingerprints: DataFrame, folder: HadoopPath, min_block_bytes: int, rare_count: int
) -> DataFrame:
    """Return the lines to delete from each document, with the partners they were matched in."""
    partners = fingerprints.select(*_DOCUMENT_KEYS, "hashes").toDF(
        *_PARTNER_KEYS, "partner_hashes"
    )
    is_earlier = col("partner_id") < col("rank")

    def align_candidates(candidates: DataFrame, table_name: str) -> DataFrame:
        pairs = (
            candidates.filter(is_earlier)
            .select(*_DOCUMENT_KEYS, *_PARTNER_KEYS)
            .distinct()
        )
        pairs = lookup_join(
            pairs.join(fingerprints, _DOCUMENT_KEYS), partners, _PARTNER_KEYS
        )
        line = explode(_matched_block_lines(min_block_bytes)).alias("line")
        return materialize_parquet(
            pairs.select(*_DOCUMENT_KEYS, "partner_id", line), folder / table_name
        )

    shared_blocks = materialize_parquet(
        _find_shared_blocks(fingerprints), folder / "shared"
    )
    all_matches = new_matches = align_candidates(
        shared_blocks.filter(col("lines").isNotNull()), "aligned"
    )
    pending = shared_blocks.filter(is_earlier)
    pending = pending.select(
        *_DOCUMENT_KEYS, "hash", "count", explode("lines").alias("line")
    )
    # Assign documents to passes by hash, as row numbering would put a frequent block in one task.
    bucket = pmod(xxhash64(*_DOCUMENT_KEYS), col("count"))
    start, end = 0, max(rare_count, 1)
    while True:
        pending = pending.filter(col("count") > start).join(
            new_matches, [*_DOCUMENT_KEYS, "line"], "left_anti"
        )
        pending = materialize_parquet(pending, folder / f"left-{start}")
        max_doc_freq = pending.agg(F.max("count")).first()[0]
        if max_doc_freq is None:
            return all_matches
        pending_blocks = pending.select("hash", *_DOCUMENT_KEYS).distinct()
        partner_blocks = shared_blocks.filter(bucket.between(start, end - 1)).select(
            "hash", *_DOCUMENT_KEYS
        )
        candidates = tiled_join(
            pending_blocks, partner_blocks.toDF("hash", *_PARTNER_KEYS), "hash"
        )
        new_matches = align_candidates(candidates, f"aligned-{start}")
        all_matches = all_matches.union(new_matches)
        if max_doc_freq <= end:
            return all_matches
        start, end = end, end * _PASS_GROWTH_FACTOR


def _matched_block_lines(min_block_bytes: int) -> Column:
    @arrow_udf("array<int>")
    def align_lines(
        old_hashes: pa.Array, new_hashes: pa.Array, line_sizes: pa.Array
    ) -> pa.Array:
        matched_lines = []
        for old, new, sizes in zip(old_hashes, new_hashes, line_sizes):
            old, new, sizes = old.as_py(), new.as_py(), sizes.as_py()
            blocks = list(_group_contiguous_matches(patience_matches(old, new)))
            is_full_match = (
                blocks and len(blocks[0]) == len(new) and (any(sizes) or old == new)
            )
            if not is_full_match:
                blocks = [
                    b
                    for b in blocks
                    if sum(sizes[line] for line in b) >= min_block_bytes
                ]
            matched_lines.append([line for block in blocks for line in block])
        return pa.array(matched_lines, pa.list_(pa.int32()))

    # Mark the UDF as nondeterministic so that filters on its result do not evaluate it twice.
    return align_lines.asNondeterministic()("partner_hashes", "hashes", "sizes")


def _delete_lines(df: DataFrame) -> DataFrame:
    line_numbers = sequence(lit(0), F.size("lines") - 1)
    remaining_lines = transform(
        array_except(line_numbers, "removed_lines"), lambda i: get("lines", i)
    )
    removed_lines = coalesce("removed_lines", array())
    return df.withColumn("lines", _split_lines()).select(
        "doc_id",
        coalesce(array_join(remaining_lines, "\n"), "text").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(removed_lines).cast("long").alias("n_removed"),
        removed_lines.alias("removed_lines"),
        coalesce("partner_ids", array()).alias("partner_ids"),
    )
