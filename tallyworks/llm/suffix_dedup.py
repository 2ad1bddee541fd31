"""Exact substring deduplication using a distributed, LCP-aware merge sort of suffixes.

A *window* is a substring of the minimum match length. Its *anchor* is the position of its
minimizer (the half-length substring with the smallest hash), so equal windows have their anchors
at the same offset. Adjacent windows usually share an anchor, so the suffix starting there plus its
*context* (the few preceding bytes) represents all of them. Sorting only these suffixes is as exact
as sorting every suffix, at a thirteenth of the cost.

1. Count the documents per anchor and drop suffixes whose anchor occurs in only one document.
2. Each block sorts its remaining suffixes and sends a front-coded run to every bucket.
3. Each bucket merges its runs with a loser tree. The longest common prefixes (LCPs) of the merged
   suffixes identify equal windows, and occurrences outside the earliest document are returned to
   their blocks as spans to remove.

Hashes are only used to select and partition suffixes. Every removal is based on a byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyworks.llm import arrays, sorted_runs
from tallyworks.llm.arrays import compress, decompress, pack_binary, unpack_binary
from tallyworks.llm.blocks import (
    BLOCK_BYTES,
    HashCounter,
    block_id_column,
    partition_into_blocks,
    group_round_robin,
)
from tallyworks.llm.words import WordSpans

# A suffix starts at offset ``at`` in its block and represents the windows that start ``near`` to
# ``far`` bytes earlier. ``shared`` is its LCP length with the previous suffix in its run.
_SUFFIX_DTYPE = np.dtype(
    [("doc_id", "i8"), ("at", "u4"), ("near", "u1"), ("far", "u1"), ("shared", "u1")]
)
_SPAN_DTYPE = np.dtype([("start", "u4"), ("end", "u4")])
_RUNS_SCHEMA = "bucket int, block int, suffixes binary, tails binary, contexts binary, spans binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "spans array<struct<start: long, end: long>>, kept binary"
)

_STEP_BITS = 15
_SUFFIXES_PER_RUN = 300_000
_BLOCKS_PER_COUNTER_BUCKET = 3
_HASH_MULTIPLIERS = arrays.mix64(np.arange(1, 10, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class _SuffixSortConfig:
    """Settings shared by all tasks of a deduplication job."""

    window: int
    buckets: int
    census: HashCounter
    hot_documents: int

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.window // 2


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_doc_threshold: int = 50_000,
) -> DataFrame:
    """Remove passages of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` as byte offsets (end exclusive), and the ``kept`` UTF-8 bytes, in which a removal may
    have split a character. Matches are computed on the original input and never cross documents.

    Nothing is removed from null, empty or short texts. Repeats within a document or between rows
    with the same id are retained. Null ids sort last. If an anchor occurs in more than
    ``hot_doc_threshold`` documents, its windows are spread over all buckets to avoid skew; neither
    this threshold nor ``block_bytes`` affects the result. Texts are never truncated, other columns
    are ignored, and empty input produces no rows.
    """
    if not 2 <= min_bytes <= 255:
        raise ValueError("min_bytes must lie between 2 and 255")
    blocks = partition_into_blocks(docs, block_bytes)
    anchor_counter = HashCounter(-(-blocks.count // _BLOCKS_PER_COUNTER_BUCKET))
    sort = _SuffixSortConfig(min_bytes, blocks.count, anchor_counter, hot_doc_threshold)
    counts = anchor_counter.take(blocks, partial(_anchor_hashes, sort))
    runs = blocks.apply_with(counts, partial(_build_sorted_runs, sort), _RUNS_SCHEMA)
    spans = group_round_robin(runs, "bucket", sort.buckets).applyInArrow(
        lambda bucket: _merge_bucket(sort, bucket), "block int, spans binary"
    )
    return blocks.apply_with(spans, _remove_spans, _RESULT_SCHEMA)


def _anchored_suffixes(
    sort: _SuffixSortConfig, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes representing a block's windows, in text order, and their anchor hashes."""
    data, doc_offsets = unpack_binary(block["text"])
    is_window_start = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(doc_offsets), sort.window - 1)
    is_window_start[
        arrays.concat_ranges(doc_offsets[1:] - tail_lengths, tail_lengths)
    ] = False
    doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    suffix_chunks = [np.empty(0, _SUFFIX_DTYPE)]
    hash_chunks = [np.empty(0, np.uint64)]
    step = (1 << _STEP_BITS) - sort.window
    for base in range(0, len(data) - sort.window + 1, step):
        anchors, substring_hashes = _window_anchors(
            sort, data[base : base + step + sort.window - 1]
        )
        starts = np.flatnonzero(is_window_start[base : base + len(anchors)])
        run_offsets = arrays.run_offsets(anchors[starts])
        first = starts[run_offsets[:-1]]
        last = starts[run_offsets[1:] - 1]
        positions = anchors[first].astype(np.int64)
        suffixes = np.zeros(len(positions), _SUFFIX_DTYPE)
        suffixes["at"], suffixes["near"], suffixes["far"] = (
            base + positions,
            positions - last,
            positions - first,
        )
        suffixes["doc_id"] = doc_ids[
            np.searchsorted(doc_offsets, base + positions, "right") - 1
        ]
        suffix_chunks.append(suffixes)
        hash_chunks.append(arrays.mix64(substring_hashes[positions]))
    return np.concatenate(suffix_chunks), np.concatenate(hash_chunks)


def _window_anchors(
    sort: _SuffixSortConfig, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor (leftmost on ties) and the hash of each half-length substring."""
    hashes = (data + np.uint64(1)) * _HASH_MULTIPLIERS[-1]
    for multiplier, shift in zip(
        _HASH_MULTIPLIERS, _doubling_shifts(sort.window - sort.reach)
    ):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    minimizers = hashes >> _STEP_BITS << _STEP_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for shift in _doubling_shifts(sort.reach + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    return minimizers.astype(np.uint16) & (1 << _STEP_BITS) - 1, hashes


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that compute a sliding aggregate over ``width`` elements by doubling."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        yield shift
        covered += shift


def _anchor_hashes(sort: _SuffixSortConfig, block: pa.Table) -> np.ndarray:
    """Return a block's anchor hashes, deduplicated within each document."""
    suffixes, hashes = _anchored_suffixes(sort, block)
    split_points = np.searchsorted(
        suffixes["at"], unpack_binary(block["text"])[1][1:-1]
    )
    return np.concatenate(
        [arrays.distinct(doc_hashes) for doc_hashes in np.split(hashes, split_points)]
    )


def _build_sorted_runs(
    sort: _SuffixSortConfig, block: pa.Table, counts: pa.Table
) -> pa.Table:
    """Build sorted runs from a block's suffixes whose anchor occurs in more than one document."""
    suffixes, hashes = _anchored_suffixes(sort, block)
    doc_counts = sort.census.counts(counts, hashes)
    suffixes, hashes, doc_counts = (
        values[doc_counts > 1] for values in (suffixes, hashes, doc_counts)
    )
    is_hot = doc_counts > sort.hot_documents
    data = unpack_binary(block["text"])[0]
    cumulative_count = np.cumsum(
        np.where(is_hot, suffixes["far"] - suffixes["near"] + 1, 1)
    )
    split_points = arrays.run_offsets(cumulative_count // _SUFFIXES_PER_RUN)[1:-1]
    tables = []
    for chunk, bucket_keys, hot_mask in zip(
        *(np.split(values, split_points) for values in (suffixes, hashes, is_hot))
    ):
        windows, window_hashes = _expand_to_windows(sort, data, chunk[hot_mask])
        bucket_keys = np.concatenate(
            [bucket_keys[~hot_mask], window_hashes]
        ) % np.uint64(sort.buckets)
        chunk = np.concatenate([chunk[~hot_mask], windows])
        tables.append(
            _sort_and_encode(sort, block, chunk, bucket_keys.astype(np.int32))
        )
    return pa.concat_tables(tables)


def _expand_to_windows(sort: _SuffixSortConfig, data: np.ndarray, suffixes: np.ndarray):
    """Expand suffixes to one per window, each with a hash of the full window to partition by."""
    counts = suffixes["far"].astype(np.int64) - suffixes["near"] + 1
    starts = arrays.concat_ranges(
        suffixes["at"].astype(np.int64) - suffixes["far"], counts
    )
    windows = np.zeros(len(starts), _SUFFIX_DTYPE)
    windows["doc_id"], windows["at"] = np.repeat(suffixes["doc_id"], counts), starts
    lengths = np.full(len(starts), sort.window)
    return (
        windows,
        WordSpans(data, starts, lengths, np.array([0, len(starts)])).hashes(),
    )


def _sort_and_encode(
    sort: _SuffixSortConfig, block: pa.Table, suffixes: np.ndarray, buckets: np.ndarray
):
    """Sort suffixes and encode them as one front-coded run per bucket.

    When suffixes and their contexts are identical, only those from the earliest document are
    shuffled. The rest are known duplicates and are attached to one of the runs as spans.
    """
    padded = np.pad(unpack_binary(block["text"])[0], (sort.reach, sort.window))
    neighbourhoods = sliding_window_view(padded, sort.reach + sort.window)[
        suffixes["at"]
    ]
    lengths = sort.window - suffixes["near"]
    far = suffixes["far"]
    strings = neighbourhoods[:, sort.reach :] * sorted_runs.between(
        sort.window, 0, lengths
    )
    contexts = neighbourhoods[:, sort.reach - 1 :: -1] * sorted_runs.between(
        sort.reach, 0, far
    )
    bucket_bytes = buckets.astype(">u4").view(np.uint8).reshape(-1, 4)
    sort_keys = sorted_runs.as_byte_strings(
        np.column_stack([bucket_bytes, strings, contexts, lengths, far])
    )
    order = np.argsort(sort_keys, kind="stable")
    doc_ids = suffixes["doc_id"][order]
    is_duplicate = doc_ids > arrays.run_minimum(
        doc_ids, arrays.run_offsets(sort_keys[order])
    )
    duplicates = suffixes[order[is_duplicate]]
    order = order[~is_duplicate]
    spans = _merge_spans(
        _windows_to_spans(sort, duplicates["at"], duplicates["near"], duplicates["far"])
    )

    retained = suffixes[order]
    strings = strings[order]
    lengths = lengths[order].astype(np.int64)
    run_offsets = arrays.run_offsets(buckets[order])
    retained["shared"] = sorted_runs.common_prefix_lengths(strings)
    retained["shared"][run_offsets[:-1]] = 0
    tails = sorted_runs.front_encode(strings, retained["shared"], lengths)
    contexts = sorted_runs.front_encode(contexts[order], 0, retained["far"])
    tail_offsets = arrays.lengths_to_offsets(
        np.maximum(lengths - retained["shared"], 0)
    )[run_offsets]
    span_run_index = block["block"][0].as_py() % max(1, len(run_offsets) - 1)
    return pa.table(
        {
            "bucket": buckets[order[run_offsets[:-1]]],
            "block": block_id_column(block, len(run_offsets) - 1),
            "suffixes": compress(retained, run_offsets),
            "tails": compress(tails, tail_offsets),
            "contexts": compress(
                contexts, arrays.lengths_to_offsets(retained["far"])[run_offsets]
            ),
            "spans": pack_binary(
                spans,
                np.where(np.arange(len(run_offsets)) > span_run_index, len(spans), 0),
            ),
        }
    )


def _merge_bucket(sort: _SuffixSortConfig, runs: pa.Table) -> pa.Table:
    """Merge a bucket's runs and return each block's spans that duplicate an earlier document."""
    suffixes, run_offsets = decompress(runs["suffixes"], _SUFFIX_DTYPE)
    run_lcps = suffixes["shared"].copy()
    lengths = sort.window - suffixes["near"]
    strings = sorted_runs.front_decode(
        decompress(runs["tails"])[0], run_lcps, lengths, sort.window
    )
    contexts = sorted_runs.front_decode(
        decompress(runs["contexts"])[0],
        np.zeros_like(run_lcps),
        suffixes["far"],
        sort.reach,
    )
    order, merged_lcps = sorted_runs.merge_runs(strings, run_lcps, run_offsets)
    near, far = np.empty((2, len(order)), np.int64)
    near[order], far[order] = _find_repeated_windows(
        sort, suffixes[order], merged_lcps, contexts[order]
    )
    duplicate_indices = np.flatnonzero(near <= far)
    spans = _windows_to_spans(
        sort,
        suffixes["at"][duplicate_indices],
        near[duplicate_indices],
        far[duplicate_indices],
    )
    spans = pack_binary(spans, np.searchsorted(duplicate_indices, run_offsets))
    merged = pa.table({"block": runs["block"], "spans": spans})
    all_spans = pa.concat_tables(
        [merged, runs.select(["block", "spans"]).cast(merged.schema)]
    )
    return all_spans.filter(np.diff(unpack_binary(all_spans["spans"])[1]) > 0)


def _find_repeated_windows(
    sort: _SuffixSortConfig, suffixes: np.ndarray, suffix_lcps: np.ndarray, contexts
):
    """Return each merged suffix's nearest and farthest window that occurs in an earlier document.

    Windows that start ``distance`` bytes before their anchors are equal if their contexts match on
    ``distance`` bytes and their suffixes match on the rest. Each condition corresponds to a
    contiguous range in an LCP array.
    """
    context_order = np.argsort(sorted_runs.as_byte_strings(contexts), kind="stable")
    context_lcps = sorted_runs.common_prefix_lengths(contexts[context_order])
    context_ranks = np.argsort(context_order)
    doc_ids, min_distance, max_distance = (
        suffixes[name].copy() for name in ("doc_id", "near", "far")
    )
    near = np.full(len(doc_ids), sort.window)
    far = np.full(len(doc_ids), -1)
    for distance in range(sort.reach + 1):
        rows = np.flatnonzero((min_distance <= distance) & (distance <= max_distance))
        suffix_groups = np.cumsum(suffix_lcps < sort.window - distance)[rows]
        context_groups = np.cumsum(context_lcps < distance)[context_ranks[rows]]
        window_keys = suffix_groups << 32 | context_groups
        order = np.argsort(window_keys, kind="stable")
        rows = rows[order]
        duplicates = rows[
            doc_ids[rows]
            > arrays.run_minimum(doc_ids[rows], arrays.run_offsets(window_keys[order]))
        ]
        near[duplicates], far[duplicates] = (
            np.minimum(near[duplicates], distance),
            distance,
        )
    return near, far


def _windows_to_spans(
    sort: _SuffixSortConfig, anchors: np.ndarray, near: np.ndarray, far: np.ndarray
) -> np.ndarray:
    """Return one span per anchor for the overlapping windows ``far`` to ``near`` bytes before it."""
    spans = np.empty(len(anchors), _SPAN_DTYPE)
    spans["start"], spans["end"] = anchors - far, anchors - near + sort.window
    return spans


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge those that overlap or are adjacent."""
    starts = np.sort(spans["start"])
    ends = np.sort(spans["end"])
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    merged = np.empty(is_boundary[1:].sum(), _SPAN_DTYPE)
    merged["start"], merged["end"] = starts[is_boundary[:-1]], ends[is_boundary[1:]]
    return merged


def _remove_spans(block: pa.Table, messages: pa.Table) -> pa.Table:
    """Remove the spans listed in ``messages`` from a block's texts."""
    data, doc_offsets = unpack_binary(block["text"])
    endpoints = (
        _merge_spans(unpack_binary(messages["spans"], _SPAN_DTYPE)[0])
        .view(np.uint32)
        .astype(np.int64)
    )
    split_points = arrays.distinct(np.concatenate([endpoints, doc_offsets]))
    is_removed = np.searchsorted(endpoints, split_points[:-1], "right") % 2 == 1
    starts = split_points[:-1][is_removed]
    ends = split_points[1:][is_removed]
    span_offsets = np.searchsorted(starts, doc_offsets)
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[span_offsets]
    doc_starts = doc_offsets[arrays.segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(doc_offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": pack_binary(
                data[np.repeat(~is_removed, np.diff(split_points))],
                doc_offsets - cumulative_removed,
            ),
        }
    )
