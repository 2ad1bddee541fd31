"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

1. Each document's shingles are sorted by ascending document frequency and assigned to frequency
   classes.
2. Identical sets are deduplicated into one *node*. Nodes are indexed by their prefix signatures:
   single tokens for the rare class, and pairs or triples for the frequent classes.
3. Nodes that share a posting list are verified pairwise, unless they are already connected.

Each node is first compared only with the most central node of its longest posting list, which
connects a cluster of near duplicates in linear time. After that, only the *outliers* (nodes outside
a list's largest component) are compared with the list's other members. No pair that could merge
two components is skipped.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_xor,
    coalesce,
    col,
    greatest,
    least,
    length,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallyworks.filesystem import HadoopPath
from tallyworks.llm import arrays
from tallyworks.llm.blocks import BLOCK_BYTES, HashCounter, partition_into_blocks
from tallyworks.llm.components import connected_components
from tallyworks.llm.corpus import select_by_row_key, materialize_parquet
from tallyworks.llm.shingles import (
    SKETCH_WORDS,
    min_overlap,
    parity_sketch,
    prefix_signatures,
    shingle_sets,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import first_per_group, top_n_per_group
from tallyworks.workspace import checkpoint_dataframe, scratch_folder

_PROFILES = (
    "doc_id long, row_key string, size long, digest binary, "
    "tokens binary, classes binary, sketch array<long>"
)
_LEADER_GROWTH = 8
_SLICE_BYTES = 2 << 20


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    class_shares: Sequence[float] = (0.01, 0.1),
    leaders: int = 64,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component), ``component_size``, ``kept`` (true for exactly one row per component,
    which has that id) and ``row_key``. Shingles are compared by 64-bit hashes.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null and blank texts never match. Duplicate rows
    match like any other identical texts, and ``component_id`` is null only if all ids in the
    component are null. Texts are processed in full regardless of length, other columns are ignored,
    and empty input produces empty output.

    A shingle whose relative document frequency exceeds k of the ``class_shares`` thresholds is
    indexed in combinations of k + 1 tokens. The first pass compares the top ``leaders`` outliers per
    posting list, and each later pass compares more until none remain. These two parameters and
    ``block_bytes`` do not affect the result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    with scratch_folder(docs.sparkSession, "jaccard") as folder:
        profiles = _build_shingle_profiles(
            docs, shingle_words, percent, class_shares, block_bytes
        )
        profiles = materialize_parquet(profiles, folder / "profiles")
        candidates = profiles.filter(length("classes") > 0)
        sets = materialize_parquet(
            first_per_group(candidates, ["digest"], ["node"]), folder / "sets"
        )
        entries = _build_posting_lists(sets, percent, folder)
        labels = _label_components(sets, entries, percent, leaders, folder)
        return checkpoint_dataframe(_assign_component_ids(profiles, sets, labels))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the row with the smallest id in each component, with all its columns."""
    return select_by_row_key(
        docs, jaccard_components(docs, shingle_words, percent).filter("kept")
    )


def _build_shingle_profiles(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    class_shares: Sequence[float],
    block_bytes: int,
) -> DataFrame:
    """Compute each row's shingle set size and digest, plus its shared tokens if enough to match."""
    blocks = partition_into_blocks(docs, block_bytes)
    counter = HashCounter(blocks.count)
    class_thresholds = np.sort(class_shares) * blocks.documents

    def profile_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"], shingle_words)
        sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        doc_indices = np.repeat(np.arange(len(sets)), sizes)
        doc_freqs = counter.counts(messages, tokens)
        shared_counts = np.bincount(doc_indices[doc_freqs > 1], minlength=len(sets))
        shared_counts[shared_counts < min_overlap(sizes, percent)] = 0
        selected = np.flatnonzero((doc_freqs > 1) & (shared_counts > 0)[doc_indices])
        selected = selected[
            np.argsort(doc_indices[selected] << 32 | doc_freqs[selected], kind="stable")
        ]
        classes = 1 + np.searchsorted(class_thresholds, doc_freqs[selected]).astype(
            np.uint8
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "row_key": block["row_key"],
                "size": sizes,
                "digest": [hashlib.sha256(shingles).digest() for shingles in sets],
                "tokens": arrays.pack_binary(
                    tokens[selected], arrays.lengths_to_offsets(shared_counts)
                ),
                "classes": arrays.pack_binary(
                    classes, arrays.lengths_to_offsets(shared_counts)
                ),
                "sketch": pa.array(
                    [
                        parity_sketch(shingles) if n else None
                        for shingles, n in zip(sets, shared_counts)
                    ],
                    pa.list_(pa.int64()),
                ),
            }
        )

    counts = counter.take(
        blocks, lambda block: np.concatenate(shingle_sets(block["text"], shingle_words))
    )
    profiles = blocks.apply_with(counts, profile_block, _PROFILES)
    return profiles.withColumn("node", monotonically_increasing_id())


def _build_posting_lists(
    sets: DataFrame, percent: int, folder: HadoopPath
) -> DataFrame:
    """Build index entries of ``list``, ``node``, ``size`` and ``room`` (an overlap upper bound).

    Near duplicates share many signatures, so signatures with the same members are merged into one
    posting list.
    """
    postings = sets.select("node", "size", "tokens", "classes").mapInArrow(
        partial(_generate_postings, percent),
        "signature long, node long, size long, room long",
    )
    postings = materialize_parquet(postings, folder / "postings")
    posting_lists = (
        postings.groupBy("signature")
        .agg(bit_xor(xxhash64("node")).alias("list"), F.count("*").alias("members"))
        .filter(col("members") > 1)
    )
    entries = lookup_join(postings, posting_lists, ["signature"], "inner").groupBy(
        "list", "node", "size"
    )
    return materialize_parquet(
        entries.agg(F.max("room").alias("room")), folder / "entries"
    )


def _generate_postings(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "tokens", _SLICE_BYTES):
        tokens, offsets = arrays.unpack_binary(batch["tokens"], np.uint64)
        classes = arrays.unpack_binary(batch["classes"])[0]
        split_points = offsets[1:-1]
        sets = zip(
            batch["size"].to_pylist(),
            np.split(tokens, split_points),
            np.split(classes, split_points),
        )
        signatures, overlap_bounds = zip(
            *(prefix_signatures(*profile, percent) for profile in sets)
        )
        row_indices = arrays.segment_ids(
            arrays.lengths_to_offsets([len(bounds) for bounds in overlap_bounds])
        )
        yield pa.record_batch(
            {
                "signature": np.concatenate(signatures).view(np.int64),
                "node": batch["node"].take(row_indices),
                "size": batch["size"].take(row_indices),
                "room": np.concatenate(overlap_bounds),
            }
        )


def _label_components(
    sets: DataFrame, entries: DataFrame, percent: int, leaders: int, folder: HadoopPath
) -> DataFrame:
    """Return the component ``label`` of every node that is connected to a smaller node."""
    edges = _verified(_pair_with_central_nodes(entries, percent), sets, percent)
    labels = connected_components(materialize_parquet(edges, folder / "links"))
    for step in count():
        entries = _get_unresolved_entries(entries, labels, percent).join(
            sets.select("node", "sketch"), "node"
        )
        entries = materialize_parquet(entries, folder / f"entries-{step}")
        order_by = [_centrality().desc()]
        outliers = top_n_per_group(
            entries.filter("is_stray"), ["list"], order_by, leaders + 1, "place"
        )
        outliers = materialize_parquet(outliers, folder / f"strays-{step}")
        if outliers.isEmpty():
            break
        top_outliers, pending_outliers = (
            outliers.filter(f"place {op} {leaders}") for op in ("<=", ">")
        )
        edges = _verified(_pair_outliers(entries, top_outliers, percent), sets, percent)
        edges = materialize_parquet(edges, folder / f"links-{step}")
        if not edges.isEmpty():
            labels = connected_components(labels.union(edges))
        if pending_outliers.isEmpty():
            break
        entries = entries.join(pending_outliers, "list", "left_semi")
        entries = entries.join(top_outliers, ["list", "node"], "left_anti")
        leaders *= _LEADER_GROWTH
    return labels


def _centrality() -> Column:
    """Return a sort key, highest for the node with the fewest tokens rarer than the signature."""
    return struct((col("room") / col("size")).alias("share"), "node")


def _can_meet_threshold(room: Column, total_size: Column, percent: int) -> Column:
    """Check if an overlap of ``room`` meets the threshold for two sets totalling ``total_size``."""
    return room * (100 + percent) >= total_size * percent


def _passes_overlap_filter(percent: int) -> Column:
    max_overlap = least("room", "other.room")
    return _can_meet_threshold(max_overlap, col("size") + col("other.size"), percent)


def _pair_with_central_nodes(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each node with at most one other: the most central node of its longest eligible list."""
    member = struct(_centrality().alias("centrality"), "node", "size", "room")
    central_nodes = entries.groupBy("list").agg(
        F.max(member).alias("other"), F.count("*").alias("members")
    )
    return (
        lookup_join(entries, central_nodes, ["list"], "inner")
        .filter((col("node") != col("other.node")) & _passes_overlap_filter(percent))
        .groupBy("node")
        .agg(F.max(struct("members", "other"))["other"]["node"].alias("other"))
    )


def _get_unresolved_entries(
    entries: DataFrame, labels: DataFrame, percent: int
) -> DataFrame:
    """Return the entries that could still merge two components, with ``label`` and ``is_stray``.

    In a matching pair, the smaller set's overlap bound always allows a match with a set of its own
    size. An entry is pruned if its bound is too low for even the smallest such set on its list.
    """
    labelled = entries.select("list", "node", "size", "room").join(
        labels, "node", "left"
    )
    labelled = labelled.withColumn("label", coalesce("label", "node"))
    smaller_size = when(
        _can_meet_threshold(col("room"), 2 * col("size"), percent), col("size")
    )
    unresolved_lists = (
        labelled.groupBy("list", "label")
        .agg(F.count("*").alias("members"), F.min(smaller_size).alias("smallest"))
        .groupBy("list")
        .agg(
            F.max(struct("members", "label"))["label"].alias("main"),
            F.min("smallest").alias("smallest"),
            F.count("*").alias("components"),
        )
        .filter(col("components") > 1)
    )
    return (
        lookup_join(labelled, unresolved_lists, ["list"], "inner")
        .filter(
            _can_meet_threshold(col("room"), col("size") + col("smallest"), percent)
        )
        .select(*labelled.columns, (col("label") != col("main")).alias("is_stray"))
    )


def _pair_outliers(
    entries: DataFrame, top_outliers: DataFrame, percent: int
) -> DataFrame:
    """Generate candidate pairs between the top outliers and list members in other components."""
    other = struct("node", "size", "room", "label", "sketch").alias("other")
    endpoint_cols = ("node", "other.node")
    total_size = col("size") + col("other.size")
    sketch = col("sketch")
    other_sketch = col("other.sketch")
    hamming_distance = sum(
        bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(SKETCH_WORDS)
    )
    return (
        lookup_join(entries, top_outliers.select("list", other), ["list"], "inner")
        .filter((col("label") != col("other.label")) & _passes_overlap_filter(percent))
        .filter(
            _can_meet_threshold(
                (total_size - hamming_distance) / 2, total_size, percent
            )
        )
        .select(
            least(*endpoint_cols).alias("node"), greatest(*endpoint_cols).alias("other")
        )
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``(node, other)`` pairs whose exact Jaccard similarity meets the threshold."""

    @arrow_udf("long")
    def intersection_size(left: pa.Array, right: pa.Array) -> pa.Array:
        counts = []
        for left_tokens, right_tokens in zip(left, right):
            merged = np.sort(
                np.frombuffer(left_tokens.as_py() + right_tokens.as_py(), np.uint64)
            )
            counts.append(np.count_nonzero(merged[1:] == merged[:-1]))
        return pa.array(counts, pa.int64())

    node_sets = sets.select("node", "size", "tokens")
    other_sets = node_sets.toDF("other", "other_size", "other_tokens")
    joined = lookup_join(lookup_join(pairs, node_sets, ["node"]), other_sets, ["other"])
    overlap = intersection_size("tokens", "other_tokens")
    similar = joined.filter(
        _can_meet_threshold(overlap, col("size") + col("other_size"), percent)
    )
    return similar.select("node", "other")


def _assign_component_ids(
    profiles: DataFrame, sets: DataFrame, labels: DataFrame
) -> DataFrame:
    """Propagate node labels to all rows and identify each component by its smallest ``doc_id``."""
    digest_labels = sets.join(labels, "node", "left").select(
        "digest", coalesce("label", "node").alias("label")
    )
    labelled = lookup_join(profiles, digest_labels, ["digest"]).withColumn(
        "label", coalesce("label", "node")
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "row_key", "node")
    components = labelled.groupBy("label").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("component_size")
    )
    return lookup_join(labelled, components, ["label"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "component_size",
        (col("node") == col("first.node")).alias("kept"),
        "row_key",
    )
