"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

The trees are built from a bounded sample, and every row is then assigned to one leaf per tree. A
query probes leaves from a priority queue shared by all trees, and the candidates in them are
reranked exactly. The number of leaves to probe is tuned on a sample of the queries, so that they
reach the target recall against a brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.llm import arrays
from tallyworks.llm.projection_forest import ProjectionForest, build_projection_forest
from tallyworks.operators.ordering import first_per_group, top_n_per_group
from tallyworks.sources.tables import empty_dataframe
from tallyworks.workspace import checkpoint_dataframe

_MATCH_DTYPE = np.dtype([("query_id", "i8"), ("vec_id", "i8"), ("score", "f8")])
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_QUERIES_PER_CHUNK = 64
_VALUES_PER_CHUNK = 1 << 21
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ForestSettings:
    """Index parameters, and limits on how much data is collected or held in memory at once.

    Up to ``sample_rows`` vectors are collected to build the trees, each of which has at most a
    quarter as many leaves. ``recall_queries`` queries are searched by brute force to tune for
    ``recall``. A task reranks about ``tile_rows`` rows for ``tile_queries`` queries; larger leaves
    are split across more tiles.
    """

    trees: int = 8
    leaf_rows: int = 256
    sample_rows: int = 32_768
    recall: float = 0.96
    recall_queries: int = 256
    tile_rows: int = 16_384
    tile_queries: int = 16_384
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Scores are exact cosine similarities in double precision, with ties
    broken by the smaller id. A query never matches its own id, and returns fewer than k rows only
    if no more exist.

    Rows are dropped if their id is null, or their vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. Duplicate ids are deduplicated, keeping
    the vector that sorts first. Other columns are ignored; empty inputs give an empty result.
    """
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dim = (dim_counts.orderBy(desc("count"), "length").first() or [0])[0]
    vectors, queries = (
        first_per_group(df.filter(size("embedding") == dim), ["vec_id"], ["embedding"])
        for df in (vectors, queries)
    )
    queries = checkpoint_dataframe(queries)
    query_sample = _sample_vectors(queries, settings.recall_queries)
    if not len(query_sample):
        return empty_dataframe(spark, StructType.fromDDL(_RESULT_SCHEMA))

    # Among identical vectors, only the k + 1 smallest ids can appear in any result.
    vectors = top_n_per_group(vectors, ["embedding"], ["vec_id"], k + 1, "copy")
    vectors = checkpoint_dataframe(vectors.drop("copy"))
    forest = _build_forest(vectors, settings)
    index = checkpoint_dataframe(vectors.withColumn("leaves", _leaf_ids(forest)))
    counts = (
        index.select(explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    leaf_sizes = np.bincount(
        counts["leaf"], counts["count"], forest.trees * forest.width
    )
    search = _SearchPlan(
        forest,
        leaf_sizes,
        k,
        _estimate_leaves_for_recall(index, query_sample, forest, k, settings.recall),
        cell_leaves=max(1, int(settings.tile_rows / 2 / leaf_sizes.mean())),
    )
    matches = _rerank_leaves(index, queries, search, settings)
    pairs = matches.repartition("query_id").groupBy("query_id", "vec_id")
    deduped = pairs.agg(F.max("score").alias("score"))
    return _top_k_matches(deduped, k).select(
        "query_id", col("rank").cast("int"), "vec_id", "score"
    )


@dataclass(frozen=True)
class _SearchPlan:
    """A forest, its leaf sizes and probe settings. A *cell* is ``cell_leaves`` adjacent leaves."""

    forest: ProjectionForest
    sizes: np.ndarray
    k: int
    leaves: int
    cell_leaves: int

    def leaves_for(self, query: np.ndarray) -> np.ndarray:
        """Return the top ``leaves`` leaves to probe, plus more until one tree has over k rows."""
        probed = []
        rows_per_tree = [0] * self.forest.trees
        for leaf in self.forest.nearest_leaves(query):
            probed.append(leaf)
            rows_per_tree[leaf // self.forest.width] += self.sizes[leaf]
            if len(probed) >= self.leaves and max(rows_per_tree) > self.k:
                break
        return np.sort(probed)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    df = df.select(col("vec_id").cast("long"), "embedding").dropna()
    return df.filter(
        forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    )


def _sample_vectors(df: DataFrame, limit: int) -> pa.Table:
    return df.orderBy(xxhash64("vec_id", "embedding")).limit(limit).toArrow()


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _to_unit_vectors(column: arrays.ArrowColumn) -> np.ndarray:
    """L2-normalise vectors in double precision, rescaling first to avoid overflow or underflow."""
    vectors = np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_forest(vectors: DataFrame, settings: ForestSettings) -> ProjectionForest:
    num_rows = vectors.count()
    # Downsample by hash first so that each task does not send a full-size sample of its own.
    downsampled = vectors.filter(
        F.hash("vec_id") % max(1, num_rows // settings.sample_rows // 2) == 0
    )
    sample = _sample_vectors(downsampled, settings.sample_rows)
    sample = _to_unit_vectors(
        (sample if len(sample) else _sample_vectors(vectors, 1))["embedding"]
    )
    max_leaves = min(2 * num_rows // settings.leaf_rows, len(sample) // 4)
    return build_projection_forest(
        sample, settings.trees, max(0, max_leaves.bit_length() - 1), settings.seed
    )


def _leaf_ids(forest: ProjectionForest) -> Column:
    @arrow_udf("array<long>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        leaves = forest.leaves_of(_to_unit_vectors(embeddings))
        return arrays.to_list_array(
            leaves.ravel(), np.arange(len(leaves) + 1) * forest.trees
        )

    return assign_leaves("embedding")


def _exact_knn(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query's exact k nearest neighbours among unit vectors, excluding its own id.

    A matrix product selects the candidates. Its rounding error depends on a pair's position in the
    matrix, so candidates are rescored pairwise to give identical vectors the same score in every
    task.
    """
    results = [np.empty(0, _MATCH_DTYPE)]
    kth = -min(k, len(ids))
    chunk_size = max(1, _VALUES_PER_CHUNK // len(ids))
    for start in range(0, len(queries), chunk_size):
        approx_scores = queries[start : start + chunk_size] @ vectors.T
        approx_scores[query_ids[start : start + chunk_size, None] == ids] = -np.inf
        threshold = (
            np.partition(approx_scores, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE
        )
        candidates = np.argwhere(approx_scores > threshold) + [start, 0]
        num_chunks = 1 + len(candidates) * vectors.shape[1] // _VALUES_PER_CHUNK
        for query_idx, row_idx in (
            chunk.T for chunk in np.array_split(candidates, num_chunks)
        ):
            scores = np.einsum("ij,ij->i", queries[query_idx], vectors[row_idx]).clip(
                -1, 1
            )
            matches = np.rec.fromarrays(
                [query_ids[query_idx], ids[row_idx], scores], _MATCH_DTYPE
            )
            results.append(_best(matches, k))
    return _best(np.concatenate(results), k)


def _best(matches: np.ndarray, k: int) -> np.ndarray:
    """Deduplicate matches and keep the top k for each query."""
    matches = matches[
        np.lexsort((matches["vec_id"], -matches["score"], matches["query_id"]))
    ]
    matches = matches[arrays.run_offsets(matches)[:-1]]
    return matches[
        arrays.concat_ranges(0, np.diff(arrays.run_offsets(matches["query_id"]))) < k
    ]


def _to_record_batch(matches: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: matches[name] for name in _MATCH_DTYPE.names})


def _estimate_leaves_for_recall(
    index: DataFrame,
    query_sample: pa.Table,
    forest: ProjectionForest,
    k: int,
    recall: float,
) -> int:
    """Estimate how many leaves must be probed for the sampled queries to reach ``recall``."""
    query_arrays = query_sample["vec_id"].to_numpy(), _to_unit_vectors(
        query_sample["embedding"]
    )
    queries_by_id = dict(zip(*query_arrays))

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index_arrays = batch["vec_id"].to_numpy(), _to_unit_vectors(
                batch["embedding"]
            )
            matches = _to_record_batch(_exact_knn(*index_arrays, *query_arrays, k))
            leaves = batch["leaves"].take(
                pc.index_in(matches["vec_id"], batch["vec_id"])
            )
            yield matches.append_column("leaves", leaves)

    ground_truth = _top_k_matches(
        index.mapInArrow(brute_force, f"{_MATCHES_SCHEMA}, leaves array<long>"), k
    )
    probe_counts = []
    for query_id, remaining in (
        ground_truth.groupBy("query_id").agg(collect_list("leaves")).collect()
    ):
        for num_probed, leaf in enumerate(
            forest.nearest_leaves(queries_by_id[query_id]), start=1
        ):
            probe_counts += [num_probed for leaves in remaining if leaf in leaves]
            if not (
                remaining := [leaves for leaves in remaining if leaf not in leaves]
            ):
                break
    return max(
        forest.trees, int(np.quantile(probe_counts or [0], recall, method="higher"))
    )


def _rerank_leaves(
    index: DataFrame, queries: DataFrame, search: _SearchPlan, settings: ForestSettings
) -> DataFrame:
    """Cogroup queries with the cells they probe, salted into bounded tiles, and rerank each tile."""
    vector_type = queries.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {vector_type}, cell long, leaves array<long>"
    probes = checkpoint_dataframe(
        queries.mapInArrow(partial(_generate_probes, search), schema)
    )
    probe_counts = probes.groupBy("cell").count().toArrow()
    cell_sizes = np.add.reduceat(
        search.sizes, np.arange(0, len(search.sizes), search.cell_leaves)
    )
    cell_splits = {
        "cell": probe_counts["cell"],
        "row_parts": 1
        + cell_sizes[probe_counts["cell"]].astype(np.int64) // settings.tile_rows,
        "query_parts": 1 + probe_counts["count"].to_numpy() // settings.tile_queries,
    }
    # Safe to broadcast: at most one row per leaf, and the sample size bounds the number of leaves.
    cell_splits = broadcast(index.sparkSession.createDataFrame(pa.table(cell_splits)))
    rows = index.select("vec_id", "embedding", explode("leaves").alias("leaf"))
    rows = rows.withColumn("cell", expr(f"leaf div {search.cell_leaves}"))

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        salt_columns = {
            f"{side}_part": pmod(xxhash64("vec_id"), col(f"{side}_parts")),
            f"{other_side}_part": explode(
                sequence(lit(0), col(f"{other_side}_parts") - 1)
            ),
        }
        salted = (
            df.join(cell_splits, "cell")
            .withColumns(salt_columns)
            .drop("row_parts", "query_parts")
        )
        return salted.groupBy("cell", "row_part", "query_part")

    cogrouped = group_by_tile(rows, "row", "query").cogroup(
        group_by_tile(probes, "query", "row")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _rerank_tile(left, right, search.k), _MATCHES_SCHEMA
    )


def _generate_probes(
    search: _SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed cell, listing the leaves to search in that cell."""
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_CHUNK):
            chunk = batch[start : start + _QUERIES_PER_CHUNK]
            leaves_per_query = [
                search.leaves_for(query)
                for query in _to_unit_vectors(chunk["embedding"])
            ]
            query_idx = arrays.segment_ids(
                arrays.lengths_to_offsets([len(ids) for ids in leaves_per_query])
            )
            leaves = np.concatenate(leaves_per_query)
            cells = leaves // search.cell_leaves
            offsets = arrays.run_offsets(query_idx << 32 | cells)
            probes = chunk.take(query_idx[offsets[:-1]]).append_column(
                "cell", pa.array(cells[offsets[:-1]])
            )
            yield probes.append_column("leaves", arrays.to_list_array(leaves, offsets))


def _rerank_tile(rows: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's k nearest rows in a tile, searching only the leaves it probes."""
    if not len(rows) or not len(probes):
        return pa.table({})
    rows = rows.sort_by("leaf")
    leaves = rows["leaf"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    vectors = _to_unit_vectors(rows["embedding"])
    queries = _to_unit_vectors(probes["embedding"])
    query_ids = probes["vec_id"].to_numpy()
    probed_leaves = pc.list_flatten(probes["leaves"]).to_numpy()
    parent_idx = pc.list_parent_indices(probes["leaves"]).to_numpy()
    offsets = arrays.run_offsets(leaves)
    results = []
    for leaf_slice in map(slice, offsets[:-1], offsets[1:]):
        query_idx = parent_idx[probed_leaves == leaves[leaf_slice.start]]
        results.append(
            _exact_knn(
                ids[leaf_slice],
                vectors[leaf_slice],
                query_ids[query_idx],
                queries[query_idx],
                k,
            )
        )
    return pa.table(_to_record_batch(_best(np.concatenate(results), k)))
