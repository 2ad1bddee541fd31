"""Tests for approximate nearest neighbour search against an exhaustive search."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import queries
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.neighbours import ForestSettings, nearest_neighbours
from tallyworks.llm.projection_forest import build_projection_forest
from tests.compare import assert_rows_equal

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def check_and_measure_recall(results: list, vectors: np.ndarray) -> float:
    """Validate ranks and scores for the queries (every 50th vector) and return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, len(unit_vectors), 50):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        neighbours = sorted(row for row in results if row.query_id == query_id)
        ids = [row.vec_id for row in neighbours]
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert ids == sorted(set(ids), key=exact_ranking.index)
        assert np.allclose(
            [row.score for row in neighbours], scores[ids], rtol=0, atol=1e-12
        )
        hits += [vec_id in ids for vec_id in exact_ranking[:5]]
    return float(np.mean(hits))


@pytest.mark.parametrize(
    "noise", [None, 0, 1e-4], ids=["even", "copies", "near copies"]
)
def test_recall_on_uniform_and_skewed_vectors(spark, noise):
    vectors = np.random.default_rng(11).normal(size=(6000, 24))
    if noise is not None:
        vectors[::3] = 1 + noise * vectors[::3]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    small_settings = ForestSettings(
        leaf_rows=32,
        sample_rows=1000,
        recall_queries=60,
        tile_rows=1500,
        tile_queries=40,
    )
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), settings=small_settings
    ).collect()
    assert check_and_measure_recall(results, vectors) >= 0.9


def test_handles_ties_few_candidates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [(0, [1.0, 0.0]), (7, [3e200, 0.0]), (3, [2e-200, 0.0]), (5, [-1.0, 0.0])]
    rows += [
        (5, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
        *zip(range(50, 400, 50), invalid_vectors),
    ]
    vectors_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    vectors_df = vectors_df.withColumns(
        {name: lit("extra") for name in ("score", "rank", "leaves")}
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"))
    assert_rows_equal(result_df, [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 5, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )


def test_nearest_leaves_yields_containing_leaves_first_and_each_leaf_once():
    sample = np.random.default_rng(12).normal(size=(400, 8))
    forest = build_projection_forest(sample, trees=3, depth=4)
    leaf_order = list(forest.nearest_leaves(sample[0]))
    assert leaf_order[:3] == forest.leaves_of(sample[:1])[0].tolist()
    assert sorted(leaf_order) == list(range(48))


def test_query_meets_recall_target(spark, sample_tables):
    tables_dir = str(Path(sample_tables).with_name("sf0.1"))
    rows = (
        read_corpus_table(spark, tables_dir, "embeddings").orderBy("vec_id").collect()
    )
    results = queries.forest_neighbours(spark, tables_dir).collect()
    assert (
        check_and_measure_recall(results, np.array([row.embedding for row in rows]))
        >= 0.9
    )
