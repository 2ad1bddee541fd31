"""Tests for exact deduplication against an in-memory reference implementation."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, sha2

from tallyworks.llm.corpus import text_or_empty
from tallyworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_ROWS, assign_doc_ids, generate_text


def brute_force(rows: list[tuple], select_id) -> list[tuple]:
    ids_by_text, result = defaultdict(list), []
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            result.append(
                (doc_id, canonical_id, len(ids), i == ids.index(canonical_id), digest)
            )
    return result


@pytest.fixture
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = ["a third of all rows"] * 200 + [
        generate_text(rng, 1, 150) for _ in range(400)
    ]
    return (
        assign_doc_ids(rng, [*texts, "A third of all rows", "a third of all rows "])
        + EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    "partitions, fan_in, choose", [(1, 8, min), (11, 2, max), (10, 3, min)]
)
def test_groups_are_independent_of_partitioning_and_fan_in(
    documents, rows, partitions, fan_in, choose
):
    result_df = find_exact_duplicates(
        documents(rows, partitions), choose is max, fan_in
    )
    assert_rows_equal(result_df.drop("row_key"), brute_force(rows, choose))


def test_hash_collisions_do_not_merge_distinct_texts(documents, rows):
    result_df = find_exact_duplicates(
        documents(rows, 5), fan_in=2, digest=length(text_or_empty()) % 2
    )
    assert_rows_equal(result_df.drop("row_key"), brute_force(rows, min))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(documents, rows):
    docs = documents(rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(row[0], row[4], "extra") for row in brute_force(rows, min) if row[3]]
    assert_rows_equal(
        deduped_df.select("doc_id", sha2(text_or_empty(), 256), "_key"), expected
    )


def test_empty_input_has_no_groups(documents):
    assert find_exact_duplicates(documents([])).isEmpty()
