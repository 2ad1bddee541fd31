"""Tests for passage deduplication and the sorted runs it is built on.

Results are compared with a brute-force reference that keeps every byte window in a set.
"""

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm import queries, sorted_runs
from tallyworks.llm.arrays import lengths_to_offsets
from tallyworks.llm.suffix_dedup import remove_repeated_passages
from tests.compare import assert_rows_equal, get_executed_plan
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def sort_key(row: tuple) -> int:
        return 2**63 - 1 if row[0] is None else row[0]

    seen_windows, result = set(), []
    for _, group in groupby(sorted(rows, key=sort_key), sort_key):
        texts = [(doc_id, (text or "").encode()) for doc_id, text in group]
        for doc_id, text in texts:
            duplicate_mask = bytearray(len(text))
            for start in range(len(text) - window + 1):
                if text[start : start + window] in seen_windows:
                    duplicate_mask[start : start + window] = b"\1" * window
            spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
            deduplicated = bytes(
                byte
                for byte, is_duplicate in zip(text, duplicate_mask)
                if not is_duplicate
            )
            result.append((doc_id, len(text), sum(duplicate_mask), spans, deduplicated))
        for _, text in texts:
            seen_windows.update(
                text[start : start + window] for start in range(len(text) - window + 1)
            )
    return result


def run_suffix_dedup(docs_df, *dedup_args) -> list[tuple]:
    rows = remove_repeated_passages(docs_df, *dedup_args).collect()
    return [
        (*row[:3], [tuple(span) for span in row.spans], bytes(row.kept)) for row in rows
    ]


def test_removes_50_byte_duplicate_but_keeps_49_byte_duplicate(documents):
    passage = generate_text(random.Random(1), 20)[:50]
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:49]})"),
        (0, passage[:25]),
    ]
    assert [row[2:4] for row in sorted(run_suffix_dedup(documents(rows)))] == [
        (0, []),
        (0, []),
        (50, [(1, 51)]),
        (0, []),
    ]


@pytest.mark.parametrize("block_bytes, hot_documents", [(1 << 23, 50_000), (9000, 3)])
def test_handles_near_duplicates_shared_passages_and_edge_cases(
    documents, block_bytes, hot_documents
):
    rng = random.Random(2)
    passage = generate_text(rng, 30)
    base_text = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(60)
    ]
    texts += [apply_random_edits(rng, base_text, rng.randrange(12)) for _ in range(40)]
    rows = (
        assign_doc_ids(rng, [*texts, *(text for _, text in EDGE_CASE_ROWS)])
        + EDGE_CASE_ROWS
    )
    assert_rows_equal(
        run_suffix_dedup(documents(rows), 50, block_bytes, hot_documents),
        brute_force(rows, 50),
    )


@pytest.mark.parametrize("window", [2, 9, 14, 255])
def test_window_sizes_on_binary_alphabet(documents, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(300))) for _ in range(40)]
    rows = assign_doc_ids(rng, texts + [text + "b" for text in texts[:20]])
    assert_rows_equal(
        run_suffix_dedup(documents(rows), window, 2000, 12), brute_force(rows, window)
    )


def test_handles_nondeterministic_input_partitioning(documents, settings):
    settings({"spark.sql.exchange.reuse": "false"})
    rng = random.Random(4)
    base_text = generate_text(rng, 20)
    rows = assign_doc_ids(
        rng, [apply_random_edits(rng, base_text, 4) for _ in range(4000)]
    )
    docs_df = documents(rows).repartitionByRange(5, "doc_id")
    assert_rows_equal(run_suffix_dedup(docs_df, 50, 100_000), brute_force(rows, 50))


def test_handles_empty_table_and_null_text(documents):
    assert run_suffix_dedup(documents([])) == []
    assert run_suffix_dedup(documents([(1, None)])) == [(1, 0, 0, [], b"")]


def test_texts_are_shuffled_once(spark, sample_tables):
    plan = get_executed_plan(queries.suffix_dedup(spark, sample_tables))
    assert plan.partition("== Initial Plan ==")[0].count("Scan parquet") == 1


def test_suffix_dedup_query_matches_brute_force(spark, sample_tables, sample_rows):
    expected = [
        (*id_and_counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *id_and_counts, spans, deduplicated in brute_force(sample_rows, 50)
    ]
    assert_rows_equal(queries.suffix_dedup(spark, sample_tables), expected)


@given(
    st.lists(st.lists(st.text("\0ab", max_size=5), min_size=1), min_size=1, max_size=9)
)
def test_front_coded_runs_merge_into_one_sorted_run(unsorted_runs):
    def to_byte_matrix(strings: list[str]) -> np.ndarray:
        return np.array(
            [list(text.ljust(5, "\0").encode()) for text in strings], np.uint8
        )

    runs = [sorted(run) for run in unsorted_runs]
    strings = [text for run in runs for text in run]
    prefix_lengths = np.concatenate(
        [sorted_runs.common_prefix_lengths(to_byte_matrix(run)) for run in runs]
    )
    lengths = np.array([len(text) for text in strings])
    suffixes = sorted_runs.front_encode(
        to_byte_matrix(strings), prefix_lengths, lengths
    )
    decoded = sorted_runs.front_decode(suffixes, prefix_lengths, lengths, 5)
    order, merged_prefix_lengths = sorted_runs.merge_runs(
        decoded, prefix_lengths, lengths_to_offsets(list(map(len, runs)))
    )
    assert np.array_equal(decoded[order], to_byte_matrix(sorted(strings)))
    assert np.array_equal(
        merged_prefix_lengths, sorted_runs.common_prefix_lengths(decoded[order])
    )
