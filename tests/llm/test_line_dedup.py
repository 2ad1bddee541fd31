"""Tests for line-block deduplication, using explicit cases and brute-force pairwise alignment."""

import random
from itertools import groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.line_dedup import patience_matches, remove_shared_lines
from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_ROWS, assign_doc_ids, generate_text


def brute_force(rows: list[tuple], min_bytes: int) -> list[tuple]:
    def count_bytes(block_lines) -> int:
        return sum(len(line.encode()) for line in block_lines if line.strip(" \t\r"))

    lines_by_id = {id_: text.split("\n") for id_, text in rows}
    result = []
    for doc_id, lines in lines_by_id.items():
        line_set, removed = set(lines), set()
        for other_id, other_lines in lines_by_id.items():
            if other_id < doc_id and not line_set.isdisjoint(other_lines):
                matches = enumerate(patience_matches(other_lines, lines))
                for _, run in groupby(
                    matches, lambda m: (m[1][0] - m[0], m[1][1] - m[0])
                ):
                    block = [new_pos for _, (_, new_pos) in run]
                    removed.update(
                        block
                        if count_bytes(lines[i] for i in block) >= min_bytes
                        else []
                    )
                    if len(block) == len(lines) and (
                        count_bytes(lines) or lines == other_lines
                    ):
                        removed.update(block)
        result.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
            )
        )
    return result


def test_alignment_anchors_on_unique_lines():
    assert patience_matches("xABCDy", "zCABDw") == [(1, 2), (2, 3), (4, 4)]
    assert patience_matches("x}}Ay", "zA}}w") == [(3, 1)]
    assert patience_matches("xaay", "zaaw") == [(1, 1), (2, 2)]


def test_aligns_long_texts_without_unique_lines():
    matches = patience_matches("ab" * 50_000, "ca" * 50_000)
    assert matches == [(i, i + 1) for i in range(0, 100_000, 2)]


@given(st.text("abcdef"), st.text("abcdef"))
def test_matches_are_equal_ordered_and_maximal(old, new):
    matches = patience_matches(old, new)
    assert all(old[left] == new[right] for left, right in matches)
    for (a, b), (c, d) in pairwise([(-1, -1), *matches, (len(old), len(new))]):
        assert a < c and b < d and not set(old[a + 1 : c]) & set(new[b + 1 : d])


def test_removes_blocks_from_later_document_and_keeps_short_matches(documents):
    block = "first shared line\n\nsecond shared line"
    rows = [
        (2, f"own head\n{block}\nown middle\nOK\nown tail"),
        (1, f"{block}\nother\nOK"),
    ]
    assert_rows_equal(
        remove_shared_lines(documents(rows), min_block_bytes=30),
        [
            (1, rows[1][1], 5, 0, [], []),
            (2, "own head\nown middle\nOK\nown tail", 7, 3, [1, 2, 3], [1]),
        ],
    )


def test_removes_duplicate_whose_lines_first_appear_in_other_documents(documents):
    rng = random.Random(11)
    line_pool = [generate_text(rng, rng.randint(1, 8)) for _ in range(80)]
    texts = ["\n".join(rng.sample(line_pool, 6)) for _ in range(30)]
    rows = list(enumerate([*line_pool, *texts, *texts]))
    text_by_id = dict(
        remove_shared_lines(documents(rows)).select("doc_id", "text").collect()
    )
    assert {text_by_id[doc_id] for doc_id, _ in rows[-len(texts) :]} == {""}


@pytest.mark.parametrize("rare", [1, 100])
def test_removes_blocks_when_earliest_document_differs_in_line_order_or_count(
    documents, rare
):
    a, b, c = (letter * 40 for letter in "abc")
    rows = list(enumerate([f"{a}\n{b}", f"{b}\n{a}", c, f"{c}\n{c}\n{c}"]))
    expected_by_text = {f"{b}\n{a}": "", f"{c}\n{c}": ""}
    expected_by_text |= {f"{b}\nown {i}\n{a}": f"own {i}" for i in range(5)}
    result_df = remove_shared_lines(
        documents([*rows, *enumerate(expected_by_text, 10)]), rare_count=rare
    )
    result_df = result_df.filter("doc_id >= 10").select("doc_id", "text")
    assert_rows_equal(result_df, list(enumerate(expected_by_text.values(), 10)))


def test_finds_only_aligning_document_among_many_candidates(documents):
    line = "a" * 40
    texts = [f"{line}\nown {i}" for i in range(300)]
    texts += [f"{line}\n{line}\n{line}", f"head\n{line}\nmiddle\n{line}\ntail"]
    result_df = remove_shared_lines(documents(list(enumerate(texts))), rare_count=2)
    assert_rows_equal(
        result_df.filter("doc_id = 301").select("text"), [("head\nmiddle\ntail",)]
    )


def test_removes_short_block_only_if_it_spans_entire_document(documents):
    cases = [
        ("one\ntwo\n\nthree\n" + "a" * 40, None),
        ("short", None),
        ("short", ""),
        ("two\n\nthree", ""),
        ("two\nthree", None),
        ("two\nthree", ""),
        ("short\nown", None),
        ("b\n \n\t\nc", None),
        (" \n\t", None),
        (" \n\t", ""),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    expected = [text if deduped is None else deduped for text, deduped in cases]
    result_df = remove_shared_lines(documents(rows)).select("doc_id", "text")
    assert_rows_equal(result_df, list(enumerate(expected)))


def test_low_cardinality_lines_match_brute_force(documents):
    rng = random.Random(12)
    line_pool = ["", "", " ", "ok", "a" * 12, "b" * 19, "c" * 30, "d" * 40, "e" * 55]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 10))) for _ in range(200)
    ]
    rows = assign_doc_ids(rng, texts)
    result_df = remove_shared_lines(documents(rows), rare_count=5)
    assert_rows_equal(result_df.select("doc_id", "text"), brute_force(rows, 40))


@pytest.mark.parametrize("rare", [3, 100])
def test_duplicates_boilerplate_and_reordered_lines_match_brute_force(
    documents, many_partitions, rare
):
    rng = random.Random(10)
    line_pool = [generate_text(rng, rng.randint(1, 8)) for _ in range(150)] + ["", " "]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(100)]
    rows = assign_doc_ids(rng, texts + ["\n".join(line_pool[:12])] * 60)
    result_df = remove_shared_lines(documents(rows), rare_count=rare)
    assert_rows_equal(result_df.select("doc_id", "text"), brute_force(rows, 40))


def test_handles_edge_cases_and_empty_input(documents):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows = [*EDGE_CASE_ROWS, (1, long_text), (2, f"head\n{long_text}")]
    changed_texts = {
        (None, EDGE_CASE_ROWS[6][1]): "",
        (2**63 - 1, "the least id of all"): "",
        rows[-1]: "head",
    }
    expected = [(row[0], changed_texts.get(row, row[1])) for row in rows]
    assert_rows_equal(
        remove_shared_lines(documents(rows)).select("doc_id", "text"), expected
    )
    assert remove_shared_lines(documents([])).isEmpty()


def test_query_matches_brute_force(spark, sample_tables, sample_rows):
    result_df = queries.line_dedup(spark, sample_tables).select("doc_id", "text")
    assert_rows_equal(result_df, brute_force(sample_rows, 40))
