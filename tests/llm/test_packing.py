"""Tests that sequence packing places every token exactly once with little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm import queries
from tallyworks.llm.corpus import resolve_tokenizer_path
from tallyworks.llm.pack_plan import nonnegative_least_squares, plan_sequences
from tallyworks.llm.packing import pack_documents, plan_layout
from tallyworks.llm.token_ids import TextEncoder, infer_word_rules
from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_ROWS, assign_doc_ids, generate_text

FRAGMENTS = [*" \n\x1c\x85 .,'!1sAéΣİ́", "'re", "the", "<|endoftext|>", "<|ENDOFTEXT|>"]
TEXTS = (
    st.text()
    | st.text(st.characters(max_codepoint=0x520), max_size=6)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TextEncoder:
    rules = infer_word_rules(tokenizer)
    assert rules is not None
    return TextEncoder(tokenizer, rules)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(tokenizer, t) for t in texts
    ]


@settings(deadline=None)
@given(
    counts=st.lists(st.sampled_from([0, 0, 1, 2, 50, 10**12]), min_size=1, max_size=40)
)
def test_plan_covers_length_histogram_exactly(counts):
    planned_counts = np.zeros(len(counts) + 1, np.int64)
    for pattern in plan_sequences(np.array([0, *counts]), classes=16):
        used_tokens = sum(length * count for length, count in pattern.contents)
        assert pattern.repeats > 0 and 0 <= pattern.free == len(counts) - used_tokens
        for length, count in pattern.contents:
            planned_counts[length] += count * pattern.repeats
    assert planned_counts.tolist() == [0, *counts]


def test_least_squares_packs_tighter_than_best_fit():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert sum(pattern.repeats for pattern in plan_sequences(histogram, depth=1)) == 700
    assert sum(pattern.repeats for pattern in plan_sequences(histogram, depth=3)) == 600


def test_least_squares_converges_to_optimum():
    rng = np.random.default_rng(7)
    combinations = rng.integers(0, 30, (25, 3))
    demand = rng.integers(0, 99, 30) ** 2
    matrix = np.array([np.bincount(row, minlength=30) for row in combinations]).T[1:]
    weights = nonnegative_least_squares(combinations, demand)
    neg_gradient = matrix.T @ (demand[1:] - matrix @ weights)
    assert weights.min() == 0 and neg_gradient.max() < 1e-3
    assert np.allclose(neg_gradient[weights > 0], 0, atol=1e-3)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_all_documents(documents, name):
    rng = random.Random(8)
    tokenizer_path = resolve_tokenizer_path(name)
    texts = [generate_text(rng, rng.randrange(40)) for _ in range(100)] + [
        "a frequent text"
    ] * 50
    rows = assign_doc_ids(rng, texts) + EDGE_CASE_ROWS
    sequences = pack_documents(
        documents(rows), tokenizer_path, end_id=1, pad_id=7, window=100
    ).collect()
    actual = []
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert ids[row.n_tokens :] == [7] * padding
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length]) for p in row.pieces
        ]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = [*encode_token_ids(reference_tokenizer, text), 1]
        expected += [
            (doc_id, start, ids[start : start + 100])
            for start in range(0, len(ids), 100)
        ]
    assert_rows_equal(actual, expected)


def test_empty_input_has_no_pieces(documents):
    assert queries.build_packed_pieces(documents([])).isEmpty()


def test_rejects_pieces_longer_than_window(table):
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_layout(table("length bigint", [(9,)]), window=8)


def test_query_covers_all_tokens_with_little_padding(
    spark, sample_tables, sample_rows, tokenizer
):
    assert_tightly_packed(
        queries.sequence_packing(spark, sample_tables), sample_rows, tokenizer
    )


def test_splits_documents_whose_lengths_pack_poorly(documents, tokenizer):
    rng = random.Random(18)
    lengths = [1100] * 400 + [1500, 546, 2047, 3300] * 3
    rows = list(enumerate(" ".join(rng.choices("abc", k=length)) for length in lengths))
    assert_tightly_packed(queries.build_packed_pieces(documents(rows)), rows, tokenizer)


def assert_tightly_packed(packed_df, rows: list[tuple], tokenizer: Tokenizer) -> None:
    assert (
        " ".join(packed_df.columns)
        == "doc_id start length ids_crc32 doc_tokens sequence_id offset"
    )
    assert {dtype for _, dtype in packed_df.dtypes} == {"bigint"}
    ids_by_doc = {
        doc_id: [*encode_token_ids(tokenizer, text), 1] for doc_id, text in rows
    }
    pieces = packed_df.collect()
    packed_counts = Counter()
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.start):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(
        seq_lengths.values()
    ) <= 2048 and packed_counts.total() > 0.995 * 2048 * len(seq_lengths)
