"""Tests for encoding and decoding, using the sentencepiece library as the reference."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from tallyworks.llm import queries, sentence_pieces
from tallyworks.llm.corpus import resolve_tokenizer_path
from tallyworks.llm.piece_model import PieceModel
from tallyworks.llm.sentence_pieces import decode_ids, encode_texts
from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_ROWS

FRAGMENTS = [
    " ",
    "    ",
    "▁",
    "a",
    "the",
    "ing",
    "-",
    "\r",
    ";",
    "1",
    "<s>",
    "<0x41>",
    "é",
    "漢",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=90).map("".join)


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(library) -> PieceModel:
    return PieceModel(library)


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(TEXTS, min_size=1, max_size=5), copies=st.sampled_from([1, 1, 30])
)
def test_encode_matches_sentencepiece(model, library, texts, copies):
    texts = [text * copies for text in texts]
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(ids=st.lists(st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 31_999)))
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, ids):
    assert model.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == library.decode(ids)


def test_edge_case_rows_round_trip(documents, model_path, library):
    encoded_df = encode_texts(
        documents(EDGE_CASE_ROWS), model_path, add_bos=True, verify=False
    )
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, [1, *library.encode(text or ""), 2])
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    expected = [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(decode_ids(encoded_df, model_path), expected)


def test_null_ids_and_empty_input_produce_empty_output(spark, documents, model_path):
    encoded_df = spark.sql(
        "SELECT 1 AS doc_id, explode(array(null, array(null))) AS ids"
    )
    assert_rows_equal(decode_ids(encoded_df, model_path), [(1, ""), (1, "")])
    assert encode_texts(documents([]), model_path).isEmpty()


def test_encode_raises_when_batch_differs_from_sentencepiece(
    documents, model_path, monkeypatch
):
    def make_corrupted_model(library: SentencePieceProcessor) -> PieceModel:
        model = PieceModel(library)
        model.merged[model.merged == library.piece_to_id("▁house")] = -1
        return model

    monkeypatch.setattr(sentence_pieces, "PieceModel", make_corrupted_model)
    with pytest.raises(PythonException, match="disagrees on 'the house'"):
        encode_texts(documents([(1, "the house")]), model_path).collect()


def test_round_trip_query_matches_sentencepiece(
    spark, sample_tables, sample_rows, library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    actual_df = queries.sentencepiece_round_trip(spark, sample_tables)
    assert_rows_equal(actual_df, [build_expected_row(*row) for row in sample_rows])
