"""Tests for the secret scanner. All credentials are fake, generated from random characters."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.secret_features import find_candidates, may_contain_candidates
from tallyworks.llm.secret_scan import (
    REDACTION_MASK,
    build_corpus_dictionary,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from tallyworks.llm.starter_findings import generate_synthetic_findings
from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_ROWS

FRAGMENTS = [
    *" \n=:\"'@/.7Aé",
    "abcdefg",
    "token",
    "KEY",
    "://",
    "-----BEGIN PRIVATE KEY-----",
]


def make_fake_secret(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return train_secret_model(read_corpus_table(spark, sample_tables, "documents"))


def test_redacts_secrets_and_ignores_false_positives(documents, model):
    digest = make_fake_secret(1, 40, "0123456789abcdef")
    pem_marker = "-----{} RSA PRIVATE KEY-----".format
    secrets = [
        ('é🦀 token = "{}" more', digest),
        ("DB_PASSWORD={}", make_fake_secret(2, 14)),
        ("sign in with {} today", "ghp_" + make_fake_secret(3, 36)),
        ("at mysql://app:{}@db.example.com", make_fake_secret(4, 16)),
        (
            "key: {} end",
            "\n".join(
                [pem_marker("BEGIN"), make_fake_secret(5, 64), pem_marker("END")]
            ),
        ),
    ]
    non_secrets = [
        f"fixed in commit {digest}",
        'api_key = "your_api_key_here"',
        "password: xxxxxxxxxxxx",
        "token = settings.session_token",
        "parcel 4929173650284417 arrived",
    ]
    texts = [text.format(value) for text, value in secrets] + non_secrets
    expected = [(text.format(REDACTION_MASK), 1) for text, _ in secrets] + [
        (text, 0) for text in non_secrets
    ]
    results = (
        scan_secrets(documents(list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_secrets) for row in results] == expected
    assert all(row.n_candidates == 1 for row in results)
    assert results[0].findings[0][:3] == (12, 52, "assignment")


def test_model_generalizes_to_unseen_findings(model):
    findings, labels = zip(
        *generate_synthetic_findings(sorted(model.describer.dictionary), 2000, seed=99)
    )
    assert ((model.scores(list(findings)) >= 0.5) == np.array(labels)).mean() >= 0.97


def test_model_learns_path_features_from_reviewed_findings(table):
    paths = ("sandbox/keys.txt", "vault/keys.txt")
    reviewed_rows = [
        (paths[n % 2], "token=", make_fake_secret(n, 32), None, n % 2)
        for n in range(200)
    ]
    schema = "path string, before string, value string, after string, is_secret bigint"
    rows = [
        (n, f"token={make_fake_secret(999, 32)}", path) for n, path in enumerate(paths)
    ]
    docs = table("doc_id bigint, text string, source string", rows)
    model = train_secret_model(
        docs, table(schema, [*reviewed_rows, (None,) * 5]), max_training_rows=150
    )
    assert_rows_equal(
        scan_secrets(docs, model).select("doc_id", "n_secrets"), [(0, 0), (1, 1)]
    )


def test_preserves_edge_case_rows_and_scans_long_texts_fully(documents, model):
    long_template = "words " * 200_000 + "secret={}"
    docs, expected = (
        documents([*EDGE_CASE_ROWS, (1, long_template.format(value))]).withColumn(
            "n_chars", F.length("text")
        )
        for value in (make_fake_secret(6, 32), REDACTION_MASK)
    )
    assert_rows_equal(redact_secrets(docs, model), expected)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert may_contain_candidates(pa.array([text]))[0].as_py() or not list(
        find_candidates(text, "")
    )


def test_long_assignment_value_ends_at_private_key_block():
    pem_marker = "-----{} PRIVATE KEY-----".format
    value = "key=" * 100_000
    pem_block = "\n".join(
        [pem_marker("BEGIN"), make_fake_secret(7, 64), pem_marker("END")]
    )
    actual = [
        (rule, finding.value)
        for *_, rule, finding in find_candidates(f"key={value}{pem_block}", "")
    ]
    assert actual == [("assignment", value), ("private_key", pem_block)]


def test_dictionary_contains_most_frequent_words(documents):
    rows = [
        (1, "Plum plum, pear; fig fig"),
        (2, "plum-pear kiwi lime"),
        (3, "kiwi"),
        (4, None),
    ]
    assert build_corpus_dictionary(documents(rows), size=2) == ["plum", "kiwi"]


def test_query_redacts_only_assigned_tokens(spark, sample_tables, sample_rows):
    token_pattern = re.compile('(?<=token = ")[0-9a-f]{40}', re.IGNORECASE)
    expected = [
        (doc_id, token_pattern.sub(REDACTION_MASK, text))
        for doc_id, text in sample_rows
    ]
    assert expected != sample_rows
    assert_rows_equal(
        queries.secret_findings(spark, sample_tables).select("doc_id", "text"), expected
    )
