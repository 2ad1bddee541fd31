"""Tests for the quality classifier's accuracy and calibration on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyworks.llm import queries
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.network import fit_temperature, fit_mlp
from tallyworks.llm.quality import is_held_out, score_quality, train_quality_model
from tallyworks.llm.word_vectors import train_word_vectors
from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_ROWS, generate_text

LABEL_SCHEMA = "doc_id bigint, quality bigint"


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    labels = read_corpus_table(spark, sample_tables, "labels")
    scored_df = queries.quality_scores(spark, sample_tables)
    held_out_pdf = scored_df.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.95
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() <= 0.04

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = read_corpus_table(spark, sample_tables, "documents").drop("lang", "source")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scored_df)


def test_words_with_same_context_get_same_vector(documents):
    vectors = train_word_vectors(
        documents([(1, "a cat sat"), (2, "a dog sat"), (3, "we run far")])
    )
    cat, dog, run = vectors.pool(pa.array(["cat", "dog", "run"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog == pytest.approx(1) and cat @ run < 0.6


def test_scores_full_text_and_handles_edge_case_rows_and_labels(documents, table):
    rng = random.Random(13)
    texts = [
        generate_text(rng, 60, 40).replace(" ", " " if n % 3 else " ### ")
        for n in range(200)
    ]
    text_with_noisy_suffix = (
        generate_text(rng, 500, 40) + " " + " ".join(texts[::3]) * 3
    )
    docs = documents(
        [*enumerate(texts), (500, text_with_noisy_suffix), *EDGE_CASE_ROWS]
    )
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]
    labels = table(
        LABEL_SCHEMA,
        [*label_rows, label_rows[0], (None, 1), (170, None), (171, 7), (7777, 0)],
    )
    rows = score_quality(
        docs, train_quality_model(docs, labels, max_training_rows=100)
    ).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    rows_by_id = {row.doc_id: row for row in rows}
    assert all(
        rows_by_id[doc_id].predicted == (doc_id % 3 > 0) for doc_id in range(150, 200)
    )
    assert rows_by_id[500].predicted == 0 and rows_by_id[900].score == pytest.approx(
        rows_by_id[901].score
    )


@pytest.mark.parametrize("marks, score", [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)])
def test_empty_or_single_class_labels_give_constant_score(
    documents, table, marks, score
):
    docs = documents([(1, "some words"), (2, None)])
    model = train_quality_model(docs, table(LABEL_SCHEMA, marks))
    assert_rows_equal(
        score_quality(docs, model), [(1, score, int(score)), (2, score, int(score))]
    )


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(14).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_mlp(features[:2000], labels[:2000])
    assert (
        (network.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(15)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
