"""Tests for the five pipeline stages, each run on the previous stage's output."""

import random

import pytest

import corpus_pipeline
from tallyworks.llm.corpus import materialize_parquet
from tallyworks.llm.secret_scan import REDACTION_MASK
from tests.llm.made_up import EDGE_CASE_ROWS, generate_text


def run_stages(spark, docs, labels, work_dir) -> list[list]:
    labels.write.parquet(f"{work_dir}/labels.parquet")
    input_columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize_parquet(
            stage(spark, docs, str(work_dir)), f"{work_dir}/{name}"
        )
        results.append(docs.collect())
    return results


def test_stages_filter_deduplicate_redact_and_pack(spark, documents, table, tmp_path):
    rng = random.Random(16)
    texts = {doc_id: generate_text(rng, 90, 60) for doc_id in range(100)}
    # Fake credential generated for this test.
    texts[3] += f' token = "{rng.getrandbits(160):040x}"'
    low_quality = {
        doc_id: generate_text(rng, 90, 60).replace(" ", " $$$ ")
        for doc_id in range(100, 140)
    }
    docs = documents(
        [
            *texts.items(),
            *low_quality.items(),
            (200, texts[1]),
            (201, texts[2] + " anan"),
        ]
    )
    labels = table(
        "doc_id bigint, quality bigint", [(n, int(n < 100)) for n in range(10, 130)]
    )
    results = run_stages(spark, docs, labels, tmp_path)
    filtered, exact_deduped, near_deduped, redacted, packed = (
        {row.doc_id for row in rows} for rows in results
    )
    assert filtered == {*texts, 200, 201}
    assert exact_deduped == filtered - {1}
    assert packed == redacted == near_deduped == exact_deduped - {201}
    assert [row.doc_id for row in results[3] if REDACTION_MASK in row.text] == [3]


@pytest.mark.parametrize(
    "rows, counts", [([], [0] * 4), (EDGE_CASE_ROWS, [17, 12, 12, 12])]
)
def test_handles_edge_cases_and_empty_input(
    spark, documents, table, tmp_path, rows, counts
):
    labels = table("doc_id bigint, quality bigint", [])
    *stage_outputs, pieces = run_stages(spark, documents(rows), labels, tmp_path)
    assert [len(output) for output in stage_outputs] == counts
    assert sum(piece.start == 0 for piece in pieces) == counts[-1]


def test_end_to_end_run_packs_most_documents(spark, sample_tables, sample_rows):
    packed_count = (
        corpus_pipeline.run(spark, sample_tables).select("doc_id").distinct().count()
    )
    assert 0.65 * len(sample_rows) < packed_count < 0.85 * len(sample_rows)
