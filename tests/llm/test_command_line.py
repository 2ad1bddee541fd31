"""CLI tests that run each operator on a Parquet table and check the output row count."""

import pytest

from tallyworks.llm.__main__ import main

ROW_SCHEMA = "doc_id bigint, text string, quality bigint"


@pytest.mark.parametrize(
    "command, rows",
    [
        ("shard --max-bytes 20", 3),
        ("encode", 3),
        ("decode", 3),
        ("quality --labels INPUT", 3),
        ("secrets", 3),
        ("neighbours --queries INPUT --count 1", 3),
        ("passages --min-bytes 8", 3),
        ("copies", 2),
        ("near-copies", 1),
        ("pack --window 64", 1),
        ("lines", 3),
    ],
)
def test_command_writes_expected_row_count(spark, table, tmp_path, command, rows):
    input_path = str(tmp_path / "in")
    output_path = str(tmp_path / "out")
    docs = table(
        ROW_SCHEMA,
        [(1, "a short text", 1), (2, "a short text", 1), (3, "A short text", 1)],
    )
    vector_exprs = ("doc_id AS vec_id", "array(1F, float(doc_id)) AS embedding")
    docs.selectExpr("*", "array(300) AS ids", *vector_exprs).write.parquet(input_path)
    main(
        [
            *command.replace("INPUT", input_path).split(),
            "--input",
            input_path,
            "--output",
            output_path,
        ]
    )
    result_path = (
        f"{output_path}/shards" if command.startswith("shard") else output_path
    )
    assert spark.read.parquet(result_path).count() == rows
