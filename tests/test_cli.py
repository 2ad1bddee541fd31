"""Tests for the CLI, run in-process against the test Spark session."""

import json
import shutil

import pytest

from tallyworks.cli.commands import MODELS
from tallyworks.cli.parser import main
from tallyworks.plans.profit.sql import SALES_PROFIT_BACKFILL
from tallyworks.plans.snapshots.jobs import SnapshotLog
from tallyworks.sources.tables import SCHEMAS
from tallyworks.streaming.snapshots import CurrentRankingStream
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.made_up import PROFIT_HEADER, ranking, make_report_name, build_workbook


@pytest.fixture
def run(spark, awkward_tables, tmp_path, capsys):
    """Return a helper that runs a CLI command and asserts its exit status.

    TABLES and OUT in the command are placeholders for the input and output directories.
    The helper returns stdout, or stderr if the expected status is non-zero.
    """

    def run_command(command: str, *extra_args: str, status: int = 0) -> str:
        args = (
            command.replace("TABLES", awkward_tables)
            .replace("OUT", str(tmp_path))
            .split()
        )
        assert main([*args, *extra_args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_refresh_with_new_rates_matches_backfill(spark, run, awkward_tables, tmp_path):
    common_args = "--tables TABLES --as-of 2025-05-20"
    assert "Unknown SKUs" in run(
        f"backfill {common_args} --target OUT/profit --strict", status=1
    )
    rejects = json.loads(
        run(f"backfill {common_args} --target OUT/profit --rejects OUT/rejects")
    )
    report = rejects["sheet_rows"]
    assert spark.read.parquet(report["path"]).count() == report["count"]
    run(f"store-rates {common_args} --target OUT/rates")
    run(f"refresh {common_args} --rates OUT/rates --target OUT/profit")
    run("read OUT/profit --output OUT/plain")
    profit_df = spark.read.parquet(str(tmp_path / "plain"))
    assert_matches_sql(profit_df, SALES_PROFIT_BACKFILL, awkward_tables)


def test_job_fails_on_missing_table_or_columns(spark, run, tmp_path):
    command = "refresh --tables OUT --target OUT/profit"
    assert "missing" in run(command, status=1)
    spark.range(1).toDF("product_id").write.parquet(
        str(tmp_path / "stored_unit_profit.parquet")
    )
    assert "date, country_id, quantity, unit_profit" in run(command, status=1)


def test_snapshot_commands(spark, run, tmp_path):
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads" / make_report_name("2024.09.09")).write_bytes(
        ranking(["only"])
    )
    run("ingest-snapshots --root OUT/downloads --log OUT/log")
    run(
        "poll-snapshots --root OUT/downloads --log OUT/log --start 23:58 --end 23:59 --wait 120"
    )
    snapshot_log = SnapshotLog(spark, str(tmp_path / "log"))
    assert_rows_equal(snapshot_log.rows.read().select("cells"), [(["only"],)] * 2)
    run("stream current-ranking --landing OUT/downloads --folder OUT/ranking")
    assert CurrentRankingStream(
        spark, str(tmp_path / "ranking")
    ).read().first().cells == ["only"]


@pytest.mark.parametrize(
    ("what", "column", "expected"),
    [
        ("reports", "copy_no", [1, 2]),
        ("latest", "copy_no", [2]),
        ("audit", "status", ["logged", "not a report", "unreadable"]),
        ("rankings", "cells", [["only"]]),
        ("profit", "sku", ["A"]),
    ],
)
def test_scan(spark, run, tmp_path, what, column, expected):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / make_report_name("2024.09.09 (1)")).write_bytes(ranking(["only"]))
    (input_dir / make_report_name("2024.09.09 (2)")).touch()
    (input_dir / "upload.xlsx").write_bytes(
        build_workbook({"May": [PROFIT_HEADER, ["A"]]})
    )
    run(f"scan {what} --root OUT/files --output OUT/rows")
    rows = spark.read.parquet(str(tmp_path / "rows")).collect()
    assert sorted(row[column] for row in rows) == expected


def test_batch_and_streaming_scores_match(spark, run, awkward_tables, tmp_path):
    assert (
        json.loads(run("fit churn --tables TABLES --model OUT/model"))["coef_tenure"]
        < 0
    )
    run(
        "score --model OUT/model --input TABLES/subscribers.parquet --output OUT/scores"
    )
    (tmp_path / "subscribers").mkdir()
    shutil.copy(f"{awkward_tables}/subscribers.parquet", tmp_path / "subscribers")
    assert "--model" in run(
        "stream churn-scores --landing OUT --folder OUT/job", status=1
    )
    run("stream churn-scores --landing OUT --folder OUT/job --model OUT/model")
    streamed_df = spark.read.parquet(str(tmp_path / "job/scores"))
    assert_rows_equal(
        streamed_df,
        spark.read.parquet(str(tmp_path / "scores")).select(streamed_df.columns),
    )


def test_failed_fit_does_not_save_model(run, empty_tables, tmp_path):
    for model_name in MODELS:
        assert "determine no" in run(
            f"fit {model_name} --tables {empty_tables} --model OUT/m", status=1
        )
    assert not (tmp_path / "m").exists()


@pytest.mark.parametrize(
    "job", ["daily-sales", "daily-profit", "duplicate-keys", "claims", "claim-matches"]
)
def test_streaming_job_runs_and_creates_checkpoint(run, tmp_path, job):
    for table_name in SCHEMAS:
        (tmp_path / table_name).mkdir()
    run(f"stream {job} --landing OUT --tables TABLES --folder OUT/job")
    assert (tmp_path / "job/checkpoint").exists()


def test_evaluate_prints_summary(run):
    base_command = (
        "evaluate --input TABLES/houses.parquet --key house_id --features sqft"
    )
    summary = json.loads(run(base_command, "--test-share=0.5", "--predict=price"))
    assert list(summary) == ["coef_sqft", "intercept", "test_mse"]
    assert (
        json.loads(run(base_command, "--test-share=0.5", "--rule=sqft > 1000"))[
            "test_accuracy"
        ]
        == 1
    )


def test_query(spark, run, tmp_path):
    assert "num_employees_quit" in run("query leaver_count --tables TABLES")
    assert "no as-of" in run(
        "query leaver_count --tables TABLES --as-of 2025-01-01", status=1
    )
    run("query daily_sales --tables TABLES --as-of 2024-10-01 --output OUT/days")
    assert (
        spark.read.parquet(str(tmp_path / "days")).select("date").distinct().count()
        == 1
    )
