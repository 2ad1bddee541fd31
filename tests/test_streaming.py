"""Tests for streaming job crash recovery and for snapshot jobs on real folders."""

import datetime as dt
import os
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, substring, xxhash64

from tallyworks.errors import TallyworksError
from tallyworks.filesystem import HadoopPath
from tallyworks.plans.claims.sql import CURRENT_CLAIMS
from tallyworks.plans.sales.sql import ALL_DAILY_TOTALS
from tallyworks.plans.snapshots.jobs import SnapshotLog, poll_folders
from tallyworks.plans.snapshots.polling import PollWindow
from tallyworks.sources.tables import SCHEMAS, read_table
from tallyworks.streaming import sql
from tallyworks.streaming.claims import ClaimOrderMatchStream, ClaimStream
from tallyworks.streaming.folders import FolderWatcher
from tallyworks.streaming.replay import ReplaySource, replay
from tallyworks.streaming.runner import STATE_PROVIDER_KEY, read_table_stream
from tallyworks.streaming.sales import DailyProfitStream, DailySalesStream
from tallyworks.streaming.sheets import DuplicateKeyStream
from tallyworks.streaming.snapshots import (
    CurrentRankingStream,
    SnapshotStream,
    ingest_folders,
)
from tallyworks.workspace import get_shared_folder
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    count_input_rows,
    count_shuffle_rows,
)
from tests.made_up import build_arrow_table, ranking, make_report_name, write_tables

HDFS_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def replay_with_crashes(spark, awkward_tables, monkeypatch):
    """Replay a table through a job that crashes right after its second, third and fifth write.

    Each crash happens after the rows are written but before Spark commits the batch, so the
    batch is reprocessed on restart.
    """
    write_counter = count(1)
    move_to = HadoopPath.move_to

    def move_with_injected_crash(source: HadoopPath, target: HadoopPath) -> bool:
        moved = move_to(source, target)
        if "_draft" in str(source) and next(write_counter) in (2, 3, 5):
            raise OSError("made-up crash")
        return moved

    def run(job, table_name: str, arrival_order=None):
        crashes = []

        def start_with_retries(stream):
            while True:
                query = job.start(stream)
                try:
                    query.awaitTermination()
                    return query
                except StreamingQueryException as error:
                    assert "made-up crash" in str(error)
                    crashes.append(error)

        source_df = read_table(spark, awkward_tables, table_name)
        hash_order = xxhash64(*source_df.columns)
        replay(
            start_with_retries,
            ReplaySource(
                table_name,
                source_df,
                hash_order if arrival_order is None else arrival_order,
            ),
        )
        assert crashes
        return job.read()

    monkeypatch.setattr(HadoopPath, "move_to", move_with_injected_crash)
    return run


def test_daily_sales_are_counted_exactly_once(
    spark, awkward_tables, replay_with_crashes, tmp_path
):
    totals_df = replay_with_crashes(
        DailySalesStream(spark, str(tmp_path)), "sales_dashboard"
    )
    assert_matches_sql(totals_df, ALL_DAILY_TOTALS, awkward_tables)


def test_daily_profit_stays_consistent_with_totals(
    spark, awkward_tables, replay_with_crashes, tmp_path
):
    rates_df = read_table(spark, awkward_tables, "stored_unit_profit")
    profit_df = replay_with_crashes(
        DailyProfitStream(spark, str(tmp_path), rates_df), "sales_dashboard"
    )
    assert_matches_sql(profit_df, sql.ALL_DAILY_PROFIT, awkward_tables)


def test_new_days_are_shuffled_only_for_aggregation_and_rate_join(
    spark, table, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def build_monthly_sales(month: int) -> list[tuple]:
        other_fields = (1.0, 9.0, None, None, None, dt.datetime(2025, 4, 1))
        days = [dt.date(2025, month, day) for day in range(1, 26)]
        return [
            (product, 2, day, *other_fields) for product in range(40) for day in days
        ]

    rates_df = table("stored_unit_profit", [(dt.date(2025, 1, 1), 0, 2, 5.0, 3.0)])
    job = DailyProfitStream(spark, str(tmp_path), rates_df)
    repeated_rows = build_monthly_sales(1)[:1]
    for batch_id, month in enumerate((2, 3)):
        batch_df = table("sales_dashboard", build_monthly_sales(month) + repeated_rows)
        assert (
            count_shuffle_rows(spark, partial(job.apply, batch_df, batch_id))
            < 2.5 * batch_df.count()
        )
    assert count_shuffle_rows(spark, job.read().collect) < 10
    assert_rows_equal(job.read().agg(F.count("*"), F.sum("profit")), [(2001, 6.0)])


def test_batch_with_late_sale_is_not_rescanned_for_every_step(
    spark, table, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    settings({"spark.sql.parquet.columnarReaderBatchSize": "32"})

    def build_monthly_sales(month: int) -> list[tuple]:
        other_fields = (1.0, 9.0, None, None, None, dt.datetime(2025, 4, 1))
        return [
            (product, 2, dt.date(2025, month, 9), *other_fields)
            for product in range(1000)
        ]

    rates_df = table("stored_unit_profit", [(dt.date(2025, 1, 31), 0, 2, 5.0, 3.0)])
    job = DailyProfitStream(spark, str(tmp_path), rates_df)
    for batch_id, (month, max_scans) in enumerate([(2, 2), (3, 4)]):
        batch_df = table(
            "sales_dashboard", build_monthly_sales(month) + build_monthly_sales(1)[:1]
        )
        assert (
            count_input_rows(spark, partial(job.apply, batch_df, batch_id))
            < (max_scans + 0.5) * 1000
        )
    assert_rows_equal(job.read().agg(F.count("*"), F.sum("profit")), [(2001, 6.0)])


def test_retried_batch_computes_profit_for_existing_and_new_months(
    spark, table, monkeypatch, tmp_path
):
    def sale(month: int | None, day: int, quantity=4.0, product=7, country=2) -> tuple:
        date = month and dt.date(2025, month, day)
        return (
            product,
            country,
            date,
            quantity,
            9.0,
            None,
            None,
            None,
            dt.datetime(2025, 4, 1),
        )

    rows_with_nulls = [
        sale(None, 1),
        sale(1, 3, None),
        sale(1, 4, product=None),
        sale(1, 4, country=None),
    ]
    batches = [
        [sale(1, 1), sale(1, 1), sale(1, 1, product=8), sale(2, 1), *rows_with_nulls],
        [],
        [sale(1, 2, product=8)],
        [
            sale(1, 31),
            sale(3, 1),
            sale(3, 1),
            sale(3, 2, product=None),
            *rows_with_nulls,
        ],
    ]
    rates = [(dt.date(2025, month, 1), 7, 2, 5.0, 400.0) for month in (1, 2, 3)]
    rows_by_table = {"sales_dashboard": sum(batches, []), "stored_unit_profit": rates}
    job = DailyProfitStream(
        spark, str(tmp_path / "job"), table("stored_unit_profit", rates)
    )
    for batch_id, batch in enumerate(batches[:3]):
        job.apply(table("sales_dashboard", batch), batch_id)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        crash = Mock(side_effect=OSError("made-up crash"))
        patch.setattr("tallyworks.streaming.sales.daily_profit", crash)
        job.apply(table("sales_dashboard", batches[3]), 3)
    job.apply(table("sales_dashboard", batches[3]), 3)
    assert_matches_sql(
        job.read(), sql.ALL_DAILY_PROFIT, write_tables(tmp_path, rows_by_table)
    )


def test_duplicate_sheet_keys_are_detected_across_restarts(
    spark, awkward_tables, replay_with_crashes, tmp_path
):
    duplicates_df = replay_with_crashes(
        DuplicateKeyStream(spark, str(tmp_path)), "profit_sheet"
    )
    assert_matches_sql(duplicates_df, sql.REPEATED_SHEET_KEYS, awkward_tables)


def test_claim_versions_persist_across_restarts(
    spark, awkward_tables, replay_with_crashes, tmp_path
):
    job = ClaimStream(
        spark, str(tmp_path), read_table(spark, awkward_tables, "market_orders")
    )
    claims_df = replay_with_crashes(job, "claim_sheet", col("row_no"))
    assert_matches_sql(claims_df, CURRENT_CLAIMS, awkward_tables)


def test_snapshots_are_logged_exactly_once(
    spark, awkward_tables, replay_with_crashes, tmp_path
):
    job = SnapshotStream(spark, str(tmp_path))
    captured_reports = brute_force.get_captured_reports(awkward_tables)
    log_df = replay_with_crashes(job, "workbook_files", col("modified_at")).drop(
        "updated_time"
    )
    assert_rows_equal(
        log_df,
        [
            (file.folder, file.name, *row)
            for file in captured_reports
            for row in file.ranking
        ],
    )
    failures_df = job.log.failures.read().select("folder", "file_name")
    assert_rows_equal(
        failures_df,
        [(file.folder, file.name) for file in captured_reports if file.failure],
    )


def test_current_ranking_is_independent_of_arrival_order(
    spark, awkward_tables, replay_with_crashes, tmp_path
):
    ranking_df = replay_with_crashes(
        CurrentRankingStream(spark, str(tmp_path)), "workbook_files"
    )
    assert_rows_equal(ranking_df, brute_force.expected_current_ranking(awkward_tables))


@pytest.mark.parametrize(
    "chosen", [{}, {STATE_PROVIDER_KEY: HDFS_STATE_PROVIDER}], ids=["default", "heap"]
)
def test_claim_order_join_keeps_state_across_restarts(
    spark, settings, tmp_path, chosen
):
    settings(chosen)

    def claim(row_no: int, order_id: str) -> tuple:
        return (row_no, order_id, *[None] * 7)

    batches = [
        ([claim(1, "late"), claim(2, "never")], [("early", 1, None)], []),
        ([claim(3, "early"), claim(4, "late")], [("never", 0, None)], [3]),
        ([claim(5, "early")], [("late", 2, None)], [1, 3, 4, 5]),
    ]
    job = ClaimOrderMatchStream(spark, str(tmp_path / "job"))
    table_names = ("claim_sheet", "market_orders")
    for batch_id, (claims, orders, expected_row_numbers) in enumerate(batches):
        for name, rows in zip(table_names, (claims, orders)):
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                build_arrow_table(SCHEMAS[name], rows),
                tmp_path / name / f"{batch_id}.parquet",
            )
        streams = [
            read_table_stream(spark, str(tmp_path / name), name) for name in table_names
        ]
        job.start(*streams).awaitTermination()
        assert (
            sorted(row.row_no for row in job.read().collect()) == expected_row_numbers
        )


def test_job_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    (tmp_path / "job/totals").mkdir(parents=True)
    sales_stream = read_table_stream(spark, str(tmp_path), "sales_dashboard")
    with pytest.raises(TallyworksError, match="no checkpoint"):
        DailySalesStream(spark, str(tmp_path / "job")).start(sales_stream)


def test_replay_emits_multiple_batches_and_removes_staging_files(
    spark, awkward_tables, tmp_path
):
    claims_df = read_table(spark, awkward_tables, "claim_sheet")
    batches = []

    def start_query(stream):
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
        return writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))

    replay(
        start_query, ReplaySource("claim_sheet", claims_df, col("row_no")), deliveries=4
    )
    assert len(batches) == 4
    assert [row for batch in batches for row in sorted(batch)] == sorted(
        claims_df.collect()
    )
    assert not list(Path(get_shared_folder(spark)).glob("replay-*"))


def write_report(
    folder: Path, copy: int, minute: int, content: bytes | None = None
) -> None:
    """Atomically write a report with an mtime `minute` minutes after noon in the session time zone."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_file = folder / ".download"
    temp_file.write_bytes(ranking([f"copy {copy}"]) if content is None else content)
    mtime = dt.datetime(2024, 9, 9, 16, minute, tzinfo=dt.timezone.utc).timestamp()
    os.utime(temp_file, (mtime, mtime))
    temp_file.rename(folder / make_report_name(f"2024.09.09 ({copy})"))


def read_log_rows(log: SnapshotLog):
    return log.rows.read().select(
        "folder", substring("updated_time", 12, 8), get("cells", 0)
    )


def test_ingest_from_real_folders(spark, tmp_path):
    root = tmp_path / "downloads"
    folder = tmp_path / "downloads/shop one"
    write_report(folder, copy=1, minute=1)
    write_report(folder, copy=3, minute=2, content=b"")
    write_report(folder, copy=2, minute=3)
    write_report(root / "ignored", copy=1, minute=1)
    ingest_args = (spark, str(root), str(tmp_path / "log"), ["shop*"])
    first_row = ("shop one", "12:01:00", "copy 1")
    assert_rows_equal(
        read_log_rows(ingest_folders(*ingest_args, files_per_batch=1)), [first_row]
    )

    write_report(folder, copy=4, minute=4)
    log = ingest_folders(*ingest_args)
    assert_rows_equal(
        read_log_rows(log), [first_row, ("shop one", "12:04:00", "copy 4")]
    )
    assert_rows_equal(
        log.failures.read().select("file_name"), [(make_report_name("2024.09.09 (3)"),)]
    )


def test_watcher_skips_partial_downloads_but_not_old_files(spark, tmp_path):
    root, seen_files = tmp_path / "downloads", []

    class FileNameCollector(SnapshotStream):
        def start(self, files, every=None):
            foreach_batch = files.select("file_name").writeStream.foreachBatch
            return self._launch(
                foreach_batch(
                    lambda batch_df, _: seen_files.extend(batch_df.collect())
                ),
                every,
            )

    watcher = FolderWatcher(FileNameCollector(spark, str(tmp_path / "job")), str(root))
    root.mkdir()
    for name in ("new.xlsx", "next.xlsx.download"):
        (root / name).write_bytes(b"bytes")
    watcher.run()
    write_report(root, copy=1, minute=1)
    watcher.run()
    assert_rows_equal(
        seen_files, [("new.xlsx",), (make_report_name("2024.09.09 (1)"),)], ordered=True
    )


def test_empty_last_report_is_recorded_as_failure_then_logged_once_when_complete(
    spark, tmp_path
):
    folder = tmp_path / "downloads/_late"
    ingest_args = (spark, str(folder.parent), str(tmp_path / "log"))
    write_report(folder, copy=1, minute=1, content=b"")
    log = ingest_folders(*ingest_args)
    assert read_log_rows(log).isEmpty() and log.failures.read().count() == 1
    for minute in (2, 3):
        write_report(folder, copy=1, minute=minute)
        assert_rows_equal(
            read_log_rows(ingest_folders(*ingest_args)),
            [("_late", "12:02:00", "copy 1")],
        )
    assert log.failures.read().count() == 1


@pytest.mark.parametrize("batch", [None, 1, 3])
def test_copies_with_equal_mtime_produce_same_log_at_any_batch_size(
    spark, tmp_path, batch
):
    for copy in (3, 1, 4, 2):
        write_report(tmp_path / "in", copy, minute=1)
    log = ingest_folders(
        spark, str(tmp_path / "in"), str(tmp_path / "log"), files_per_batch=batch
    )
    assert_rows_equal(
        read_log_rows(log), [(".", "12:01:00", f"copy {copy}") for copy in (1, 2, 3, 4)]
    )


def test_late_sale_rewrites_only_affected_series(spark, table, tmp_path):
    def sale(product: int, day: int) -> tuple:
        return (product, 1, dt.date(2025, 3, day), *[1.0] * 5, dt.datetime(2025, 4, 1))

    job = DailyProfitStream(spark, str(tmp_path), table("stored_unit_profit", []))
    monthly_sales = [
        sale(product, day) for product in range(200) for day in range(1, 11)
    ]
    job.apply(table("sales_dashboard", monthly_sales), 0)
    existing_files = set(tmp_path.rglob("*.parquet"))
    job.apply(table("sales_dashboard", [sale(7, 2)]), 1)
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert sorted(pq.read_metadata(path).num_rows for path in new_files) == [1, 10]
    assert job.read().agg(F.count("*"), F.sum("quantity")).first() == (2000, 2001)


def test_ingest_runs_only_between_start_and_end(spark, tmp_path):
    root = tmp_path / "downloads"
    now = dt.datetime.now()
    write_report(root, copy=1, minute=1)
    assert read_log_rows(
        ingest_folders(spark, str(root), str(tmp_path / "log"), end=now)
    ).isEmpty()

    start = dt.datetime.now() + dt.timedelta(seconds=1)
    end = start + dt.timedelta(seconds=2)
    log = ingest_folders(spark, str(root), str(tmp_path / "log"), start=start, end=end)
    assert dt.datetime.now() >= end and not spark.streams.active
    assert (tmp_path / "log/checkpoint/metadata").stat().st_mtime >= start.timestamp()
    assert_rows_equal(read_log_rows(log), [(".", "12:01:00", "copy 1")])


def test_polling_real_folder_logs_unchanged_report_on_each_poll(spark, tmp_path):
    write_report(tmp_path / "downloads/a", copy=1, minute=4)
    write_report(tmp_path / "downloads/a", copy=2, minute=16)
    one_minute = dt.timedelta(minutes=1)
    window = PollWindow(
        dt.time(12), dt.time(12, 20), period=5 * one_minute, wait=one_minute
    )
    log = SnapshotLog(spark, str(tmp_path / "log"))
    for day in (8, 9, 10):
        poll_folders(str(tmp_path / "downloads"), log, window, dt.date(2024, 9, day))
    expected_polls = [
        ("12:05:00", "copy 1"),
        ("12:10:00", "copy 1"),
        ("12:15:00", "copy 2"),
    ]
    assert_rows_equal(read_log_rows(log), [("a", *poll) for poll in expected_polls])
    assert_rows_equal(
        log.failures.read(), [("a", "2024-09-09 12:00:00", None, "no report")]
    )


def test_poll_window_rejects_empty_range():
    with pytest.raises(ValueError):
        PollWindow(start=dt.time(12), end=dt.time(12))
