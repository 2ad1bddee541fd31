"""Compare workbook queries with a pure-Python reference on typical, edge-case and empty tables."""

from tallyworks.plans.profit import queries as profit
from tallyworks.plans.profit.sql import SALES_PROFIT_BACKFILL
from tallyworks.plans.snapshots import queries as snapshots
from tallyworks.sources.tables import SCHEMAS
from tallyworks.streaming import queries as streaming
from tests import brute_force
from tests.compare import assert_rows_equal, connect_duckdb
from tests.made_up import build_arrow_table


def test_scan_profit_workbooks(spark, tables):
    expected_rows, rejected_workbooks = brute_force.expected_profit_rows(tables)
    assert_rows_equal(profit.scan_profit_workbooks(spark, tables), expected_rows)
    rejected_df = profit.refused_profit_workbooks(spark, tables).select("workbook")
    assert_rows_equal(rejected_df, [(name,) for name in rejected_workbooks])


def test_workbook_profit_backfill(spark, tables):
    profit_rows, _ = brute_force.expected_profit_rows(tables)
    connection = connect_duckdb(tables)
    connection.register(
        "uploaded", build_arrow_table(SCHEMAS["profit_sheet"], profit_rows)
    )
    connection.execute("CREATE OR REPLACE VIEW profit_sheet AS SELECT * FROM uploaded")
    expected = connection.sql(SALES_PROFIT_BACKFILL).fetchall()
    assert_rows_equal(profit.workbook_profit_backfill(spark, tables), expected)


def test_scan_ranking_sheets(spark, tables):
    reports = [file for file in brute_force.files(tables) if file.version]
    expected = [
        (file.folder, file.name, *row) for file in reports for row in file.ranking
    ]
    assert_rows_equal(snapshots.scan_ranking_sheets(spark, tables), expected)


def test_ingest_snapshots(spark, tables):
    expected = [
        (file.folder, brute_force.format_timestamp(file.landed), file.name, *row)
        for file in brute_force.get_captured_reports(tables)
        for row in file.ranking
    ]
    assert_rows_equal(streaming.ingest_snapshots(spark, tables), expected)


def test_snapshot_poll_log(spark, tables):
    expected = [
        (folder, poll_time, file.name, *row)
        for folder, poll_time, file in brute_force.polls(tables)
        if file
        for row in file.ranking
    ]
    assert_rows_equal(snapshots.snapshot_poll_log(spark, tables), expected)


def test_failed_polls(spark, tables):
    expected = [
        (
            folder,
            poll_time,
            *((file.name, file.failure) if file else (None, "no report")),
        )
        for folder, poll_time, file in brute_force.polls(tables)
        if file is None or file.failure
    ]
    actual = snapshots.failed_polls(spark, tables).collect()
    assert_rows_equal(
        [(*row[:3], row.reason.partition(":")[0]) for row in actual], expected
    )


def test_report_folder_audit(spark, tables):
    captured_reports = brute_force.get_captured_reports(tables)

    def get_audit_fields(file):
        if file in captured_reports:
            return file.failure or "logged", file.size, len(file.ranking)
        return "stale" if file.version else "not a report", file.size, 0

    downloads = [
        file for file in brute_force.files(tables) if file.folder != "profit_uploads"
    ]
    expected = [(file.folder, file.name, *get_audit_fields(file)) for file in downloads]
    assert_rows_equal(snapshots.report_folder_audit(spark, tables), expected)


def test_hourly_shop_sales(spark, tables):
    assert_rows_equal(
        snapshots.hourly_shop_sales(spark, tables),
        brute_force.expected_hourly_sales(tables),
    )


def test_shop_rank_changes(spark, tables):
    assert_rows_equal(
        snapshots.shop_rank_changes(spark, tables),
        brute_force.expected_rank_changes(tables),
    )


def test_stream_current_ranking(spark, tables):
    expected = brute_force.expected_current_ranking(tables)
    assert_rows_equal(streaming.stream_current_ranking(spark, tables), expected)
