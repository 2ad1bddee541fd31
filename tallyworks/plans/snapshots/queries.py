"""Snapshot queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.plans.snapshots import jobs, rankings, reports, versions
from tallyworks.plans.snapshots.versions import FILE_KEY, VERSION_COLUMNS
from tallyworks.sinks.rejects import write_reject_reports
from tallyworks.sources.tables import UPLOAD_FOLDER, read_table
from tallyworks.workspace import new_folder_path


def scan_report_files(spark: SparkSession, tables: str) -> DataFrame:
    """List downloaded sales reports with the date and copy number parsed from each file name."""
    return versions.list_reports(_read_files(spark, tables)).select(
        *FILE_KEY, *VERSION_COLUMNS, "modified_at"
    )


def latest_report_file(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest version of the sales report in each download folder."""
    return versions.get_latest_reports(scan_report_files(spark, tables)).select(
        *FILE_KEY, *VERSION_COLUMNS
    )


def scan_ranking_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ranking sheet of every sales report as rows of string cells."""
    scan = rankings.scan_ranking_sheets(_read_files(spark, tables))
    write_reject_reports({"reports": scan.refused})
    return scan.rows


def snapshot_poll_log(spark: SparkSession, tables: str) -> DataFrame:
    """Return the snapshot log produced by polling every folder on the daily schedule."""
    return _build_poll_log(spark, tables).rows.read()


def failed_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Return the scheduled polls that failed, with the failure reason."""
    return _build_poll_log(spark, tables).failures.read()


def report_folder_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return each downloaded file's ingestion status: logged, or the reason it is skipped."""
    return reports.audit_folders(
        _read_files(spark, tables).filter(col("folder") != UPLOAD_FOLDER)
    )


def hourly_shop_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Compute sales per shop and hour from the cumulative intraday snapshots."""
    return reports.hourly_shop_sales(_build_log_rows(spark, tables))


def shop_rank_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each shop's rank changes across a day's snapshots."""
    return reports.shop_rank_changes(_build_log_rows(spark, tables))


def _read_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "workbook_files")


def _build_poll_log(spark: SparkSession, tables: str) -> jobs.SnapshotLog:
    log = jobs.SnapshotLog(spark, new_folder_path(spark, "poll-log"))
    jobs.poll_folders(_read_files(spark, tables), log)
    return log


def _build_log_rows(spark: SparkSession, tables: str) -> DataFrame:
    snapshots = rankings.with_updated_time(
        rankings.compute_captures(_read_files(spark, tables))
    )
    return rankings.sheet_rows(snapshots, *FILE_KEY, "updated_time")
