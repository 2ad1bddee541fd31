"""Streaming jobs that ingest reports as they arrive in the download folders."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.joins import lookup_join
from tallyworks.plans.snapshots.jobs import SnapshotLog
from tallyworks.plans.snapshots.rankings import (
    read_latest_valid_rankings,
    read_selected_rankings,
    sheet_rows,
    with_updated_time,
)
from tallyworks.plans.snapshots.versions import (
    FILE_KEY,
    VERSION_COLUMNS,
    get_latest_reports_on_arrival,
    get_latest_reports,
    list_reports,
    report_sort_key,
    version,
)
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.streaming.folders import FolderWatcher
from tallyworks.streaming.runner import StreamJob
from tallyworks.workspace import checkpoint_dataframe

_REPORT_SCHEMA = "folder string, file_name string, report_date date, copy_no bigint"
_ROWS_SCHEMA = "rows array<struct<row_no: bigint, cells: array<string>>>"

DEFAULT_INTERVAL = dt.timedelta(seconds=80)


class SnapshotStream(StreamJob):
    """Appends to ``log`` every report that is the latest in its folder on arrival.

    Files must be streamed in arrival order. An unreadable report is recorded as a failure and still
    supersedes older reports. It is retried if it arrives again while it is still the latest, for
    example when a partial download completes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = SnapshotLog(spark, folder)
        schema = f"{_REPORT_SCHEMA}, failure string"
        self._newest = _folder_keyed_table(spark, f"{folder}/newest", schema)

    def read(self) -> DataFrame:
        return self.log.rows.read()

    def start(
        self, files: DataFrame, every: dt.timedelta | None = None
    ) -> StreamingQuery:
        return self._launch(
            list_reports(files).writeStream.foreachBatch(self.apply), every
        )

    def apply(self, reports: DataFrame, batch_id: int) -> None:
        failed_file_name = when(col("failure").isNotNull(), col("file_name")).alias(
            "failed"
        )
        latest_versions = self._newest.read().select(
            "folder", version().alias("seen"), failed_file_name
        )
        is_new = col("seen").isNull() | (version() > col("seen"))
        candidates = lookup_join(
            reports.select(*FILE_KEY, *VERSION_COLUMNS, "modified_at"),
            latest_versions,
            ["folder"],
        )
        is_retry = col("file_name") == col("failed")
        candidates = checkpoint_dataframe(candidates.filter(is_new | is_retry))
        rankings = checkpoint_dataframe(
            read_selected_rankings(reports, get_latest_reports_on_arrival(candidates))
        )
        # Update the latest versions last, so an interrupted batch selects the same reports on retry.
        self.log.append(with_updated_time(rankings), entry=f"batch-{batch_id}")
        self._newest.amend(
            get_latest_reports(rankings.select(*FILE_KEY, *VERSION_COLUMNS, "failure"))
        )


class CurrentRankingStream(StreamJob):
    """Maintains the latest readable ranking per folder, regardless of report arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._best = _folder_keyed_table(
            spark, f"{folder}/best", f"{_REPORT_SCHEMA}, {_ROWS_SCHEMA}"
        )

    def read(self) -> DataFrame:
        return sheet_rows(self._best.read(), *FILE_KEY, *VERSION_COLUMNS)

    def start(
        self, files: DataFrame, every: dt.timedelta | None = None
    ) -> StreamingQuery:
        return self._launch(
            list_reports(files).writeStream.foreachBatch(self.apply), every
        )

    def apply(self, reports: DataFrame, batch_id: int) -> None:
        stored_sort_keys = self._best.read().select(
            "folder", report_sort_key().alias("held")
        )
        candidates = checkpoint_dataframe(
            lookup_join(
                reports.select(*FILE_KEY, *VERSION_COLUMNS),
                stored_sort_keys,
                ["folder"],
            )
            .filter(col("held").isNull() | (report_sort_key() < col("held")))
            .drop("held")
        )
        self._best.amend(
            read_latest_valid_rankings(reports, candidates).select(
                *FILE_KEY, *VERSION_COLUMNS, "rows"
            )
        )


def ingest_folders(
    spark: SparkSession,
    root: str,
    log_folder: str,
    folders: Sequence[str] = (),
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    every: dt.timedelta | None = None,
    files_per_batch: int | None = None,
) -> SnapshotLog:
    """Ingest reports from the download folders under ``root``, from ``start`` until ``end``.

    If neither ``end`` nor ``every`` is set, the job processes the available files and returns.
    """
    if every is None and end is not None:
        every = DEFAULT_INTERVAL
    job = SnapshotStream(spark, log_folder)
    FolderWatcher(job, root, folders, files_per_batch).run(start, end, every)
    return job.log


def _folder_keyed_table(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    """Return a table keyed by folder. Rows have no month, so a batch just appends changed rows."""
    return KeyedTable(spark, path, schema, ["folder"], lit(None).cast("date"))
