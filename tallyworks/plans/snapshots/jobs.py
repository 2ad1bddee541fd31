"""The snapshot log and the scheduled polling job that writes to it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyworks.operators.joins import lookup_join
from tallyworks.plans.snapshots.polling import PollWindow, select_report_per_poll
from tallyworks.plans.snapshots.rankings import (
    failures,
    read_selected_rankings,
    sheet_rows,
    with_updated_time,
)
from tallyworks.plans.snapshots.versions import FILE_KEY, list_reports
from tallyworks.sinks.append_log import AppendLog
from tallyworks.sources.files import read_folder
from tallyworks.workspace import checkpoint_dataframe

_CAPTURE_KEY = ("folder", "updated_time", "file_name")
_CAPTURE_SCHEMA = "folder string, updated_time string, file_name string"


class SnapshotLog:
    """Two append-only tables under one path: captured sheet ``rows`` and ``failures``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.rows = AppendLog(
            spark,
            f"{path}/rows",
            f"{_CAPTURE_SCHEMA}, row_no bigint, cells array<string>",
        )
        self.failures = AppendLog(
            spark, f"{path}/failures", f"{_CAPTURE_SCHEMA}, reason string"
        )

    def append(self, rankings: DataFrame, entry: str | None = None) -> None:
        """Append timestamped rankings. ``entry`` is an optional idempotency key for retries."""
        self.rows.append(sheet_rows(rankings, *_CAPTURE_KEY), entry)
        failures_df = failures(rankings, *_CAPTURE_KEY)
        if not failures_df.isEmpty():
            self.failures.append(failures_df, entry)


def poll_folders(
    files: str | DataFrame,
    log: SnapshotLog,
    window: PollWindow | None = None,
    day: dt.date | None = None,
) -> None:
    """Replay and log the polls of a directory tree or file table, for one ``day`` or all days.

    Each poll logs the latest report even if it is unchanged. A missing or unreadable report is
    recorded as a failure. Each file is decoded only once, even if several polls select it.
    """
    if not isinstance(files, DataFrame):
        files = read_folder(log.spark, files)
    all_polls = select_report_per_poll(list_reports(files), window or PollWindow())
    polls = checkpoint_dataframe(
        all_polls if day is None else all_polls.filter(col("tick").cast("date") == day)
    )
    rankings = checkpoint_dataframe(
        read_selected_rankings(files, polls.select(*FILE_KEY).distinct())
    )
    failure = when(col("file_name").isNull(), "no report").otherwise(col("failure"))
    log.append(
        with_updated_time(
            lookup_join(polls, rankings, FILE_KEY).withColumn("failure", failure),
            "tick",
        )
    )
