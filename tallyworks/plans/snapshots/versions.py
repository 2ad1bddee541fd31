"""Identify report versions and select the latest, using only file names and arrival times."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    unix_date,
)

from tallyworks.operators.ordering import first_per_group, with_preceding_max

# File name prefix of every downloaded sales report.
REPORT_PREFIX = (
    "Brand_Portal-Business_Insights---Real_Time_Analysis---Real_Time_Sales-Gross_Data-"
)

FILE_KEY = ("folder", "file_name")
VERSION_COLUMNS = ("report_date", "copy_no")


def list_reports(files: DataFrame, prefix: str = REPORT_PREFIX) -> DataFrame:
    """Filter to files named ``<prefix>yyyy.MM.dd (n).xlsx``; parse ``report_date`` and ``copy_no``.

    Browsers add the ``(n)`` suffix to repeat downloads; a day's first has none and counts as copy 0.
    ``files`` is a batch or streaming file table, such as ``read_folder`` builds from a directory.
    """
    date_regex = r"((?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2})"
    copy_regex = r"(?:\s*+\(([0-9]{0,18})\))?"
    pattern = rf"\A{re.escape(prefix)}{date_regex}{copy_regex}\.xlsx\z"
    date_str, copy_str = (
        regexp_extract("file_name", pattern, group) for group in (1, 2)
    )
    return (
        files.filter(col("file_name").startswith(prefix))
        .withColumns(
            {
                "report_date": translate(date_str, ".", "-").try_cast("date"),
                "copy_no": concat(lit("0"), copy_str).cast("long"),
            }
        )
        .filter(col("report_date").isNotNull())
    )


def version() -> Column:
    """Return a version struct that compares greater for newer reports."""
    return struct(*VERSION_COLUMNS)


def report_sort_key() -> Column:
    """Return a sort key that orders the latest version first, breaking ties by file name."""
    return struct(
        (-unix_date("report_date")).alias("age"),
        (-col("copy_no")).alias("copy"),
        "file_name",
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report version in each folder, regardless of arrival time."""
    return first_per_group(reports, ["folder"], [report_sort_key()])


def get_latest_reports_on_arrival(reports: DataFrame) -> DataFrame:
    """Return the reports whose version is newer than all earlier arrivals in their folder."""
    metadata_df = reports.select(*FILE_KEY, *VERSION_COLUMNS, "modified_at")
    arrival_order = ["modified_at", "file_name"]
    prior_max_df = with_preceding_max(
        metadata_df, ["folder"], arrival_order, version(), "seen"
    )
    return prior_max_df.filter(col("seen").isNull() | (version() > col("seen"))).drop(
        "seen"
    )
