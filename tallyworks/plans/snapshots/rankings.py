"""Reading the ranking sheet out of reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, get, inline, size

from tallyworks.functions.dates import time_text
from tallyworks.functions.labels import first_matching_label
from tallyworks.operators.joins import lookup_join, fits_broadcast_threshold
from tallyworks.plans.snapshots.versions import (
    FILE_KEY,
    get_latest_reports_on_arrival,
    get_latest_reports,
    list_reports,
)
from tallyworks.sources.files import decoding_tasks, payload, spread
from tallyworks.sources.workbooks import WorkbookScan, decode_workbooks
from tallyworks.workspace import checkpoint_dataframe

RANKING_SHEET = "Shop Ranking"


def read_rankings(reports: DataFrame, sheet: str = RANKING_SHEET) -> DataFrame:
    """Replace each report's payload by the ``rows`` of one sheet, or else by a ``failure``."""
    failure = first_matching_label(
        {"unreadable": col("error").isNotNull(), "no sheet": size("sheets") == 0}
    )
    outcome = {"rows": get("sheets", 0)["rows"], "failure": failure}
    return (
        decode_workbooks(reports, only_sheet=sheet).withColumns(outcome).drop("sheets")
    )


def read_selected_rankings(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """``read_rankings`` for files that were chosen by name, so that no other file is decoded.

    Bytes are shuffled at most once. Names that measure small filter the files at their scan;
    otherwise one shuffle serves both the join and the decoding.
    """
    chosen = checkpoint_dataframe(chosen)
    stock = files.select(*FILE_KEY, payload(files))
    if fits_broadcast_threshold(chosen):
        return read_rankings(
            spread(stock.join(broadcast(chosen), list(FILE_KEY)), files)
        )
    # The hint keeps the content from being sorted, or broadcast because it looks small compressed.
    dealt = stock.repartition(decoding_tasks(files), *FILE_KEY)
    return read_rankings(dealt.join(chosen.hint("shuffle_hash"), list(FILE_KEY)))


def read_latest_valid_rankings(files: DataFrame, contenders: DataFrame) -> DataFrame:
    """Of the contending reports, each folder's newest whose sheet has any rows, opened.

    That is nearly always the newest of all, so a folder's others are decoded only where it is not.
    """
    is_usable = get("rows", 0).isNotNull()
    newest = checkpoint_dataframe(
        read_selected_rankings(files, get_latest_reports(contenders))
    )
    unserved = newest.filter(~is_usable).select("folder")
    if unserved.isEmpty():
        return newest
    others = read_selected_rankings(
        files, lookup_join(contenders, unserved, ["folder"], "left_semi")
    )
    return newest.filter(is_usable).unionByName(
        get_latest_reports(others.filter(is_usable))
    )


def sheet_rows(rankings: DataFrame, *keep: str) -> DataFrame:
    """One row of ``row_no`` and ``cells`` per sheet row, titles and totals included."""
    return rankings.select(*keep, inline("rows"))


def failures(rankings: DataFrame, *keep: str) -> DataFrame:
    """One row with a ``reason`` for each report that gave no sheet."""
    failed = rankings.filter(col("failure").isNotNull())
    return failed.select(*keep, concat_ws(": ", "failure", "error").alias("reason"))


def scan_ranking_sheets(files: DataFrame, sheet: str = RANKING_SHEET) -> WorkbookScan:
    """The sheet of every report among the files, and the reports that had to be skipped.

    ``files`` is a table of files, such as ``read_folder`` makes of a real folder tree.
    """
    reports = spread(list_reports(files).select(*FILE_KEY, payload(files)), files)
    rankings = checkpoint_dataframe(read_rankings(reports, sheet))
    return WorkbookScan(sheet_rows(rankings, *FILE_KEY), failures(rankings, *FILE_KEY))


def with_updated_time(rankings: DataFrame, time: str = "modified_at") -> DataFrame:
    """Add the capture time as the text column ``updated_time``."""
    return rankings.withColumn("updated_time", time_text(time))


def compute_captures(files: DataFrame) -> DataFrame:
    """What watching the folders would have captured, worked out from the files in one batch."""
    return read_selected_rankings(
        files, get_latest_reports_on_arrival(list_reports(files))
    )
