"""Reports on the ranking snapshots and the download folders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    get,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
)

from tallyworks.functions.dates import hour_start
from tallyworks.functions.numbers import null_to_zero, parse_decimal
from tallyworks.plans.snapshots.rankings import compute_captures
from tallyworks.plans.snapshots.versions import FILE_KEY, list_reports
from tallyworks.sources.files import file_size

# Zero-based column positions in a shop's row of the ranking sheet.
RANK_CELL_INDEX = 0
SHOP_CELL_INDEX = 1
GROSS_SALES_CELL_INDEX = 3

SHOP_DAY_KEY = ("folder", "report_date", "shop")

# Each shop's daily snapshots are pre-aggregated in blocks of 2**12 consecutive copy numbers.
_BLOCK_BITS = 12


def audit_folders(files: DataFrame) -> DataFrame:
    """Return each downloaded file's ingestion status: logged, or the reason it is skipped.

    A report is ``stale`` if the same or a newer version arrived in its folder before it.
    """
    default_status = list_reports(files).select(
        *FILE_KEY, lit("stale").alias("if_passed_over")
    )
    capture_status = compute_captures(files).select(
        *FILE_KEY,
        coalesce("failure", lit("logged")).alias("if_chosen"),
        array_size("rows").alias("rows"),
    )
    return (
        files.select(*FILE_KEY, file_size(files).alias("num_bytes"))
        .join(default_status, list(FILE_KEY), "left")
        .join(capture_status, list(FILE_KEY), "left")
        .select(
            *FILE_KEY,
            coalesce("if_chosen", "if_passed_over", lit("not a report")).alias(
                "status"
            ),
            "num_bytes",
            null_to_zero("rows").cast("long").alias("rows_logged"),
        )
    )


def hourly_shop_sales(log: DataFrame) -> DataFrame:
    """Compute sales per shop and hour as deltas of the cumulative daily sales in a snapshot log."""
    shop_rows = (
        _filter_shop_rows(log, r"\A[0-9]+\z")
        .withColumn("gross_sales", parse_decimal(_get_cell(GROSS_SALES_CELL_INDEX)))
        .filter(col("gross_sales").isNotNull())
    )
    # Use the latest download in each hour, breaking ties by the shop's first row in the sheet.
    closing_sales = max_by("gross_sales", struct("copy_no", -col("row_no")))
    hour = hour_start(col("updated_time").cast("timestamp_ntz")).alias("hour_start")
    hourly_df = shop_rows.groupBy(*SHOP_DAY_KEY, hour).agg(
        closing_sales.alias("gross_sales")
    )
    shop_day_window = Window.partitionBy(*SHOP_DAY_KEY).orderBy("hour_start")
    previous_sales = lag("gross_sales", default=0.0).over(shop_day_window)
    return hourly_df.withColumn("hour_sales", col("gross_sales") - previous_sales)


def shop_rank_changes(log: DataFrame) -> DataFrame:
    """Summarize each shop's rank changes across a day's downloads in a snapshot log.

    Aggregation runs in two stages, per block and then per day, so that a skewed folder with many
    downloads is still distributed across tasks.
    """
    rank = min_by(_get_cell(RANK_CELL_INDEX).cast("long"), "row_no")
    download_spans = (
        _filter_shop_rows(log, r"\A[0-9]{1,9}\z")
        .groupBy(*SHOP_DAY_KEY, "copy_no")
        .agg(*(rank.alias(name) for name in ("first_rank", "last_rank", "best_rank")))
        .withColumns({"snapshots": lit(1), "rank_changes": lit(0)})
        .withColumn("block", shiftright("copy_no", _BLOCK_BITS))
    )
    block_spans = _merge_spans(download_spans, [*SHOP_DAY_KEY, "block"], "copy_no")
    return _merge_spans(block_spans, list(SHOP_DAY_KEY), "block")


def _merge_spans(spans: DataFrame, group_keys: list[str], order_by: str) -> DataFrame:
    """Merge consecutive snapshot spans per group, counting rank changes at span boundaries."""
    previous_rank = lag("last_rank").over(
        Window.partitionBy(*group_keys).orderBy(order_by)
    )
    return (
        spans.withColumn("moved", previous_rank != col("first_rank"))
        .groupBy(*group_keys)
        .agg(
            F.sum("snapshots").alias("snapshots"),
            min_by("first_rank", order_by).alias("first_rank"),
            max_by("last_rank", order_by).alias("last_rank"),
            F.min("best_rank").alias("best_rank"),
            (F.sum("rank_changes") + count_if("moved")).alias("rank_changes"),
        )
    )


def _filter_shop_rows(log: DataFrame, rank_pattern: str) -> DataFrame:
    """Filter the log to shop rows, excluding titles, headers and totals."""
    shop_rows = log.filter(
        _get_cell(RANK_CELL_INDEX).rlike(rank_pattern)
        & _get_cell(SHOP_CELL_INDEX).isNotNull()
    )
    return list_reports(shop_rows).withColumn("shop", _get_cell(SHOP_CELL_INDEX))


def _get_cell(index: int) -> Column:
    return get("cells", index)
