"""Apply revisions from newly uploaded workbooks to the profit sheets and restate daily profit."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from tallyworks.functions.dates import format_date, month_start
from tallyworks.plans.profit.allocation import daily_profit_id
from tallyworks.plans.profit.jobs import JobResult, backfill
from tallyworks.plans.profit.sheets import Sheet, validate_sheet, scan_profit_workbooks
from tallyworks.plans.sales.totals import SERIES, SERIES_MONTH, Sales
from tallyworks.sinks.keyed_table import UpsertTarget
from tallyworks.sources.files import read_folder


@dataclass(frozen=True)
class RevisionResult(JobResult):
    """The backfill result for a revised sheet, plus the uploaded monthly rates that were applied."""

    revisions: DataFrame


def apply_revisions(
    sheet: Sheet,
    workbooks: str | DataFrame,
    products: DataFrame,
    sales: Sales,
    target: UpsertTarget,
    as_of: dt.date | None = None,
    *,
    strict: bool = False,
    rejects_folder: str | None = None,
) -> RevisionResult:
    """Upsert rows from a folder or DataFrame of xlsx files into the sheet, then run a backfill.

    Uploaded rows are validated separately from the sheet. Each valid row replaces all sheet rows
    with the same SKU, month, year and country, or is inserted if none match. A single revision can
    change the imputed rates of other months and products, so all days are restated. The operation
    is idempotent.
    """
    if not isinstance(workbooks, DataFrame):
        workbooks = read_folder(products.sparkSession, workbooks)
    scan = scan_profit_workbooks(workbooks)
    validated_uploads = validate_sheet(scan.rows, products)
    result = backfill(
        validate_sheet(sheet, products).revised_by(validated_uploads),
        products,
        sales,
        target,
        as_of,
        strict=strict,
        rejects_folder=rejects_folder,
        set_aside={
            "workbooks": scan.refused,
            "uploaded_rows": validated_uploads.rejected(),
        },
    )
    return RevisionResult(
        result.batch, result.rates, result.rejects, validated_uploads.accepted()
    )


def compare_profit_revisions(
    before_df: DataFrame,
    rates_before: DataFrame,
    after_df: DataFrame,
    result: RevisionResult,
) -> DataFrame:
    """Compare stored daily profit and its rate source before and after a revision.

    Daily rows are shuffled once, by series and month. The id is derived from product, country and
    date, so it is rebuilt after the joins instead of being shuffled.
    """
    join_keys = list(SERIES_MONTH)
    comparison_cols = [
        "profit_before",
        "profit",
        "source_before",
        "source",
        "is_revised",
    ]

    def select_daily_profit(df: DataFrame) -> DataFrame:
        date_exprs = {"date": col("date").cast("date"), "month": month_start("date")}
        return df.withColumns(date_exprs).select(*join_keys, "date", "profit")

    def select_monthly_columns(rates: DataFrame, **columns) -> DataFrame:
        return rates.withColumns({"month": col("date"), **columns}).select(
            *join_keys, *columns
        )

    previous_df = select_daily_profit(before_df).toDF(
        *(f"{name}_before" for name in (*join_keys, "date", "profit"))
    )
    key_conditions = [col(name) == col(f"{name}_before") for name in join_keys]
    # Using date as an equi-join key would add a shuffle, and a month has at most 31 dates to compare.
    is_same_day = datediff("date", "date_before") == 0
    rate_sources = select_monthly_columns(
        rates_before, source_before=col("source")
    ).join(
        select_monthly_columns(result.rates, source=col("source")), join_keys, "full"
    )
    return (
        select_daily_profit(after_df)
        .join(previous_df, [*key_conditions, is_same_day], "left")
        .join(rate_sources, join_keys, "left")
        .join(
            select_monthly_columns(result.revisions, is_revised=lit(True)),
            join_keys,
            "left",
        )
        .fillna(
            {"source_before": "no series", "source": "no series", "is_revised": False}
        )
        .select(
            daily_profit_id().alias("id"),
            *SERIES,
            format_date("date").alias("date"),
            *comparison_cols,
        )
    )
