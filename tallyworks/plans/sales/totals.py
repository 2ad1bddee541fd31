"""Daily and monthly sales aggregations.

Raw sales can be heavily skewed toward one product, so all downstream steps use these aggregates.
Spark partially aggregates before the shuffle, and the result has at most 31 rows per series per
month.
"""

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyworks.functions.dates import month_start
from tallyworks.functions.numbers import finite, null_to_zero
from tallyworks.sources.database import Database
from tallyworks.workspace import checkpoint_dataframe

# A time series is keyed by product and country.
SERIES = ("product_id", "country_id")
SERIES_DAY = (*SERIES, "date")
SERIES_MONTH = (*SERIES, "month")
MEASURES = ("quantity", "revenue", "quantity_fc", "revenue_fc", "profit_fc")


@dataclass(frozen=True)
class DatabaseSales:
    """Raw sales in a database table. Daily aggregation is pushed down to the database."""

    database: Database
    table: str


RawSales = DataFrame | DatabaseSales


@dataclass(frozen=True)
class CachedSales:
    """Raw sales with daily totals cached by date range. The source must not change between jobs."""

    raw: RawSales
    totals: dict[tuple[dt.date | None, dt.date], DataFrame] = field(
        default_factory=dict
    )


Sales = RawSales | CachedSales


def get_checkpointed_totals(
    sales: Sales, first: dt.date | None, last: dt.date
) -> DataFrame:
    """Checkpoint ``get_daily_totals_between`` for reuse across steps.

    Jobs that share a ``CachedSales`` also share the result.
    """
    cache = sales if isinstance(sales, CachedSales) else CachedSales(sales)
    if (first, last) not in cache.totals:
        cache.totals[first, last] = checkpoint_dataframe(
            get_daily_totals_between(cache.raw, first, last)
        )
    return cache.totals[first, last]


def get_daily_totals_between(
    sales: RawSales, first: dt.date | None, last: dt.date
) -> DataFrame:
    """Return ``daily_totals`` from ``first`` through ``last``; empty if ``first`` is None."""
    if isinstance(sales, DataFrame):
        return daily_totals(filter_date_range(sales, first, last))
    range_query = sales.database.between(
        sales.table, "report_date", first or dt.date.max, last
    )
    key_schema = "product_id bigint, country_id bigint, report_date date"
    daily_df = sales.database.scan_sums(
        range_query, key_schema, MEASURES, split_by="product_id"
    )
    return daily_df.withColumnRenamed("report_date", "date")


def filter_date_range(
    sales: DataFrame, first: dt.date | None, last: dt.date
) -> DataFrame:
    """Filter on ``report_date`` from ``first`` through ``last``; empty if ``first`` is None."""
    return sales.filter(col("report_date").between(lit(first).cast("date"), last))


def drop_null_keys(sales: DataFrame) -> DataFrame:
    """Drop rows with a null product, country or report date."""
    return sales.dropna(subset=[*SERIES, "report_date"])


def group_by_day(sales: DataFrame) -> GroupedData:
    """Group by product, country and ``date``."""
    return sales.groupBy(*SERIES, col("report_date").alias("date"))


def group_by_month(sales: DataFrame) -> GroupedData:
    """Group by product, country and ``month`` (the first day of the month)."""
    return sales.groupBy(*SERIES, month_start("report_date").alias("month"))


def sum_measures() -> list[Column]:
    """Sum the finite values of each measure, returning null if there are none."""
    return [F.sum(finite(name)).alias(name) for name in MEASURES]


def total(measure: str, where: Column | None = None) -> Column:
    """Sum a measure's finite values, optionally filtered by ``where``; 0 if there are none."""
    value = finite(measure)
    return null_to_zero(F.sum(value if where is None else when(where, value)))


def daily_totals(sales: DataFrame) -> DataFrame:
    """Sum each measure per product, country and day. Null keys form their own groups."""
    return group_by_day(sales).agg(*sum_measures())


def monthly_quantity(sales: DataFrame) -> DataFrame:
    """Return units ``sold`` per product, country and month."""
    return group_by_month(drop_null_keys(sales)).agg(total("quantity").alias("sold"))
