"""Dampen outlier rates and apply monthly rates to daily sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, ln, try_divide, when

from tallyworks.functions.dates import compact_date_text, format_date, month_start
from tallyworks.functions.labels import composite_key, first_matching_label
from tallyworks.functions.numbers import null_to_zero
from tallyworks.plans.sales.totals import SERIES, SERIES_MONTH

# A unit profit above this is an outlier if units sold exceed the quantity it was derived from.
OUTLIER_THRESHOLD = 300.0

DAILY_PROFIT_SCHEMA = (
    "product_id bigint, quantity bigint, revenue double, quantity_fc double, revenue_fc double, "
    "profit_fc double, country_id bigint, date string, profit double, id string"
)


def to_monthly_rates(rates: DataFrame) -> DataFrame:
    """Rename ``date`` to ``month`` and ``quantity`` to ``base``, defaulting ``base`` to 0."""
    renamed_df = rates.withColumnsRenamed({"date": "month", "quantity": "base"})
    return renamed_df.withColumn("base", null_to_zero("base"))


def damp_outliers(df: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Add ``is_outlier`` and ``damped_unit_profit`` from ``unit_profit``, ``base`` and ``sold``.

    An outlier's total profit grows logarithmically once units sold exceed its base quantity. The
    logarithm is undefined unless sold / base is positive; otherwise the dampened rate is null.
    """
    rate = col("unit_profit")
    sold = col("sold")
    base = col("base")
    is_outlier = coalesce((rate > threshold) & (sold > base), lit(False))
    ratio = try_divide(sold, base)
    dampened_rate = when(
        is_outlier, try_divide(rate * (1 + ln(ratio)), ratio)
    ).otherwise(rate)
    return df.withColumns(
        {"is_outlier": is_outlier, "damped_unit_profit": dampened_rate}
    )


def find_rejected_daily_totals(daily_sales: DataFrame) -> DataFrame:
    """Return the daily totals that are invalid for the profit table, each with a ``reason``."""
    return daily_sales.withColumn("reason", _reject_reason()).filter(
        col("reason").isNotNull()
    )


def compute_daily_profit(
    daily_sales: DataFrame, rates: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Join valid daily totals to their monthly rates and add ``profit`` (0 if there is no rate).

    The window and the join share one shuffle, with at most 31 rows per key.
    """
    valid_df = daily_sales.filter(_reject_reason().isNull()).withColumn(
        "month", month_start("date")
    )
    units_sold = F.sum("quantity").over(Window.partitionBy(*SERIES_MONTH))
    joined_df = valid_df.withColumn("sold", units_sold).join(
        to_monthly_rates(rates), list(SERIES_MONTH), "left"
    )
    return damp_outliers(joined_df, threshold).withColumn(
        "profit", null_to_zero(col("quantity") * col("damped_unit_profit"))
    )


def daily_profit(
    daily_sales: DataFrame, rates: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Build the dashboard rows. Quantity is truncated to an integer after profit is computed."""
    return compute_daily_profit(daily_sales, rates, threshold).select(
        "product_id",
        col("quantity").try_cast("long"),
        "revenue",
        "quantity_fc",
        "revenue_fc",
        "profit_fc",
        "country_id",
        format_date("date").alias("date"),
        "profit",
        daily_profit_id().alias("id"),
    )


def daily_profit_id() -> Column:
    """Build the profit table's composite key from product, country and ``date``."""
    return composite_key(*SERIES, compact_date_text("date"))


def _reject_reason() -> Column:
    return first_matching_label(
        {
            "no date": col("date").isNull(),
            "no product": col("product_id").isNull(),
            "no country": col("country_id").isNull(),
            "no quantity": col("quantity").isNull(),
        }
    )
