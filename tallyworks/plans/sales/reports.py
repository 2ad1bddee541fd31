"""Reports that depend only on the raw sales table."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    last_day,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tallyworks.functions.dates import month_start
from tallyworks.functions.numbers import HALF_CENT, finite, safe_divide
from tallyworks.plans.sales.totals import (
    SERIES,
    SERIES_DAY,
    drop_null_keys,
    group_by_day,
    group_by_month,
    daily_totals,
    total,
)

# Theta sketches with 2**14 entries are exact up to that cardinality, with about 0.8% error above.
HLL_LG_CONFIG_K = 14


def forecast_accuracy(sales: DataFrame) -> DataFrame:
    """Compute quantity forecast accuracy per series, over days with both an actual and a forecast.

    ``weighted_error`` (WAPE) is the sum of absolute daily errors divided by the sum of absolute
    daily quantities. ``bias`` is forecast divided by actual, so above 1 means over-forecasting.
    """
    daily_df = daily_totals(drop_null_keys(sales)).dropna(
        subset=["quantity", "quantity_fc"]
    )
    actual = col("quantity")
    forecast = col("quantity_fc")
    return daily_df.groupBy(*SERIES).agg(
        count("*").alias("num_days"),
        F.sum(actual).alias("actual"),
        F.sum(forecast).alias("forecast"),
        safe_divide(F.sum(F.abs(forecast - actual)), F.sum(F.abs(actual))).alias(
            "weighted_error"
        ),
        safe_divide(F.sum(forecast), F.sum(actual)).alias("bias"),
    )


def month_to_date_pacing(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Compare month-to-date (MTD) revenue with the forecast for each day through ``as_of``.

    ``pace`` is MTD revenue divided by MTD forecast. ``revenue_fc_month`` covers the full month,
    including future dates.
    """
    through_month_end = drop_null_keys(sales).filter(
        col("report_date") <= last_day(lit(as_of))
    )
    daily_df = group_by_day(through_month_end).agg(
        total("revenue").alias("revenue"), total("revenue_fc").alias("revenue_fc")
    )
    month_window = Window.partitionBy(*SERIES, "month").orderBy("date")
    mtd_window = month_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        daily_df.withColumn("month", month_start("date"))
        .select(
            *SERIES_DAY,
            F.sum("revenue").over(mtd_window).alias("revenue_mtd"),
            F.sum("revenue_fc").over(mtd_window).alias("revenue_fc_mtd"),
            F.sum("revenue_fc").over(full_window).alias("revenue_fc_month"),
        )
        .filter(col("date") <= as_of)
        .withColumn("pace", safe_divide("revenue_mtd", "revenue_fc_mtd", HALF_CENT))
    )


def late_sales_restatement(sales: DataFrame) -> DataFrame:
    """Return the series and months with sales loaded after month end.

    The refresh only covers the current month, so daily profit needs a backfill to include them.
    """
    load_date = col("loaded_at").cast("date")
    is_late = load_date > last_day("report_date")
    # Use a day-of-month bitmask to count distinct days without a second shuffle.
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth("report_date"))
    return (
        group_by_month(drop_null_keys(sales))
        .agg(
            count_if(is_late).alias("late_rows"),
            bit_count(bit_or(when(is_late, day_bit))).cast("long").alias("late_days"),
            total("revenue", is_late).alias("late_revenue"),
            total("revenue", ~is_late).alias("on_time_revenue"),
            F.max(when(is_late, datediff(load_date, "report_date")))
            .cast("long")
            .alias("max_delay_days"),
        )
        .filter(col("late_rows") > 0)
    )


def approx_active_products(sales: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of products sold per country.

    The cumulative count unions the monthly sketches, so sales are scanned and shuffled only once.
    """
    monthly_sketches = (
        drop_null_keys(sales)
        .filter(finite("quantity") > 0)
        .groupBy("country_id", month_start("report_date").alias("month"))
        .agg(
            count("*").alias("num_rows"),
            theta_sketch_agg("product_id", HLL_LG_CONFIG_K).alias("products"),
        )
    )
    cumulative_window = Window.partitionBy("country_id").orderBy("month")
    cumulative_sketch = theta_union_agg("products", HLL_LG_CONFIG_K).over(
        cumulative_window
    )
    return monthly_sketches.select(
        "country_id",
        "month",
        "num_rows",
        theta_sketch_estimate("products").alias("active_products"),
        theta_sketch_estimate(cumulative_sketch).alias("products_to_date"),
    )
