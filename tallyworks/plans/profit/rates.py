"""Monthly unit profits (rates), built from the profit sheets or read from the stored table."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    when,
)

from tallyworks.functions.dates import month_index, month_start
from tallyworks.functions.labels import first_matching_label
from tallyworks.functions.numbers import finite, is_finite
from tallyworks.operators import timeseries
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.quantiles import (
    exact_order_statistics,
    nearest_rank,
    upper_middle,
)
from tallyworks.plans.profit.sheets import select_product_columns
from tallyworks.plans.sales.totals import SERIES, SERIES_DAY
from tallyworks.workspace import checkpoint_dataframe

# Hierarchy levels for mean imputation, most specific first, mapped to their output columns.
FALLBACK_LEVELS = {"group_id": "group_avg", "brand_id": "brand_avg"}

# A fitted value this close to zero is floating-point noise.
TREND_TOLERANCE = 1e-9


def build_rates(
    accepted_df: DataFrame, first_month: dt.date | None, as_of: dt.date
) -> DataFrame:
    """Build a rate and its ``source`` for every series and month from ``first_month`` to ``as_of``.

    A month without a valid sheet row is imputed with the median of the series' previous three
    months, falling back to the product group mean and then the brand mean. The fallbacks only
    apply to months before a series' first observation.
    """
    grid_df = timeseries.fill_month_grid(
        accepted_df, SERIES, first_month, as_of, list(FALLBACK_LEVELS)
    )
    observed_df = grid_df.drop("is_added").withColumnRenamed("unit_profit", "observed")
    median_imputed_df = timeseries.impute_trailing_median(
        observed_df, SERIES, "observed", "from_history"
    )
    imputed_df = timeseries.impute_by_hierarchy(
        checkpoint_dataframe(median_imputed_df).withColumn(
            "unit_profit", col("from_history")
        ),
        "unit_profit",
        FALLBACK_LEVELS,
        within=["country_id", "date"],
        means_on_gaps_only=True,
    )
    source = first_matching_label(
        {
            "sheet": col("observed").isNotNull(),
            "median": col("from_history").isNotNull(),
            "group": col("group_avg").isNotNull(),
            "brand": col("brand_avg").isNotNull(),
        },
        "none",
    )
    return imputed_df.select(
        *SERIES_DAY, "quantity", "unit_profit", source.alias("source")
    )


def get_latest_rates(stored_rates: DataFrame) -> DataFrame:
    """Return the latest stored rate per series and month, dated the first of the month."""
    return stored_rates.groupBy(*SERIES, month_start("date").alias("date")).agg(
        *(
            max_by(finite(name), "date").alias(name)
            for name in ("quantity", "unit_profit")
        )
    )


def with_product_hierarchy(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``group_id`` and ``brand_id`` to each row. Both are null for unknown products."""
    return lookup_join(df, select_product_columns(products).drop("sku"), ["product_id"])


def build_month_grid(
    stored_rates: DataFrame, products: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return the stored rates plus a null row for each series' missing months up to ``as_of``."""
    rates = stored_rates.select(*SERIES_DAY, "quantity", "unit_profit")
    grid_df = timeseries.fill_month_grid(
        rates, SERIES, timeseries.earliest_month(rates), as_of
    )
    return with_product_hierarchy(grid_df, products).select(
        *SERIES_DAY, *FALLBACK_LEVELS, "quantity", "unit_profit", "is_added"
    )


def impute_from_history(stored_rates: DataFrame) -> DataFrame:
    """Impute missing stored rates with the median of each series' previous three rows."""
    return _with_imputed_rates(stored_rates).select(
        *SERIES_DAY,
        "unit_profit",
        (col("observed").isNull() & col("unit_profit").isNotNull()).alias("is_filled"),
    )


def impute_from_hierarchy(stored_rates: DataFrame, products: DataFrame) -> DataFrame:
    """Impute missing stored rates with the product group mean, falling back to the brand mean."""
    rates = stored_rates.select(
        *SERIES_DAY,
        month_start("date").alias("month"),
        finite("unit_profit").alias("unit_profit"),
    )
    imputed_df = timeseries.impute_by_hierarchy(
        checkpoint_dataframe(with_product_hierarchy(rates, products)),
        "unit_profit",
        FALLBACK_LEVELS,
        within=["country_id", "month"],
    )
    return imputed_df.select(*SERIES_DAY, *FALLBACK_LEVELS.values(), "unit_profit")


def imputation_backtest(stored_rates: DataFrame) -> DataFrame:
    """Measure the trailing median's absolute error on observed rates, per country and month."""
    estimates_df = (
        timeseries.with_trailing_median(
            _with_imputed_rates(stored_rates), SERIES, "unit_profit", "estimate"
        )
        .filter(col("observed").isNotNull())
        .withColumn("month", month_start("date"))
    )
    error_stats_df = exact_order_statistics(
        estimates_df,
        ["country_id", "month"],
        F.abs(col("estimate") - col("observed")),
        {"lower": nearest_rank(1, 2), "upper": upper_middle},
    )
    return error_stats_df.select(
        "country_id",
        "month",
        col("num_rows").alias("observed"),
        col("num_values").alias("estimated"),
        col("mean").alias("mean_abs_error"),
        ((col("lower") + col("upper")) / 2).alias("median_abs_error"),
    )


def fit_rate_trends(stored_rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Fit a least-squares line to each series' rates and project it one month past ``as_of``."""
    points_df = stored_rates.filter(
        is_finite("unit_profit") & (col("date") <= as_of)
    ).withColumn("x", month_index("date") - month_index(lit(as_of)) - 1)
    has_multiple_months = F.min("x") < F.max("x")
    trend_exprs = {
        "slope": when(has_multiple_months, regr_slope("unit_profit", "x")),
        "next_unit_profit": when(
            has_multiple_months, regr_intercept("unit_profit", "x")
        ).otherwise(avg("unit_profit")),
    }
    return points_df.groupBy(*SERIES).agg(
        count("*").alias("points"),
        *(
            when(F.abs(expr) <= TREND_TOLERANCE, 0.0).otherwise(expr).alias(name)
            for name, expr in trend_exprs.items()
        ),
    )


def _with_imputed_rates(stored_rates: DataFrame) -> DataFrame:
    observed_df = stored_rates.select(
        *SERIES_DAY, finite("unit_profit").alias("observed")
    )
    return timeseries.impute_trailing_median(
        observed_df, SERIES, "observed", "unit_profit"
    )
