"""Profit dashboard views and audit reports."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    grouping,
    last_day,
    lit,
)

from tallyworks.functions.dates import month_start
from tallyworks.functions.labels import first_matching_label
from tallyworks.functions.numbers import (
    HALF_CENT,
    is_finite,
    null_to_zero,
    safe_divide,
    unit_rate,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import top_n_per_group
from tallyworks.operators.quantiles import approx_quantiles
from tallyworks.plans.profit.allocation import (
    OUTLIER_THRESHOLD,
    to_monthly_rates,
    damp_outliers,
    compute_daily_profit,
)
from tallyworks.plans.profit.rates import get_latest_rates, with_product_hierarchy
from tallyworks.plans.profit.sheets import (
    select_product_columns,
    deduplicate_products_by_sku,
    sheet_month,
)
from tallyworks.plans.sales.totals import (
    SERIES_MONTH,
    drop_null_keys,
    group_by_month,
    monthly_quantity,
    total,
)


def dampened_rates(stored_rates: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each month's stored rate before and after dampening, with that month's units sold."""
    rates = to_monthly_rates(get_latest_rates(stored_rates))
    joined_df = rates.join(monthly_quantity(sales), list(SERIES_MONTH), "left")
    return damp_outliers(joined_df.select(*SERIES_MONTH, "base", "sold", "unit_profit"))


def top_products(stored_rates: DataFrame, sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by profit per country and month, breaking ties by lowest id."""
    profit_df = (
        dampened_rates(stored_rates, sales)
        .withColumn("profit", col("sold") * col("damped_unit_profit"))
        .filter(col("profit").isNotNull())
    )
    order_by = [desc("profit"), "product_id"]
    ranked_df = top_n_per_group(
        profit_df, ["country_id", "month"], order_by, n, "place"
    )
    return ranked_df.select(
        "country_id", "month", "place", "product_id", "sold", "profit"
    )


def brand_profit_vs_forecast(
    sales: DataFrame, stored_rates: DataFrame, products: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compare monthly revenue and profit with forecast by product group, by brand and in total."""
    # Days after the as-of date are not reported, but still count toward their month's dampening.
    is_reported = col("report_date") <= as_of
    monthly_sales = (
        group_by_month(
            drop_null_keys(sales).filter(col("report_date") <= last_day(lit(as_of)))
        )
        .agg(
            total("quantity").alias("sold"),
            bool_or(is_reported).alias("is_reported"),
            *(
                total(name, is_reported).alias(name)
                for name in ("quantity", "revenue", "revenue_fc", "profit_fc")
            ),
        )
        .filter("is_reported")
    )
    profit_df = _with_dampened_rate(monthly_sales, stored_rates).withColumn(
        "profit", null_to_zero(col("quantity") * col("damped_unit_profit"))
    )
    group_cols = ["month", "brand_id", "group_id"]
    measure_cols = ["revenue", "revenue_fc", "profit", "profit_fc"]
    grain = first_matching_label(
        {"total": grouping("brand_id") == 1, "brand": grouping("group_id") == 1},
        "group",
    )
    return (
        with_product_hierarchy(profit_df, products)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measure_cols))
        .select("month", "grain", "brand_id", "group_id", *measure_cols)
        .withColumn("attainment", safe_divide("profit", "profit_fc", HALF_CENT))
    )


def unpriced_sales(
    sales: DataFrame, stored_rates: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each series' months that have sales but no valid rate for profit, with the cause."""
    monthly_sales = group_by_month(
        drop_null_keys(sales).filter(is_finite("quantity"))
    ).agg(
        count("*").alias("num_rows"),
        total("quantity").alias("sold"),
        total("revenue").alias("revenue"),
    )
    unpriced_df = _with_dampened_rate(monthly_sales, stored_rates).filter(
        col("damped_unit_profit").isNull()
    )
    known_products = select_product_columns(products).select(
        "product_id", lit(True).alias("is_known")
    )
    cause = first_matching_label(
        {
            "unknown product": col("is_known").isNull(),
            "no rate": col("base").isNull(),
            "null rate": col("unit_profit").isNull(),
        },
        "damped away",
    )
    return lookup_join(unpriced_df, known_products, ["product_id"]).select(
        *SERIES_MONTH,
        cause.alias("cause"),
        "num_rows",
        col("sold").alias("quantity"),
        "revenue",
    )


def profit_by_fill_source(daily_sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate revenue and profit by country, month and rate ``source``."""
    sum_exprs = [F.sum(name).alias(name) for name in ("revenue", "profit")]
    product_totals = (
        compute_daily_profit(daily_sales, rates)
        .fillna({"source": "no series"})
        .groupBy(*SERIES_MONTH, "source")
        .agg(count("*").alias("days"), *sum_exprs)
    )
    return product_totals.groupBy("country_id", "month", "source").agg(
        F.sum("days").alias("product_days"), count("*").alias("products"), *sum_exprs
    )


def sheet_sales_reconciliation(
    sheet: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Reconcile the sheets' monthly quantity and revenue with sales using a full outer join."""

    def aggregate_monthly(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.dropna(subset=list(SERIES_MONTH))
            .groupBy(*SERIES_MONTH)
            .agg(
                *(
                    total(name).alias(f"{prefix}_{name}")
                    for name in ("quantity", "revenue")
                )
            )
        )

    matched_df = lookup_join(
        sheet, deduplicate_products_by_sku(products), ["sku"], "inner"
    )
    sheet_totals = aggregate_monthly(
        matched_df.withColumn("month", sheet_month()), "sheet"
    )
    sales_totals = aggregate_monthly(
        sales.withColumn("month", month_start("report_date")), "sold"
    )
    found_in = first_matching_label(
        {
            "sheet": col("sold_quantity").isNull(),
            "sales": col("sheet_quantity").isNull(),
        },
        "both",
    )
    return sheet_totals.join(sales_totals, list(SERIES_MONTH), "full").withColumn(
        "found_in", found_in
    )


def approx_unit_profit_quantiles(sheet: DataFrame) -> DataFrame:
    """Estimate unit profit quantiles per country and count values above the outlier threshold."""
    unit_profit = col("unit_profit")
    return (
        sheet.withColumn("unit_profit", unit_rate("profit", "quantity"))
        .filter(unit_profit.isNotNull())
        .groupBy("country_id")
        .agg(
            count("*").alias("num_values"),
            count_if(unit_profit > OUTLIER_THRESHOLD).alias("above_threshold"),
            *approx_quantiles(unit_profit, {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )


def _with_dampened_rate(monthly_sales: DataFrame, stored_rates: DataFrame) -> DataFrame:
    """Left join monthly sales to dampened rates. Rate columns are null where no rate is stored."""
    return damp_outliers(
        monthly_sales.join(
            to_monthly_rates(get_latest_rates(stored_rates)), list(SERIES_MONTH), "left"
        )
    )
