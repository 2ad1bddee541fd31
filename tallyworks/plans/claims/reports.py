"""Reports on the claims table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from tallyworks.functions.dates import month_start
from tallyworks.functions.numbers import HALF_CENT, null_to_zero
from tallyworks.operators.quantiles import exact_order_statistics, nearest_rank
from tallyworks.plans.claims.matching import usable_orders


def claim_rate_by_channel(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of orders with a claim and total claimed per channel and purchase month."""
    claims_per_order = claims.groupBy("order_id").agg(
        count("*").alias("claims"), F.sum("claim_amount").alias("amount")
    )
    return (
        usable_orders(orders)
        .join(claims_per_order, "order_id", "left")
        .groupBy(
            "sales_channel_id", month_start("purchased_date").alias("purchase_month")
        )
        .agg(
            count("*").alias("num_orders"),
            count("claims").alias("claimed_orders"),
            null_to_zero(F.sum("claims")).alias("num_claims"),
            null_to_zero(F.sum("amount")).alias("claim_amount"),
        )
        .withColumn("claim_rate", col("claimed_orders") / col("num_orders"))
    )


def recovery_by_type(claims: DataFrame) -> DataFrame:
    """Compute total amounts and the recovery rate per month, sub claim type and cash flow type."""
    case_amount = col("case_amount")
    return (
        claims.groupBy(
            month_start("claim_date").alias("claim_month"),
            "sub_claim_type_id",
            "cashflow_type",
        )
        .agg(
            count("*").alias("num_claims"),
            F.sum("case_amount").alias("case_amount"),
            F.sum("claim_amount").alias("claim_amount"),
        )
        .withColumn(
            "recovery_rate",
            when(F.abs(case_amount) > HALF_CENT, col("claim_amount") / case_amount),
        )
    )


def delay_percentiles(claims: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 days from purchase to claim per channel and sub claim type.

    Negative delays are counted in ``before_purchase`` and excluded from the other statistics.
    """
    delay = datediff(
        col("claim_date").cast("date"), col("purchased_date").try_cast("date")
    )
    group_cols = ["sales_channel_id", "sub_claim_type_id"]
    delay_stats = exact_order_statistics(
        claims.withColumn("delay", delay).filter(col("delay").isNotNull()),
        group_cols,
        when(col("delay") >= 0, col("delay").cast("long")),
        {"median_days": nearest_rank(1, 2), "p90_days": nearest_rank(9, 10)},
    )
    return delay_stats.select(
        *group_cols,
        col("num_values").alias("num_claims"),
        (col("num_rows") - col("num_values")).alias("before_purchase"),
        col("mean").alias("mean_days"),
        "median_days",
        "p90_days",
    )
