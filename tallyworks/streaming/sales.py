"""Incrementally update daily sales and daily profit as raw sales arrive.

Late data can change any day, so streaming state would grow into a second copy of the table. The
stored totals serve as the state instead, and each batch is merged into the affected days exactly
once.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.dates import in_months, month_start
from tallyworks.operators.joins import (
    fits_broadcast_threshold,
    exceeds_broadcast_row_limit,
)
from tallyworks.plans.profit.allocation import daily_profit
from tallyworks.plans.profit.jobs import daily_profit_table
from tallyworks.plans.profit.rates import get_latest_rates
from tallyworks.plans.sales.totals import (
    MEASURES,
    SERIES,
    SERIES_DAY,
    group_by_day,
    sum_measures,
)
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.streaming.runner import StreamJob
from tallyworks.workspace import staged

TOTALS_SCHEMA = (
    "product_id bigint, country_id bigint, date date, quantity double, revenue double, "
    "quantity_fc double, revenue_fc double, profit_fc double, num_rows bigint, "
    "last_loaded_at timestamp_ntz"
)


class DailySalesStream(StreamJob):
    """Maintains sales totals per product, country and day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = _totals_table(spark, folder)

    def read(self) -> DataFrame:
        return self._totals.read()

    def start(
        self, sales: DataFrame, every: dt.timedelta | None = None
    ) -> StreamingQuery:
        return self._launch(sales.writeStream.foreachBatch(self.apply), every)

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        with staged(_aggregate_batch_totals(sales)) as batch_totals:
            self._totals.amend(
                batch_totals,
                _merge_totals,
                batch_id,
                rebalance=_is_broadcastable(batch_totals),
            )


class DailyProfitStream(StreamJob):
    """Maintains the daily profit table using the stored unit profit rates.

    New sales change their month's damping, so every day of an affected series and month is
    recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str, stored_rates: DataFrame):
        super().__init__(spark, folder)
        self._totals = _totals_table(spark, folder)
        self._profit = daily_profit_table(spark, f"{folder}/profit")
        self._stored_rates = stored_rates

    def read(self) -> DataFrame:
        return self._profit.read()

    def start(
        self, sales: DataFrame, every: dt.timedelta | None = None
    ) -> StreamingQuery:
        return self._launch(sales.writeStream.foreachBatch(self.apply), every)

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        with staged(_aggregate_batch_totals(sales)) as batch_totals:
            is_small = _is_broadcastable(batch_totals)
            existing_months = self._totals.months()
            written_months = self._totals.amend(
                batch_totals, _merge_totals, batch_id, rebalance=is_small
            )
            # A replayed batch writes no totals, but its profit rows may still be missing.
            months = written_months or self._totals.months_of(batch_totals)
            daily_totals = self._touched_days(months, existing_months, is_small)
            rates = get_latest_rates(
                self._stored_rates.filter(in_months("date", months))
            )
            self._profit.amend(daily_profit(daily_totals, rates), rebalance=is_small)

    def _touched_days(
        self, months: set[int], existing_months: set[int], is_small: bool
    ) -> DataFrame:
        """Return daily totals for the batch's series in existing months, and all of new months."""
        series_month = [*map(col, SERIES), month_start("date")]
        changed = self._totals.last_written(months & existing_months)
        affected_keys = (
            changed.select(*series_month)
            .distinct()
            .toDF("_product", "_country", "_month")
        )
        # A semi join would be pushed down to the scans; a left join shares the pricing's shuffle.
        join_condition = [
            key == col(name) for key, name in zip(series_month, affected_keys.columns)
        ]
        affected_keys = broadcast(affected_keys) if is_small else affected_keys
        daily_totals = self._totals.read(months).join(
            affected_keys, join_condition, "left"
        )
        return daily_totals.filter(
            col("_month").isNotNull() | in_months("date", months - existing_months)
        )


def _totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/totals",
        TOTALS_SCHEMA,
        SERIES_DAY,
        col("date"),
        date_follows_key=True,
    )


def _aggregate_batch_totals(sales: DataFrame) -> DataFrame:
    return group_by_day(sales.filter(col("report_date").isNotNull())).agg(
        *sum_measures(),
        count("*").alias("num_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _is_broadcastable(arrived: DataFrame) -> bool:
    return not exceeds_broadcast_row_limit(arrived) and fits_broadcast_threshold(
        arrived.select(*SERIES_DAY)
    )


def _merge_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy(*SERIES_DAY)
        .agg(
            *(F.sum(name).alias(name) for name in (*MEASURES, "num_rows")),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )
