"""Sales queries over a directory of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.sales import reports, totals
from tallyworks.sources.tables import REPORTING_DATE, read_table

# Earliest date shown on the dashboard.
DASHBOARD_START = dt.date(2024, 1, 1)


def daily_sales(
    spark: SparkSession,
    tables: str,
    first: dt.date = DASHBOARD_START,
    as_of: dt.date = REPORTING_DATE,
) -> DataFrame:
    """Return actual and forecast sales per product, country and day."""
    return totals.daily_totals(
        totals.filter_date_range(_read_sales(spark, tables), first, as_of)
    )


def monthly_quantity(spark: SparkSession, tables: str) -> DataFrame:
    """Return units sold per product, country and month."""
    return totals.monthly_quantity(_read_sales(spark, tables))


def forecast_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Return the weighted error and bias of the daily quantity forecast per product and country."""
    return reports.forecast_accuracy(_read_sales(spark, tables))


def month_to_date_pacing(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Compare month-to-date revenue with the forecast for each day."""
    return reports.month_to_date_pacing(_read_sales(spark, tables), as_of)


def late_sales_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Return closed months that need a backfill because of late-arriving sales."""
    return reports.late_sales_restatement(_read_sales(spark, tables))


def approx_active_products(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of products sold per country."""
    return reports.approx_active_products(_read_sales(spark, tables))


def _read_sales(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sales_dashboard")
