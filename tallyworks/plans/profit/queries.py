"""Profit queries over a folder of tables. Jobs write to new tables in the shared folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from tallyworks.functions.dates import start_of_day
from tallyworks.operators.merge import with_upsert_action
from tallyworks.plans.profit import allocation, jobs, rates, reports, revisions, sheets
from tallyworks.plans.sales.totals import CachedSales, daily_totals, filter_date_range
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.sinks.rejects import write_reject_reports
from tallyworks.sources.tables import (
    REPORTING_DATE,
    UPLOAD_FOLDER,
    read_table,
    read_tables,
)
from tallyworks.workspace import new_folder_path


def sales_profit_backfill(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return the daily profit table after a full rebuild from the profit sheets and raw sales."""
    inputs = read_tables(spark, tables, "profit_sheet", "products", "sales_dashboard")
    target = _create_profit_table(spark)
    jobs.backfill(*inputs, target, as_of)
    return target.read()


def workbook_profit_backfill(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return the daily profit table after a full rebuild from the uploaded xlsx workbooks."""
    products, sales = read_tables(spark, tables, "products", "sales_dashboard")
    target = _create_profit_table(spark)
    jobs.backfill_from_workbooks(
        _read_uploads(spark, tables), products, sales, target, as_of
    )
    return target.read()


def sales_profit_refresh(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return the daily profit table after a month-to-date refresh from the stored rates."""
    stored_rates, sales = read_tables(
        spark, tables, "stored_unit_profit", "sales_dashboard"
    )
    target = _create_profit_table(spark)
    jobs.refresh(stored_rates, sales, target, as_of)
    return target.read()


def backfill_then_refresh(
    spark: SparkSession,
    tables: str,
    as_of: dt.date = REPORTING_DATE,
    days_between: int = 10,
) -> DataFrame:
    """Backfill from sales loaded by an earlier date, refresh, and label each row's upsert action."""
    sheet, products, stored_rates, sales = read_tables(
        spark,
        tables,
        "profit_sheet",
        "products",
        "stored_unit_profit",
        "sales_dashboard",
    )
    backfill_date = as_of - dt.timedelta(days=days_between)
    sales_snapshot = sales.filter(
        col("loaded_at") < start_of_day(date_add(lit(backfill_date), 1))
    )
    target = _create_profit_table(spark)
    jobs.backfill(sheet, products, sales_snapshot, target, backfill_date)
    # A refresh writes a single month and ids never change month, so other months skip the join.
    refresh_months = {as_of.year * 100 + as_of.month}
    before_df = target.read(refresh_months)
    result = jobs.refresh(stored_rates, sales, target, as_of)
    refreshed_df = with_upsert_action(
        target.read(refresh_months), before_df, result.batch, target.keys
    )
    unchanged_df = target.read(target.months() - refresh_months).withColumn(
        "action", lit("kept")
    )
    return unchanged_df.unionByName(refreshed_df)


def apply_profit_revisions(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Compare stored daily profit before and after applying revisions from uploaded workbooks."""
    sheet, products = read_tables(spark, tables, "profit_sheet", "products")
    shared_inputs = products, CachedSales(read_table(spark, tables, "sales_dashboard"))
    target = _create_profit_table(spark)
    validated_sheet = sheets.validate_sheet(sheet, products)
    rates_before = jobs.backfill(validated_sheet, *shared_inputs, target, as_of).rates
    before_df = target.read()
    result = revisions.apply_revisions(
        validated_sheet, _read_uploads(spark, tables), *shared_inputs, target, as_of
    )
    return revisions.compare_profit_revisions(
        before_df, rates_before, target.read(), result
    )


def unit_profit_build(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Build gap-filled monthly unit profits from the profit sheets, each with its source."""
    sheet_rates = jobs.build_rates_from_sheet(
        *read_tables(spark, tables, "profit_sheet", "products"), as_of
    )
    write_reject_reports({"sheet_rows": sheet_rates.sheet.rejected()})
    return sheet_rates.rates


def unit_profit_store_upsert(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Upsert newly built rates into a copy of the stored rates and label each row's action."""
    sheet, products, stored_rates = read_tables(
        spark, tables, "profit_sheet", "products", "stored_unit_profit"
    )
    target = jobs.rate_table(spark, new_folder_path(spark, "rates"))
    target.upsert(stored_rates)
    result = jobs.store_rates(sheet, products, target, as_of)
    return with_upsert_action(target.read(), stored_rates, result.batch, target.keys)


def profit_by_fill_source(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Break down backfilled revenue and profit by rate source: observed, imputed or missing."""
    sheet_rates = jobs.build_rates_from_sheet(
        *read_tables(spark, tables, "profit_sheet", "products"), as_of
    )
    sales = read_table(spark, tables, "sales_dashboard")
    daily_sales = daily_totals(filter_date_range(sales, sheet_rates.first_month, as_of))
    return reports.profit_by_fill_source(daily_sales, sheet_rates.rates)


def scan_profit_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Read all sheets of the uploaded profit workbooks into one typed DataFrame."""
    scan = sheets.scan_profit_workbooks(_read_uploads(spark, tables))
    write_reject_reports({"workbooks": scan.refused})
    return scan.rows


def refused_profit_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Return uploaded workbooks that are unreadable or missing a column, each with its error."""
    return sheets.scan_profit_workbooks(_read_uploads(spark, tables)).refused


def profit_sheet_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Return the profit sheet rows that fail validation, each with its reject reason."""
    return sheets.validate_sheet(
        *read_tables(spark, tables, "profit_sheet", "products")
    ).rejected()


def rejected_sales_days(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return the daily sales totals that the profit jobs reject, each with its reject reason."""
    report_date = col("report_date")
    sales = read_table(spark, tables, "sales_dashboard").filter(
        report_date.isNull() | (report_date <= as_of)
    )
    return allocation.find_rejected_daily_totals(daily_totals(sales))


def profit_sheet_duplicate_keys(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Return the profit sheet rows with a duplicate (SKU, month, year, country) key."""
    return sheets.duplicate_keys(read_table(spark, tables, "profit_sheet"), strict)


def profit_sheet_unknown_skus(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Return the profit sheet SKUs that are missing from the product catalogue."""
    return sheets.find_unknown_skus(
        *read_tables(spark, tables, "profit_sheet", "products"), strict
    )


def profit_workbook_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pre-backfill validation checks on each profit workbook independently."""
    return sheets.validate_workbooks(
        *read_tables(spark, tables, "profit_sheet", "products")
    )


def attach_products(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each raw profit sheet row with its product, group, brand, month and unit profit."""
    return sheets.join_products(*read_tables(spark, tables, "profit_sheet", "products"))


def fill_month_grid(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return the stored rates with a row added for each month missing from a series."""
    return rates.build_month_grid(
        *read_tables(spark, tables, "stored_unit_profit", "products"), as_of
    )


def impute_trailing_median(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing stored rates with the median of each series' previous three rows."""
    return rates.impute_from_history(read_table(spark, tables, "stored_unit_profit"))


def impute_by_hierarchy(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing stored rates with the product group mean, falling back to the brand mean."""
    return rates.impute_from_hierarchy(
        *read_tables(spark, tables, "stored_unit_profit", "products")
    )


def imputation_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Measure trailing-median imputation error against observed rates, per country and month."""
    return rates.imputation_backtest(read_table(spark, tables, "stored_unit_profit"))


def unit_profit_trends(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Fit a linear trend to each series' stored rates and project it to the next month."""
    return rates.fit_rate_trends(read_table(spark, tables, "stored_unit_profit"), as_of)


def damp_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly stored rates, dampening high rates derived from fewer units than were sold."""
    stored_rates, sales = read_tables(
        spark, tables, "stored_unit_profit", "sales_dashboard"
    )
    return reports.dampened_rates(stored_rates, sales)


def top_products_by_profit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most profitable products per country and month."""
    stored_rates, sales = read_tables(
        spark, tables, "stored_unit_profit", "sales_dashboard"
    )
    return reports.top_products(stored_rates, sales)


def brand_profit_vs_forecast(
    spark: SparkSession, tables: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Compare monthly revenue and profit with forecast by product group, by brand and in total."""
    inputs = read_tables(
        spark, tables, "sales_dashboard", "stored_unit_profit", "products"
    )
    return reports.brand_profit_vs_forecast(*inputs, as_of)


def unpriced_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sales that have no profit because they lack a valid rate, with the cause."""
    inputs = read_tables(
        spark, tables, "sales_dashboard", "stored_unit_profit", "products"
    )
    return reports.unpriced_sales(*inputs)


def sheet_sales_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the profit sheets' monthly quantity and revenue with recorded sales."""
    inputs = read_tables(spark, tables, "profit_sheet", "products", "sales_dashboard")
    return reports.sheet_sales_reconciliation(*inputs)


def approx_unit_profit_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles of the profit sheets' unit profits per country."""
    return reports.approx_unit_profit_quantiles(
        read_table(spark, tables, "profit_sheet")
    )


def _create_profit_table(spark: SparkSession) -> KeyedTable:
    return jobs.daily_profit_table(spark, new_folder_path(spark, "daily-profit"))


def _read_uploads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "workbook_files").filter(
        col("folder") == UPLOAD_FOLDER
    )
