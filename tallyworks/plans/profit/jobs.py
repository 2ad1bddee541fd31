"""Profit jobs. Each validates its input, reports rejected records and ends with a single upsert.

Rejects are written to a new subfolder of ``rejects_folder``, which defaults to the shared folder.
With ``strict``, any reject then raises ``DataCheckError`` before the target is modified. Jobs are
idempotent, and a job that fails midway leaves its target unchanged.
"""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.dates import utc_today
from tallyworks.operators.checks import raise_on_findings
from tallyworks.operators.timeseries import earliest_month
from tallyworks.plans.profit.allocation import (
    DAILY_PROFIT_SCHEMA,
    daily_profit,
    find_rejected_daily_totals,
)
from tallyworks.plans.profit.rates import build_rates, get_latest_rates
from tallyworks.plans.profit.sheets import (
    CheckedSheet,
    Sheet,
    validate_sheet,
    scan_profit_workbooks,
)
from tallyworks.plans.sales.totals import DatabaseSales, Sales, get_checkpointed_totals
from tallyworks.sinks.database_table import DatabaseTable
from tallyworks.sinks.keyed_table import KeyedTable, UpsertTarget
from tallyworks.sinks.rejects import RejectReport, write_reject_reports
from tallyworks.sources.database import Database
from tallyworks.sources.files import read_folder
from tallyworks.sources.tables import SCHEMAS

RATE_KEY = ("date", "product_id", "country_id")


@dataclass(frozen=True)
class SheetRates:
    """A validated sheet, the rates built from it and the first month they cover."""

    sheet: CheckedSheet
    first_month: dt.date | None
    rates: DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's upserted batch, the rates it used and its reject reports by category."""

    batch: DataFrame
    rates: DataFrame
    rejects: dict[str, RejectReport]


def daily_profit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the dashboard table. The id includes the date, so a row never changes month."""
    date_col = col("date").cast("date")
    return KeyedTable(
        spark, path, DAILY_PROFIT_SCHEMA, ["id"], date_col, date_follows_key=True
    )


def rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the monthly rate table that ``store_rates`` writes and ``refresh`` reads."""
    schema = SCHEMAS["stored_unit_profit"]
    return KeyedTable(spark, path, schema, RATE_KEY, col("date"), date_follows_key=True)


def build_rates_from_sheet(
    sheet: Sheet, products: DataFrame, as_of: dt.date
) -> SheetRates:
    """Validate a sheet and build gap-filled monthly rates from its valid rows."""
    validated_sheet = validate_sheet(sheet, products)
    accepted_df = validated_sheet.accepted()
    first_month = earliest_month(accepted_df)
    return SheetRates(
        validated_sheet, first_month, build_rates(accepted_df, first_month, as_of)
    )


def backfill(
    sheet: Sheet,
    products: DataFrame,
    sales: Sales,
    target: UpsertTarget,
    as_of: dt.date | None = None,
    *,
    strict: bool = False,
    rejects_folder: str | None = None,
    set_aside: Mapping[str, DataFrame] | None = None,
) -> JobResult:
    """Rebuild daily profit from the sheet's first month through ``as_of`` (default: today, UTC).

    ``set_aside`` holds input already excluded from ``sheet``, by category, to treat as rejects.
    """
    as_of = as_of or utc_today()
    sheet_rates = build_rates_from_sheet(sheet, products, as_of)
    daily_sales = get_checkpointed_totals(sales, sheet_rates.first_month, as_of)
    other_rejects = {
        "sales_days": find_rejected_daily_totals(daily_sales),
        **(set_aside or {}),
    }
    reject_reports = _report_and_check_rejects(
        sheet_rates.sheet, other_rejects, strict, rejects_folder
    )
    return _upsert(
        target,
        daily_profit(daily_sales, sheet_rates.rates),
        sheet_rates.rates,
        reject_reports,
    )


def backfill_from_workbooks(
    workbooks: str | DataFrame,
    products: DataFrame,
    sales: Sales,
    target: UpsertTarget,
    as_of: dt.date | None = None,
    *,
    strict: bool = False,
    rejects_folder: str | None = None,
) -> JobResult:
    """Run ``backfill`` on all sheets in a folder or DataFrame of xlsx files."""
    if not isinstance(workbooks, DataFrame):
        workbooks = read_folder(products.sparkSession, workbooks)
    scan = scan_profit_workbooks(workbooks)
    return backfill(
        scan.rows,
        products,
        sales,
        target,
        as_of,
        strict=strict,
        rejects_folder=rejects_folder,
        set_aside={"workbooks": scan.refused},
    )


def refresh(
    stored_rates: DataFrame,
    sales: Sales,
    target: UpsertTarget,
    as_of: dt.date | None = None,
    *,
    strict: bool = False,
    rejects_folder: str | None = None,
) -> JobResult:
    """Recompute month-to-date profit for ``as_of`` from stored rates. Other months are unchanged."""
    as_of = as_of or utc_today()
    start_date = as_of.replace(day=1)
    rates = get_latest_rates(
        stored_rates.filter(col("date").between(start_date, as_of))
    )
    daily_sales = get_checkpointed_totals(sales, start_date, as_of)
    reject_reports = _report_and_check_rejects(
        None,
        {"sales_days": find_rejected_daily_totals(daily_sales)},
        strict,
        rejects_folder,
    )
    return _upsert(target, daily_profit(daily_sales, rates), rates, reject_reports)


def refresh_in_database(
    database: Database,
    rates_table: str,
    sales_table: str,
    profit_table: str,
    as_of: dt.date | None = None,
    *,
    strict: bool = False,
    rejects_folder: str | None = None,
) -> JobResult:
    """Run ``refresh`` against database tables, fetching only the rows for the ``as_of`` month."""
    as_of = as_of or utc_today()
    month_to_date_query = database.between(
        rates_table, "date", as_of.replace(day=1), as_of
    )
    return refresh(
        database.scan(
            month_to_date_query, SCHEMAS["stored_unit_profit"], split_by="product_id"
        ),
        DatabaseSales(database, sales_table),
        DatabaseTable(database, profit_table, DAILY_PROFIT_SCHEMA, ["id"]),
        as_of,
        strict=strict,
        rejects_folder=rejects_folder,
    )


def store_rates(
    sheet: DataFrame,
    products: DataFrame,
    target: UpsertTarget,
    as_of: dt.date | None = None,
    *,
    strict: bool = False,
    rejects_folder: str | None = None,
) -> JobResult:
    """Build rates from the sheet and upsert them into the table that ``refresh`` reads."""
    sheet_rates = build_rates_from_sheet(sheet, products, as_of or utc_today())
    reject_reports = _report_and_check_rejects(
        sheet_rates.sheet, {}, strict, rejects_folder
    )
    return _upsert(
        target, sheet_rates.rates.drop("source"), sheet_rates.rates, reject_reports
    )


def _report_and_check_rejects(
    sheet: CheckedSheet | None,
    other_rejects: Mapping[str, DataFrame],
    strict: bool,
    rejects_folder: str | None,
) -> dict[str, RejectReport]:
    """Write reports for sheet and other rejects. If ``strict``, raise when there are any."""
    rejects = {**({"sheet_rows": sheet.rejected()} if sheet else {}), **other_rejects}
    reports = write_reject_reports(rejects, rejects_folder)
    if strict and any(report.count for report in reports.values()):
        other_findings = {
            f"Rejected {category.replace('_', ' ')}": df
            for category, df in other_rejects.items()
        }
        raise_on_findings({**(sheet.findings() if sheet else {}), **other_findings})
    return reports


def _upsert(
    target: UpsertTarget,
    batch: DataFrame,
    rates: DataFrame,
    reject_reports: dict[str, RejectReport],
) -> JobResult:
    target.upsert(batch)
    return JobResult(batch, rates, reject_reports)
