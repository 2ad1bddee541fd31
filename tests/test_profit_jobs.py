"""Test the profit jobs on small inputs with hand-calculated results."""

import datetime as dt
import math
from unittest.mock import Mock

import pytest

from tallyworks.errors import DataCheckError
from tallyworks.plans.profit import jobs, queries, revisions, sheets, sql
from tallyworks.plans.profit.allocation import daily_profit, damp_outliers
from tallyworks.plans.sales import totals
from tallyworks.sources.tables import SCHEMAS
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    count_shuffle_rows,
)
from tests.made_up import PROFIT_HEADER, build_arrow_table, build_workbook, write_tables

MARCH = dt.date(2025, 3, 9)
APRIL = dt.date(2025, 4, 2)
AS_OF = dt.date(2025, 4, 20)
VALID_ROW = ("A", 10.0, 500.0, 100.0, 3, 2025, 2)
INVALID_ROWS = [
    ("A", 1.0, 1.0, 1.0, 1, 2025, 2),
    ("A", 2.0, 2.0, 2.0, 1, 2025, 2),
    ("X", 1.0, 1.0, 1.0, 3, 2025, 2),
    ("A", 1.0, 1.0, 1.0, 13, 2025, 2),
    ("A", 1.0, 1.0, 1.0, 3, 2025, None),
]
BACKFILLED_ROWS = [("7_2_20250309", 2, 29.0), ("7_2_20250402", -1, -15.0)]


def make_sale(day: dt.date, quantity: float | None, product: int | None = 7) -> tuple:
    return (product, 2, day, quantity, 50.0, None, None, None, dt.datetime(2025, 4, 20))


def read_stored_profit(target):
    return target.read().select("id", "quantity", "profit")


@pytest.fixture
def sheet(table):
    return lambda *rows: table(
        "profit_sheet", [("w", "s", n, *row) for n, row in enumerate(rows)]
    )


@pytest.fixture
def products(table):
    return table("products", [(8, "A", 1, 1), (7, "A", 1, 1)])


@pytest.fixture
def sales(table):
    out_of_range_rows = [
        make_sale(dt.date(2025, 2, 28), 1.0),
        make_sale(dt.date(2025, 4, 21), 1.0),
    ]
    base_rows = [make_sale(MARCH, 2.9), make_sale(APRIL, -1.5), *out_of_range_rows]
    return lambda *extra_rows: table("sales_dashboard", [*base_rows, *extra_rows])


@pytest.fixture
def target(spark, tmp_path):
    return jobs.daily_profit_table(spark, str(tmp_path / "profit"))


def test_dampen_outliers(table):
    cases = [
        (400.0, 10.0, 20.0, True, 400 * (1 + math.log(2)) / 2),
        (300.0, 10.0, 20.0, False, 300.0),
        (400.0, 10.0, 10.0, False, 400.0),
        (400.0, 10.0, None, False, 400.0),
        (400.0, 0.0, 20.0, True, None),
        (400.0, -2.0, 0.0, True, None),
        (400.0, -2.0, -1.0, True, 400 * (1 + math.log(0.5)) / 0.5),
    ]
    monthly_df = table(
        "unit_profit double, base double, sold double", [case[:3] for case in cases]
    )
    assert_rows_equal(damp_outliers(monthly_df), cases)


def test_strict_backfill_of_valid_input_is_idempotent(sheet, products, sales, target):
    for _ in range(2):
        jobs.backfill(sheet(VALID_ROW), products, sales(), target, AS_OF, strict=True)
        assert_rows_equal(read_stored_profit(target), BACKFILLED_ROWS)


def test_backfill_reports_rejected_rows(
    spark, sheet, products, sales, target, tmp_path
):
    dirty_sales_df = sales(make_sale(MARCH, 1.0, product=None), make_sale(AS_OF, None))
    sheet_df = sheet(VALID_ROW, *INVALID_ROWS)
    rejects_dir = str(tmp_path / "rejects")
    result = jobs.backfill(
        sheet_df, products, dirty_sales_df, target, AS_OF, rejects_folder=rejects_dir
    )
    assert_rows_equal(read_stored_profit(target), BACKFILLED_ROWS)
    expected = {
        "sheet_rows": [
            "bad month",
            "no country",
            "repeated key",
            "repeated key",
            "unknown sku",
        ],
        "sales_days": ["no product", "no quantity"],
    }
    for reject_type, reasons in expected.items():
        report = result.rejects[reject_type]
        assert report.path.startswith(rejects_dir) and report.count == len(reasons)
        assert (
            sorted(row.reason for row in spark.read.parquet(report.path).collect())
            == reasons
        )


def test_strict_backfill_reports_all_errors_and_writes_nothing(
    sheet, products, sales, target
):
    with pytest.raises(DataCheckError) as exc_info:
        dirty_sales_df = sales(make_sale(AS_OF, None))
        jobs.backfill(
            sheet(VALID_ROW, *INVALID_ROWS),
            products,
            dirty_sales_df,
            target,
            AS_OF,
            strict=True,
        )
    for substring in (
        "sku='A', month=1, year=2025, country_id=2",
        "sku='X'",
        "month=13",
        "no quantity",
    ):
        assert substring in str(exc_info.value)
    assert not target.path.exists()


def test_backfill_from_workbook_directory(products, sales, target, tmp_path):
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    rows = [PROFIT_HEADER, list(VALID_ROW)]
    (uploads_dir / "good.xlsx").write_bytes(build_workbook({"March": rows}))
    (uploads_dir / "refused.xlsx").write_bytes(
        build_workbook({"March again": rows, "Notes": [["hello"]]})
    )
    with pytest.raises(DataCheckError, match="refused.xlsx.*Notes.* lacks sku"):
        jobs.backfill_from_workbooks(
            str(uploads_dir), products, sales(), target, AS_OF, strict=True
        )
    result = jobs.backfill_from_workbooks(
        str(uploads_dir), products, sales(), target, AS_OF
    )
    assert result.rejects["workbooks"].count == 1
    assert_rows_equal(read_stored_profit(target), BACKFILLED_ROWS)


def test_refresh_does_not_rewrite_earlier_partitions(
    spark, sheet, products, sales, target, tmp_path
):
    rate_table = jobs.rate_table(spark, str(tmp_path / "rates"))
    jobs.store_rates(sheet(VALID_ROW), products, rate_table, AS_OF)
    jobs.backfill(sheet(VALID_ROW), products, sales(), target, AS_OF)
    march_files = target.read([202503]).inputFiles()
    for _ in range(2):
        jobs.refresh(
            rate_table.read(),
            sales(make_sale(MARCH, 5.0), make_sale(APRIL, 5.0)),
            target,
            AS_OF,
        )
        assert_rows_equal(
            read_stored_profit(target), [BACKFILLED_ROWS[0], ("7_2_20250402", 3, 35.0)]
        )
    assert target.read([202503]).inputFiles() == march_files
    with pytest.raises(DataCheckError, match="no product"):
        jobs.refresh(
            rate_table.read(),
            sales(make_sale(APRIL, 1.0, None)),
            target,
            AS_OF,
            strict=True,
        )


@pytest.mark.parametrize("days_in_may", [(), (3, 3, 15)])
def test_labelling_shuffles_only_refreshed_month(
    spark, many_partitions, tmp_path, days_in_may
):
    earlier_sales = [
        make_sale(day, 1.0, product) for day in (MARCH, APRIL) for product in range(100)
    ]
    may_sales = [
        make_sale(dt.date(2025, 5, day), 1.0, product)
        for day in days_in_may
        for product in (7, None)
    ]
    rows_by_table = {
        "products": [(7, "A", 1, 1)],
        "profit_sheet": [("w", "s", 2, *VALID_ROW)],
        "sales_dashboard": [
            *earlier_sales,
            *may_sales,
            make_sale(None, 1.0),
            make_sale(dt.date(2025, 5, 4), None),
        ],
    }
    tables_dir = write_tables(tmp_path, rows_by_table)
    labelled_df = queries.backfill_then_refresh(spark, tables_dir)
    assert count_shuffle_rows(spark, labelled_df.collect) < 10
    assert_matches_sql(labelled_df, sql.BACKFILL_THEN_REFRESH, tables_dir)


def test_sheet_checks_support_strict_mode(sheet, products):
    assert sheets.duplicate_keys(sheet(VALID_ROW), strict=True).isEmpty()
    with pytest.raises(
        DataCheckError, match="sku='A', month=1, year=2025, country_id=2, copies=2"
    ):
        sheets.duplicate_keys(sheet(*INVALID_ROWS), strict=True)
    unknown_skus_df = sheet(*((f"X{n:03}", *VALID_ROW[1:]) for n in range(200)))
    with pytest.raises(DataCheckError, match=r"Unknown SKUs \(200\)") as exc_info:
        sheets.find_unknown_skus(unknown_skus_df, products, strict=True)
    assert_rows_equal(
        exc_info.value.findings["Unknown SKUs"].select("sku"),
        unknown_skus_df.select("sku"),
    )


def test_strict_backfill_reports_all_invalid_rows(
    spark, sheet, products, sales, target, tmp_path
):
    unknown_skus_df = sheet(*((f"X{n:03}", *VALID_ROW[1:]) for n in range(200)))
    options = {"strict": True, "rejects_folder": str(tmp_path)}
    with pytest.raises(DataCheckError) as exc_info:
        jobs.backfill(unknown_skus_df, products, sales(), target, AS_OF, **options)
    assert exc_info.value.findings["Unknown SKUs"].count() == 200
    assert spark.read.parquet(f"{tmp_path}/rejects-*/sheet_rows").count() == 200
    assert not target.path.exists()


def test_sales_with_null_dates_are_rejected(spark, tmp_path):
    rows = [
        make_sale(None, 2.0),
        make_sale(None, 3.0),
        make_sale(MARCH, None),
        make_sale(APRIL, 1.0),
    ]
    rejected_df = queries.rejected_sales_days(
        spark, write_tables(tmp_path, {"sales_dashboard": rows})
    )
    expected = [(None, 5.0, "no date"), (MARCH, None, "no quantity")]
    assert_rows_equal(rejected_df.select("date", "quantity", "reason"), expected)


def test_revisions_update_uploaded_and_imputed_months(
    sheet, products, sales, target, tmp_path
):
    uploads_dir = tmp_path / "uploads"
    sales_df = sales()
    uploads_dir.mkdir()
    rows = [
        ["A", 10, 500, 200, 3, 2025, 2],
        ["A", 1, 1, 7, 2, 2025, 2],
        *map(list, INVALID_ROWS),
    ]
    (uploads_dir / "new.xlsx").write_bytes(
        build_workbook({"Spring": [PROFIT_HEADER, *rows]})
    )
    (uploads_dir / "empty.xlsx").touch()
    rates_df = jobs.backfill(sheet(VALID_ROW), products, sales_df, target, AS_OF).rates
    before_df = target.read()
    args = (sheet(VALID_ROW), str(uploads_dir), products, sales_df, target, AS_OF)
    for _ in range(2):
        result = revisions.apply_revisions(*args)
        comparison_df = revisions.compare_profit_revisions(
            before_df, rates_df, target.read(), result
        )
        assert_rows_equal(
            comparison_df.drop("product_id", "country_id", "date"),
            [
                ("7_2_20250228", None, 7.0, "no series", "sheet", True),
                ("7_2_20250309", 29.0, 58.0, "sheet", "sheet", True),
                ("7_2_20250402", -15.0, -1.5 * (7 + 20) / 2, "median", "median", False),
            ],
        )
    assert (
        result.rejects["workbooks"].count,
        result.rejects["uploaded_rows"].count,
    ) == (1, 5)


def test_revision_does_not_recompute_daily_totals(spark, tmp_path, monkeypatch):
    workbook_bytes = build_workbook(
        {"March": [PROFIT_HEADER, ["A", 10, 500, 200, 3, 2025, 2]]}
    )
    rows_by_table = {
        "products": [(7, "A", 1, 1)],
        "profit_sheet": [("w", "s", 2, *VALID_ROW)],
        "sales_dashboard": [make_sale(MARCH, 2.0)],
        "workbook_files": [
            ("profit_uploads", "new.xlsx", dt.datetime(2025, 4, 1), workbook_bytes)
        ],
    }
    monkeypatch.setattr(
        totals, "daily_totals", daily_totals_spy := Mock(wraps=totals.daily_totals)
    )
    monkeypatch.setattr(
        sheets, "with_copies", with_copies_spy := Mock(wraps=sheets.with_copies)
    )
    revised_df = queries.apply_profit_revisions(
        spark, write_tables(tmp_path, rows_by_table), AS_OF
    )
    assert_rows_equal(
        revised_df.select("profit_before", "profit", "is_revised"), [(20.0, 40.0, True)]
    )
    assert daily_totals_spy.call_count == 1
    assert sum(call.args[0].count() for call in with_copies_spy.call_args_list) == 2


def test_revised_sheet_matches_full_revalidation(sheet, products):
    unchanged_rows = [*INVALID_ROWS[2:], VALID_ROW, VALID_ROW, *[(None,) * 7] * 2]
    valid_updates = [
        ("A", None, None, None, 1, 2025, 2),
        ("A", 1.0, 1.0, 1.0, 2, 2025, 2),
    ]
    original = sheets.validate_sheet(
        sheet(*INVALID_ROWS[:2], *unchanged_rows), products
    )
    revised = original.revised_by(
        sheets.validate_sheet(sheet(*valid_updates, *unchanged_rows), products)
    )
    expected = sheets.validate_sheet(sheet(*valid_updates, *unchanged_rows), products)
    assert_rows_equal(revised.rows, expected.rows)


def test_revision_comparison_shuffles_daily_rows_once(spark, table, many_partitions):
    month_start = MARCH.replace(day=1)
    sales_rows = [
        make_sale(MARCH.replace(day=day), day, product)
        for product in range(20)
        for day in range(1, 32)
    ]
    daily_totals_df = totals.daily_totals(table("sales_dashboard", sales_rows))

    def build_profit_and_rates(unit_profit: float):
        rows = [
            (month_start, product, 2, 1.0, unit_profit, "sheet")
            for product in range(20)
        ]
        rates_df = table(f"{SCHEMAS['stored_unit_profit']}, source string", rows)
        return daily_profit(daily_totals_df, rates_df).localCheckpoint(), rates_df

    (before_df, rates_before_df), (after_df, rates_after_df) = build_profit_and_rates(
        1.0
    ), build_profit_and_rates(2.0)
    result = revisions.RevisionResult(after_df, rates_after_df, {}, rates_after_df)
    comparison_df = revisions.compare_profit_revisions(
        before_df, rates_before_df, after_df, result
    )
    assert count_shuffle_rows(spark, comparison_df.collect) < 2.5 * len(sales_rows)
    expected = [
        (row.id, row.date, row.profit / 2, row.profit) for row in after_df.collect()
    ]
    assert_rows_equal(
        comparison_df.select("id", "date", "profit_before", "profit"), expected
    )


def test_revisions_match_backfill_of_revised_sheet(spark, tables):
    connection = connect_duckdb(tables)
    uploads_table = build_arrow_table(
        SCHEMAS["profit_sheet"], brute_force.expected_profit_rows(tables)[0]
    )
    connection.register("uploads", uploads_table)
    profit_sql = f"""
        SELECT days.id, days.profit, coalesce(rates.source, 'no series') AS source
        FROM ({sql.SALES_PROFIT_BACKFILL}) days LEFT JOIN ({sql.UNIT_PROFIT_BUILD}) rates
          ON rates.product_id = days.product_id AND rates.country_id = days.country_id
         AND rates.date = date_trunc('month', CAST(days.date AS DATE))"""
    expected = connection.execute(f"""
        CREATE TABLE earlier AS {profit_sql};
        CREATE TABLE original AS FROM profit_sheet;
        CREATE OR REPLACE VIEW profit_sheet AS FROM uploads;
        CREATE TABLE accepted AS
            FROM uploads ANTI JOIN ({sql.PROFIT_SHEET_REJECTS}) USING (workbook, sheet, row_no);
        CREATE OR REPLACE VIEW profit_sheet AS FROM accepted
            UNION ALL FROM original ANTI JOIN accepted USING (sku, month, year, country_id);
        SELECT id, earlier.profit, later.profit, later.source
        FROM ({profit_sql}) later LEFT JOIN earlier USING (id)""")
    revised_df = queries.apply_profit_revisions(spark, tables)
    assert_rows_equal(
        revised_df.select("id", "profit_before", "profit", "source"),
        expected.fetchall(),
    )
