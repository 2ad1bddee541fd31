"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, make_date

from tallyworks.plans.profit.queries import approx_unit_profit_quantiles
from tallyworks.plans.sales import queries, reports
from tallyworks.plans.sales.sql import ATTRIBUTABLE_SALES
from tallyworks.plans.workforce.queries import approx_income_quantiles
from tests.compare import assert_rows_equal, connect_duckdb


def assert_quantiles(quantiles, probabilities, sorted_values: list) -> None:
    tolerance = 1 + len(sorted_values) / 1000
    for value, probability in zip(quantiles, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_unit_profit_quantiles(spark, tables):
    exact = connect_duckdb(tables).sql(
        """SELECT country_id, list_sort(list(profit / quantity)) FROM profit_sheet
           WHERE isfinite(profit) AND isfinite(quantity) AND quantity > 0 GROUP BY 1"""
    )
    values_by_country = dict(exact.fetchall())
    for country_id, count, count_above, *quantiles in approx_unit_profit_quantiles(
        spark, tables
    ).collect():
        values = values_by_country.pop(country_id)
        assert (count, count_above) == (
            len(values),
            sum(value > 300 for value in values),
        )
        assert_quantiles(quantiles, (0.5, 0.9, 0.99), values)
    assert not values_by_country


def test_income_quantiles(spark, tables):
    exact = connect_duckdb(tables).sql(
        """SELECT department, coalesce(attrition = 'Yes', false), list_sort(list(monthly_income))
           FROM general_data WHERE monthly_income IS NOT NULL GROUP BY 1, 2"""
    )
    values_by_group = {
        (department, is_leaver): values
        for department, is_leaver, values in exact.fetchall()
    }
    for department, is_leaver, count, *quantiles in approx_income_quantiles(
        spark, tables
    ).collect():
        values = values_by_group.pop((department, is_leaver))
        assert count == len(values)
        assert_quantiles(quantiles, (0.25, 0.5, 0.75), values)
    assert not values_by_group


def test_active_product_counts_are_exact_at_low_cardinality(spark, tables):
    exact = connect_duckdb(tables).sql(
        f"""SELECT DISTINCT country_id, month, count(*) OVER own,
                   count(DISTINCT product_id) OVER own,
                   count(DISTINCT product_id) OVER (PARTITION BY country_id ORDER BY month)
            FROM ({ATTRIBUTABLE_SALES}) WHERE quantity > 0
            WINDOW own AS (PARTITION BY country_id, month)"""
    )
    assert_rows_equal(queries.approx_active_products(spark, tables), exact.fetchall())


def test_high_cardinality_estimates_are_independent_of_partitioning(spark):
    month_offset = (col("id") >= 100_000).cast("int")
    sales_df = spark.range(200_000).select(
        (col("id") - 50_000 * month_offset).alias("product_id"),
        lit(1).alias("country_id"),
        make_date(lit(2025), month_offset + 1, lit(9)).alias("report_date"),
        lit(1.0).alias("quantity"),
    )

    def collect_estimates(df) -> list[int]:
        monthly_rows = sorted(reports.approx_active_products(df).collect())
        return [estimate for row in monthly_rows for estimate in row[3:]]

    baseline = collect_estimates(sales_df.coalesce(1))
    assert baseline == pytest.approx([100_000, 100_000, 100_000, 150_000], rel=0.03)
    assert collect_estimates(sales_df.union(sales_df).repartition(5)) == baseline
