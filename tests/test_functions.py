"""Tests for column expressions against hand-computed values. The malformed strings are synthetic."""

import datetime as dt
from math import inf, nan

import pytest
from pyspark.sql.functions import lit

from tallyworks.functions import dates, labels, numbers
from tallyworks.plans.models.definitions import with_churn_label
from tallyworks.plans.workforce.attrition import (
    age_group,
    attrition_odds,
    attrition_rate_by_group,
)
from tests.compare import assert_rows_equal


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, table, settings):
    """Return a helper that asserts a column function maps each input to its expected output.

    The fixture is parametrized to run with ANSI mode both enabled and disabled.
    """
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_mapping(column_fn, cases: dict, data_type: str = "string"):
        df = table(f"value {data_type}", [(value,) for value in cases])
        assert_rows_equal(df.select("value", column_fn("value")), list(cases.items()))

    return assert_mapping


def test_finite(check):
    check(
        numbers.finite,
        {1.5: 1.5, -1e308: -1e308, nan: None, inf: None, -inf: None},
        "double",
    )


def test_parse_decimal(check):
    valid = {
        "-4.5": -4.5,
        ".5": 0.5,
        "5.": 5.0,
        "+007": 7.0,
        "1.2E+02": 120.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "nan",
        "Infinity",
        "12d",
        "0x1p3",
        "$5",
        "1,250.00",
        "1e",
        "1e999",
    ]
    check(
        numbers.parse_decimal,
        valid | dict.fromkeys([*invalid, " 1", "1\n", "١٢", "9" * 5000 + "x"]),
    )


def test_parse_integer(check):
    valid = {
        "7": 7,
        "7.0": 7,
        "2E3": 2000,
        "-03": -3,
        "9007199254740993": 9007199254740993,
    }
    check(
        numbers.parse_integer,
        valid | dict.fromkeys([None, "2.5", "1e30", "1e999", "tbd", " 7"]),
    )


def test_parse_date(check):
    valid = [
        "2024-2-9",
        "2024-02-09 0:0:0",
        "2024-02-09 23:59:59",
        "2/9/2024",
        "02/09/2024",
    ]
    out_of_range = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "30/1/2024",
        "2024-02-09 23:59:60",
    ]
    malformed = [
        None,
        "",
        "24-2-9",
        "2024-02",
        "2024-02-09T01:02:03",
        "2024-02-09\n",
        "2/9/24",
    ]
    cases = dict.fromkeys(valid, dt.date(2024, 2, 9)) | dict.fromkeys(
        out_of_range + malformed
    )
    check(dates.parse_date, cases)


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(check):
    dst_gap_time = dt.datetime(2025, 3, 9, 2, 30, 5, 120)
    check(dates.hour_start, {dst_gap_time: dt.datetime(2025, 3, 9, 2)}, "timestamp_ntz")
    check(dates.time_text, {dst_gap_time: "2025-03-09 02:30:05"}, "timestamp_ntz")
    check(dates.compact_date_text, {dst_gap_time: "20250309"}, "timestamp_ntz")


def test_month_from_parts(check):
    month_cases = {
        1: dt.date(2025, 1, 1),
        12: dt.date(2025, 12, 1),
        0: None,
        13: None,
        2**40: None,
    }
    check(lambda month: dates.month_from_parts(lit(2025), month), month_cases, "bigint")
    year_cases = {
        2000: dt.date(2000, 3, 1),
        2099: dt.date(2099, 3, 1),
        1999: None,
        2100: None,
    }
    check(lambda year: dates.month_from_parts(year, lit(3)), year_cases, "bigint")


def test_unit_rate(check):
    cases = {4.0: 25.0, 0.0: None, -1.0: None, None: None, nan: None, inf: None}
    check(lambda quantity: numbers.unit_rate(lit(100.0), quantity), cases, "double")


def test_map_values(check):
    check(
        lambda column: labels.map_values(column, {"A": 1}, 0),
        {"A": 1, "a": 0, "A ": 0, None: 0},
    )


def test_composite_key_is_null_if_any_part_is_null(check):
    check(
        lambda part: labels.composite_key(lit(7), part),
        {"x": "7_x", "": "7_", None: None},
    )


def test_age_group_gaps_fall_through_to_oldest_group(table):
    cases = {
        24: "<25",
        25: "25-34",
        33: "25-34",
        34: ">54",
        44: ">54",
        53: "45-54",
        None: ">54",
    }
    ages_df = table("age bigint", [(age,) for age in cases])
    assert_rows_equal(ages_df.select("age", age_group()), list(cases.items()))


def test_churn_rule(table):
    rows = [(11, 51, 1), (12, 51, 0), (11, 50, 0), (None, 51, 0)]
    assert_rows_equal(
        with_churn_label(table("tenure int, monthly_spend int", [r[:2] for r in rows])),
        rows,
    )


def test_attrition_odds_divide_by_retained_count_and_group_rate_by_headcount(table):
    employees_df = table(
        "team int, attrition string", [(1, flag) for flag in ["Yes", *["No"] * 4, None]]
    )
    assert_rows_equal(attrition_odds(employees_df), [(1, 4, 1 / 4)])
    assert_rows_equal(attrition_rate_by_group(employees_df, "team"), [(1, 6, 1, 1 / 6)])
