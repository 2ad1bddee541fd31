"""Tests for time series gap filling and imputation."""

import datetime as dt
import random
import statistics

from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as search

from tallyworks.operators.timeseries import (
    fill_month_grid,
    impute_by_hierarchy,
    impute_trailing_median,
)
from tests.compare import assert_rows_equal, count_shuffle_rows

SCHEMA = "series int, date date, value double"


def month(month_number: int, day: int = 1) -> dt.date:
    return dt.date(2025, month_number, day)


def run_imputation(table, series: list[list], window_size: int = 3) -> list[list]:
    rows = [
        (key, month(1) + dt.timedelta(days=day), value)
        for key, values in enumerate(series)
        for day, value in enumerate(values)
    ]
    result_df = impute_trailing_median(
        table(SCHEMA, rows[::-1]), ["series"], "value", "out", window_size
    )
    sorted_rows = sorted(result_df.collect())
    return [
        [row.out for row in sorted_rows if row.series == key]
        for key in range(len(series))
    ]


def reference_imputation(values: list, window_size: int) -> list:
    imputed = []
    for value in values:
        window_values = [
            previous for previous in imputed[-window_size:] if previous is not None
        ]
        imputed.append(
            statistics.median(window_values)
            if value is None and window_values
            else value
        )
    return imputed


def test_trailing_median_reuses_imputed_values_and_keeps_leading_nulls(table):
    series = [
        [10, 20, *[None] * 4],
        [None, 8, None, 2, None],
        [1, 100, 7, 9, None, None],
    ]
    expected = [[10, 20, 15, 15, 15, 15], [None, 8, 8, 2, 8], [1, 100, 7, 9, 9, 9]]
    assert run_imputation(table, series) == expected


@search(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    series=strategies.lists(
        strategies.lists(strategies.none() | strategies.integers(-99, 99))
    ),
    memory=strategies.integers(1, 5),
)
def test_trailing_median_matches_reference_implementation(table, series, memory):
    assert run_imputation(table, series, memory) == [
        reference_imputation(values, memory) for values in series
    ]


def test_trailing_median_handles_long_daily_series(table):
    rng = random.Random(3)
    values = [rng.choice([None, rng.randrange(1000)]) for _ in range(20_000)]
    assert run_imputation(table, [values]) == [reference_imputation(values, 3)]


def test_month_grid_adds_only_missing_months_within_range(table):
    rows = [
        (1, month(1), 1.0),
        (2, month(3), 2.0),
        (2, month(3, 15), 3.0),
        (2, month(7), 4.0),
    ]
    rows += [(3, month(9), 5.0), (4, dt.date(2024, 6, 30), 6.0)]
    missing_months = {1: [2, 3, 4], 2: [1, 2, 4], 3: [1, 2, 3, 4], 4: [1, 2, 3, 4]}
    grid_df = fill_month_grid(table(SCHEMA, rows), ["series"], month(1), month(4, 20))
    gap_rows = [
        (key, month(number), None, True)
        for key in missing_months
        for number in missing_months[key]
    ]
    assert_rows_equal(grid_df, [(*row, False) for row in rows] + gap_rows)
    refilled_df = fill_month_grid(
        grid_df.drop("is_added"), ["series"], month(1), month(4, 20)
    )
    assert refilled_df.filter("is_added").isEmpty()


def test_parent_means_include_imputed_values_and_skip_null_keys(table):
    rows = [
        (1, 1, 10.0),
        (1, 1, None),
        (2, 1, 40.0),
        (3, 1, None),
        (None, None, 7.0),
        (None,) * 3,
    ]
    schema = "n int, team int, brand int, value double"
    indexed_df = table(schema, [(n, *row) for n, row in enumerate(rows)])
    result_df = impute_by_hierarchy(
        indexed_df, "value", {"team": "by_team", "brand": "by_brand"}, []
    )
    assert [row.value for row in sorted(result_df.collect())] == [
        10,
        10,
        40,
        20,
        7,
        None,
    ]


def test_small_peer_groups_shuffle_only_for_aggregation_and_join(
    table, many_partitions
):
    rows = [(n, n % 2, float(n)) for n in range(1000)] + [(7, 1, None), (None, 0, None)]
    peers_df = table("team int, brand int, value double", rows)
    levels = {"team": "by_team", "brand": "by_brand"}

    def impute_and_verify() -> None:
        result_df = impute_by_hierarchy(
            peers_df, "value", levels, [], means_on_gaps_only=True
        )
        assert_rows_equal(
            result_df.select(*peers_df.columns),
            [*rows[:-2], (7, 1, 7.0), (None, 0, 499.0)],
        )

    assert count_shuffle_rows(peers_df.sparkSession, impute_and_verify) < 2.5 * len(
        rows
    )
