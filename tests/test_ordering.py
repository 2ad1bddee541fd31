"""Test row numbering, running aggregates and quantiles on groups that span many partitions."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyworks.operators import ordering
from tallyworks.operators.quantiles import (
    exact_order_statistics,
    nearest_rank,
    upper_middle,
)
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(table):
    rng = random.Random(1)
    teams = [None, "hot", "hot", "hot", "b", "c"]
    values = [None, *range(-20, 60)]
    records = [(rng.choice(teams), n * 3, rng.choice(values)) for n in range(900)]
    records += [("single", 5000, 4), ("void", 5001, None)]
    return table(
        "team string, step bigint, value bigint", rng.sample(records, len(records))
    )


def test_sort_and_number(rows):
    numbered_df = ordering.sort_and_number(rows, ["step"], "position").select(
        "step", "position"
    )
    steps = sorted(row.step for row in rows.collect())
    assert_rows_equal(
        numbered_df,
        [(step, position) for position, step in enumerate(steps, 1)],
        ordered=True,
    )


def test_running_aggregates_match_window_functions(rows):
    preceding_window = (
        Window.partitionBy("team")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    args = (rows, ["team"], ["step"], col("value"), "before")
    preceding_sum = coalesce(F.sum("value").over(preceding_window), lit(0))
    assert_rows_equal(
        ordering.with_preceding_sum(*args), rows.withColumn("before", preceding_sum)
    )
    preceding_max = F.max("value").over(preceding_window)
    assert_rows_equal(
        ordering.with_preceding_max(*args), rows.withColumn("before", preceding_max)
    )


def test_exact_order_statistics(rows):
    positions = {
        "low": nearest_rank(1, 2),
        "high": upper_middle,
        "p90": nearest_rank(9, 10),
    }
    all_rows = rows.collect()
    expected = [("void", 1, 0, None, None, None, None)]
    for team in {row.team for row in all_rows} - {"void"}:
        team_values = [row.value for row in all_rows if row.team == team]
        sorted_values = sorted(value for value in team_values if value is not None)
        medians = statistics.median_low(sorted_values), statistics.median_high(
            sorted_values
        )
        p90 = sorted_values[math.ceil(9 * len(sorted_values) / 10) - 1]
        expected.append(
            (
                team,
                len(team_values),
                len(sorted_values),
                statistics.fmean(sorted_values),
                *medians,
                p90,
            )
        )
    assert_rows_equal(
        exact_order_statistics(rows, ["team"], col("value"), positions), expected
    )
