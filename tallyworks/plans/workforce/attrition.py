"""Attrition counts and rates computed from the employee table."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    grouping_id,
    try_divide,
)

from tallyworks.functions.labels import bucket_ranges
from tallyworks.operators.quantiles import approx_quantiles

# Attrition flag values. Matching is exact; any other value counts as neither leaver nor stayer.
ATTRITION_YES = "Yes"
ATTRITION_NO = "No"

# The established age bands as half-open [lower, upper) ranges. Ages 34, 44 and 54 fall in the
# gaps between bands and are reported in the last band, along with null ages.
AGE_BANDS = {
    "<25": (-math.inf, 25),
    "25-34": (25, 34),
    "35-44": (35, 44),
    "45-54": (45, 54),
}
LAST_AGE_BAND = ">54"

# Dimension columns for attrition breakdowns, mapped to their category labels in reports.
JOB_RATINGS = {
    "job_satisfaction": "Job Satisfaction",
    "job_involvement": "Job Involvement",
}


def has_left() -> Column:
    """Return a non-null boolean column indicating whether the employee has left."""
    return col("attrition").eqNullSafe(ATTRITION_YES)


def age_group() -> Column:
    """Return a non-null column with the employee's age band."""
    return bucket_ranges("age", AGE_BANDS, LAST_AGE_BAND).alias("age_group")


def leaver_count(employees: DataFrame) -> DataFrame:
    """Return a single row with the number of leavers."""
    return employees.filter(has_left()).agg(count("*").alias("num_employees_quit"))


def attrition_odds(employees: DataFrame) -> DataFrame:
    """Compute the ratio of leavers to stayers.

    Unlike the per-group rates, the ratio can exceed 1. It is null if there are no stayers.
    """
    return employees.agg(
        count_if(has_left()).alias("leavers"),
        count_if(col("attrition") == ATTRITION_NO).alias("stayers"),
    ).withColumn("attrition_rate", try_divide("leavers", "stayers"))


def leavers_by_age_band(employees: DataFrame) -> DataFrame:
    """Count leavers per age band, sorted by label. Bands with no leavers are omitted."""
    grouped = employees.filter(has_left()).groupBy(age_group())
    return grouped.agg(count("*").alias("num_employees_quit")).orderBy("age_group")


def top_earners(employees: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top employees by monthly income, nulls last, breaking ties by lowest ID."""
    return employees.orderBy(desc_nulls_last("monthly_income"), "employee_id").limit(
        limit
    )


def attrition_rate_by_group(employees: DataFrame, *group_cols: str) -> DataFrame:
    """Compute headcount, leavers and attrition rate per group, sorted by group with nulls last."""
    rates = _with_attrition_rate(
        employees.groupBy(*group_cols).agg(*_headcount_aggregates())
    )
    return rates.orderBy(*(asc_nulls_last(name) for name in group_cols))


def attrition_rate_by_dimensions(
    employees: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Unpivot several columns and compute ``attrition_rate_by_group`` for each in a single scan."""
    unpivoted = employees.withColumnsRenamed(dict(labels)).unpivot(
        "attrition", list(labels.values()), "category", "metric"
    )
    return attrition_rate_by_group(unpivoted, "category", "metric")


def attrition_cube(employees: DataFrame) -> DataFrame:
    """Build a cube of attrition and mean income by department, age band and job satisfaction.

    Pre-aggregates at the finest grain so the cube does not expand every employee row eight times.
    """
    dimensions = ["department", "age_group", "job_satisfaction"]
    pre_aggregated = employees.groupBy(
        "department", age_group(), "job_satisfaction"
    ).agg(
        *_headcount_aggregates(),
        F.sum(col("monthly_income").cast("double")).alias("income"),
        count("monthly_income").alias("earners"),
    )
    count_cols = ["num_employees", "num_employees_quit"]
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("long").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in count_cols),
        try_divide(F.sum("income"), F.sum("earners")).alias("mean_income"),
    )
    return _with_attrition_rate(cube).select(
        "rolled_up", *dimensions, *count_cols, "attrition_rate", "mean_income"
    )


def approx_income_quantiles(employees: DataFrame) -> DataFrame:
    """Compute approximate income quartiles per department for leavers and all other employees."""
    income = col("monthly_income")
    return (
        employees.filter(income.isNotNull())
        .groupBy("department", has_left().alias("has_left"))
        .agg(
            count("*").alias("num_employees"),
            *approx_quantiles(income, {"p25": 0.25, "p50": 0.5, "p75": 0.75}),
        )
    )


def _headcount_aggregates() -> list[Column]:
    return [
        count("*").alias("num_employees"),
        count_if(has_left()).alias("num_employees_quit"),
    ]


def _with_attrition_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "attrition_rate", col("num_employees_quit") / col("num_employees")
    )
