"""Employee survey answers and manager ratings. Both tables may contain duplicate employee IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tallyworks.operators.joins import lookup_join, tiled_join
from tallyworks.plans.workforce.attrition import attrition_rate_by_dimensions

# Score columns for attrition breakdowns, mapped to their category labels in reports.
SCORE_LABELS = {
    "survey_score": "Survey Score",
    "work_life_balance": "Work Life Balance",
    "performance_rating": "Performance Rating",
}


def build_survey_profiles(
    employees: DataFrame, answers: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Join survey answers to manager ratings (many-to-many) for IDs in the employee table."""
    scores = ratings.select("employee_id", "job_involvement", "performance_rating")
    matched = lookup_join(
        scores, employees.select("employee_id"), ["employee_id"], "left_semi"
    )
    return tiled_join(answers, matched, "employee_id")


def attrition_by_scores(
    employees: DataFrame, answers: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute attrition by each score, counting every employee once under their minimum value."""

    def get_min_scores(df: DataFrame) -> DataFrame:
        aggregates = (
            F.min(name).alias(name) for name in SCORE_LABELS if name in df.columns
        )
        return df.groupBy("employee_id").agg(*aggregates)

    employee_scores = (
        employees.select("employee_id", "attrition")
        .join(get_min_scores(answers), "employee_id", "left")
        .join(get_min_scores(ratings), "employee_id", "left")
    )
    return attrition_rate_by_dimensions(employee_scores, SCORE_LABELS)


def find_coverage_gaps(
    employees: DataFrame, answers: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return employee IDs that ``build_survey_profiles`` drops or duplicates, with row counts."""

    def tag_ids(df: DataFrame, origin: str) -> DataFrame:
        return df.select("employee_id", lit(origin).alias("origin"))

    all_ids = (
        tag_ids(employees, "staff")
        .union(tag_ids(answers, "answer"))
        .union(tag_ids(ratings, "rating"))
    )
    counts = all_ids.groupBy("employee_id").agg(
        bool_or(col("origin") == "staff").alias("is_known"),
        count_if(col("origin") == "answer").alias("employee_rows"),
        count_if(col("origin") == "rating").alias("manager_rows"),
    )
    fan_out = when(
        col("is_known"), col("employee_rows") * col("manager_rows")
    ).otherwise(0)
    return counts.withColumn("joined_rows", fan_out).filter(col("joined_rows") != 1)
