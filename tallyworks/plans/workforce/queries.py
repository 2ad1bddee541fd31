"""Workforce queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.operators.ordering import sort_and_number
from tallyworks.plans.workforce import attrition, feedback
from tallyworks.sources.tables import EMPLOYEE_TABLES, read_table, read_tables


def employees_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """Return all employees sorted by ID, with a row number."""
    employees = _read_employees(spark, tables)
    numbered = sort_and_number(employees, ["employee_id"], "row_position")
    return numbered.select(*employees.columns, "row_position")


def leaver_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the employees who left."""
    return attrition.leaver_count(_read_employees(spark, tables))


def attrition_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ratio of leavers to stayers."""
    return attrition.attrition_odds(_read_employees(spark, tables))


def leavers_by_age_band(spark: SparkSession, tables: str) -> DataFrame:
    """Count leavers per age band."""
    return attrition.leavers_by_age_band(_read_employees(spark, tables))


def top_earners(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten employees with the highest monthly income."""
    return attrition.top_earners(_read_employees(spark, tables))


def attrition_by_tenure(spark: SparkSession, tables: str) -> DataFrame:
    """Compute headcount, leavers and attrition rate by years at the company."""
    return attrition.attrition_rate_by_group(
        _read_employees(spark, tables), "years_at_company"
    )


def attrition_by_job_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute attrition by job satisfaction and by job involvement."""
    return attrition.attrition_rate_by_dimensions(
        _read_employees(spark, tables), attrition.JOB_RATINGS
    )


def attrition_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Build a cube of attrition and mean income by department, age band and job satisfaction."""
    return attrition.attrition_cube(_read_employees(spark, tables))


def approx_income_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate income quartiles per department for leavers and all other employees."""
    return attrition.approx_income_quantiles(_read_employees(spark, tables))


def employee_survey_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Join each employee's survey answers to their manager's ratings."""
    return feedback.build_survey_profiles(*read_tables(spark, tables, *EMPLOYEE_TABLES))


def first_employee_surveys(
    spark: SparkSession, tables: str, highest_id: int = 10
) -> DataFrame:
    """Return survey profiles for employee IDs up to and including ``highest_id``."""
    dfs = read_tables(spark, tables, *EMPLOYEE_TABLES)
    return feedback.build_survey_profiles(
        *(df.filter(col("employee_id") <= highest_id) for df in dfs)
    )


def attrition_by_survey_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute attrition by survey score, work-life balance and performance rating."""
    return feedback.attrition_by_scores(*read_tables(spark, tables, *EMPLOYEE_TABLES))


def survey_coverage_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return employee IDs that joining answers to ratings would drop or duplicate."""
    return feedback.find_coverage_gaps(*read_tables(spark, tables, *EMPLOYEE_TABLES))


def _read_employees(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "general_data")
