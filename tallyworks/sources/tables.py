"""Schemas and readers for the back-office input tables."""

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyworks.errors import SourceError
from tallyworks.functions.columns import as_column
from tallyworks.operators.checks import require_columns

# Default as-of date for the built-in queries.
REPORTING_DATE = dt.date(2025, 5, 20)

# The workbook_files folder for profit workbooks. All other folders contain downloaded reports.
UPLOAD_FOLDER = "profit_uploads"

# Employee records, employee survey answers and manager ratings, in that order.
EMPLOYEE_TABLES = ("general_data", "employee_survey_data", "manager_survey_data")

SCHEMAS = {
    "sales_dashboard": (
        "product_id bigint, country_id bigint, report_date date, quantity double, revenue double, "
        "quantity_fc double, revenue_fc double, profit_fc double, loaded_at timestamp_ntz"
    ),
    "products": "id bigint, product_sku string, group_id bigint, brand_id bigint",
    "profit_sheet": (
        "workbook string, sheet string, row_no bigint, sku string, quantity double, "
        "revenue double, profit double, month bigint, year bigint, country_id bigint"
    ),
    "stored_unit_profit": (
        "date date, product_id bigint, country_id bigint, quantity double, unit_profit double"
    ),
    "workbook_files": "folder string, file_name string, modified_at timestamp_ntz, content binary",
    "market_orders": "order_id string, sales_channel_id bigint, purchased_date timestamp_ntz",
    "claim_sheet": (
        "row_no bigint, order_id string, claim_date string, claim_type string, "
        "sub_claim_type string, case_amount string, cashflow_type string, claim_amount string, "
        "reason string"
    ),
    "general_data": (
        "employee_id bigint, age bigint, attrition string, monthly_income bigint, "
        "years_at_company bigint, job_satisfaction bigint, job_involvement bigint, "
        "department string"
    ),
    "employee_survey_data": (
        "employee_id bigint, survey_score bigint, work_life_balance bigint, remarks string"
    ),
    "manager_survey_data": "employee_id bigint, job_involvement bigint, performance_rating bigint",
    "houses": "house_id bigint, sqft bigint, year_built bigint, price double",
    "subscribers": "subscriber_id bigint, tenure bigint, monthly_spend bigint",
}


def read_table(
    spark: SparkSession, base_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, a file or directory, with its declared schema.

    Spark reads declared columns that are missing from the files as null. Set ``verify`` to raise
    ``SourceError`` instead, at the cost of reading one file's schema.
    """
    path = f"{base_dir}/{name}.parquet"
    try:
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
        if verify:
            require_columns(spark.read.parquet(path), df.columns, path)
    except AnalysisException as error:
        raise SourceError(f"The table {path} is missing or unreadable") from error
    return df


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same directory."""
    return [read_table(spark, base_dir, name) for name in names]


def conform_columns(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``; fail if any are missing."""
    require_columns(df, schema.names, source_name)
    return df.select(
        *(as_column(f.name).cast(f.dataType).alias(f.name) for f in schema)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)
