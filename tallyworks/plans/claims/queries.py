"""Claims queries over a directory of tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.claims import reports
from tallyworks.sources.tables import read_table, read_tables
from tallyworks.workspace import checkpoint_dataframe, new_folder_path

FURTHER_DATE_FORMS = ("y/m/d", "d/m/y")


def _read_claim_sheet_and_orders(spark: SparkSession, tables: str) -> list[DataFrame]:
    return read_tables(spark, tables, "claim_sheet", "market_orders")
