"""Detect duplicate profit sheet keys as uploads arrive."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tallyworks.plans.profit.sheets import SHEET_KEY, sheet_month
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.streaming.runner import StreamJob

DUPLICATE_KEYS_SCHEMA = (
    "sku string, month bigint, year bigint, country_id bigint, copies bigint, "
    "first_workbook string, last_workbook string"
)


class DuplicateKeyStream(StreamJob):
    """Maintains a table of duplicate keys. The state store retains every key seen."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        path = f"{folder}/flagged"
        self._flagged = KeyedTable(
            spark,
            path,
            DUPLICATE_KEYS_SCHEMA,
            SHEET_KEY,
            sheet_month(),
            date_follows_key=True,
        )

    def read(self) -> DataFrame:
        return self._flagged.read()

    def start(
        self, sheet: DataFrame, every: dt.timedelta | None = None
    ) -> StreamingQuery:
        key_counts = sheet.groupBy(*SHEET_KEY).agg(
            count("*").alias("copies"),
            F.min("workbook").alias("first_workbook"),
            F.max("workbook").alias("last_workbook"),
        )
        writer = key_counts.filter(col("copies") > 1).writeStream.outputMode("update")
        return self._launch(writer.foreachBatch(self.apply), every)

    def apply(self, duplicates: DataFrame, batch_id: int) -> None:
        self._flagged.upsert(duplicates)
