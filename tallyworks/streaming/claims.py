"""Streaming jobs that upsert the claims table and join claims to incoming orders."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.columns import as_column
from tallyworks.operators.joins import broadcast_if_small, lookup_join
from tallyworks.operators.ordering import first_per_group
from tallyworks.plans.claims.cleaning import USUAL_RULES, ClaimRules, clean_claims
from tallyworks.plans.claims.jobs import claims_table
from tallyworks.plans.claims.matching import CLAIM_KEY, attach_orders, usable_orders
from tallyworks.streaming.runner import StreamJob
from tallyworks.workspace import checkpoint_dataframe

MATCH_SCHEMA = "row_no bigint, order_id string, sales_channel_id bigint, purchased_date timestamp_ntz"

# Number of salt values used to spread one order's claim rows across join keys.
NUM_SALT_BUCKETS = 1024


class ClaimStream(StreamJob):
    """Maintains the claims table from incoming sheet rows.

    The state store holds a digest of each claim version with the row number where it first
    appeared, and the table holds the row number of each stored version. A duplicate of an earlier
    version has a different row number, so it is dropped and cannot overwrite a newer version.
    Replaying a batch is idempotent.
    An order's purchase date must not change, as it determines the month partition of its claims.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        orders: DataFrame,
        rules: ClaimRules = USUAL_RULES,
    ):
        super().__init__(spark, folder)
        self._claims = claims_table(spark, f"{folder}/claims")
        self._orders, self._rules = orders, rules

    def read(self) -> DataFrame:
        return self._claims.read().drop("row_no")

    def start(
        self, sheet: DataFrame, every: dt.timedelta | None = None
    ) -> StreamingQuery:
        cleaned = clean_claims(sheet, self._rules).filter(col("order_id").isNotNull())
        first_row_nos = cleaned.groupBy(_version_digest(cleaned)).agg(
            F.min("row_no").alias("_first")
        )
        combined = cleaned.unionByName(
            first_row_nos.select("_first"), allowMissingColumns=True
        )
        return self._launch(
            combined.writeStream.outputMode("update").foreachBatch(self.apply), every
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        combined = checkpoint_dataframe(batch_df)
        first_row_nos = combined.select(col("_first").alias("row_no"))
        versions = combined.drop("_first").join(first_row_nos, "row_no", "left_semi")
        latest = checkpoint_dataframe(
            first_per_group(versions, CLAIM_KEY, [desc("row_no")])
        )
        matched = checkpoint_dataframe(
            attach_orders(broadcast_if_small(latest), self._orders)
        )
        self._claims.amend(matched, _filter_newer_than_stored)


class ClaimOrderMatchStream(StreamJob):
    """Appends each claim row to the matches table once both it and its order have arrived.

    A stream-stream join processes each key in a single task, and one bulk order can account for
    much of the sheet, so claims are salted to mitigate skew. Each order is replicated only to the
    salt buckets that contain its claims, rather than to every bucket.
    """

    def read(self) -> DataFrame:
        return self.spark.read.schema(MATCH_SCHEMA).parquet(f"{self.folder}/matches")

    def start(
        self, sheet: DataFrame, orders: DataFrame, every: dt.timedelta | None = None
    ) -> StreamingQuery:
        salt = pmod(xxhash64("row_no"), lit(NUM_SALT_BUCKETS)).alias("salt")
        claims = sheet.filter(col("order_id") != "").select("row_no", "order_id", salt)
        salted_keys = claims.select("order_id", "salt").distinct()
        salted_orders = salted_keys.join(usable_orders(orders), "order_id")
        matches = claims.join(salted_orders, ["order_id", "salt"]).select(
            "row_no", "order_id", "sales_channel_id", "purchased_date"
        )
        writer = matches.writeStream.format("parquet").option(
            "path", f"{self.folder}/matches"
        )
        return self._launch(writer, every)


def _version_digest(cleaned: DataFrame) -> Column:
    """Return a SHA-256 digest of all columns except ``row_no``. Adding 0.0 normalizes -0.0."""
    columns = (
        (as_column(name) + 0.0 if dtype == "double" else as_column(name)).alias(name)
        for name, dtype in cleaned.drop("row_no").dtypes
    )
    return unhex(sha2(to_json(struct(*columns)), 256)).alias("digest")


def _filter_newer_than_stored(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    stored_row_nos = stored.select("id", col("row_no").alias("stored_row_no"))
    is_newer = col("stored_row_no").isNull() | (col("row_no") > col("stored_row_no"))
    return (
        lookup_join(arrived, stored_row_nos, ["id"])
        .filter(is_newer)
        .drop("stored_row_no")
    )
