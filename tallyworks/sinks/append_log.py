"""An append-only Parquet table."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.errors import ConcurrentWriteError
from tallyworks.filesystem import HadoopPath
from tallyworks.sources.tables import conform_columns, empty_dataframe


class AppendLog:
    """A log of immutable rows. Appends neither read existing data nor deduplicate.

    Each append is written to a hidden staging directory and committed with an atomic rename.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = HadoopPath(spark, path)
        self._schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        if not self.path.exists():
            return empty_dataframe(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(str(self.path))

    def append(self, df: DataFrame, entry: str | None = None) -> None:
        """Append rows. ``entry`` is an optional idempotency key that makes retries safe."""
        target_path = self.path / f"entry={entry or uuid4().hex}"
        if target_path.exists():
            return
        staging_path = self.path / f"_draft-{uuid4().hex}"
        conform_columns(df, self._schema, "The appended table").write.parquet(
            str(staging_path)
        )
        if not staging_path.move_to(target_path):
            raise ConcurrentWriteError(f"{target_path} was appended by another writer")
