"""Base class and shared utilities for the streaming jobs."""

import datetime as dt
import math
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.errors import TallyworksError
from tallyworks.filesystem import HadoopPath
from tallyworks.session import unless_set
from tallyworks.sources.tables import SCHEMAS

# State is never evicted, so it is kept on disk rather than on the heap, and each batch uploads only
# a changelog. State format 3 keeps both sides of a join in one store, which requires RocksDB.
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_SETTINGS = {
    STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Subfolder in which a file-watching job logs the files it discovers. It is job input, not output.
ARRIVALS = "arrivals"


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return options for streaming a directory tree recursively.

    ``maxFileAge`` is raised because by default Spark skips files over a week older than the latest.
    """
    rate_limit = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    )
    return {"recursiveFileLookup": "true", "maxFileAge": "36500d", **rate_limit}


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``folder`` using the schema of input table ``name``."""
    reader = spark.readStream.options(**file_stream_options(files_per_batch))
    return reader.schema(SCHEMAS[name]).parquet(folder)


class StreamJob:
    """Base class for a streaming job that keeps its checkpoint and tables in one folder.

    Each job's ``start`` takes its input streams and an optional trigger interval ``every``. With an
    interval, the job keeps running; without one, it processes all available input and stops.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _launch(
        self, writer: DataStreamWriter, every: dt.timedelta | None
    ) -> StreamingQuery:
        contents = set(HadoopPath(self.spark, self.folder).names("*")) - {ARRIVALS}
        if contents and "checkpoint" not in contents:
            raise TallyworksError(
                f"{self.folder} has content but no checkpoint, so input would be lost or counted "
                "twice. Give the job a new folder."
            )
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{every.total_seconds():.3f} seconds"
            )
        provider = self.spark.conf.get(STATE_PROVIDER_KEY, None)
        state_conf = (
            ROCKSDB_STATE_SETTINGS
            if provider in (None, ROCKSDB_STATE_SETTINGS[STATE_PROVIDER_KEY])
            else {}
        )
        with unless_set(self.spark, state_conf):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()


def repeat_between(
    start: dt.datetime | None, end: dt.datetime | None, every: dt.timedelta | None
) -> Iterator[None]:
    """Yield at ``start`` (default: now) and, if ``every`` is set, at that interval and at ``end``."""
    if start is not None:
        time.sleep(max(_seconds_until(start), 0))
    remaining = math.inf if end is None else _seconds_until(end)
    if remaining > 0:
        yield
    while every is not None and remaining > 0:
        if end is not None:
            remaining = _seconds_until(end)
        sleep_seconds = max(min(every.total_seconds(), remaining), 0)
        time.sleep(sleep_seconds)
        remaining -= sleep_seconds
        yield


def _seconds_until(target_time: dt.datetime) -> float:
    return target_time.timestamp() - time.time()
