"""Watch a directory tree for new xlsx files and feed them to a streaming job."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.ordering import sort_and_number
from tallyworks.sinks.append_log import AppendLog
from tallyworks.sources.files import LISTING_SCHEMA, list_folder
from tallyworks.streaming.runner import (
    ARRIVALS,
    StreamJob,
    file_stream_options,
    repeat_between,
)


class FolderWatcher:
    """Records new files in a per-job arrivals log and streams that log to the job.

    Files are identified by path, modification time and size, so a partial download is picked up
    again once it completes. They are logged in order of modification time and name,
    ``files_per_batch`` at a time, and the job catches up after each append. Files without the
    ``.xlsx`` extension may be incomplete and are ignored.
    """

    def __init__(
        self,
        job: StreamJob,
        root: str,
        folders: Sequence[str] = (),
        files_per_batch: int | None = None,
    ):
        self._spark = job.spark
        self._root = root
        self._folders = folders
        self._start: Callable[[DataFrame], StreamingQuery] = job.start
        self._arrivals = AppendLog(
            job.spark, f"{job.folder}/{ARRIVALS}", LISTING_SCHEMA
        )
        self._files_per_batch = files_per_batch

    def run(
        self,
        start: dt.datetime | None = None,
        end: dt.datetime | None = None,
        every: dt.timedelta | None = None,
    ) -> None:
        """Process any backlog from an interrupted run, then poll once or at an interval."""
        for poll_index, _ in enumerate(repeat_between(start, end, every)):
            if poll_index == 0:
                self._catch_up()
            self._take_new_files()

    def _take_new_files(self) -> None:
        files = list_folder(self._spark, self._root, self._folders)
        workbooks = files.filter(col("file_name").endswith(".xlsx"))
        join_keys = ["folder", "file_name", "modified_at", "length"]
        new_files = workbooks.join(self._arrivals.read(), join_keys, "left_anti")
        new_files = sort_and_number(
            new_files, ["modified_at", "file_name", "folder"], "number"
        )
        num_files = new_files.count()
        batch_size = self._files_per_batch or max(num_files, 1)
        for offset in range(0, num_files, batch_size):
            self._arrivals.append(
                new_files.filter(col("number").between(offset + 1, offset + batch_size))
            )
            self._catch_up()

    def _catch_up(self) -> None:
        self._arrivals.path.make_folder()
        reader = self._spark.readStream.schema(LISTING_SCHEMA).options(
            **file_stream_options(None)
        )
        self._start(reader.parquet(str(self._arrivals.path))).awaitTermination()
