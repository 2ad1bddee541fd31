"""Simulate polling the download folders on a fixed daily schedule."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_add,
    when,
)

from tallyworks.functions.dates import start_of_day
from tallyworks.plans.snapshots.versions import report_sort_key

_MICROSECOND = dt.timedelta(microseconds=1)


@dataclass(frozen=True)
class PollWindow:
    """Daily schedule that polls every ``period`` from ``start`` until ``end`` (exclusive).

    Each poll triggers a download, so it also includes files arriving up to ``wait`` after its tick.
    """

    start: dt.time = dt.time(17, 11)
    end: dt.time = dt.time(17, 19)
    period: dt.timedelta = dt.timedelta(seconds=80)
    wait: dt.timedelta = dt.timedelta(seconds=20)

    def __post_init__(self):
        if (
            self.start >= self.end
            or self.period <= dt.timedelta(0)
            or self.wait < dt.timedelta(0)
        ):
            raise ValueError(
                f"Polls need a start before their end and a positive period: {self}"
            )

    @property
    def polls(self) -> int:
        return -(
            (_time_since_midnight(self.start) - _time_since_midnight(self.end))
            // self.period
        )

    def tick(self, day: Column, poll_index: Column) -> Column:
        """Return the timestamp of the poll at zero-based ``poll_index`` on ``day``."""
        offset_micros = poll_index.cast("long") * (self.period // _MICROSECOND)
        start_micros = _time_since_midnight(self.start) // _MICROSECOND
        return timestamp_add(
            "MICROSECOND", offset_micros + start_micros, start_of_day(day)
        )

    def first_tick_to_see(self, arrival_time: Column) -> Column:
        """Return the first tick, on any day, that detects a file arriving at ``arrival_time``."""
        min_tick = timestamp_add(
            "MICROSECOND", lit(-(self.wait // _MICROSECOND)), arrival_time
        )
        day = min_tick.cast("date")
        elapsed_micros = ((min_tick - self.tick(day, lit(0))) * 1_000_000).cast("long")
        poll_index = greatest(
            ceil(elapsed_micros / (self.period // _MICROSECOND)), lit(0)
        )
        next_day_tick = self.tick(date_add(day, 1), lit(0))
        return when(poll_index < self.polls, self.tick(day, poll_index)).otherwise(
            next_day_tick
        )


def select_report_per_poll(reports: DataFrame, window: PollWindow) -> DataFrame:
    """Return the latest available report's ``file_name`` per folder and ``tick``, or null if none.

    A folder is polled only on days when it received a report. To avoid a range join between polls
    and earlier reports, each report is bucketed into the first tick that detects it, and the latest
    version is carried forward. This leaves one row per folder and tick, regardless of file count.
    """
    arrivals = reports.select(
        "folder",
        window.first_tick_to_see(col("modified_at")).alias("tick"),
        report_sort_key().alias("report"),
    )
    polls = (
        reports.select("folder", col("modified_at").cast("date").alias("day"))
        .distinct()
        .withColumn("number", explode(sequence(lit(0), lit(window.polls - 1))))
        .select("folder", window.tick(col("day"), col("number")).alias("tick"))
        .withColumn("is_poll", lit(True))
    )
    ticks = (
        arrivals.unionByName(polls, allowMissingColumns=True)
        .groupBy("folder", "tick")
        .agg(F.min("report").alias("report"), bool_or("is_poll").alias("is_poll"))
    )
    latest_report = F.min("report").over(Window.partitionBy("folder").orderBy("tick"))
    selected_df = ticks.withColumn("file_name", latest_report["file_name"]).filter(
        "is_poll"
    )
    return selected_df.select("folder", "tick", "file_name")


def _time_since_midnight(time: dt.time) -> dt.timedelta:
    return dt.datetime.combine(dt.date.min, time) - dt.datetime.min
