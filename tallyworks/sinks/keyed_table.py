"""A keyed Parquet table, partitioned by month, that rewrites only the partitions a batch affects.

Plain Parquet has no ``MERGE``, and overwriting a directory in place exposes partial results to
readers. Each write therefore goes to a new directory under ``data/`` and is committed by adding a
manifest under ``versions/`` that lists each partition's current directories. A run that fails
before the commit leaves the table unchanged.

Streams change few rows at a time, so they use merge-on-read: changed rows are appended as deltas,
which readers apply to the partition's base data. A partition is compacted once it has accumulated
enough deltas.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyworks.errors import SourceError, TallyworksError
from tallyworks.filesystem import HadoopPath
from tallyworks.functions.columns import as_column
from tallyworks.functions.dates import month_key
from tallyworks.functions.numbers import null_to_zero
from tallyworks.operators.checks import require_columns
from tallyworks.operators.joins import broadcast_if_small, lookup_join
from tallyworks.operators.merge import latest_per_key, upsert_rows
from tallyworks.sinks.versions import read_latest_version, publish_version
from tallyworks.sources.tables import empty_dataframe
from tallyworks.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

# Compact a partition once it has this many delta directories.
MAX_DELTAS = 16

# A batch at least this fraction of its target partitions' size in bytes is expected to replace
# nearly all of their rows.
_REWRITE_THRESHOLD = 0.9

_MONTH_COLUMN = "stored_month"
_VERSION_COLUMN = "stored_version"


class UpsertTarget(Protocol):
    """Interface for upsert targets, implemented by ``KeyedTable`` and ``DatabaseTable``."""

    def read(self) -> DataFrame: ...

    def upsert(self, batch: DataFrame, order_by: str | None = None) -> None: ...


@dataclass(frozen=True)
class _TableVersion:
    """A committed table snapshot.

    Each partition has a base directory in ``months`` and any delta directories in ``changes``.
    """

    path: HadoopPath
    number: int
    schema: StructType
    keys: Sequence[str]
    months: dict[int, str] = field(default_factory=dict)
    changes: dict[int, list[str]] = field(default_factory=dict)
    last_batch: int = -1

    @classmethod
    def current(cls, path: HadoopPath) -> _TableVersion | None:
        number, manifest = read_latest_version(path / "versions")
        if manifest is None:
            return None
        base_dirs, deltas = (
            {int(month): dirs for month, dirs in manifest.get(section, {}).items()}
            for section in ("months", "changes")
        )
        schema = StructType.fromJson(manifest["schema"])
        keys = manifest.get("keys", [])
        return cls(
            path, number, schema, keys, base_dirs, deltas, manifest["last_batch"]
        )

    def has_seen(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.last_batch

    def publish_next(self, batch_id: int | None, **updates) -> None:
        last_batch = self.last_batch if batch_id is None else batch_id
        state = vars(replace(self, last_batch=last_batch, **updates))
        manifest = {
            name: state[name] for name in ("keys", "months", "changes", "last_batch")
        }
        manifest["schema"] = state["schema"].jsonValue()
        publish_version(self.path / "versions", self.number + 1, manifest)

    def rows(
        self, spark: SparkSession, months: Iterable[int] | None = None
    ) -> DataFrame:
        selected_months = sorted(
            self.months.keys() if months is None else self.months.keys() & months
        )
        delta_months = [month for month in selected_months if month in self.changes]
        base_only_dirs = [
            self.months[month] for month in selected_months if month not in self.changes
        ]
        base_only_df = self._read(spark, self.schema, base_only_dirs)
        if not delta_months:
            return base_only_df
        base_df = self._read(
            spark, self.schema, [self.months[month] for month in delta_months]
        )
        delta_dirs = [
            delta_dir for month in delta_months for delta_dir in self.changes[month]
        ]
        delta_df = self._read(
            spark, StructType([*self.schema]).add(_VERSION_COLUMN, "long"), delta_dirs
        )
        return base_only_df.unionByName(
            upsert_rows(base_df, delta_df, self.keys, _VERSION_COLUMN)
        )

    def last_written(self, spark: SparkSession, months: Iterable[int]) -> DataFrame:
        return self._read(
            spark, self.schema, [self._folders(month)[-1] for month in months]
        )

    def size(self, months: Iterable[int]) -> int:
        """Return the total size of the given partitions in bytes, including deltas."""
        return sum(
            (self.path / name).size()
            for month in months
            for name in self._folders(month)
        )

    def _folders(self, month: int) -> list[str]:
        return [self.months[month], *self.changes.get(month, ())]

    def _read(
        self, spark: SparkSession, schema: StructType, dirs: list[str]
    ) -> DataFrame:
        if not dirs:
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in dirs)
        )


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a keyed table, taking its schema and keys from the manifest."""
    version = _TableVersion.current(HadoopPath(spark, path))
    if version is None:
        raise SourceError(f"No keyed table is stored in {path}")
    return version.rows(spark)


class KeyedTable:
    """A table with unique ``keys``, partitioned by the month of ``date_expr``.

    Set ``date_follows_key`` if the key determines the date, so the affected partitions can be
    derived from a batch of full rows alone. Otherwise a row may move between partitions, and the
    existing keys are scanned to locate it. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        date_expr: Column,
        date_follows_key: bool = False,
    ):
        self.spark = spark
        self.path = HadoopPath(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self._month = null_to_zero(month_key(date_expr))
        self._date_follows_key = date_follows_key

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or of ``months`` (yyyyMM). Later writes are not visible."""
        return self._version().rows(self.spark, months)

    def upsert(self, batch: DataFrame, order_by: str | None = None) -> None:
        """Insert rows with new keys and update the supplied columns for existing keys.

        Keys must be unique within the batch unless ``order_by`` is given, in which case the batch
        is deduplicated by keeping the row with the highest value of that column.
        """
        if order_by is not None:
            batch = latest_per_key(batch, self.keys, order_by)
        version = self._version()
        if self._tells_its_months(version, batch):
            self._upsert_whole_rows(version, batch)
        else:
            self.merge(
                batch,
                lambda existing, updates: upsert_rows(existing, updates, self.keys),
            )

    def merge(
        self,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_rows, batch)``.

        If the table is empty, the batch is written as is. Streaming callers pass ``batch_id``,
        which is committed atomically with the data so that replayed batches are skipped.
        """
        require_columns(batch, self.keys, "The batch")
        version = self._version()
        if version.has_seen(batch_id):
            return
        batch = _cast_to_table_types(version, batch)

        affected_months = set()
        if version.months:
            batch = checkpoint_dataframe(batch)
            affected_months = self._touched_months(version, batch)
            if not affected_months:
                return
            batch = merge_fn(version.rows(self.spark, affected_months), batch)

        df = self._widened(version, batch)
        written = self._write(df, rebalance=True)
        unchanged = {
            month: path
            for month, path in version.months.items()
            if month not in affected_months
        }
        if unchanged.keys() & written.keys():
            raise TallyworksError(
                f"A merge into {self.path} wrote to months it had not read"
            )
        deltas = {
            month: version.changes[month]
            for month in version.changes.keys() - affected_months
        }
        version.publish_next(
            batch_id, schema=df.schema, months=unchanged | written, changes=deltas
        )
        log.info(
            "Wrote %d months of %s and kept %d", len(written), self.path, len(unchanged)
        )

    def amend(
        self,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        batch_id: int | None = None,
        rebalance: bool = True,
    ) -> set[int]:
        """Upsert full rows by appending deltas, and return the months written.

        Rows must not move between partitions. If ``merge_fn`` is given, the batch rows that target
        existing partitions are replaced by ``merge_fn(existing_rows, updates)``, where ``updates``
        are those batch rows and ``existing_rows`` are the table rows with matching keys. The batch
        is then read several times, so it should be checkpointed or staged.

        ``batch_id`` works as in ``merge``; a skipped batch returns an empty set. Disabling
        ``rebalance`` avoids a shuffle for large batches, but each task writes a file per month.
        """
        require_columns(batch, self.keys, "The batch")
        version = self._version()
        if version.has_seen(batch_id):
            return set()
        version, batch = self._compacted(version), _cast_to_table_types(version, batch)
        if merge_fn is not None and version.months:
            batch = self._revised(version, batch, merge_fn)
        df = self._widened(version, batch)
        versioned_df = df.withColumn(_VERSION_COLUMN, lit(version.number).cast("long"))
        written = self._write(versioned_df, rebalance=rebalance)
        deltas = dict(version.changes)
        for month in written.keys() & version.months.keys():
            deltas[month] = [*deltas.get(month, ()), written[month]]
        base_dirs = written | version.months
        version.publish_next(
            batch_id, schema=df.schema, months=base_dirs, changes=deltas
        )
        return set(written)

    def last_written(self, months: Iterable[int]) -> DataFrame:
        """Return the rows from the latest write to each of the given existing partitions."""
        return self._version().last_written(self.spark, months)

    def months(self) -> set[int]:
        """Return the months of all non-empty partitions as yyyyMM, with 0 for null dates."""
        return set(self._version().months)

    def months_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition months in ``df`` as yyyyMM, with 0 for null dates."""
        return {row[0] for row in df.select(self._month).distinct().collect()}

    def superseded_folders(self) -> list[str]:
        """List the data directories that the current version does not reference.

        The table never deletes data. A retention job may remove these directories when no write
        is in progress and all readers of older versions have finished.
        """
        version = self._version()
        referenced_dirs = set(version.months.values()).union(*version.changes.values())
        all_dirs = (
            f"data/{write_id}/{partition}"
            for write_id in (self.path / "data").names("*")
            for partition in (self.path / f"data/{write_id}").names(
                f"{_MONTH_COLUMN}=*"
            )
        )
        return [
            f"{self.path}/{path}" for path in all_dirs if path not in referenced_dirs
        ]

    def _version(self) -> _TableVersion:
        if current := _TableVersion.current(self.path):
            return replace(current, keys=self.keys)
        return _TableVersion(self.path, 0, StructType.fromDDL(self.schema), self.keys)

    def _upsert_whole_rows(self, version: _TableVersion, batch: DataFrame) -> None:
        """Write the batch directly, then copy over the unmatched rows of affected partitions."""
        df = self._widened(version, _cast_to_table_types(version, batch))
        data_dir = _new_data_folder()
        written = self._write(df, data_dir)
        if version.months and not written:
            return
        if affected_months := written.keys() & version.months.keys():
            staged_version = replace(version, months=written, changes={})
            self._write(
                self._unreplaced(version, staged_version, affected_months), data_dir
            )
        unchanged = {
            month: version.months[month]
            for month in version.months.keys() - affected_months
        }
        deltas = {
            month: version.changes[month]
            for month in version.changes.keys() - affected_months
        }
        version.publish_next(
            None, schema=df.schema, months=unchanged | written, changes=deltas
        )
        log.info(
            "Wrote %d months of %s and kept %d", len(written), self.path, len(unchanged)
        )

    def _unreplaced(
        self, old: _TableVersion, new: _TableVersion, months: set[int]
    ) -> DataFrame:
        """Return the rows of ``old`` in the given partitions whose keys are not in ``new``.

        When few are expected, anti-join on the key columns only, then fetch just those full rows.
        """
        old_df = old.rows(self.spark, months)
        new_keys = new.rows(self.spark, months).select(*self.keys)
        if new.size(months) < _REWRITE_THRESHOLD * old.size(months):
            return lookup_join(
                old_df, new_keys, self.keys, "left_anti", nulls_match=True
            )
        unmatched_keys = lookup_join(
            old_df.select(*self.keys),
            new_keys,
            self.keys,
            "left_anti",
            nulls_match=True,
        )
        unmatched_keys = broadcast_if_small(checkpoint_dataframe(unmatched_keys))
        return lookup_join(
            old_df, unmatched_keys, self.keys, "left_semi", nulls_match=True
        )

    def _revised(
        self,
        version: _TableVersion,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``merge_fn`` to batch rows in existing partitions and pass the rest through."""
        months = self.months_of(batch)
        existing_months = months & version.months.keys()
        new_months = months - version.months.keys()
        updates, inserts = (
            batch.filter(self._month.isin(subset))
            for subset in (existing_months, new_months)
        )
        if existing_months and new_months:
            # Checkpoint this subset: three steps read it, and each would rescan the whole batch.
            updates = checkpoint_dataframe(updates)
        existing = version.rows(self.spark, existing_months)
        update_keys = broadcast_if_small(updates.select(*self.keys))
        merged = merge_fn(
            lookup_join(
                existing, update_keys, self.keys, "left_semi", nulls_match=True
            ),
            updates,
        )
        return merged.unionByName(inserts, allowMissingColumns=True)

    def _compacted(self, version: _TableVersion) -> _TableVersion:
        """Compact partitions with at least ``MAX_DELTAS`` deltas; the result is not committed."""
        to_compact = {
            month for month, dirs in version.changes.items() if len(dirs) >= MAX_DELTAS
        }
        if not to_compact:
            return version
        deltas = {
            month: version.changes[month]
            for month in version.changes.keys() - to_compact
        }
        base_dirs = version.months | self._write(
            version.rows(self.spark, to_compact), rebalance=True
        )
        return replace(version, months=base_dirs, changes=deltas)

    def _widened(self, version: _TableVersion, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema, null-filling missing columns and appending extras."""
        return empty_dataframe(self.spark, version.schema).unionByName(
            df, allowMissingColumns=True
        )

    def _tells_its_months(self, version: _TableVersion, batch: DataFrame) -> bool:
        return self._date_follows_key and set(version.schema.names) <= set(
            batch.columns
        )

    def _touched_months(self, version: _TableVersion, batch: DataFrame) -> set[int]:
        affected = self._widened(version, batch)
        if not self._tells_its_months(version, batch):
            existing = version.rows(self.spark)
            batch_keys = broadcast_if_small(batch.select(*self.keys))
            matched = lookup_join(
                existing, batch_keys, self.keys, "left_semi", nulls_match=True
            )
            affected = affected.unionByName(matched, allowMissingColumns=True)
        return self.months_of(affected)

    def _write(
        self, df: DataFrame, data_dir: str | None = None, rebalance: bool = False
    ) -> dict[int, str]:
        """Write to a new data directory, or append to an uncommitted one.

        Rebalancing coalesces small partitions' files and splits large ones, but costs a shuffle.
        """
        data_dir = data_dir or _new_data_folder()
        target_path = self.path / data_dir
        output_df = df.withColumn(_MONTH_COLUMN, self._month)
        if rebalance:
            output_df = output_df.hint("rebalance", _MONTH_COLUMN)
        output_df.write.mode("append").partitionBy(_MONTH_COLUMN).parquet(
            str(target_path)
        )
        partition_dirs = target_path.names(f"{_MONTH_COLUMN}=*")
        return {
            int(name.partition("=")[2]): f"{data_dir}/{name}" for name in partition_dirs
        }


def _new_data_folder() -> str:
    return f"data/{uuid4().hex}"


def _cast_to_table_types(version: _TableVersion, batch: DataFrame) -> DataFrame:
    """Cast the batch columns that exist in the table schema to the table's types."""
    common_fields = (f for f in version.schema if f.name in batch.columns)
    return batch.withColumns(
        {f.name: as_column(f.name).cast(f.dataType) for f in common_fields}
    )
