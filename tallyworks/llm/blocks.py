"""Partition a corpus into size-bounded blocks and send corpus-wide counts back to each block.

One Spark row per word or byte is too expensive, so operators at that granularity process a block
at a time and exchange packed arrays. Texts are shuffled once, however many passes read them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tallyworks.llm.arrays import segment_ids, pack_binary, run_offsets, unpack_binary
from tallyworks.llm.corpus import doc_id, row_key, text_or_empty
from tallyworks.workspace import checkpoint_dataframe

BLOCK_BYTES = 8 << 20

# Per-row overhead excluding the text, and the minimum input size that justifies a separate task.
_ROW_OVERHEAD_BYTES = 64
_TASK_BYTES = 256 << 10


@dataclass(frozen=True)
class DocumentBlocks:
    """Rows of ``block``, ``doc_id``, ``row_key`` and binary ``text``, split into ``count`` blocks."""

    rows: DataFrame
    count: int
    documents: int

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        grouped = group_round_robin(self.rows, "block", self.count)
        return grouped.applyInArrow(lambda block: func(block), schema)

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` by block id and apply ``func`` to each group.

        Row order within a block is deterministic across passes and task retries.
        """

        def apply_sorted(block, block_messages):
            return func(block.sort_by("row_key"), block_messages)

        left, right = (
            group_round_robin(df, "block", self.count) for df in (self.rows, messages)
        )
        return left.cogroup(right).applyInArrow(apply_sorted, schema)


def group_round_robin(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by a zero-based id, partitioning round-robin for better balance than hashing."""
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, id_col).groupBy(id_col)


def partition_into_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DocumentBlocks:
    """Partition documents into blocks of about ``block_bytes``, spreading duplicate texts evenly.

    Messages refer to positions within a block, so block assignment must be deterministic. Rows are
    therefore hashed by id and text. Only if the rows of a repeated id exceed the block size are
    rows assigned by position instead, and then checkpointed to keep the assignment stable.
    """
    row_bytes = octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES
    id_stats = docs.groupBy(doc_id()).agg(
        F.count("*").alias("rows"), F.sum(row_bytes).alias("size")
    )
    max_repeated_size = F.max(when(col("rows") > 1, col("size")))
    stats = id_stats.agg(F.sum("rows"), F.sum("size"), max_repeated_size).first()
    num_docs, total_bytes, max_repeated_bytes = (value or 0 for value in stats)
    num_tasks = min(
        docs.sparkSession.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    num_blocks = max(1, num_tasks, math.ceil(total_bytes / block_bytes))
    df = docs.select(
        doc_id(),
        row_key().alias("row_key"),
        text_or_empty().cast("binary").alias("text"),
    )
    has_hot_id = max_repeated_bytes > block_bytes
    partition_key = monotonically_increasing_id() if has_hot_id else col("row_key")
    df = df.withColumn(
        "block", pmod(xxhash64(partition_key), lit(num_blocks)).cast("int")
    )
    return DocumentBlocks(
        checkpoint_dataframe(df) if has_hot_id else df, num_blocks, num_docs
    )


def block_id_column(block: pa.Table, num_rows: int) -> np.ndarray:
    """Return the block's id repeated ``num_rows`` times."""
    return np.full(num_rows, block["block"][0].as_py(), np.int32)


@dataclass(frozen=True)
class HashCounter:
    """Count 64-bit hashes across all blocks, using ``buckets`` buckets and four bytes per hash.

    Hashes in the same bucket with equal low 32 bits collide and share a count. Counts are thus
    never underestimated, rarely overestimated, and consistent across blocks.
    """

    buckets: int

    def take(
        self, blocks: DocumentBlocks, hash_func: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Return per-block messages with the global counts of hashes that occur more than once.

        Counts are pre-aggregated within each block, so a hot hash costs one entry per block.
        """

        def count_block_hashes(block: pa.Table) -> pa.Table:
            keys = np.sort(self._keys(hash_func(block)))
            key_offsets = run_offsets(keys)
            keys = keys[key_offsets[:-1]]
            bucket_offsets = run_offsets(keys >> 32)
            return pa.table(
                {
                    "bucket": (keys[bucket_offsets[:-1]] >> 32).astype(np.int32),
                    "block": block_id_column(block, len(bucket_offsets) - 1),
                    "keys": pack_binary(keys.astype(np.uint32), bucket_offsets),
                    "counts": pack_binary(
                        np.diff(key_offsets).astype(np.uint32), bucket_offsets
                    ),
                }
            )

        schema = "bucket int, block int, keys binary, counts binary"
        grouped = group_round_robin(
            blocks.apply(count_block_hashes, schema), "bucket", self.buckets
        )
        return grouped.applyInArrow(_sum_bucket_counts, schema)

    def counts(self, messages: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Look up the corpus-wide count of each of a block's hashes in that block's messages."""
        low_bits, offsets = unpack_binary(messages["keys"], np.uint32)
        high_bits = (
            messages["bucket"].to_numpy().astype(np.uint64)[segment_ids(offsets)]
        )
        indices = pc.index_in(
            pa.array(self._keys(hashes)), pa.array(high_bits << 32 | low_bits)
        )
        counts = np.append(
            unpack_binary(messages["counts"], np.uint32)[0], np.uint32(1)
        )
        return counts[indices.fill_null(len(low_bits)).to_numpy()]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        bucket = (hashes >> 32) * np.uint64(self.buckets) >> 32
        return bucket << 32 | hashes.astype(np.uint32)


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Replace per-block counts with corpus-wide totals, dropping keys that occur only once."""
    keys, offsets = unpack_binary(bucket["keys"], np.uint32)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    key_offsets = run_offsets(indexed_keys >> 32)
    sums = np.add.reduceat(
        unpack_binary(bucket["counts"], np.uint32)[0][order], key_offsets[:-1]
    )
    totals = np.empty(len(keys), np.uint32)
    totals[order] = np.repeat(
        np.minimum(sums, np.iinfo(np.uint32).max), np.diff(key_offsets)
    )
    repeated = np.flatnonzero(totals > 1)
    new_offsets = np.searchsorted(repeated, offsets)
    result = bucket.select(["bucket", "block"])
    result = result.append_column("keys", pack_binary(keys[repeated], new_offsets))
    return result.append_column(
        "counts", pack_binary(totals[repeated], new_offsets)
    ).filter(np.diff(new_offsets) > 0)
