"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tallyworks.functions.columns import as_column
from tallyworks.workspace import checkpoint_dataframe

# Approximate per-row overhead in a hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 48
_TASKS_PER_CORE = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` so that hot keys in ``df`` can be split across tasks.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small, and otherwise splits the
    skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle,
    which is not the case in a plain join if ``lookup_df`` was just aggregated by the same keys.
    Null-safe equality hashes differently, which forces a separate shuffle on each side.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame fits within the session's broadcast threshold."""
    row_text = concat_ws("", *(as_column(name).cast("string") for name in df.columns))
    estimated_bytes = (
        df.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def exceeds_broadcast_row_limit(df: DataFrame) -> bool:
    """Return whether the row count alone rules out ``fits_broadcast_threshold``.

    Reads only as many rows as are needed to decide.
    """
    max_rows = (
        max(df.sparkSession._jconf.autoBroadcastJoinThreshold(), 0)
        // _ROW_OVERHEAD_BYTES
    )
    return bool(df.select(lit(1)).offset(max_rows).take(1))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if it fits within the session's threshold.

    Spark has no size statistics for a checkpoint. By the time it learns the size, it has already
    shuffled the other side, which dominates the cost of joining a small batch to a large table.
    """
    return broadcast(df) if fits_broadcast_threshold(df) else df


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_size: int = 500
) -> DataFrame:
    """Inner join two DataFrames, salting keys that have many rows on both sides.

    AQE detects skew only from a join's input, which for such keys is small relative to the output.
    Keys with more than ``tile_size ** 2`` pairs are therefore split into tiles of about that size.
    """
    sides = {"left": left, "right": right}
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    key_counts = tagged_keys.groupBy(key).agg(
        count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
    )
    salt_counts = (
        ceil(col(side) / tile_size).alias(f"_{side}_parts") for side in sides
    )
    is_hot = (col("left") * col("right") > tile_size**2) & (least(*sides) > 1)
    hot_keys = checkpoint_dataframe(key_counts.filter(is_hot).select(key, *salt_counts))
    if hot_keys.isEmpty():
        return left.join(right, key)

    num_tiles = hot_keys.agg(F.sum(col("_left_parts") * col("_right_parts"))).first()[0]
    hot_keys, tile_keys = broadcast_if_small(hot_keys), [
        key,
        "_left_part",
        "_right_part",
    ]
    num_partitions = min(
        num_tiles, _TASKS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism
    )

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(monotonically_increasing_id()), col(f"_{side}_parts"))
        hot_df = lookup_join(sides[side], hot_keys, [key], "inner")
        hot_df = checkpoint_dataframe(hot_df.withColumn(f"_{side}_part", salt))
        other_salts = explode(sequence(lit(0), col(f"_{other_side}_parts") - 1))
        replicated_df = hot_df.withColumn(f"_{other_side}_part", other_salts).drop(
            "_left_parts", "_right_parts"
        )
        return replicated_df.repartition(num_partitions, *tile_keys)

    hot_pairs = salt_and_replicate("left", "right").join(
        salt_and_replicate("right", "left").hint("shuffle_hash"), tile_keys
    )
    other_pairs = lookup_join(left, hot_keys, [key], "left_anti").join(right, key)
    return other_pairs.unionByName(hot_pairs.drop(*tile_keys[1:]))
