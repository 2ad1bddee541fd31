"""Ranks, row numbers and running aggregates that avoid sorting a whole group in one task."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.numbers import null_to_zero
from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import checkpoint_dataframe


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``output_col``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_df = df.withColumn(output_col, row_number).filter(col(output_col) <= n)
    return top_df.withColumn(output_col, col(output_col).cast("long"))


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def sort_and_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort the rows and number them consecutively from 1, using a single shuffle."""
    return number_rows_in_runs(df.orderBy(*order_by), spark_partition_id(), output_col)


def number_rows_in_runs(
    df: DataFrame, run_id: Column, output_col: str, start: int = 1
) -> DataFrame:
    """Number rows that are already in ordered runs, such as sorted partitions or unsplit files.

    Runs are numbered in ascending ``run_id`` order, and each must be contiguous within a single
    partition. Rows are not shuffled: only one offset per run is collected and broadcast.
    """
    indexed_df = checkpoint_dataframe(
        df.withColumns({"_run": run_id, output_col: monotonically_increasing_id()})
    )
    run_stats_df = indexed_df.groupBy("_run").agg(
        F.min(output_col).alias("start"), count("*").alias("size")
    )
    run_stats = run_stats_df.toArrow().sort_by("_run")
    sizes = run_stats["size"].to_numpy()
    offsets = start + sizes.cumsum() - sizes - run_stats["start"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_run": run_stats["_run"], "_shift": offsets})
    )
    joined_df = indexed_df.join(broadcast(offsets_df), "_run", "left")
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_run", "_shift"
    )


def with_preceding_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` over the group's preceding rows; 0 for the first row."""
    return _with_preceding_aggregate(
        df,
        group_by,
        order_by,
        value,
        output_col,
        F.sum,
        lambda left, right: null_to_zero(left) + null_to_zero(right),
    )


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``value`` over the group's preceding rows; null for the first row."""
    return _with_preceding_aggregate(
        df, group_by, order_by, value, output_col, F.max, greatest
    )


def _with_preceding_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[ColumnOrName, ColumnOrName], Column],
) -> DataFrame:
    """Compute a running aggregate in two stages: within range partitions, then across them.

    Range partitioning splits a skewed group over many evenly sized partitions. The boundaries are
    sampled, so the result is checkpointed before anything depends on them. Only the first group in
    a partition can have started in an earlier one, so at most one row per partition is broadcast.
    """
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*group_by, "_slice"]
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    cross_partition_agg = aggregate("_total").over(
        preceding_window.partitionBy(*group_by).orderBy("_slice")
    )
    carry_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(aggregate(value).alias("_total"))
        .select(*partition_keys, cross_partition_agg.alias("_carry"))
        .filter(col("_carry").isNotNull())
    )
    local_agg = aggregate(value).over(
        preceding_window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return (
        lookup_join(
            partitioned_df.withColumn(output_col, local_agg),
            broadcast(carry_df),
            partition_keys,
            nulls_match=True,
        )
        .withColumn(output_col, combine(output_col, "_carry"))
        .drop("_slice", "_carry")
    )
