"""Exact and approximate quantiles per group."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    percentile_approx,
    shiftright,
    try_divide,
    when,
)

from tallyworks.functions.numbers import null_to_zero
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import with_preceding_sum

# Maps a group's value count to a 1-based rank in ascending order.
PositionFn = Callable[[Column], Column]

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def nearest_rank(numerator: int, denominator: int) -> PositionFn:
    """Return a function computing ``ceil(n * numerator / denominator)`` in integer arithmetic."""
    return lambda size: call_function(
        "div", size * numerator + (denominator - 1), lit(denominator)
    )


def upper_middle(size: Column) -> Column:
    """Return the rank of the median, or of the upper median if ``size`` is even."""
    return shiftright(size, 1) + 1


def exact_order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    positions: Mapping[str, PositionFn],
) -> DataFrame:
    """Compute exact order statistics per group.

    Returns ``num_rows``, ``num_values`` (non-null), ``mean`` and the values at ``positions``.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. This function
    counts each distinct value first and takes a distributed cumulative sum of the counts, so it
    scales to groups of any size.
    """
    value_counts = df.groupBy(*group_cols, value.alias("_value")).agg(
        count("*").alias("_rows"), count(value).alias("_values")
    )
    ranked = with_preceding_sum(
        value_counts, group_cols, ["_value"], col("_values"), "_below"
    )
    group_sizes = ranked.groupBy(*group_cols).agg(F.sum("_values").alias("_size"))
    cumulative_count = col("_below") + col("_values")
    return (
        lookup_join(ranked, group_sizes, group_cols, nulls_match=True)
        .groupBy(*group_cols)
        .agg(
            null_to_zero(F.sum("_rows")).alias("num_rows"),
            null_to_zero(F.sum("_values")).alias("num_values"),
            try_divide(
                F.sum(col("_value").cast("double") * col("_values")), F.sum("_values")
            ).alias("mean"),
            *(
                F.min(
                    when(cumulative_count >= position_fn(col("_size")), col("_value"))
                ).alias(name)
                for name, position_fn in positions.items()
            ),
        )
    )


def approx_quantiles(value: Column, probabilities: Mapping[str, float]) -> list[Column]:
    """Return named quantile aggregates that share one mergeable sketch.

    Each result is one of the input values; there is no interpolation.
    """
    sketch = percentile_approx(value, list(probabilities.values()), SKETCH_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]
