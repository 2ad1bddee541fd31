"""Gap filling and imputation for many short time series.

A series has at most one row per date, so its length is bounded by the date range regardless of
table size, and the work is parallelised across series.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tallyworks.functions.dates import month_start
from tallyworks.operators.joins import broadcast_if_small, lookup_join
from tallyworks.workspace import checkpoint_dataframe

_CHUNK_ROWS = 256


def earliest_month(df: DataFrame, date_col: str = "date") -> dt.date | None:
    """Return the first day of the earliest month, or ``None`` if there are no dates."""
    return df.agg(month_start(F.min(date_col))).first()[0]


def fill_month_grid(
    df: DataFrame,
    series_keys: Sequence[str],
    start_date: dt.date | None,
    end_date: dt.date,
    carry_cols: Sequence[str] = (),
    date_col: str = "date",
) -> DataFrame:
    """Add a row to each series for every missing month from ``start_date`` through ``end_date``.

    Existing rows are kept, even outside that range. Added rows are dated the first of the month,
    have ``is_added`` set, copy ``carry_cols`` from their series and are null in other columns.
    """
    window = Window.partitionBy(*series_keys).orderBy(date_col)
    start = month_start(lit(start_date))
    end = month_start(lit(end_date))
    month = month_start(date_col)

    # Each row generates the missing months after it. The first row of a series also generates
    # the missing months before it.
    leading_gap = _month_sequence(start, least(add_months(month, -1), end))
    following_gap = _month_sequence(
        greatest(add_months(month, 1), start),
        least(add_months(month_start("_next"), -1), end),
    )
    dates = concat(
        when(col("_previous").isNull(), leading_gap).otherwise(array()),
        array(date_col),
        following_gap,
    )
    grid = df.withColumns(
        {"_previous": lag(date_col).over(window), "_next": lead(date_col).over(window)}
    ).withColumn("_date", explode(dates))

    is_added = col("_date") != col(date_col)
    measure_cols = [
        name for name in df.columns if name not in (*series_keys, *carry_cols, date_col)
    ]
    masked_measures = {name: when(~is_added, col(name)) for name in measure_cols}
    return grid.withColumns(
        {**masked_measures, date_col: col("_date"), "is_added": is_added}
    ).drop("_previous", "_next", "_date")


def impute_trailing_median(
    df: DataFrame,
    series_keys: Sequence[str],
    value_col: str,
    output_col: str,
    window_size: int = 3,
    date_col: str = "date",
) -> DataFrame:
    """Impute nulls with the median of the previous ``window_size`` results, as ``output_col``.

    Imputed values feed into later medians, which a window function cannot express because it
    cannot read its own output. Each series is therefore collected into a sorted array and folded
    in the JVM. Leading nulls stay null.
    """
    other_cols = [
        column for column in df.columns if column not in (*series_keys, date_col)
    ]
    grouped = (
        df.repartition(*series_keys)
        .groupBy(*series_keys)
        .agg(sort_array(collect_list(struct(date_col, *other_cols))).alias("_rows"))
    )
    imputed_values = _aggregate_trailing_medians(col("_rows"), value_col, window_size)
    exploded = grouped.withColumn(output_col, imputed_values).select(
        *series_keys, inline(arrays_zip("_rows", output_col))
    )
    return exploded.select(*series_keys, "_rows.*", output_col).select(
        *df.columns, output_col
    )


def with_trailing_median(
    df: DataFrame,
    series_keys: Sequence[str],
    value_col: str,
    output_col: str,
    window_size: int = 3,
    date_col: str = "date",
) -> DataFrame:
    """Add ``output_col`` with the median value of the series' previous ``window_size`` rows."""
    window = Window.partitionBy(*series_keys).orderBy(date_col)
    lagged_values = array(
        *(lag(value_col, i + 1).over(window) for i in range(window_size))
    )
    return df.withColumn(output_col, lagged_values).withColumn(
        output_col, array_median(col(output_col))
    )


def impute_by_hierarchy(
    df: DataFrame,
    value_col: str,
    levels: Mapping[str, str],
    within: Sequence[str],
    means_on_gaps_only: bool = False,
) -> DataFrame:
    """Impute nulls in ``value_col`` with group means, falling back to coarser hierarchy levels.

    ``levels`` maps each level column, finest first, to the output column for its mean. Means are
    grouped by the level and the ``within`` columns, and include values imputed at earlier levels.
    A null level matches no group.

    With ``means_on_gaps_only``, rows that already have a value skip the joins and get null means.
    Otherwise the rows are pre-aggregated once per combination of levels, and all means are derived
    from that aggregate. ``df`` is read several times, so checkpoint it if it is costly to compute.
    """
    if means_on_gaps_only:
        return _impute_nulls_by_level(df, value_col, levels, within)
    group_cols = [*levels, *within]
    null_count = col("_gaps")
    stats = checkpoint_dataframe(
        df.groupBy(*group_cols).agg(
            coalesce(F.sum(value_col), lit(0.0)).alias("_sum"),
            count(value_col).alias("_count"),
            count_if(col(value_col).isNull()).alias("_gaps"),
        )
    )
    for level, mean_col in levels.items():
        join_keys = [level, *within]
        means = stats.groupBy(*join_keys).agg(
            try_divide(F.sum("_sum"), F.sum("_count")).alias(mean_col)
        )
        imputed_count = when(col(mean_col).isNotNull(), null_count).otherwise(0)
        stats = lookup_join(stats, means, join_keys).withColumns(
            {
                "_sum": col("_sum")
                + when(imputed_count > 0, imputed_count * col(mean_col)).otherwise(0),
                "_count": col("_count") + imputed_count,
                "_gaps": null_count - imputed_count,
            }
        )
    means = broadcast_if_small(
        checkpoint_dataframe(stats.select(*group_cols, *levels.values()))
    )
    joined = lookup_join(df, means, group_cols, nulls_match=True)
    return joined.withColumn(value_col, coalesce(value_col, *levels.values()))


def array_median(values: Column) -> Column:
    """Return the median of an array's non-null numbers, or null if there are none."""

    def median_of_sorted(arr: Column) -> Column:
        lower, upper = (
            get(arr, shiftright(size(arr) - offset, 1)) for offset in (1, 0)
        )
        return lower / 2 + upper / 2

    # Passing the sorted array through a lambda keeps Spark from sorting it again at every use.
    return transform(array(sort_array(array_compact(values))), median_of_sorted)[0]


def _impute_nulls_by_level(
    df: DataFrame, value_col: str, levels: Mapping[str, str], within: Sequence[str]
) -> DataFrame:
    """Join each level's means directly to the rows with a null value, which are usually few."""
    has_value = col(value_col).isNotNull()
    observed = df.filter(has_value)
    imputed = df.filter(~has_value)
    for level_number, (level, mean_col) in enumerate(levels.items(), 1):
        join_keys = [level, *within]
        is_last = level_number == len(levels)
        non_null = imputed.unionByName(observed, allowMissingColumns=True).filter(
            has_value
        )
        means = non_null.groupBy(*join_keys).agg(avg(value_col).alias(mean_col))
        if is_last:
            means = broadcast_if_small(checkpoint_dataframe(means))
        imputed = lookup_join(imputed, means, join_keys).withColumn(
            value_col, coalesce(value_col, mean_col)
        )
        if not is_last:
            imputed = checkpoint_dataframe(imputed)
    return imputed.unionByName(observed, allowMissingColumns=True)


def _aggregate_trailing_medians(
    rows: Column, value_col: str, window_size: int
) -> Column:
    """Return the values of an array of rows, with nulls imputed by the trailing median.

    Appending copies the whole array, so the result is built in chunks to limit copying.
    """

    def trailing_window(acc: Column) -> Column:
        return F.slice(acc, -window_size, window_size)

    def append_row(acc: Column, row: Column) -> Column:
        return concat(
            acc, array(coalesce(row[value_col], array_median(trailing_window(acc))))
        )

    def append_chunk(acc: Column, start: Column) -> Column:
        chunk = aggregate(
            F.slice(rows, start, _CHUNK_ROWS), trailing_window(acc), append_row
        )
        return concat(acc, F.slice(chunk, window_size + 1, _CHUNK_ROWS))

    null_padding = array_repeat(lit(None).cast("double"), window_size)
    chunk_starts = sequence(lit(1), size(rows), lit(_CHUNK_ROWS))
    return F.slice(
        aggregate(chunk_starts, null_padding, append_chunk), window_size + 1, size(rows)
    )


def _month_sequence(start: Column, end: Column) -> Column:
    """Return the month starts from ``start`` through ``end``, or an empty array if none."""
    step = expr("INTERVAL 1 MONTH")
    return when(start <= end, sequence(start, end, step)).otherwise(array())
