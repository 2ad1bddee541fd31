"""Expressions that map values to labels, codes and keys."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    nullif,
    try_element_at,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default``. Null counts as false."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items()),
        lit(default)
    )


def bucket_ranges(
    value: ColumnOrName, ranges: Mapping[str, tuple[float, float]], default: str
) -> Column:
    """Label a value by its first matching ``[low, high)`` range. Gaps and nulls get ``default``."""
    value = as_column(value)
    conditions = {
        label: (value >= low) & (value < high) for label, (low, high) in ranges.items()
    }
    return first_matching_label(conditions, default)


def binary_label(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0).cast("long")


def map_values(value: ColumnOrName, codes: Mapping[str, int], default: int) -> Column:
    """Look up a value's code by exact match, falling back to ``default``."""
    code_map = create_map(*(lit(item) for pair in codes.items() for item in pair))
    return coalesce(try_element_at(code_map, as_column(value)), lit(default)).cast(
        "long"
    )


def composite_key(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Concatenate columns with underscores. Return null if any is null, to avoid key collisions."""
    parts = [as_column(first).cast("string")]
    for column in others:
        parts += [lit("_"), as_column(column).cast("string")]
    return concat(*parts)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, without trimming whitespace."""
    return nullif(as_column(text), lit(""))
