"""Helpers for referencing columns by name."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce to a Column. Names are backtick-quoted because sheet headers may contain dots."""
    if isinstance(value, str):
        return col("`" + value.replace("`", "``") + "`")
    return value
