"""Data quality checks that return offending rows; ``raise_on_findings`` turns them into an error."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyworks.errors import DataCheckError, SourceError
from tallyworks.operators.joins import broadcast_if_small, lookup_join
from tallyworks.workspace import checkpoint_dataframe

MAX_EXAMPLES_IN_MESSAGE = 50


def require_columns(rows: DataFrame, columns: Sequence[str], source: str) -> None:
    """Raise ``SourceError`` if ``rows`` lacks any of ``columns`` (case-sensitive)."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise SourceError(f"{source} lacks required columns: {', '.join(missing)}")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count in ``copies``. Nulls compare equal."""
    return rows.groupBy(*keys).agg(count("*").alias("copies")).filter(col("copies") > 1)


def with_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``copies`` column with the row count for duplicate keys and null for unique keys.

    Duplicate keys are usually few enough to broadcast, which avoids shuffling ``rows``.
    """
    duplicate_keys = broadcast_if_small(
        checkpoint_dataframe(find_duplicate_keys(rows, keys))
    )
    return lookup_join(rows, duplicate_keys, keys, nulls_match=True)


def check_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows that have a duplicate key, with the key's row count in ``copies``."""
    return with_copies(rows, keys).filter(col("copies").isNotNull())


def check_references(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose foreign key is null or missing from ``reference_df``."""
    return lookup_join(rows, reference_df.select(*keys).distinct(), keys, "left_anti")


def raise_on_findings(findings: Mapping[str, DataFrame]) -> None:
    """Raise a single ``DataCheckError`` if any check failed, attaching all offending rows."""
    lines, failed_checks = [], {}
    for title, rows in findings.items():
        examples = rows.orderBy(*rows.columns).take(MAX_EXAMPLES_IN_MESSAGE)
        if not examples:
            continue
        failed_checks[title] = rows
        total = (
            rows.count() if len(examples) == MAX_EXAMPLES_IN_MESSAGE else len(examples)
        )
        lines.append(f"{title} ({total}):")
        for row in examples:
            lines.append(
                "  " + ", ".join(f"{name}={row[name]!r}" for name in rows.columns)
            )
        if total > len(examples):
            lines.append(f"  and {total - len(examples)} more")
    if failed_checks:
        raise DataCheckError("\n".join(lines), failed_checks)
