"""Storage-independent upsert logic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tallyworks.functions.columns import as_column
from tallyworks.functions.labels import first_matching_label
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import first_per_group


def latest_per_key(
    batch_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key, dropping that column."""
    return first_per_group(batch_df, keys, [desc(order_by)]).drop(order_by)


def upsert_rows(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """Insert the batch's new keys and update the columns it supplies for existing keys.

    Nulls in the batch overwrite existing values, while columns missing from the batch are left
    unchanged. Key comparison is null-safe. Batch keys must be unique unless ``order_by`` is given,
    in which case the row with the highest value in that column is used.
    """
    unchanged_df = lookup_join(
        target_df, batch_df.select(*keys), keys, "left_anti", nulls_match=True
    )
    if order_by is not None:
        batch_df = latest_per_key(batch_df, keys, order_by)
    missing_columns = [
        as_column(name) for name in target_df.columns if name not in batch_df.columns
    ]
    if missing_columns:
        batch_df = lookup_join(
            batch_df, target_df.select(*keys, *missing_columns), keys, nulls_match=True
        )
    return unchanged_df.unionByName(batch_df, allowMissingColumns=True)


def with_upsert_action(
    after_df: DataFrame, before_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column to an upserted table: ``kept``, ``inserted`` or ``updated``."""
    existing_keys = before_df.select(*keys, lit(True).alias("_known"))
    actions_df = lookup_join(
        batch_df.select(*keys), existing_keys, keys, nulls_match=True
    ).select(
        *keys,
        first_matching_label({"updated": col("_known")}, "inserted").alias("action")
    )
    return lookup_join(after_df, actions_df, keys, nulls_match=True).fillna(
        {"action": "kept"}
    )
