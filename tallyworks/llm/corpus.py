"""Corpus table schemas and document helpers shared by several operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallyworks.filesystem import HadoopPath
from tallyworks.functions.columns import as_column
from tallyworks.operators.ordering import top_n_per_group
from tallyworks.session import unless_set

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Upstream shuffle files are never read again once a table is written, so they can be deleted.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` using its stored schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return make_valid_utf8(text_or_empty())


def row_key() -> Column:
    """Return a row key that tolerates null or repeated ids. Only duplicate rows share a key."""
    return concat_ws(":", col("doc_id").cast("long"), xxhash64(text_or_empty()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_by_row_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``row_key`` in ``selected_keys``."""
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    tiebreaker = struct(*(as_column(name) for name in docs.columns if name != "text"))
    deduplicated = top_n_per_group(
        docs.withColumn(key_col, row_key()),
        [key_col],
        [tiebreaker.cast("string")],
        1,
        rank_col,
    )
    join_keys = selected_keys.select(col("row_key").alias(key_col))
    return deduplicated.join(join_keys, key_col, "left_semi").select(
        *map(as_column, docs.columns)
    )


def materialize_parquet(df: DataFrame, path: HadoopPath | str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    Unlike a checkpoint, the table is compressed, has a known size and supports column pruning.
    """
    spark = df.sparkSession
    with unless_set(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(str(path))
    return spark.read.schema(df.schema).parquet(str(path))
