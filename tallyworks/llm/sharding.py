"""Corpus sharding with extendible hashing (Fagin et al., 1979).

A document's *address* is a hash of its id. Each shard holds the addresses with a given bit prefix,
and is split on the next bit only when it exceeds the byte limit. As the corpus grows, a document
therefore stays in the same shard unless that shard is split.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring_index,
    xxhash64,
)

from tallyworks.llm.corpus import text_or_empty
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ordering import with_preceding_sum
from tallyworks.workspace import checkpoint_dataframe

MAX_SHARD_BYTES = 64 << 20

_HASH_BITS = 62
# Extra hash bits examined per pass, beyond the depth a uniform distribution would need.
_SPARE_BITS = 4


def shard_hash() -> Column:
    """Return the hash of ``doc_id``, whose leading bits determine the shard."""
    return shiftrightunsigned(xxhash64(col("doc_id").cast("long")), 64 - _HASH_BITS)


def build_directory(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Return non-empty buckets: ``depth``, ``prefix``, ``n_bytes``, ``n_docs`` and ``largest``.

    Sizes are UTF-8 bytes of text. A bucket exceeds ``max_bytes`` only if it has a single address.
    Each pass re-aggregates the remaining oversized buckets on a prefix several bits longer.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    text_bytes = octet_length(text_or_empty()).cast("long")
    sizes_df = checkpoint_dataframe(
        docs.select(shard_hash().alias("address"), text_bytes.alias("size"))
    )
    largest_bucket_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    depth, final_buckets = 0, []
    while largest_bucket_bytes is not None:
        max_depth = min(
            _HASH_BITS,
            depth + (largest_bucket_bytes // max_bytes).bit_length() + _SPARE_BITS,
        )
        buckets = checkpoint_dataframe(
            _split_buckets(sizes_df, depth, max_depth, max_bytes)
        )
        final_buckets.append(buckets.filter(~col("must_split")).drop("must_split"))
        oversized_df = buckets.filter("must_split")
        largest_bucket_bytes = oversized_df.agg(F.max("n_bytes")).first()[0]
        sizes_df = sizes_df.join(
            oversized_df,
            _hash_prefix("address", max_depth) == col("prefix"),
            "left_semi",
        )
        depth = max_depth
    return reduce(DataFrame.unionByName, final_buckets)


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add a ``shard`` column containing the bucket's binary hash prefix, such as ``h0110``.

    No shard holds more than ``max_bytes`` of text unless it is a single oversized document. Rows
    with duplicate or null ids cannot be split by hash, so they go to overflow pages such as
    ``h01-2``. Null text counts as zero bytes, empty input produces no shards, and an existing
    ``shard`` column is replaced.
    """
    return _assign_from_directory(docs, build_directory(docs, max_bytes), max_bytes)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard and the bucket directory to a new path; return the rows."""
    directory = build_directory(docs, max_bytes)
    sharded_df = _assign_from_directory(docs, directory, max_bytes)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(f"{path}/shards")
    directory.write.parquet(f"{path}/directory")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(f"{path}/shards")


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """Look up the rows for ``doc_id`` in ``write_shards`` output, reading only its bucket."""
    doc_hash = (
        spark.range(1)
        .select(lit(doc_id).alias("doc_id"))
        .select(shard_hash())
        .first()[0]
    )
    prefix_matches = _hash_prefix(lit(doc_hash), col("depth")) == col("prefix")
    bucket = (
        spark.read.parquet(f"{path}/directory")
        .filter(prefix_matches)
        .select(_shard_name())
        .first()
    )
    in_bucket = substring_index("shard", "-", 1) == (bucket[0] if bucket else "")
    return spark.read.parquet(f"{path}/shards").filter(
        in_bucket & (col("doc_id") == doc_id)
    )


def _assign_from_directory(
    docs: DataFrame, directory: DataFrame, max_bytes: int
) -> DataFrame:
    """Assign each row a shard. ``directory`` omits empty buckets, so build it from these rows."""
    is_overflow = (col("n_bytes") > max_bytes) & (col("n_docs") > 1)
    n_buckets, n_overflowing = directory.agg(count("*"), count_if(is_overflow)).first()
    hashed_df = docs.drop("shard").select(
        struct("*").alias("row"), shard_hash().alias("address")
    )
    assigned_df = _lookup_buckets(
        hashed_df, directory, n_buckets.bit_length()
    ).withColumn("shard", _shard_name())
    if n_overflowing:
        overflow_df = _assign_overflow_pages(assigned_df.filter(is_overflow), max_bytes)
        assigned_df = assigned_df.filter(~is_overflow).unionByName(overflow_df)
    return assigned_df.select("row.*", "shard")


def _split_buckets(
    sizes_df: DataFrame, depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split the buckets at ``depth`` one bit at a time until they fit or reach ``max_depth``."""
    leaf_stats = sizes_df.groupBy(_hash_prefix("address", max_depth)).agg(
        F.sum("size").alias("n_bytes"),
        count("*").alias("n_docs"),
        F.max("size").alias("largest"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    buckets = (
        leaf_stats.withColumn("depth", explode(sequence(lit(depth), lit(max_depth))))
        .groupBy("depth", _hash_prefix("low", col("depth")).alias("prefix"))
        .agg(
            *(F.sum(name).alias(name) for name in ("n_bytes", "n_docs")),
            *(F.max(name).alias(name) for name in ("largest", "high")),
            F.min("low").alias("low"),
        )
    )
    parent_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = (F.sum("n_bytes").over(parent_window) > max_bytes) & (
        F.min("low").over(parent_window) < F.max("high").over(parent_window)
    )
    must_split = (col("n_bytes") > max_bytes) & (col("low") < col("high"))
    return (
        buckets.withColumn("exists", (col("depth") == depth) | parent_splits)
        .filter(col("exists") & (~must_split | (col("depth") == max_depth)))
        .select(
            "depth",
            "prefix",
            "n_bytes",
            "n_docs",
            "largest",
            must_split.alias("must_split"),
        )
    )


def _lookup_buckets(df: DataFrame, directory: DataFrame, slot_bits: int) -> DataFrame:
    """Join each row to its bucket, using the first ``slot_bits`` address bits as the join key.

    A shallow bucket spans several slots. The few deeper buckets share a slot and are distinguished
    by their full prefix, so a single deep split never doubles the directory.
    """
    suffix_bits = _HASH_BITS - col("depth")
    min_address = call_function("shiftleft", col("prefix"), suffix_bits)
    max_address = call_function("shiftleft", col("prefix") + 1, suffix_bits) - 1
    slot = explode(
        sequence(
            _hash_prefix(min_address, slot_bits), _hash_prefix(max_address, slot_bits)
        )
    )
    slots_df = broadcast_if_small(directory.withColumn("slot", slot))
    in_slot = _hash_prefix("address", slot_bits) == col("slot")
    return df.join(slots_df, in_slot & col("address").between(min_address, max_address))


def _assign_overflow_pages(df: DataFrame, max_bytes: int) -> DataFrame:
    """Distribute rows of unsplittable buckets across overflow pages sized to fit ``max_bytes``."""
    numbered_df = checkpoint_dataframe(
        df.withColumn("arrival", monotonically_increasing_id())
    )
    ranked_df = with_preceding_sum(numbered_df, ["shard"], ["arrival"], lit(1), "rank")
    rows_per_page = greatest(floor(max_bytes / col("largest")), lit(1))
    page_name = concat_ws("-", "shard", floor(col("rank") / rows_per_page))
    return ranked_df.withColumn("shard", page_name).select(*df.columns)


def _hash_prefix(value: Column | str, bits: Column | int) -> Column:
    value = col(value) if isinstance(value, str) else value.cast("long")
    return call_function("shiftright", value, lit(_HASH_BITS - bits))


def _shard_name() -> Column:
    return concat(lit("h"), lpad(F.bin("prefix"), col("depth"), "0"))
