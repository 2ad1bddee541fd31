"""Tests for extendible hash sharding, using recursive bucket splitting as the reference."""

import random
from collections import defaultdict
from pathlib import Path

from tallyworks.llm import queries
from tallyworks.llm.sharding import (
    shard_hash,
    assign_shards,
    read_document,
    write_shards,
)
from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_ROWS


def make_variable_length_rows(count: int) -> list[tuple]:
    rng = random.Random(9)
    return [
        (doc_id, "é" * rng.choice([0, 1, 5, 20, 300, 600])) for doc_id in range(count)
    ]


def split(rows: list[tuple], max_bytes: int, depth: int = 0) -> list[tuple]:
    if len(rows) < 2 or sum(size for *_, size in rows) <= max_bytes:
        return [(doc_id, "h" + bits[:depth]) for doc_id, bits, _ in rows]
    buckets = ([row for row in rows if row[1][depth] == bit] for bit in "01")
    return [
        assignment
        for bucket in buckets
        for assignment in split(bucket, max_bytes, depth + 1)
    ]


def test_only_oversized_buckets_are_split(documents, many_partitions):
    docs_df = documents(make_variable_length_rows(900))
    rows = docs_df.select("doc_id", shard_hash(), "text").collect()
    sized_rows = [
        (doc_id, f"{bits:062b}", len(text.encode())) for doc_id, bits, text in rows
    ]
    assert_rows_equal(
        assign_shards(docs_df, 1000).select("doc_id", "shard"), split(sized_rows, 1000)
    )


def test_adding_documents_only_splits_existing_shards(documents):
    before, after = (
        dict(
            assign_shards(documents(make_variable_length_rows(count)), 9000)
            .select("doc_id", "shard")
            .collect()
        )
        for count in (400, 460)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 200


def test_hot_key_overflow_pages_respect_size_limit(documents):
    docs_df = documents(
        make_variable_length_rows(100)
        + [(5000, "a repeated row")] * 300
        + EDGE_CASE_ROWS
    )
    sharded_rows = assign_shards(docs_df, 1000).collect()
    sizes_by_shard = defaultdict(list)
    assert_rows_equal([row[:-1] for row in sharded_rows], docs_df)
    for row in sharded_rows:
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def test_writes_one_file_per_shard_and_supports_lookup_by_id(
    spark, documents, tmp_path
):
    rows = make_variable_length_rows(200)
    written_df = write_shards(documents(rows), str(tmp_path), 9000)
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    shard_dirs = list(Path(tmp_path, "shards").glob("shard=*"))
    assert len(shard_dirs) > 4 and all(
        len(list(path.glob("*.parquet"))) == 1 for path in shard_dirs
    )
    assert_rows_equal(
        read_document(spark, str(tmp_path), 17).select("doc_id", "text"), [rows[17]]
    )
    assert read_document(spark, str(tmp_path), -1).isEmpty()


def test_empty_table_produces_no_shards(documents, tmp_path):
    assert write_shards(documents([]), str(tmp_path)).isEmpty()


def test_hash_shards_query_returns_every_document(spark, sample_tables, sample_rows):
    expected = [(doc_id, "h", len(text.encode())) for doc_id, text in sample_rows]
    assert_rows_equal(queries.hash_shards(spark, sample_tables), expected)
