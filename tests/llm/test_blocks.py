"""Tests that documents are partitioned into blocks evenly and deterministically."""

from collections import Counter

from tallyworks.llm.blocks import partition_into_blocks
from tests.compare import assert_rows_equal

ROWS = [(number, "the same text") for number in range(600)]


def test_blocks_are_independent_of_input_partitioning(documents):
    left_df, right_df = (
        partition_into_blocks(documents(ROWS, partitions), 4000).rows
        for partitions in (2, 7)
    )
    assert_rows_equal(
        left_df.select("doc_id", "block"), right_df.select("doc_id", "block")
    )


def test_heavily_duplicated_row_does_not_skew_blocks(documents):
    blocks = partition_into_blocks(documents(ROWS + ROWS[:1] * 300, 1), 8000)
    block_sizes = Counter(row.block for row in blocks.rows.collect())
    assert block_sizes.total() == blocks.documents == 900
    assert max(block_sizes.values()) < 1.5 * blocks.documents / blocks.count
