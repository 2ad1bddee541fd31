"""Tests that results are unchanged when all shuffle output is repeatedly lost."""

import threading

import pytest

from tallyworks.llm import queries
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.jaccard_join,
        queries.suffix_dedup,
        queries.sequence_packing,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, sample_tables, query):
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        delay = 0.4
        while not stop_event.wait(delay):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay *= 1.6

    expected = query(spark, sample_tables).collect()
    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        assert_rows_equal(query(spark, sample_tables), expected)
    finally:
        stop_event.set()
        fault_injector.join()
