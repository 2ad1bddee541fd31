"""Tests that jobs return complete results under repeated simulated executor loss."""

import threading

import pytest

from tallyworks.catalog import QUERIES
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.test_queries_against_sql import ORDERED_QUERIES, SQL_STATEMENTS

EXECUTOR_KILL_INTERVAL_SECONDS = 0.5


@pytest.fixture
def run_with_losses(spark, awkward_tables, many_partitions):
    """Return a helper that builds a query while repeatedly dropping all shuffle output and cached blocks."""
    spark_env = spark._jsc.sc().env()

    def simulate_executor_loss() -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def inject_failures(stop_event: threading.Event) -> None:
        interval = EXECUTOR_KILL_INTERVAL_SECONDS
        while not stop_event.wait(interval):
            simulate_executor_loss()
            interval *= 1.5

    def run_query(name: str):
        stop_event = threading.Event()
        failure_thread = threading.Thread(target=inject_failures, args=(stop_event,))
        failure_thread.start()
        try:
            return QUERIES[name](spark, awkward_tables)
        finally:
            stop_event.set()
            failure_thread.join()
            simulate_executor_loss()

    return run_query


@pytest.mark.parametrize(
    "name",
    [
        "sales_profit_backfill",
        "imputation_backtest",
        "employees_sorted",
        "stream_claims_upsert",
    ],
)
def test_results_are_complete_after_executor_loss(
    run_with_losses, awkward_tables, name
):
    assert_matches_sql(
        run_with_losses(name),
        SQL_STATEMENTS[name],
        awkward_tables,
        name in ORDERED_QUERIES,
    )


def test_micro_batches_are_recomputed_after_executor_loss(
    run_with_losses, awkward_tables
):
    ranking_df = run_with_losses("stream_current_ranking")
    assert_rows_equal(ranking_df, brute_force.expected_current_ranking(awkward_tables))
