"""Queries that replay each streaming job over a folder of input tables and return its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallyworks.plans.models.definitions import fit_churn_model
from tallyworks.sinks.model_store import save_model
from tallyworks.sources.tables import read_table
from tallyworks.streaming.claims import ClaimOrderMatchStream, ClaimStream
from tallyworks.streaming.replay import ReplaySource, replay
from tallyworks.streaming.sales import DailyProfitStream, DailySalesStream
from tallyworks.streaming.scoring import ChurnScoreStream
from tallyworks.streaming.sheets import DuplicateKeyStream
from tallyworks.streaming.snapshots import CurrentRankingStream, SnapshotStream
from tallyworks.workspace import new_folder_path


def stream_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily sales totals, aggregated incrementally as raw rows arrive."""
    job = DailySalesStream(spark, new_folder_path(spark, "daily-sales"))
    replay(
        job.start,
        _load_replay_source(spark, tables, "sales_dashboard", col("loaded_at")),
    )
    return job.read()


def stream_sales_profit(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily profit, recomputed whenever new sales change a month's damped rate."""
    stored_rates = read_table(spark, tables, "stored_unit_profit")
    job = DailyProfitStream(spark, new_folder_path(spark, "daily-profit"), stored_rates)
    replay(
        job.start,
        _load_replay_source(spark, tables, "sales_dashboard", col("loaded_at")),
    )
    return job.read()


def stream_sheet_duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the duplicate profit sheet keys, detected as uploads arrive."""
    job = DuplicateKeyStream(spark, new_folder_path(spark, "duplicate-keys"))
    replay(
        job.start,
        _load_replay_source(
            spark, tables, "profit_sheet", xxhash64("workbook", "sheet")
        ),
    )
    return job.read()


def stream_claims_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Return the claims table, upserted as sheet rows arrive."""
    orders = read_table(spark, tables, "market_orders")
    job = ClaimStream(spark, new_folder_path(spark, "claims"), orders)
    replay(job.start, _load_replay_source(spark, tables, "claim_sheet", col("row_no")))
    return job.read()


def stream_claim_order_match(spark: SparkSession, tables: str) -> DataFrame:
    """Return claim rows joined to their orders, regardless of which side arrives first."""
    job = ClaimOrderMatchStream(spark, new_folder_path(spark, "claim-matches"))
    replay(
        job.start,
        _load_replay_source(spark, tables, "claim_sheet", col("row_no")),
        _load_replay_source(spark, tables, "market_orders", col("purchased_date")),
    )
    return job.read()


def stream_churn_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Return churn scores from a saved model, appended as subscriber records arrive."""
    subscribers = _load_replay_source(
        spark, tables, "subscribers", col("subscriber_id")
    )
    model_path = new_folder_path(spark, "churn-model")
    save_model(spark, fit_churn_model(subscribers.rows), model_path)
    job = ChurnScoreStream(spark, new_folder_path(spark, "churn-scores"), model_path)
    replay(job.start, subscribers)
    return job.read()


def ingest_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Return the log of every report that was the latest in its folder on arrival."""
    job = SnapshotStream(spark, new_folder_path(spark, "snapshot-log"))
    replay(
        job.start,
        _load_replay_source(spark, tables, "workbook_files", col("modified_at")),
    )
    return job.read()


def stream_current_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest readable ranking per folder, updated as reports arrive."""
    job = CurrentRankingStream(spark, new_folder_path(spark, "current-ranking"))
    replay(
        job.start,
        _load_replay_source(spark, tables, "workbook_files", col("modified_at")),
    )
    return job.read()


def _load_replay_source(
    spark: SparkSession, tables: str, name: str, arrival: Column
) -> ReplaySource:
    return ReplaySource(name, read_table(spark, tables, name), arrival)
