"""Test query plan properties that affect scalability, such as skew, shuffles and pushdown."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    rand,
    repeat,
    spark_partition_id,
    when,
)

from tallyworks.catalog import QUERIES
from tallyworks.errors import TallyworksError
from tallyworks.functions.dates import in_months, month_key
from tallyworks.operators.checks import check_unique_keys
from tallyworks.operators.joins import broadcast_if_small, lookup_join
from tallyworks.operators.timeseries import impute_by_hierarchy
from tallyworks.plans.snapshots.rankings import read_selected_rankings
from tallyworks.plans.workforce.feedback import build_survey_profiles
from tallyworks.session import unless_set
from tallyworks.sources.tables import read_table
from tallyworks.workspace import checkpoint_dataframe, get_shared_folder
from tests.compare import assert_rows_equal, get_executed_plan


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with a third of its rows on one key, and lower the AQE skew thresholds to suit its size."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), rand(1).alias("value")
    )


def test_unique_key_check_uses_skew_join(skewed):
    assert "skew=true" in get_executed_plan(check_unique_keys(skewed, ["key"]))


def test_hierarchical_imputation_uses_skew_join(skewed):
    assert "skew=true" in get_executed_plan(
        impute_by_hierarchy(skewed, "value", {"key": "mean"}, [])
    )


def test_survey_profiles_use_skew_join(spark, skewed):
    employees_df = spark.range(60_000).toDF("employee_id")
    ratings_df = employees_df.withColumns(
        {"job_involvement": lit(1), "performance_rating": lit(1)}
    )
    assert "skew=true" in get_executed_plan(
        build_survey_profiles(
            employees_df, skewed.toDF("employee_id", "score"), ratings_df
        )
    )


def test_hot_key_in_both_surveys_is_distributed_across_tasks(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    employee_id = when(col("id") < 4000, 0).otherwise(col("id")).alias("employee_id")
    responses_df = spark.range(6000).select(employee_id, col("id").alias("score"))
    ratings_df = responses_df.toDF("employee_id", "job_involvement").selectExpr(
        "*", "1 performance_rating"
    )
    profiles_df = build_survey_profiles(
        spark.range(6000).toDF("employee_id"), responses_df, ratings_df
    )
    grouped_by_task = profiles_df.withColumn("task", spark_partition_id()).groupBy(
        "task"
    )
    sum_of_products = F.sum(col("score") * col("job_involvement"))
    _, counts, sums = zip(*grouped_by_task.agg(count("*"), sum_of_products).collect())
    assert sum(counts) == 4000**2 + 2000 and max(counts) < sum(counts) / 4
    assert sum(sums) == sum(range(4000)) ** 2 + sum(n * n for n in range(4000, 6000))


@pytest.mark.parametrize(
    ("threshold", "join"), [("1m", "Broadcast"), ("-1", "Shuffled")]
)
def test_workbook_bytes_are_shuffled_once(
    spark, settings, awkward_tables, threshold, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    settings({"spark.sql.adaptive.enabled": "false"})
    files_df = read_table(spark, awkward_tables, "workbook_files")
    plan = get_executed_plan(
        read_selected_rankings(
            files_df, files_df.select("folder", "file_name").limit(3)
        )
    )
    assert len(re.findall(r"\) Exchange\nInput .*content#", plan)) == 1
    joins_before_shuffle = plan.index("- Exchange") < plan.index(f"{join}HashJoin")
    assert joins_before_shuffle == (join == "Broadcast")


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (10_000, False)])
def test_batch_is_broadcast_only_below_size_threshold(
    spark, settings, width, is_broadcast
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "99k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    stored_df = spark.range(100_000)
    batch_df = stored_df.join(spark.range(100), "id").withColumn(
        "text", repeat(lit("x"), width)
    )
    plan = get_executed_plan(
        lookup_join(
            broadcast_if_small(checkpoint_dataframe(batch_df)),
            stored_df,
            ["id"],
            "inner",
        )
    )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("daily_sales", "GreaterThanOrEqual(report_date,2024-01-01)"),
        ("first_employee_surveys", "LessThanOrEqual(employee_id,10)"),
        ("leaver_count", "ReadSchema: struct<attrition:string>"),
        ("latest_report_file", "ReadSchema: struct<folder:string,file_name:string>"),
        ("latest_report_file", "row_number(), 1, Partial"),
        ("top_products_by_profit", "row_number(), 10, Partial"),
        ("top_earners", "TakeOrderedAndProject"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, awkward_tables, name, step
):
    assert step in get_executed_plan(QUERIES[name](spark, awkward_tables))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("holdout_split", 0),
        ("daily_sales", 1),
        ("late_sales_restatement", 1),
        ("fill_month_grid", 1),
        ("impute_trailing_median", 1),
        ("unit_profit_trends", 1),
        ("survey_coverage_check", 1),
        ("damp_outliers", 2),
        ("month_to_date_pacing", 2),
    ],
)
def test_plans_have_expected_shuffles_and_no_python_or_cross_joins(
    spark, awkward_tables, name, shuffles
):
    plan = (
        get_executed_plan(QUERIES[name](spark, awkward_tables))
        .split("\n\n")[0]
        .split("Initial Plan")[0]
    )
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_month_filter_is_pushed_down_to_scan(spark, awkward_tables):
    sales_df = read_table(spark, awkward_tables, "sales_dashboard").select(
        "report_date"
    )
    for months in ([], [202412, 202502]):
        filtered_df = sales_df.filter(in_months("report_date", months))
        assert_rows_equal(
            filtered_df, sales_df.filter(month_key("report_date").isin(months))
        )
    assert (
        "(report_date,2024-12-01), LessThanOrEqual(report_date,2025-02-28)"
        in get_executed_plan(filtered_df)
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TallyworksError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_explicit_session_config_is_not_overridden(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with unless_set(spark, {configured_key: "99", unset_key: "99"}):
        assert (
            spark.conf.get(configured_key) != "99" and spark.conf.get(unset_key) == "99"
        )
    assert spark.conf.get(unset_key) == "0"
