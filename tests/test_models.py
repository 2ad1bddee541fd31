"""Test data splits and model fits against NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyworks.errors import SourceError
from tallyworks.operators import splits
from tallyworks.operators.regression import LinearModel, fit_linear, fit_logistic
from tallyworks.plans.models import queries
from tallyworks.plans.models.definitions import (
    ATTRITION_FEATURES,
    CHURN_FEATURES,
    HOUSE_FEATURES,
)
from tallyworks.plans.models.jobs import evaluate_classifier
from tallyworks.sinks.model_store import load_model, save_model
from tallyworks.streaming.queries import stream_churn_scoring
from tests.compare import assert_rows_equal

POINT_SCHEMA = "x double, z double, y double"
CHURN_ROWS = [(x % 40, x * 7 % 90, x % 40 < 12 and x * 7 % 90 > 50) for x in range(300)]


@pytest.fixture(params=["sample", "awkward"])
def filled_tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


def read_pandas_table(tables_dir: str, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{tables_dir}/{name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return pdf.set_index(pdf.columns[0]).sort_index()


def run_query_to_pandas(query, spark, tables_dir: str) -> pd.DataFrame:
    pdf = query(spark, tables_dir).toArrow().to_pandas()
    return pdf.set_index(pdf.columns[0]).sort_index()


def build_design_matrix(pdf: pd.DataFrame, features) -> np.ndarray:
    return np.column_stack([pdf[list(features)].to_numpy(float), np.ones(len(pdf))])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def solve_logistic(design_matrix: np.ndarray, labels) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton's method.

    Minimizes the summed log loss plus half the sum of squared coefficients, excluding the intercept.
    """
    l2_penalty = np.diag([1.0] * (design_matrix.shape[1] - 1) + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(400):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + l2_penalty
        gradient = (
            design_matrix.T @ (probabilities - np.asarray(labels, float))
            + l2_penalty @ weights
        )
        weights -= 0.25 * np.linalg.solve(hessian, gradient)
    return weights


def compute_churn_labels(subscribers: pd.DataFrame) -> pd.Series:
    return ((subscribers.tenure < 12) & (subscribers.monthly_spend > 50)).astype(int)


def assert_close(actual, expected) -> None:
    actual = np.asarray(actual, float)
    np.testing.assert_allclose(
        actual, np.broadcast_to(expected, actual.shape), rtol=1e-9, atol=1e-300
    )


@pytest.mark.parametrize("count", [0, 1, 5, 6, 35, 1001])
def test_holdout_size_is_exact(spark, count):
    test_flags = [
        row.is_test for row in splits.holdout_split(spark.range(count), "id").collect()
    ]
    assert (test_flags.count(True), len(test_flags)) == (math.ceil(count / 5), count)


def test_split_depends_on_seed_but_not_partitioning_or_pass_count(spark, monkeypatch):
    df = spark.range(30_000).select(col("id").cast("string"))
    baseline_split = splits.holdout_split(df, "id").collect()
    assert splits.holdout_split(df, "id", seed=1).collect() != baseline_split
    monkeypatch.setattr(splits, "_FINAL_CANDIDATES", 0)
    assert_rows_equal(splits.holdout_split(df.repartition(7), "id"), baseline_split)


def test_split_is_uniform_across_id_ranges(spark, filled_tables):
    test_flags = run_query_to_pandas(
        queries.holdout_split, spark, filled_tables
    ).is_test.to_numpy()
    assert test_flags.sum() == math.ceil(
        len(read_pandas_table(filled_tables, "houses")) / 5
    )
    for chunk in np.array_split(test_flags, 10):
        assert abs(chunk.sum() - len(chunk) / 5) <= 1 + 2 * math.sqrt(len(chunk))


def test_house_price_regression(spark, filled_tables):
    houses = read_pandas_table(filled_tables, "houses").dropna()
    actual = run_query_to_pandas(queries.house_price_regression, spark, filled_tables)
    assert actual.price.equals(houses.price) and actual.is_test.sum() == math.ceil(
        len(houses) / 5
    )
    train_pdf = houses[~actual.is_test]
    weights = np.linalg.lstsq(
        build_design_matrix(train_pdf, HOUSE_FEATURES), train_pdf.price
    )[0]
    predictions = build_design_matrix(houses, HOUSE_FEATURES) @ weights
    assert_close(actual[["coef_sqft", "coef_year_built", "intercept"]], weights)
    assert_close(actual.prediction, predictions)
    assert_close(
        actual.test_mse, ((houses.price - predictions)[actual.is_test] ** 2).mean()
    )


def test_churn_classification(spark, filled_tables):
    subscribers = read_pandas_table(filled_tables, "subscribers").dropna()
    actual = run_query_to_pandas(queries.churn_classification, spark, filled_tables)
    train_pdf = subscribers[~actual.is_test]
    weights = solve_logistic(
        build_design_matrix(train_pdf, CHURN_FEATURES), compute_churn_labels(train_pdf)
    )
    predictions = build_design_matrix(subscribers, CHURN_FEATURES) @ weights > 0
    assert_close(actual[["coef_tenure", "coef_monthly_spend", "intercept"]], weights)
    assert_close(
        actual[["churn", "prediction"]],
        np.column_stack([compute_churn_labels(subscribers), predictions]),
    )
    assert_close(
        actual.test_accuracy,
        (compute_churn_labels(subscribers) == predictions)[actual.is_test].mean(),
    )


def test_batch_and_streaming_churn_scoring(spark, filled_tables):
    subscribers = read_pandas_table(filled_tables, "subscribers")
    train_pdf = subscribers.dropna()
    weights = solve_logistic(
        build_design_matrix(train_pdf, CHURN_FEATURES), compute_churn_labels(train_pdf)
    )
    expected = sigmoid(build_design_matrix(subscribers, CHURN_FEATURES) @ weights)
    for query in (queries.churn_scoring, stream_churn_scoring):
        actual = run_query_to_pandas(query, spark, filled_tables)
        assert_close(actual.probability, expected)
        assert_close(
            actual.prediction, np.where(np.isnan(expected), np.nan, expected > 0.5)
        )


def load_employees(tables_dir: str) -> pd.DataFrame:
    employees = read_pandas_table(tables_dir, "general_data")
    for survey, score_col in (
        ("employee", "survey_score"),
        ("manager", "performance_rating"),
    ):
        employees[score_col] = (
            read_pandas_table(tables_dir, f"{survey}_survey_data")[score_col]
            .groupby(level=0)
            .mean()
        )
    return employees.assign(has_left=employees.attrition.map({"Yes": 1, "No": 0}))


def test_attrition_model_validation(spark, filled_tables):
    employees = (
        load_employees(filled_tables)
        .dropna(subset=["has_left", *ATTRITION_FEATURES])
        .copy()
    )
    design_matrix = build_design_matrix(employees, ATTRITION_FEATURES)
    for holdout_mask in (employees.index % 5 == fold for fold in range(5)):
        weights = solve_logistic(
            design_matrix[~holdout_mask], employees.has_left[~holdout_mask]
        )
        employees.loc[holdout_mask, "risk"] = sigmoid(
            design_matrix[holdout_mask] @ weights
        )

    def compute_metrics(pdf: pd.DataFrame) -> tuple:
        risk = pdf.risk.to_numpy()
        has_left = pdf.has_left.to_numpy() == 1
        pairwise_signs = np.sign(risk[has_left, None] - risk[~has_left])
        means = (
            risk.mean(),
            ((risk > 0.5) == has_left).mean(),
            ((risk - has_left) ** 2).mean(),
        )
        auc = float(pairwise_signs.mean() + 1) / 2 if pairwise_signs.size else None
        return len(pdf), int(has_left.sum()), *map(float, means), auc

    expected = [("total", None, *compute_metrics(employees))]
    for department, group in employees.groupby("department", dropna=False):
        expected.append(
            (
                "department",
                None if pd.isna(department) else department,
                *compute_metrics(group),
            )
        )
    assert_rows_equal(
        queries.attrition_model_validation(spark, filled_tables), expected
    )


def test_validation_returns_only_total_row_for_empty_input(spark, empty_tables):
    actual = queries.attrition_model_validation(spark, empty_tables)
    assert_rows_equal(actual, [("total", None, 0, 0, *[None] * 4)])


def test_attrition_model(spark, filled_tables):
    employees = load_employees(filled_tables)
    train_pdf = employees.dropna(subset=["has_left", *ATTRITION_FEATURES])
    weights = solve_logistic(
        build_design_matrix(train_pdf, ATTRITION_FEATURES), train_pdf.has_left
    )
    actual = run_query_to_pandas(queries.attrition_model, spark, filled_tables)
    assert_close(actual.has_left, employees.has_left)
    assert_close(
        actual.risk,
        sigmoid(build_design_matrix(employees, ATTRITION_FEATURES) @ weights),
    )
    expected_coefficients = list(
        zip([*ATTRITION_FEATURES, "intercept"], weights.tolist())
    )
    assert_rows_equal(
        queries.attrition_model_coefficients(spark, filled_tables),
        expected_coefficients,
    )


def test_model_queries_return_no_rows_for_empty_input(spark, empty_tables):
    batch_queries = (
        queries.house_price_regression,
        queries.churn_classification,
        queries.attrition_model,
    )
    for query in (*batch_queries, stream_churn_scoring):
        assert query(spark, empty_tables).isEmpty()


@pytest.mark.parametrize(
    "z", [lambda x: 1999.1, lambda x: 3 * x + 1], ids=["fixed", "collinear"]
)
def test_linear_fit_with_rank_deficient_features(table, z):
    df = table(
        POINT_SCHEMA, [(float(x), float(z(x)), 2.0 * x + 5) for x in range(50)]
    ).repartition(3)
    assert fit_linear(df, ["x", "z"], "y") == LinearModel.undetermined(["x", "z"])
    non_unique_model = fit_linear(df, ["x", "z"], "y", require_unique=False)
    assert_rows_equal(non_unique_model.score(df).select("x", "z", "prediction"), df)


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 60, 1), (30, 20, 0)],
        [(5, 5, 0), (5, 5, 0), (5, 5, 1)],
        [(x, 7, x < 12) for x in range(40)],
        [(x % 40, x * 7 % 90, x == 0) for x in range(3000)],
        [*CHURN_ROWS, (3, 1e9, 1)],
        [*CHURN_ROWS, (1e12, 9, 0)],
    ],
    ids=[
        "two rows",
        "no spread",
        "separable",
        "one positive",
        "huge spend",
        "huge tenure",
    ],
)
def test_logistic_fit_edge_cases(table, rows):
    points = pd.DataFrame(rows, columns=["x", "z", "y"], dtype=float)
    model = fit_logistic(
        table(POINT_SCHEMA, points.to_numpy().tolist()), ["x", "z"], "y"
    )
    expected = solve_logistic(build_design_matrix(points, ["x", "z"]), points.y)
    assert list(model.parameters().values()) == pytest.approx(
        expected, rel=1e-9, abs=1e-12
    )


def test_classifier_returns_nulls_for_single_class_input(table):
    df = table(POINT_SCHEMA, [(float(x), 1.0, 0.0) for x in range(10)])
    evaluation = evaluate_classifier(df, "x", ["z"], col("y") > 0)
    assert evaluation.summary() == {
        "coef_z": None,
        "intercept": None,
        "test_accuracy": None,
    }
    assert [row.prediction for row in evaluation.rows.collect()] == [None] * 10


def test_latest_saved_model_round_trips_exactly(spark, tmp_path):
    with pytest.raises(SourceError):
        load_model(spark, str(tmp_path))
    for model in (
        LinearModel.undetermined(["x"]),
        LinearModel({"z": 0.1 + 0.2}, -1e-300, True),
    ):
        save_model(spark, model, str(tmp_path))
        assert load_model(spark, str(tmp_path)) == model
