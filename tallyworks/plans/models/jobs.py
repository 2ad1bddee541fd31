"""Model training and evaluation on held-out data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod

from tallyworks.functions.labels import binary_label
from tallyworks.operators.regression import (
    LinearModel,
    Moments,
    accuracy,
    filter_complete_rows,
    fit_linear,
    fit_logistic,
    mean_squared_error,
    compute_moments_by,
)
from tallyworks.operators.splits import holdout_split

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model, its ``score`` on the test set, and all rows with ``is_test`` and ``prediction``."""

    model: LinearModel
    metric: str
    score: float | None
    rows: DataFrame

    def summary(self) -> dict[str, float | None]:
        """Return the coefficients, intercept and test score, keyed by name."""
        return {**self.model.parameters(), self.metric: self.score}

    def rows_with_summary(self, *columns: str) -> DataFrame:
        """Select ``columns``, ``is_test`` and ``prediction``, plus the summary as literals."""
        summary = self.summary()
        summary_cols = (
            lit(value).cast("double").alias(name) for name, value in summary.items()
        )
        return self.rows.select(*columns, "is_test", "prediction", *summary_cols)


def evaluate_regression(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    test_share: float = 0.2,
    seed: int = 42,
) -> Evaluation:
    """Split the complete rows, fit least squares on the training set and compute the test MSE."""
    split = holdout_split(
        filter_complete_rows(rows, [*features, target]), key, test_share, seed
    )
    model = fit_linear(
        split.filter(~col("is_test")), features, target, require_unique=False
    )
    mse_expr = mean_squared_error(col(target), col("prediction"))
    return _evaluate(model, model.score(split), "test_mse", mse_expr)


def evaluate_classifier(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    rule: Column,
    label: str = "label",
    test_share: float = 0.2,
    seed: int = 42,
) -> Evaluation:
    """Label the complete rows by ``rule``, fit a logistic model and compute holdout accuracy."""
    labelled = filter_complete_rows(rows, features).withColumn(
        label, binary_label(rule)
    )
    split = holdout_split(labelled, key, test_share, seed)
    model = fit_logistic(split.filter(~col("is_test")), features, label)
    accuracy_expr = accuracy(col(label), col("prediction"))
    return _evaluate(model, model.score(split), "test_accuracy", accuracy_expr)


def cross_validate_regression(
    rows: DataFrame, key: str, features: Sequence[str], target: str, num_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return each fold's least-squares parameters and test MSE.

    A row's fold is its integer ``key`` modulo ``num_folds``, so every row is tested once. All
    models are fitted from one pass over the table. They are then broadcast, one row per fold, to
    compute the errors in a second pass.
    """
    fold = pmod(col(key), lit(num_folds)).cast("long")
    fold_moments = compute_moments_by(rows, features, target, fold)
    model_records = []
    for test_fold, test_moments in fold_moments.items():
        train_moments = Moments.pooled(
            features, (fold_moments[k] for k in fold_moments if k != test_fold)
        )
        fold_sizes = {
            "fold": test_fold,
            "n_train": train_moments.count,
            "n_test": test_moments.count,
        }
        model_records.append(
            {**fold_sizes, **train_moments.least_squares().parameters()}
        )

    *coef_cols, intercept_col = LinearModel.undetermined(features).parameters()
    schema = pa.schema(
        [(name, pa.int64()) for name in ("fold", "n_train", "n_test")]
        + [(name, pa.float64()) for name in (*coef_cols, intercept_col)]
    )
    models = rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(model_records, schema)
    )
    terms = (
        col(coef_col) * col(feature) for coef_col, feature in zip(coef_cols, features)
    )
    mse_expr = mean_squared_error(col(target), sum(terms, col(intercept_col)))
    return (
        filter_complete_rows(rows, [*features, target])
        .select(fold.alias("fold"), *features, target)
        .join(broadcast(models), "fold")
        .groupBy(*models.columns)
        .agg(mse_expr.alias("test_mse"))
    )


def coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return a model's parameters as ``term`` and ``coefficient`` rows, including the intercept."""
    weights = {**model.coefficients, "intercept": model.intercept}
    values = pa.array(weights.values(), pa.float64())
    return spark.createDataFrame(
        pa.table({"term": list(weights), "coefficient": values})
    )


def _evaluate(
    model: LinearModel, rows: DataFrame, metric_name: str, metric_expr: Column
) -> Evaluation:
    evaluation = Evaluation(
        model, metric_name, rows.filter("is_test").agg(metric_expr).first()[0], rows
    )
    log.info("Fitted and tested: %s", evaluation.summary())
    return evaluation
