"""Linear and logistic regression, fitted with aggregations and applied as column expressions.

Only a few statistics per feature pair are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    exp,
    lit,
    percentile_approx,
)

from tallyworks.errors import TallyworksError
from tallyworks.functions.numbers import finite, is_finite
from tallyworks.workspace import checkpoint_dataframe

# Standard deviations and eigenvalues below this relative size are floating-point noise.
_NOISE_TOLERANCE = 1e-12
# Newton's method converges quadratically: the remaining error is about the step size squared.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, all ``None`` if no model could be fitted.

    The linear predictor is the log odds of class 1 if ``logistic`` is set, otherwise the target.
    """

    coefficients: dict[str, float | None]
    intercept: float | None
    logistic: bool = False

    @classmethod
    def undetermined(
        cls, features: Sequence[str], logistic: bool = False
    ) -> LinearModel:
        return cls(dict.fromkeys(features), None, logistic)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame.

        A logistic model predicts the class and also adds the ``probability`` of class 1.
        """
        if not self.logistic:
            return df.withColumn("prediction", self.value())
        scored = df.withColumn("probability", self.probability())
        return scored.withColumn("prediction", (col("probability") > 0.5).cast("long"))

    def value(self) -> Column:
        """Return the linear predictor, or null if any feature is null or non-finite."""
        terms = (
            finite(col(feature).cast("double")) * _double_literal(weight)
            for feature, weight in self.coefficients.items()
        )
        return sum(terms, _double_literal(self.intercept))

    def probability(self) -> Column:
        """Return the probability of class 1, treating the linear predictor as log odds."""
        return 1 / (1 + exp(-self.value()))

    def parameters(self) -> dict[str, float | None]:
        """Return the parameters by name: ``coef_<feature>`` per feature, then ``intercept``."""
        params = {
            f"coef_{feature}": weight for feature, weight in self.coefficients.items()
        }
        return {**params, "intercept": self.intercept}


@dataclass(frozen=True)
class Moments:
    """Row count, means and covariance matrix of the features and target, with the target last."""

    features: tuple[str, ...]
    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def pooled(cls, features: Sequence[str], groups: Iterable[Moments]) -> Moments:
        """Combine the moments of disjoint groups of rows into the moments of their union."""
        groups = list(groups)
        num_cols = len(features) + 1
        count = sum(group.count for group in groups)
        means = sum(
            (group.means * (group.count / count) for group in groups),
            np.zeros(num_cols),
        )
        covariance = np.zeros((num_cols, num_cols))
        for group in groups:
            offset = group.means - means
            covariance += (group.covariance + np.outer(offset, offset)) * (
                group.count / count
            )
        return cls(tuple(features), count, means, covariance)

    def least_squares(self, require_unique: bool = True) -> LinearModel:
        """Solve for the ordinary least squares fit.

        If the system is rank deficient, return an undetermined model, or one of the optimal
        solutions if ``require_unique`` is false.
        """
        stddev = np.sqrt(np.diag(self.covariance)[:-1])
        has_variance = stddev > _NOISE_TOLERANCE * np.abs(self.means[:-1])
        scale = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=has_variance)
        correlation = self.covariance[:-1, :-1] * np.outer(scale, scale)
        scaled_weights, _, rank, _ = np.linalg.lstsq(
            correlation, self.covariance[:-1, -1] * scale, rcond=_NOISE_TOLERANCE
        )
        if require_unique and rank < len(self.features):
            return LinearModel.undetermined(self.features)
        weights = scaled_weights * scale
        return _build_model(
            self.features, weights, self.means[-1] - weights @ self.means[:-1]
        )


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows that have a finite number in each of ``columns``."""
    for name in columns:
        df = df.filter(is_finite(col(name).cast("double")))
    return df


def compute_moments_by(
    df: DataFrame, features: Sequence[str], target: str, group_key: Column
) -> dict[Hashable, Moments]:
    """Compute the moments of the complete rows per low-cardinality ``group_key``, in one pass."""
    columns = [*features, target]
    pairs = combinations_with_replacement(columns, 2)
    stats = (
        filter_complete_rows(df, columns)
        .groupBy(group_key.alias("part"))
        .agg(
            F.count("*"),
            array(*(avg(name) for name in columns)),
            array(*(covar_pop(left, right) for left, right in pairs)),
        )
    )
    return {
        key: Moments(
            tuple(features),
            count,
            np.array(means),
            _symmetric_from_upper(cov_upper, len(columns)),
        )
        for key, count, means, cov_upper in stats.collect()
    }


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, require_unique: bool = True
) -> LinearModel:
    """Fit ordinary least squares with an intercept on the complete rows."""
    moments = compute_moments_by(df, features, target, lit("all"))
    return Moments.pooled(features, moments.values()).least_squares(require_unique)


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, l2_penalty: float = 1.0
) -> LinearModel:
    """Fit a logistic regression for a 0/1 label on the complete rows.

    Minimises the summed log loss plus ``l2_penalty / 2`` times the sum of squared coefficients.
    Features are not standardised and the intercept is not penalised. Duplicate rows are aggregated
    into one weighted sample, so the solver iterates over far fewer rows than the input has.

    Returns an undetermined model if either class is missing.
    """
    columns = [*features, label]
    samples = checkpoint_dataframe(
        filter_complete_rows(df, columns)
        .groupBy(*(col(name).cast("double").alias(name) for name in columns))
        .agg(F.count("*").alias("_weight"))
    )
    count, has_both_classes, *quantiles = samples.agg(
        F.sum("_weight"),
        F.min(label) < F.max(label),
        *(percentile_approx(name, [0.0, 0.5, 1.0], 100) for name in features),
    ).first()
    if not has_both_classes:
        return LinearModel.undetermined(features, logistic=True)

    mllib_model = LogisticRegression(
        featuresCol="_features",
        labelCol=label,
        weightCol="_weight",
        family="binomial",
        regParam=l2_penalty / count,
        standardization=False,
        tol=1e-10,
    ).fit(
        VectorAssembler(inputCols=list(features), outputCol="_features").transform(
            samples
        )
    )
    model = _build_model(
        features, mllib_model.coefficients.toArray(), mllib_model.intercept
    )
    return replace(
        _refine_with_newton(model, samples, label, l2_penalty, np.array(quantiles)),
        logistic=True,
    )


def mean_squared_error(target: Column, prediction: Column) -> Column:
    """Return an aggregate for the mean squared error, which is null for empty input."""
    return avg(F.pow(target - prediction, 2))


def accuracy(label: Column, prediction: Column) -> Column:
    """Return an aggregate for the fraction of correct predictions; null without predictions."""
    return avg((label == prediction).cast("double"))


def _refine_with_newton(
    model: LinearModel,
    samples: DataFrame,
    label: str,
    l2_penalty: float,
    quantiles: np.ndarray,
) -> LinearModel:
    """Refine a logistic fit with Newton's method, which usually takes a single step.

    MLlib stops when the loss no longer decreases. The loss is flat near its minimum, so the last
    digits of that fit depend on partitioning, and small probabilities magnify the difference.
    ``quantiles`` holds each feature's minimum, median and maximum.
    """
    features = list(model.coefficients)
    medians = quantiles[:, 1]
    ranges = quantiles[:, 2] - quantiles[:, 0]
    terms = [
        *(col(name) - median for name, median in zip(features, medians.tolist())),
        lit(1.0),
    ]
    prob, weight = col("_chance"), col("_weight")
    residual = weight * (prob - col(label))
    variance = weight * prob * (1 - prob)
    gradient_expr = array(*(F.sum(residual * term) for term in terms))
    hessian_expr = array(
        *(F.sum(variance * a * b) for a, b in combinations_with_replacement(terms, 2))
    )
    ridge = np.diag([l2_penalty] * len(features) + [0.0])

    for _ in range(_MAX_NEWTON_STEPS):
        gradient, hessian_upper = (
            samples.withColumn("_chance", model.probability())
            .agg(gradient_expr, hessian_expr)
            .first()
        )
        weights = np.array(list(model.coefficients.values()))
        hessian = _symmetric_from_upper(hessian_upper, len(terms)) + ridge
        step = np.linalg.solve(hessian, gradient + np.append(l2_penalty * weights, 0.0))
        intercept = model.intercept - step[-1] + step[:-1] @ medians
        model = _build_model(features, weights - step[:-1], intercept)
        scaled_step = np.append(
            np.abs(step[:-1]) * ranges / (1 + np.abs(weights) * ranges), step[-1]
        )
        if np.abs(scaled_step).max() <= _CONVERGENCE_TOLERANCE:
            return model
    raise TallyworksError(
        f"The logistic model of {label} on {features} did not converge."
    )


def _build_model(
    features: Sequence[str], weights: np.ndarray, intercept: float
) -> LinearModel:
    return LinearModel(dict(zip(features, weights.tolist())), float(intercept))


def _symmetric_from_upper(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
