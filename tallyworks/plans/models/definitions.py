"""Feature and target definitions for each model."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from tallyworks.functions.labels import binary_label
from tallyworks.functions.numbers import finite
from tallyworks.operators.regression import LinearModel, fit_linear, fit_logistic
from tallyworks.plans.workforce.attrition import ATTRITION_YES, ATTRITION_NO

log = logging.getLogger(__name__)

HOUSE_FEATURES = ("sqft", "year_built")
CHURN_FEATURES = ("tenure", "monthly_spend")
ATTRITION_FEATURES = (
    "age",
    "years_at_company",
    "job_satisfaction",
    "job_involvement",
    "survey_score",
    "performance_rating",
)

# A subscriber is labelled as churning when tenure (in months) is below the tenure threshold and
# monthly spend is above the spend threshold.
CHURN_TENURE_THRESHOLD = 12
CHURN_SPEND_THRESHOLD = 50


def fit_house_price_model(houses: DataFrame) -> LinearModel:
    """Fit the price model on all houses that have both features and a price."""
    return _log_model("price", fit_linear(houses, HOUSE_FEATURES, "price"))


def predict_missing_house_prices(houses: DataFrame, model: LinearModel) -> DataFrame:
    """Return the houses without a finite price, with the model's ``predicted_price``."""
    unpriced = houses.filter(finite("price").isNull())
    return unpriced.select(
        "house_id", *HOUSE_FEATURES, model.value().alias("predicted_price")
    )


def churn_condition() -> Column:
    """Return the churn predicate, which serves as the label because no outcome is recorded."""
    return (col("tenure") < CHURN_TENURE_THRESHOLD) & (
        col("monthly_spend") > CHURN_SPEND_THRESHOLD
    )


def with_churn_label(subscribers: DataFrame) -> DataFrame:
    """Add the 0/1 label ``churn``."""
    return subscribers.withColumn("churn", binary_label(churn_condition()))


def fit_churn_model(subscribers: DataFrame) -> LinearModel:
    """Fit the churn model on all subscribers that have both features."""
    return _log_model(
        "churn", fit_logistic(with_churn_label(subscribers), CHURN_FEATURES, "churn")
    )


def build_attrition_features(
    employees: DataFrame, survey_responses: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build one row per employee with the attrition features and the ``has_left`` label.

    The label is null unless the attrition flag is yes or no.
    """

    def mean_per_employee(df: DataFrame, score_col: str) -> DataFrame:
        return df.groupBy("employee_id").agg(avg(score_col).alias(score_col))

    flag = col("attrition")
    has_left = when(flag == ATTRITION_YES, 1).when(flag == ATTRITION_NO, 0).cast("long")
    return (
        employees.join(
            mean_per_employee(survey_responses, "survey_score"), "employee_id", "left"
        )
        .join(mean_per_employee(ratings, "performance_rating"), "employee_id", "left")
        .select("employee_id", has_left.alias("has_left"), *ATTRITION_FEATURES)
    )


def fit_attrition_model(features: DataFrame) -> LinearModel:
    """Fit the attrition model on the complete rows from ``build_attrition_features``."""
    return _log_model(
        "attrition", fit_logistic(features, ATTRITION_FEATURES, "has_left")
    )


def _log_model(name: str, model: LinearModel) -> LinearModel:
    log.info("Fitted the %s model: %s", name, model.parameters())
    return model
