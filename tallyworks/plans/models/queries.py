"""Model queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import splits
from tallyworks.plans.models import definitions, jobs, validation
from tallyworks.plans.models.definitions import (
    ATTRITION_FEATURES,
    CHURN_FEATURES,
    HOUSE_FEATURES,
)
from tallyworks.sinks.model_store import load_model, save_model
from tallyworks.sources.tables import EMPLOYEE_TABLES, read_table, read_tables
from tallyworks.workspace import checkpoint_dataframe, new_folder_path


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the houses reproducibly into exactly 80% training rows and 20% test rows."""
    return splits.holdout_split(
        read_table(spark, tables, "houses").select("house_id"), "house_id"
    )


def house_price_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Regress house price on area and year built, and report the MSE on a 20% holdout set."""
    houses = read_table(spark, tables, "houses")
    evaluation = jobs.evaluate_regression(houses, "house_id", HOUSE_FEATURES, "price")
    return evaluation.rows_with_summary("house_id", "price")


def house_price_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the price model's parameters and MSE for each fold of a 5-fold cross-validation."""
    houses = read_table(spark, tables, "houses")
    return jobs.cross_validate_regression(houses, "house_id", HOUSE_FEATURES, "price")


def house_price_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Predict missing house prices with a persisted model fitted on all priced houses."""
    houses = read_table(spark, tables, "houses")
    model_path = new_folder_path(spark, "price-model")
    save_model(spark, definitions.fit_house_price_model(houses), model_path)
    return definitions.predict_missing_house_prices(
        houses, load_model(spark, model_path)
    )


def churn_classification(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a logistic churn model and report its accuracy on a 20% holdout set."""
    subscribers = read_table(spark, tables, "subscribers")
    evaluation = jobs.evaluate_classifier(
        subscribers,
        "subscriber_id",
        CHURN_FEATURES,
        definitions.churn_condition(),
        "churn",
    )
    return evaluation.rows_with_summary("subscriber_id", "churn")


def churn_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Return each subscriber's churn label, and a persisted model's probability and prediction."""
    subscribers = read_table(spark, tables, "subscribers")
    model_path = new_folder_path(spark, "churn-model")
    save_model(spark, definitions.fit_churn_model(subscribers), model_path)
    scored = load_model(spark, model_path).score(
        definitions.with_churn_label(subscribers)
    )
    return scored.select("subscriber_id", "churn", "probability", "prediction")


def attrition_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each employee's attrition risk from their record, survey responses and ratings."""
    features = checkpoint_dataframe(_load_attrition_features(spark, tables))
    risk = definitions.fit_attrition_model(features).probability()
    return features.select("employee_id", "has_left", risk.alias("risk"))


def attrition_model_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the attrition model's coefficients and intercept."""
    model = definitions.fit_attrition_model(_load_attrition_features(spark, tables))
    return jobs.coefficient_table(spark, model)


def attrition_model_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute out-of-fold metrics for the attrition model, overall and by department."""
    departments = read_table(spark, tables, "general_data").select(
        "employee_id", "department"
    )
    employees = _load_attrition_features(spark, tables).join(departments, "employee_id")
    scored = validation.predict_out_of_fold(
        employees, "employee_id", ATTRITION_FEATURES, "has_left"
    )
    metrics = validation.compute_risk_metrics(scored, "has_left", "department")
    return metrics.withColumnsRenamed(
        {"cases": "num_employees", "positives": "num_leavers"}
    )


def _load_attrition_features(spark: SparkSession, tables: str) -> DataFrame:
    return definitions.build_attrition_features(
        *read_tables(spark, tables, *EMPLOYEE_TABLES)
    )
