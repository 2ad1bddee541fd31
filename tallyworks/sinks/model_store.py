"""Versioned model storage. Saves are atomic, so scoring jobs never load a partial model."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from tallyworks.errors import SourceError
from tallyworks.filesystem import HadoopPath
from tallyworks.operators.regression import LinearModel
from tallyworks.sinks.versions import read_latest_version, publish_version


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save ``model`` as the latest version under ``path``, retaining earlier versions."""
    model_dir = HadoopPath(spark, path)
    latest_version, _ = read_latest_version(model_dir)
    publish_version(model_dir, latest_version + 1, asdict(model))


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the latest model version under ``path``."""
    _, model_params = read_latest_version(HadoopPath(spark, path))
    if model_params is None:
        raise SourceError(f"No model is stored in {path}")
    return LinearModel(**model_params)
