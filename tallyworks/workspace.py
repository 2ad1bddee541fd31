"""Store intermediate results in the cluster's shared folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import TallyworksError
from tallyworks.filesystem import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise TallyworksError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tallyworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[HadoopPath]:
    """Create a temporary folder and delete it when the context exits."""
    folder = HadoopPath(spark, new_folder_path(spark, label))
    folder.make_folder()
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet files, which are much smaller than a checkpoint."""
    spark = rows.sparkSession
    with scratch_folder(spark, "staged") as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that downstream steps see the same data without recomputing it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
