"""Reports of input records rejected by a job."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyworks.workspace import get_shared_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RejectReport:
    """Path and row count of a Parquet table of rejected records, each with a ``reason``."""

    path: str
    count: int


def write_reject_reports(
    rejects: Mapping[str, DataFrame], output_dir: str | None = None
) -> dict[str, RejectReport]:
    """Write all rejected records, one table per category, to a new run directory.

    The directory is created under ``output_dir``, which defaults to the shared folder.
    """
    run_dir = f"rejects-{uuid4().hex}"
    reports = {}
    for category, df in rejects.items():
        spark = df.sparkSession
        path = f"{output_dir or get_shared_folder(spark)}/{run_dir}/{category}"
        df.write.parquet(path)
        count = spark.read.schema(df.schema).parquet(path).count()
        if count:
            log.warning(
                "Set aside %d %s; see %s", count, category.replace("_", " "), path
            )
        reports[category] = RejectReport(path, count)
    return reports
