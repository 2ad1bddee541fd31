"""Replay historical data through a streaming job to see the output it would have produced."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tallyworks.errors import TallyworksError
from tallyworks.filesystem import HadoopPath
from tallyworks.functions.labels import binary_label
from tallyworks.session import unless_set
from tallyworks.streaming.runner import read_table_stream
from tallyworks.workspace import scratch_folder


@dataclass(frozen=True)
class ReplaySource:
    """The ``rows`` of input table ``name``, with a numeric or time column giving arrival order."""

    name: str
    rows: DataFrame
    arrival: Column


def replay(
    start_query: Callable[..., StreamingQuery],
    *sources: ReplaySource,
    deliveries: int = 3,
) -> None:
    """Deliver the rows unchanged in roughly equal batches, running the job after each batch.

    ``start_query`` takes one stream per source. The query is restarted for every batch, so it must
    recover all of its state from the job's folder, as it would after a real restart.
    """
    spark = sources[0].rows.sparkSession
    # Streaming keeps one state store per shuffle partition and cannot coalesce small partitions.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with scratch_folder(spark, "replay") as root:
        streams = [
            _stage_batches(source, root / source.name, deliveries) for source in sources
        ]
        for batch_no in range(deliveries):
            for source in sources:
                _deliver_batch(root / source.name, batch_no)
            with unless_set(spark, shuffle_conf):
                query = start_query(*streams)
            query.awaitTermination()


def _stage_batches(
    source: ReplaySource, folder: HadoopPath, deliveries: int
) -> DataFrame:
    """Write all batches to a staging folder and return a stream over an empty landing folder."""
    batched = source.rows.withColumn("delivery", _batch_number(source, deliveries))
    batched.write.partitionBy("delivery").parquet(f"{folder}/pending")
    (folder / "landed").make_folder()
    return read_table_stream(source.rows.sparkSession, f"{folder}/landed", source.name)


def _deliver_batch(folder: HadoopPath, batch_no: int) -> None:
    pending = folder / f"pending/delivery={batch_no}"
    if pending.exists() and not pending.move_to(folder / f"landed/{batch_no}"):
        raise TallyworksError(f"Could not deliver {pending}")


def _batch_number(source: ReplaySource, deliveries: int) -> Column:
    """Assign rows to batches by arrival quantile. Ties share a batch; nulls go in the first."""
    probabilities = [step / deliveries for step in range(1, deliveries)]
    if not probabilities:
        return lit(0)
    boundaries = source.rows.agg(
        percentile_approx(source.arrival, probabilities, 100)
    ).scalar()
    return sum(
        binary_label(source.arrival > boundaries[index])
        for index in range(len(probabilities))
    )
