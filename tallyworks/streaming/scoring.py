"""Score subscribers for churn as their records arrive."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.sinks.model_store import load_model
from tallyworks.streaming.runner import StreamJob

SCORE_SCHEMA = "subscriber_id bigint, probability double, prediction bigint"


class ChurnScoreStream(StreamJob):
    """Appends one churn score per subscriber, using the model loaded when the job starts."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self._model_path = model_path

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCORE_SCHEMA).parquet(f"{self.folder}/scores")

    def start(
        self, subscribers: DataFrame, every: dt.timedelta | None = None
    ) -> StreamingQuery:
        scored = load_model(self.spark, self._model_path).score(subscribers)
        scores = scored.select("subscriber_id", "probability", "prediction")
        writer = scores.writeStream.format("parquet").option(
            "path", f"{self.folder}/scores"
        )
        return self._launch(writer, every)
