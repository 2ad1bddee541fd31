"""Score document quality with a calibrated MLP over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    xxhash64,
)

from tallyworks.llm import arrays
from tallyworks.llm.corpus import doc_id, row_key, text_or_empty
from tallyworks.llm.network import MLPClassifier, fit_mlp
from tallyworks.llm.word_vectors import WordVectors, train_word_vectors

QUALITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier using only word features. Scores ``constant`` if ``network`` is None."""

    vectors: WordVectors
    network: MLPClassifier | None
    constant: float = 1.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text would be labelled high quality."""
        if self.network is None:
            return np.full(len(texts), self.constant)
        return self.network.probabilities(self.vectors.pool(texts))

    def score(self) -> Column:
        """Return a column that scores each row's ``text``. Scoring needs no shuffle."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts))

        # Mark the UDF nondeterministic so that filters on the result do not evaluate it twice.
        return quality.asNondeterministic()(text_or_empty().cast("binary"))


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic 25% of ids as the held-out test set."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Train word vectors on all documents, and the classifier on ``labels.quality``.

    The classifier is fitted on at most ``max_training_rows`` labelled rows, sampled by a hash of
    the id. Labels that are null, neither 0 nor 1, or have no matching document are ignored. With
    no negative labels, every text scores 1, so that nothing is rejected without evidence; with
    only negative labels, every text scores 0.
    """
    vectors = train_word_vectors(docs)

    @arrow_udf("binary")
    def pool_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * vectors.pooled_width
        return arrays.pack_binary(vectors.pool(texts).ravel(), offsets)

    texts = docs.select(
        doc_id(), row_key().alias("row_key"), text_or_empty().alias("text")
    )
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(doc_id(), "quality")
    valid_labels = valid_labels.join(texts, "doc_id", "left_semi").distinct()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "quality").limit(
        max_training_rows
    )
    training_set = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select(
            "row_key",
            "quality",
            pool_features(col("text").cast("binary")).alias("features"),
        )
        .distinct()
        .orderBy(xxhash64("row_key"), "quality")
        .limit(max_training_rows)
        .toArrow()
    )
    targets = training_set["quality"].to_numpy()
    if targets.all() or not targets.any():
        return QualityModel(vectors, None, float(targets.all()))
    features = arrays.unpack_binary(training_set["features"], np.float32)[0].reshape(
        len(targets), -1
    )
    return QualityModel(vectors, fit_mlp(features, targets))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold) per row.

    Null text is scored as an empty string. Duplicate rows and null ids pass through. Long texts
    are not truncated. Other columns are ignored, and an empty input gives an empty result.
    """
    scored = docs.select(doc_id(), model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_quality`` predicts to be high quality, preserving all columns."""
    return docs.filter(model.score() >= threshold)
