"""Word vectors trained by random indexing (Kanerva et al., 2000), with per-document pooling.

Every word has a sparse random *index vector*. Its *context vector* is the sum of the index vectors
of its neighbours throughout the corpus, so words used in similar contexts get similar vectors.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyworks.llm import arrays
from tallyworks.llm.corpus import text_or_empty
from tallyworks.llm.words import WHITESPACE, build_byte_classes, find_words

# Preserve case and treat punctuation runs as words, since both are strong text quality signals.
_BYTE_CLASSES = build_byte_classes(WHITESPACE, apart=string.punctuation.encode())
_SLICE_BYTES = 4 << 20
_WORDS_PER_CHUNK = 8192
_DISTANCES = (1, 2, 4)
_NUM_STRIPES = 64
_SUMS_SCHEMA = "stripe long, sums binary"


@dataclass(frozen=True)
class WordVectors:
    """A fixed-size embedding table of unit vectors, indexed by word hash."""

    table: np.ndarray

    @classmethod
    def from_contexts(cls, sums: np.ndarray) -> "WordVectors":
        """Normalise context vectors and remove the common component due to frequent neighbours."""
        vectors = _l2_normalize(sums)
        mean_direction = _l2_normalize(sums.sum(axis=0, keepdims=True))
        return cls(
            _l2_normalize(vectors - vectors @ mean_direction.T * mean_direction).astype(
                np.float32
            )
        )

    @property
    def pooled_width(self) -> int:
        """Number of features that ``pool`` returns per text."""
        return 2 * self.table.shape[1] + len(_DISTANCES) + 1

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into one feature vector; blank texts get zeros.

        The features are the vectors' mean and standard deviation, the mean cosine similarity
        between nearby words (high for repetitive text), and the log word count.
        """
        pooled = []
        input_batch = pa.record_batch({"text": texts})
        for batch in arrays.slice_batches([input_batch], "text", _SLICE_BYTES):
            words = find_words(batch["text"], _BYTE_CLASSES)
            rows = _hash_to_rows(words.hashes(), len(self.table))
            pooled += map(self._pool_rows, np.split(rows, words.bounds[1:-1]))
        return np.array(pooled, np.float32).reshape(len(texts), self.pooled_width)

    def _pool_rows(self, rows: np.ndarray) -> np.ndarray:
        (sums, squares), cosines = np.zeros((2, self.table.shape[1])), np.zeros(
            len(_DISTANCES)
        )
        for start in range(0, len(rows), _WORDS_PER_CHUNK):
            with_lookahead = self.table.take(
                rows[start : start + _WORDS_PER_CHUNK + max(_DISTANCES)], axis=0
            )
            vectors = with_lookahead[:_WORDS_PER_CHUNK]
            sums += np.einsum("ij->j", vectors)
            squares += np.einsum("ij,ij->j", vectors, vectors)
            shifted_views = (
                with_lookahead[distance:][:_WORDS_PER_CHUNK] for distance in _DISTANCES
            )
            cosines += [
                np.einsum("ij,ij->", vectors[: len(shifted)], shifted)
                for shifted in shifted_views
            ]
        mean, squares, cosines = (
            total / max(len(rows), 1) for total in (sums, squares, cosines)
        )
        std = np.sqrt(np.maximum(squares - mean**2, 0))
        return np.concatenate([mean, std, cosines, [np.log1p(len(rows))]])


def train_word_vectors(
    docs: DataFrame, rows: int = 1 << 15, dimensions: int = 48
) -> WordVectors:
    """Train word vectors on the full corpus with a context window of one word on each side.

    Each task accumulates a local table. The tables are summed per stripe in a two-level tree
    aggregation, so the driver collects ``rows * dimensions`` values regardless of corpus size.
    """
    task_sums = docs.select(text_or_empty().cast("binary").alias("text")).mapInArrow(
        partial(_context_sums, rows, dimensions), _SUMS_SCHEMA
    )
    salted_sums = task_sums.withColumn("team", spark_partition_id() % _NUM_STRIPES)
    partial_sums = salted_sums.groupBy("stripe", "team").applyInArrow(
        _sum_stripes, _SUMS_SCHEMA
    )
    stripes = (
        partial_sums.groupBy("stripe")
        .applyInArrow(_sum_stripes, _SUMS_SCHEMA)
        .toArrow()
    )
    sums = arrays.unpack_binary(stripes.sort_by("stripe")["sums"], np.int64)[0]
    if not len(sums):
        return WordVectors(np.zeros((rows, dimensions), np.float32))
    return WordVectors.from_contexts(sums.reshape(rows, dimensions))


def _hash_to_rows(hashes: np.ndarray, rows: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(rows) >> 32).astype(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _context_sums(
    rows: int, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate a partition's context vectors and yield them in stripes.

    Each word has one index vector per side, with a 1 and a -1 at positions derived from its hash.
    """
    sums = np.zeros(rows * dimensions, np.int64)
    for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
        words = find_words(batch["text"], _BYTE_CLASSES)
        hashes = words.hashes()
        row_offsets = _hash_to_rows(hashes, rows) * dimensions
        dim_indices = arrays.mix64(hashes).view(np.uint16).reshape(-1, 4).T % np.uint16(
            dimensions
        )
        same_text = np.diff(arrays.segment_ids(words.bounds)) == 0
        for ufunc, left, right in (
            (np.add, *dim_indices[:2]),
            (np.subtract, *dim_indices[2:]),
        ):
            ufunc.at(sums, (row_offsets[1:] + left[:-1])[same_text], 1)
            ufunc.at(sums, (row_offsets[:-1] + right[1:])[same_text], 1)
    if sums.any():
        stripe_offsets = np.arange(_NUM_STRIPES + 1) * len(sums) // _NUM_STRIPES
        yield pa.record_batch(
            {
                "stripe": np.arange(_NUM_STRIPES),
                "sums": arrays.pack_binary(sums, stripe_offsets),
            }
        )


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        stripe = batch["stripe"][0].as_py()
        total += (
            arrays.unpack_binary(batch["sums"], np.int64)[0]
            .reshape(len(batch), -1)
            .sum(axis=0)
        )
    yield pa.record_batch({"stripe": [stripe], "sums": [total.tobytes()]})
