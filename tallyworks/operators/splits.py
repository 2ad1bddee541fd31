"""Reproducible train/test splits."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

_HASH_BITS = 64
_BITS_PER_PASS = 12
_FINAL_CANDIDATES = 100_000


def holdout_split(
    rows: DataFrame,
    key: str,
    test_share: float = 0.2,
    seed: int = 42,
    name: str = "is_test",
) -> DataFrame:
    """Flag exactly ``ceil(n * test_share)`` pseudo-random rows as the test set.

    The test rows are those whose unique ``key`` has the lowest seeded hashes, so the split does
    not depend on row order or partitioning. Finding the cutoff takes a few scans of the key
    column. Each row is then flagged by comparison with the cutoff, so the input is not shuffled.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    key_hash = xxhash64(lit(seed).cast("long"), key)
    cutoff = _find_test_cutoff(
        rows.select(key_hash.alias("draw"), col(key).alias("key")),
        Fraction(str(test_share)),
    )
    if cutoff is None:
        return rows.withColumn(name, lit(False))
    return rows.withColumn(
        name,
        (key_hash < cutoff.draw)
        | ((key_hash == cutoff.draw) & (col(key) <= cutoff.key)),
    )


def _find_test_cutoff(candidates: DataFrame, test_fraction: Fraction):
    """Return the hash and key of the last test row, or ``None`` if the input is empty.

    Uses radix selection: each pass narrows the candidates with a histogram of longer hash prefixes.
    """
    rank = None
    for shift in range(_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        prefix: Column = shiftright("draw", shift)
        histogram = sorted(candidates.groupBy(prefix).count().collect())
        if not histogram:
            return None
        if rank is None:
            rank = math.ceil(
                test_fraction * sum(bucket_size for _, bucket_size in histogram)
            )
        for bucket, bucket_size in histogram:
            if rank <= bucket_size:
                break
            rank -= bucket_size
        candidates = candidates.filter(prefix == bucket)
        if bucket_size <= _FINAL_CANDIDATES:
            break
    return candidates.orderBy("draw", "key").offset(rank - 1).first()
