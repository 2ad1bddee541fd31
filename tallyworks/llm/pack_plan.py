"""Plan how to bin-pack document pieces into sequences from a histogram of their lengths.

The cost depends only on the window size, not on the number of pieces. The method follows Krell
et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times.

    ``contents`` lists its pieces as ``(length, copies)`` pairs, and ``free`` is its unused capacity.
    """

    free: int
    repeats: int
    contents: tuple[tuple[int, int], ...]


def plan_sequences(
    histogram: np.ndarray, depth: int = 3, classes: int = 256
) -> list[PackingPattern]:
    """Return packing patterns that cover ``histogram[n]`` pieces of each length n.

    The last index of the histogram is the window size. Lengths are rounded up into ``classes``
    equal-width buckets. All combinations of at most ``depth`` buckets that fill the window are
    enumerated, and non-negative least squares finds how often to repeat each to match the
    histogram. The counts are rounded, and the remaining pieces are packed by best-fit decreasing.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    classes = min(classes, window)
    length_to_bucket = -(-np.arange(window + 1) * classes // window)
    combinations = np.array(list(_integer_partitions(classes, depth, classes)))
    demand = np.bincount(length_to_bucket[:-1], remaining[:-1], classes + 1)
    repeats = np.rint(nonnegative_least_squares(combinations, demand)).astype(np.int64)
    patterns = []
    for idx in np.flatnonzero(repeats):
        bucket_lengths = [
            np.flatnonzero(length_to_bucket == bucket)
            for bucket in combinations[idx]
            if bucket
        ]
        patterns += _fill_combination(remaining, bucket_lengths, int(repeats[idx]))
    return _best_fit_decreasing(patterns, remaining)


def nonnegative_least_squares(
    combinations: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Find the x >= 0 that minimises |Ax - demand|, using the Lawson-Hanson active set method.

    Column j of A counts the buckets in ``combinations[j]``. Bucket 0 marks an empty slot.
    """

    def build_submatrix(indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(demand), len(indices)))
        np.add.at(matrix, (combinations[indices], np.arange(len(indices))[:, None]), 1)
        return matrix[1:]

    target = demand[1:].astype(float)
    active, weights, tolerance = np.empty(0, np.int64), np.empty(0), 1e-7 * target.max()
    for _ in range(10 * len(demand)):
        residual = np.append(0, target - build_submatrix(active) @ weights)
        gains = residual[combinations.T].sum(axis=0)
        gains[active] = 0
        if gains.max() <= tolerance:
            break
        active, weights = np.append(active, gains.argmax()), np.append(weights, 0)
        while True:
            matrix = build_submatrix(active)
            solution = np.linalg.solve(matrix.T @ matrix, matrix.T @ target)
            negative = np.flatnonzero(solution < 0)
            if not len(negative):
                break
            step_sizes = weights[negative] / (weights[negative] - solution[negative])
            weights = np.maximum(weights + step_sizes.min() * (solution - weights), 0)
            active, weights = (
                np.delete(x, negative[step_sizes.argmin()]) for x in (active, weights)
            )
        weights = solution
    return np.bincount(active, weights, len(combinations))


def _integer_partitions(
    total: int, num_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of ``total`` into ``num_parts`` non-increasing parts, allowing zeros."""
    if num_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), -(-total // num_parts) - 1, -1):
        for rest in _integer_partitions(total - first, num_parts - 1, first):
            yield (first, *rest)


def _fill_combination(
    remaining: np.ndarray, bucket_lengths: list[np.ndarray], repeats: int
) -> Iterator[PackingPattern]:
    """Fill a combination up to ``repeats`` times with the longest remaining pieces in each bucket.

    Stops early if a bucket runs out. Updates ``remaining`` in place.
    """
    while repeats:
        selected = Counter()
        for lengths in bucket_lengths:
            longest = max(
                (int(n) for n in lengths if remaining[n] > selected[n]), default=None
            )
            if longest is None:
                return
            selected[longest] += 1
        num_sequences = int(
            min(
                repeats,
                *(remaining[length] // copies for length, copies in selected.items())
            )
        )
        for length, copies in selected.items():
            remaining[length] -= copies * num_sequences
        repeats -= num_sequences
        yield PackingPattern(
            len(remaining) - 1 - sum(selected.elements()),
            num_sequences,
            tuple(selected.items()),
        )


def _best_fit_decreasing(
    patterns: list[PackingPattern], remaining: np.ndarray
) -> list[PackingPattern]:
    """Pack the remaining pieces, longest first, into the tightest-fitting sequence or a new one."""
    window = len(remaining) - 1
    patterns = sorted(patterns)
    for length in range(window, 0, -1):
        count = int(remaining[length])
        while count:
            best_idx = bisect_left(patterns, (length,))
            target = (
                patterns.pop(best_idx)
                if best_idx < len(patterns)
                else PackingPattern(window, 0, ())
            )
            copies = min(target.free // length, count)
            num_sequences = min(target.repeats or count, count // copies)
            contents = (*target.contents, (length, copies))
            insort(
                patterns,
                PackingPattern(target.free - copies * length, num_sequences, contents),
            )
            if target.repeats > num_sequences:
                insort(
                    patterns, target._replace(repeats=target.repeats - num_sequences)
                )
            count -= copies * num_sequences
    return patterns
