"""Front coding and longest common prefix (LCP) merging for sorted runs of fixed-width strings.

Strings are stored as the rows of a byte matrix. The merge follows Bingmann, Eberle and Sanders,
"Engineering Parallel String Sorting" (2017).
"""

import numpy as np

from tallyworks.llm.arrays import segment_ids

_EXHAUSTED = -1


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows as fixed-width byte strings, which NumPy compares lexicographically."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    differs = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    differs[1:, :-1] = matrix[1:] != matrix[:-1]
    return differs.argmax(axis=1)


def between(width: int, starts: np.ndarray | int, ends: np.ndarray) -> np.ndarray:
    """Return a mask selecting columns ``[start, end)`` of each row."""
    columns = np.arange(width, dtype=np.int16)
    starts, ends = (
        np.asarray(bound, np.int16).reshape(-1, 1) for bound in (starts, ends)
    )
    return (columns >= starts) & (columns < ends)


def front_encode(
    matrix: np.ndarray, lcps: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the rows, dropping each row's common prefix and zero padding."""
    return matrix[between(matrix.shape[1], lcps, lengths)]


def front_decode(
    suffixes: np.ndarray, lcps: np.ndarray, lengths: np.ndarray, width: int
):
    """Reconstruct the matrix from the suffixes produced by ``front_encode``."""
    matrix = np.zeros((len(lcps), width), np.uint8)
    matrix[between(width, lcps, lengths)] = suffixes
    rows = np.arange(len(lcps))
    for column in range(lcps.max(initial=0)):
        source_rows = np.maximum.accumulate(np.where(lcps <= column, rows, 0))
        matrix[:, column] = matrix[source_rows, column]
    return matrix


def merge_runs(
    matrix: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the non-empty sorted runs delimited by ``run_offsets`` using a loser tree.

    ``lcps`` holds each row's LCP length with the previous row in its run. Returns the row indices
    in merged order and the LCP lengths in that order.

    Each node stores the LCP length between its loser and winner. Of two strings, the one with the
    longer LCP with the last output is smaller, so most comparisons read no bytes and the rest
    read only the bytes after the known prefix.
    """
    width = matrix.shape[1]
    n_runs = len(run_offsets) - 1
    data = matrix.tobytes()
    values = [
        int.from_bytes(data[offset : offset + width])
        for offset in range(0, len(data), width)
    ]
    suffix_masks = [(1 << 8 * (width - lcp)) - 1 for lcp in range(width)]
    leaf_parents = ((segment_ids(run_offsets) + n_runs) // 2).tolist()
    next_lcps = np.roll(lcps.astype(np.int64), -1)
    next_lcps[run_offsets[1:] - 1] = _EXHAUSTED
    next_lcps = next_lcps.tolist()
    # Each node starts with a sentinel that always wins, so the first row to reach it is stored.
    losers = [0] * n_runs
    loser_lcps = [width + 1] * n_runs

    def sift_up(node: int, row: int, lcp: int) -> tuple[int, int]:
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], loser_lcps[node], row, lcp = (
                    row,
                    lcp,
                    losers[node],
                    other_lcp,
                )
            elif other_lcp == lcp and _EXHAUSTED < lcp < width:
                other_row, mask = losers[node], suffix_masks[lcp]
                suffix = values[row] & mask
                other_suffix = values[other_row] & mask
                loser_lcps[node] = width - (
                    (suffix ^ other_suffix).bit_length() + 7 >> 3
                )
                if other_suffix < suffix:
                    losers[node], row = row, other_row
            node >>= 1
        return row, lcp

    row, lcp = 0, _EXHAUSTED
    for run_start in run_offsets[:-1].tolist():
        row, lcp = sift_up(leaf_parents[run_start], run_start, 0)
    order, merged_lcps = [], []
    while lcp != _EXHAUSTED:
        order.append(row)
        merged_lcps.append(lcp)
        row, lcp = sift_up(leaf_parents[row], row + 1, next_lcps[row])
    return np.array(order, np.int64), np.array(merged_lcps, np.int64)
