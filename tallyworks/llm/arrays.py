"""Vectorized conversions between Arrow columns and flat NumPy arrays with offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

ArrowColumn = pa.Array | pa.ChunkedArray

# Multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def unpack_binary(column: ArrowColumn, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's data as a flat ``dtype`` array, plus its row offsets."""
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat ``values`` and row offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def compress(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Apply ``pack_binary`` and zstd-compress each row; the shuffle codec lacks entropy coding."""
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [compressor.compress(row) for row in pack_binary(values, offsets).to_pylist()],
        pa.binary(),
    )


def decompress(column: ArrowColumn, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a column produced by ``compress`` into flat values and row offsets."""
    decompressor = zstandard.ZstdDecompressor()
    rows = [decompressor.decompress(row) for row in column.to_pylist()]
    return unpack_binary(pa.array(rows, pa.large_binary()), dtype)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat ``values`` and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by ``group_offsets``."""
    value_offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    return to_list_array(lists.flatten(), value_offsets[group_offsets])


def add_prefix_suffix(
    ids: pa.ListArray, prefix: list[int], suffix: list[int]
) -> pa.ListArray:
    """Prepend ``prefix`` and append ``suffix`` to each list."""
    lengths = pc.list_value_length(ids).to_numpy()
    offsets = lengths_to_offsets(lengths + len(prefix) + len(suffix))
    values = np.empty(offsets[-1], np.int32)
    is_content = np.ones(offsets[-1], bool)
    for starts, affix in ((offsets[:-1], prefix), (offsets[1:] - len(suffix), suffix)):
        for i, value in enumerate(affix):
            values[starts + i], is_content[starts + i] = value, False
    values[is_content] = ids.flatten().to_numpy()
    return to_list_array(values, offsets)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_size`` bytes or list items in ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = run_offsets(
            lengths_to_offsets(length_fn(values).to_numpy())[:-1] // target_size
        )
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield batch[start:end]
            # Workers are reused, and NumPy cannot use freed memory retained by Arrow's pool.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if len(values) == 0:
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def run_minimum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value of its run."""
    return np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)
