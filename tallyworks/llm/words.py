"""Vectorised word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    unpack_binary,
)

WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``. Text ``i`` has spans ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(chunks) + remaining.astype(np.uint64))

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_chunk_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
        )
        return hashes


def build_byte_classes(separators: bytes, apart: bytes = b"") -> np.ndarray:
    """Build a byte class table: separators delimit words, and runs of ``apart`` are separate words."""
    byte_classes = np.ones(256, np.uint8)
    byte_classes[list(apart)] = 2
    byte_classes[list(separators)] = 0
    return byte_classes


def find_words(texts: ArrowColumn, byte_classes: np.ndarray) -> WordSpans:
    """Split each text into maximal runs of bytes of the same class, excluding separators."""
    data, text_offsets = unpack_binary(texts)
    class_ids = np.frombuffer(
        data.tobytes().translate(byte_classes.tobytes()), np.uint8
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = class_ids[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_word]
    return WordSpans(
        data,
        starts,
        np.diff(boundaries)[is_word],
        np.searchsorted(starts, text_offsets),
    )
