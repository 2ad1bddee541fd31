"""Word shingle sets and prefix-filter signatures; similar sets always share a signature.

The signatures follow Wang et al., "Local Similarity Search for Unstructured Text" (2016).
"""

import dataclasses

import numpy as np

from tallyworks.llm import arrays
from tallyworks.llm.words import WHITESPACE, build_byte_classes, find_words

SKETCH_WORDS = 8

_BYTE_CLASSES = build_byte_classes(WHITESPACE)
# Each class of frequent tokens is partitioned into one group per 8 to 16 tokens in the set.
_GROUP_BITS = 4


def shingle_sets(texts: arrays.ArrowColumn, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct ``shingle_size``-word shingles as sorted 64-bit hashes.

    ASCII case is ignored. A shorter text produces one shingle of all its words, and a text with
    no words produces none.
    """
    words = find_words(texts, _BYTE_CLASSES)
    words = dataclasses.replace(
        words, data=np.frombuffer(words.data.tobytes().lower(), np.uint8)
    )
    word_counts = np.diff(words.bounds)
    starts = arrays.lengths_to_offsets(word_counts + shingle_size)
    padded_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded_hashes[arrays.concat_ranges(starts[:-1], word_counts)] = words.hashes()
    shingles = np.zeros(starts[-1], np.uint64)
    for offset, multiplier in enumerate(
        arrays.mix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    ):
        shingles += padded_hashes[offset : offset + len(shingles)] * multiplier
    shingles = arrays.mix64(shingles)
    ends = starts[:-1] + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [arrays.distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Return a bitmap in which each token toggles one bit.

    The Hamming distance of two sketches is a lower bound on the size of the sets' symmetric
    difference.
    """
    n_bits = 64 * SKETCH_WORDS
    bit_counts = np.bincount(
        (tokens % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(bit_counts % 2).view(np.int64)


def min_overlap(set_size: int, threshold_pct: int) -> int:
    """Return the minimum number of tokens a set must share with any similar set."""
    return -(-set_size * threshold_pct // 100)


def prefix_signatures(
    set_size: int, tokens: np.ndarray, classes: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, the maximum overlap if it is the first one shared.

    ``tokens`` holds those of the set's ``set_size`` tokens that also occur in other sets, rarest
    first. A token of class k is indexed in every k-combination from its group. Two sets with no
    common signature share at most k - 1 tokens per group, so each additional token is a guaranteed
    mismatch. The prefix is extended until the set's mismatch budget is exceeded.

    Larger sets use more groups, which keeps the number of combinations linear in the set size. A
    pair is matched under the smaller set's grouping. Sets too small to exhaust their mismatch
    budget fall back to single-token signatures; if a similar pair shares no combination, both of
    its sets use this fallback.
    """
    required_overlap = min_overlap(set_size, threshold_pct)
    max_mismatches = len(tokens) - required_overlap
    n_singles = min(max_mismatches + 1, int(np.count_nonzero(classes == 1)))
    n_rare, signatures, mismatches = n_singles, [], []
    if n_rare <= max_mismatches:
        for bits in range(_group_bits(required_overlap), _group_bits(set_size) + 1):
            sums, n_mismatches = _combination_signatures(
                tokens[n_rare:], classes[n_rare:], bits, max_mismatches - n_rare
            )
            signatures.append(arrays.mix64(sums + np.uint64(bits)))
            mismatches.append(n_rare + n_mismatches)
            if n_rare + n_mismatches.max(initial=-1) < max_mismatches:
                n_singles = max_mismatches + 1
    max_overlaps = len(tokens) - np.concatenate([np.arange(n_singles), *mismatches])
    return np.concatenate([tokens[:n_singles], *signatures]), max_overlaps


def _group_bits(set_size: int) -> int:
    return max(0, set_size.bit_length() - _GROUP_BITS)


def _combination_signatures(
    tokens: np.ndarray, classes: np.ndarray, bits: int, max_mismatches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix combination's sum and the guaranteed mismatches before its last token."""
    classes = classes.astype(np.int64)
    groups = classes << bits | (tokens & np.uint64((1 << bits) - 1)).astype(np.int64)
    order = np.argsort(groups, kind="stable")
    sorted_pos = np.argsort(order)
    rank_in_group = arrays.concat_ranges(0, np.diff(arrays.run_offsets(groups[order])))[
        sorted_pos
    ]
    last_indices = np.flatnonzero(rank_in_group >= classes - 1)[: max_mismatches + 1]
    all_sums = [tokens[:0]]
    all_mismatches = [last_indices[:0]]
    for k in arrays.distinct(classes[last_indices]):
        mismatches = np.flatnonzero(classes[last_indices] == k)
        indices = last_indices[mismatches]
        sums = tokens[indices]
        for _ in range(k - 1):
            n_choices = rank_in_group[indices]
            indices = order[
                arrays.concat_ranges(sorted_pos[indices] - n_choices, n_choices)
            ]
            sums = np.repeat(sums, n_choices) + tokens[indices]
            mismatches = np.repeat(mismatches, n_choices)
        all_sums.append(sums)
        all_mismatches.append(mismatches)
    return np.concatenate(all_sums), np.concatenate(all_mismatches)
