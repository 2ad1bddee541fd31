"""Encode text to token ids with a ``tokenizers`` tokenizer, caching the ids of each word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyworks.llm import arrays
from tallyworks.llm.words import WHITESPACE

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 512
_SPLIT_PUNCTUATION = b".,"
# Latin, Greek and Cyrillic letters that stay alphabetic in lower case. Normalisation never merges them.
_LETTERS = "".join(
    letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()
)
# Word-by-word encoding of this text differs from whole-text encoding if the tokenizer preserves
# whitespace, attaches punctuation to words, or handles letters in a context-dependent way.
_PROBE_TEXT = f" It's  two words,\tthree e.g.\r\nfour...\v1,234.5\f\u00c9te\u0301 x. {_LETTERS} \u039f\u03a3"


@dataclass(frozen=True)
class WordRules:
    """A mask of end-of-word token ids, and a table mapping each letter to its model input form."""

    ends_word: np.ndarray
    spelling: list[str]


def infer_word_rules(tokenizer: Tokenizer) -> WordRules | None:
    """Return the rules for word-by-word encoding, or None if it would change the token ids."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    has_unsupported_tokens = any(
        text.isalpha() or set(text.encode()) & {*WHITESPACE, *_SPLIT_PUNCTUATION}
        for text in added_tokens
    )
    if (
        has_unsupported_tokens
        or not suffix
        or None in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[id_ for token, id_ in vocabulary.items() if token.endswith(suffix)]] = (
        True
    )
    translation_table = [" "] * (ord(_LETTERS[-1]) + 1)
    for letter in _LETTERS:
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        translation_table[ord(letter)] = "".join(text for text, _ in parts)
    rules = WordRules(ends_word, translation_table)
    probe = pa.array([_PROBE_TEXT])
    by_word_ids, expected_ids = (
        TextEncoder(tokenizer, word_rules).encode(probe) for word_rules in (rules, None)
    )
    return rules if by_word_ids.equals(expected_ids) else None


class TextEncoder:
    """Encodes texts to token ids without adding special tokens, using a per-word cache."""

    def __init__(self, tokenizer: Tokenizer, rules: WordRules | None):
        self._tokenizer, self._rules = tokenizer, rules
        self._model_alone = Tokenizer(tokenizer.model)
        self._model_alone.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._rules is None:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(_insert_space_before_punctuation(texts))
        words = word_lists.flatten().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return arrays.concat_lists(ids, word_lists.offsets.to_numpy())

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding any cache misses.

        The cache retains the words seen first, which tend to be the frequent ones.
        """
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_alpha = np.asarray(pc.match_substring_regex(words, f"^[{_LETTERS}]+$"))
        alpha_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        cache_indices[np.concatenate([alpha_misses, other_misses])] = len(
            self._words
        ) + np.arange(np.sum(cache_indices < 0))
        alpha_misses = words.take(alpha_misses)
        other_misses = words.take(other_misses)
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_plain(alpha_misses),
                self._encode_each(other_misses),
            ]
        )
        self._words = pa.concat_arrays([self._words, alpha_misses, other_misses])[
            :_WORD_CACHE_SIZE
        ]
        self._ids = ids[:_WORD_CACHE_SIZE]
        return ids.take(cache_indices)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Batch-encode alphabetic words directly with the model, splitting on end-of-word ids."""
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        lines = pc.binary_join(
            arrays.to_list_array(words, batch_offsets), " "
        ).to_pylist() or [""]
        normalized_lines = (line.translate(self._rules.spelling) for line in lines)
        ids = np.concatenate(
            [_encode_text(self._model_alone, line) for line in normalized_lines]
        )
        return arrays.to_list_array(
            ids, np.append(0, np.flatnonzero(self._rules.ends_word[ids]) + 1)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = [_encode_text(self._tokenizer, text) for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.fromiter(encoding.ids, np.int32, len(encoding))


def _insert_space_before_punctuation(texts: pa.Array) -> pa.Array:
    """Separate full stops and commas from a preceding ASCII letter to raise the cache hit rate."""
    data, offsets = arrays.unpack_binary(texts)
    positions = 1 + np.flatnonzero(
        np.logical_or.reduce([data[1:] == byte for byte in _SPLIT_PUNCTUATION])
    )
    previous_lower = data[positions - 1] | 0x20
    positions = positions[(previous_lower >= ord("a")) & (previous_lower <= ord("z"))]
    spaced = np.insert(data, positions, ord(" "))
    return arrays.pack_binary(
        spaced, offsets + np.searchsorted(positions, offsets)
    ).view(pa.string())
