"""A vectorised SentencePiece BPE tokenizer that encodes and decodes Arrow columns."""

import heapq
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyworks.llm import arrays

SPACE_MARKER = "\u2581"

# Words up to this many characters are merged in one vectorised batch; longer ones use a heap each.
_LOCKSTEP_CHARACTERS = 48
_SPANS_TWO_WORDS = re.compile("[^ ] ")
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A BPE model with byte fallback that escapes spaces and applies no other normalisation.

    A *symbol* is a piece id or, for an out-of-vocabulary character, its code point plus the
    vocabulary size. Encoding tracks merge candidates (adjacent symbols that form a piece) and
    merges the highest-scoring pair, leftmost on ties, until none remain. No piece spans two words,
    so each distinct word in a column is encoded only once.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self.size = processor.get_piece_size()
        raw_pieces = processor.id_to_piece(list(range(self.size)))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        special_ids = {
            id_
            for id_ in range(self.size)
            if any(check(id_) for check in special_checks)
        }
        texts = [piece.replace(SPACE_MARKER, " ") for piece in raw_pieces]
        vocab = {text: id_ for id_, text in enumerate(texts) if id_ not in special_ids}
        if len(set(self.byte_ids)) < 256 or any(map(_SPANS_TWO_WORDS.search, vocab)):
            raise ValueError(
                "The model must have byte fallback and no piece that spans two words"
            )

        surfaces = [text.encode() for text in texts]
        for id_ in special_ids:
            surfaces[id_] = processor.decode([id_]).encode()
        for byte, id_ in enumerate(self.byte_ids):
            surfaces[id_] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())
        self.is_silent = np.array([not surface for surface in surfaces])
        self.opens_word = np.array(
            [piece.startswith(SPACE_MARKER) for piece in raw_pieces]
        )

        symbols = {
            char: self.size + ord(char) for text in vocab for char in text
        } | vocab
        self.letters = np.array(
            [(ord(t), id_) for t, id_ in vocab.items() if len(t) == 1]
        ).T
        merges = {
            symbols[text[:split]] << 32 | symbols[text[split:]]: id_
            for text, id_ in vocab.items()
            for split in range(1, len(text))
            if text[:split] in symbols and text[split:] in symbols
        }
        # The last entries of `merged` and `scores` are sentinels for pairs that cannot be merged.
        self.pairs = pd.Index(list(merges))
        self.merged = np.array([*merges.values(), -1], np.int32)
        self.scores = np.array(
            [*processor.get_score(list(range(self.size))), -np.inf], np.float32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARKER, " "), " "
        )
        data, text_offsets = arrays.unpack_binary(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.pack_binary(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary.cast(pa.string()))
        return arrays.concat_lists(
            ids.take(words.indices), np.searchsorted(word_offsets, text_offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing every invalid UTF-8 byte with U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        token_offsets = arrays.lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        data, byte_offsets = arrays.unpack_binary(self.surfaces.take(flat_ids))
        texts = []
        for start, end in zip(token_offsets[:-1].tolist(), token_offsets[1:].tolist()):
            while start < end and self.is_silent[flat_ids[start]]:
                start += 1
            has_prefix_space = start < end and self.opens_word[flat_ids[start]]
            content = data[
                byte_offsets[start] + has_prefix_space : byte_offsets[end]
            ].tobytes()
            try:
                texts.append(content.decode())
            except UnicodeDecodeError:
                escaped = content.decode(errors="surrogateescape")
                texts.append(_UNDECODED_BYTE.sub("\ufffd", escaped))
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        text = arrays.unpack_binary(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        max_code_point = max(code_points.max(initial=0), self.letters[0].max())
        symbol_lookup = self.size + np.arange(max_code_point + 1, dtype=np.int32)
        symbol_lookup[self.letters[0]] = self.letters[1]
        symbols = symbol_lookup[code_points]
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        long_words = np.flatnonzero(lengths > _LOCKSTEP_CHARACTERS)
        self._merge_in_lockstep(symbols, starts, lengths)
        for word in long_words:
            merged = self._merge_by_heap(
                symbols[starts[word] : starts[word] + lengths[word]]
            )
            symbols[starts[word] : starts[word] + len(merged)], lengths[word] = (
                merged,
                len(merged),
            )
        return self._spell_out(
            symbols[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged piece id for each symbol pair, or -1 if it cannot be merged."""
        keys = left.astype(np.int64) << 32 | right
        return self.merged[self.pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def _merge_in_lockstep(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Apply BPE merges to all short words at once, updating symbols and lengths in place.

        Words of equal length form the rows of a matrix, padded with -1 on both sides. A merge
        shortens a word by one symbol, so it moves into the batch for the next shorter length.
        """
        max_length = min(lengths.max(initial=0), _LOCKSTEP_CHARACTERS)
        words = np.empty(0, np.int64)
        rows = np.empty((0, max_length + 2), np.int32)
        candidates = np.empty((0, max_length + 1), np.int32)
        for length in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == length)
            new_rows = np.full((len(new_words), length + 2), -1, np.int32)
            new_rows[:, 1:-1] = symbols[starts[new_words, None] + np.arange(length)]
            words = np.concatenate([words, new_words])
            rows = np.concatenate([rows, new_rows])
            candidates = np.concatenate(
                [candidates, self._piece_of(new_rows[:, :-1], new_rows[:, 1:])]
            )
            merge_pos = self.scores[candidates].argmax(axis=1)
            piece = candidates[np.arange(len(words)), merge_pos]
            done = piece < 0
            symbols[starts[words[done], None] + np.arange(length)] = rows[done, 1:-1]
            lengths[words[done]] = length
            words = words[~done]
            rows = rows[~done]
            candidates = candidates[~done]
            merge_pos, piece = merge_pos[~done], piece[~done]
            before_merge = np.arange(length + 1) < merge_pos[:, None]
            row_idx = np.arange(len(words))
            rows = np.where(before_merge, rows[:, :-1], rows[:, 1:])
            candidates = np.where(
                before_merge[:, :-1], candidates[:, :-1], candidates[:, 1:]
            )
            rows[row_idx, merge_pos] = piece
            candidates[row_idx, merge_pos - 1] = self._piece_of(
                rows[row_idx, merge_pos - 1], piece
            )
            candidates[row_idx, merge_pos] = self._piece_of(
                piece, rows[row_idx, merge_pos + 1]
            )

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one long word using a heap of candidates, skipping stale entries."""
        symbols = [-1, *word.tolist(), -1]
        prev_idx = list(range(-1, len(word) + 1))
        next_idx = list(range(1, len(word) + 3))
        heap = []

        def push_candidate(left: int) -> None:
            pair = symbols[left] << 32 | symbols[next_idx[left]]
            if pair in self.pairs:
                piece = self.merged.item(self.pairs.get_loc(pair))
                heapq.heappush(heap, (-self.scores.item(piece), left, pair, piece))

        for left in range(1, len(word)):
            push_candidate(left)
        while heap:
            _, left, pair, piece = heapq.heappop(heap)
            right = next_idx[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = piece, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _spell_out(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply byte fallback, replacing out-of-vocabulary characters with their UTF-8 byte ids."""
        is_oov = symbols >= self.size
        code_points = symbols[is_oov] - self.size
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, token_counts)
        ids[np.repeat(is_oov, token_counts)] = self.byte_ids[utf8_bytes]
        return arrays.to_list_array(
            ids, arrays.lengths_to_offsets(token_counts)[offsets]
        )
