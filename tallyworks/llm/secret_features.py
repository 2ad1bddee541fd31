"""Candidate detection and feature extraction for secret scanning."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARACTERS = 48
SHORTEST_WORD, LONGEST_WORD = 4, 20

# Common suffixes of credential names.
_SECRET_NAME_PATTERN = (
    "(?i:key|secret|token|password|passwd|passphrase|pwd|credentials?|auth)"
)
_ASSIGNMENT_PATTERN = (
    _SECRET_NAME_PATTERN + r"""["']?[ \t]{0,8}(?::=|=>|[:=])[ \t]{0,8}["']?"""
)
_PEM_LABEL_PATTERN = "[A-Z ]{0,24}PRIVATE KEY[A-Z ]{0,8}-----"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# An assigned value ends at its closing quote or a separator and never extends into a PEM block.
_VALUE_PATTERN = "|".join(
    rf"{opening}(?:(?!-----BEGIN )[^\s{closing}]){{6,}}+"
    for opening, closing in (('(?<=")', '"'), ("(?<=')", "'"), ("", "\"',;"))
)

# The rules are deliberately broad; the random forest filters out their false positives.
_CANDIDATE_RE = re.compile(
    rf"(?P<private_key>-----BEGIN {_PEM_LABEL_PATTERN}"
    rf"(?:(?:[^-]|-(?!----))*+-----END {_PEM_LABEL_PATTERN}|(?:\s+[A-Za-z0-9+/=]{{16,}})*+))"
    r"|://[^\s:/@]{0,64}:(?P<url_password>[^\s/@]{3,}+)@"
    rf"|{_ASSIGNMENT_PATTERN}(?P<assignment>{_VALUE_PATTERN})"
    rf"|(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}*?(?:[0-9]|[a-z][A-Z]))"
    rf"(?P<opaque>{_TOKEN_CHAR_PATTERN}{{16,}}+(?:\.{_TOKEN_CHAR_PATTERN}{{8,}}+)*+={{0,2}})",
    re.ASCII,
)
# Matches every text that contains a candidate, and runs in linear time over an Arrow column.
_PREFILTER_PATTERN = (
    rf"PRIVATE KEY|://[^ /@]*:|{_ASSIGNMENT_PATTERN}"
    rf"|(?:[0-9]|[a-z][A-Z]){_TOKEN_CHAR_PATTERN}{{7}}|{_TOKEN_CHAR_PATTERN}{{7}}(?:[0-9]|[a-z][A-Z])"
)
_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTERS_RE = re.compile(f"[a-z]{{{SHORTEST_WORD},}}")
_MIN_OCCURRENCES = 8


class Finding(NamedTuple):
    """A candidate ``value`` with its surrounding context and document path."""

    path: str
    before: str
    value: str
    after: str


def may_contain_candidates(texts: pa.Array) -> pa.Array:
    """Return a mask that is False only where ``find_candidates`` is guaranteed to find nothing."""
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN)


def find_candidates(text: str, path: str) -> Iterator[tuple[int, int, str, Finding]]:
    """Yield ``(start, end, rule, finding)`` for each non-overlapping candidate, left to right."""
    for match in _CANDIDATE_RE.finditer(text):
        start, end = match.span(match.lastgroup)
        before = text[max(0, start - CONTEXT_CHARACTERS) : start]
        finding = Finding(
            path, before, text[start:end], text[end : end + CONTEXT_CHARACTERS]
        )
        yield start, end, match.lastgroup, finding


@dataclass(frozen=True)
class FeatureExtractor:
    """Builds feature vectors from a dictionary and learned weights for context and path words."""

    dictionary: frozenset[str]
    hints: dict[tuple[int, str], float]

    def describe(self, finding: Finding) -> list[float]:
        """Return length, character transition, dictionary coverage, path and context features."""
        value = finding.value
        left_context = finding.before.rstrip("\"' \t")
        features = [
            len(value),
            *_char_transition_features(value),
            self._coverage(value),
        ]
        features += [
            left_context.endswith(("=", ":")),
            finding.before.endswith(("'", '"')),
        ]
        for context_id, words in enumerate(_extract_context_words(finding)):
            weights = [self.hints.get((context_id, word), 0.0) for word in words] or [
                0.0
            ]
            features += [min(weights), max(weights)]
        return features

    def _coverage(self, value: str) -> float:
        """Return the fraction of characters in dictionary words, using greedy longest match."""
        covered = 0
        for letters in _LETTERS_RE.findall(value.lower()):
            pos = 0
            while pos < len(letters):
                lengths = range(
                    min(LONGEST_WORD, len(letters) - pos), SHORTEST_WORD - 1, -1
                )
                match_len = next(
                    (n for n in lengths if letters[pos : pos + n] in self.dictionary), 0
                )
                covered, pos = covered + match_len, pos + max(match_len, 1)
        return covered / max(len(value), 1)


def learn_context_weights(
    findings: Sequence[Finding], labels: Sequence[bool]
) -> dict[tuple[int, str], float]:
    """Learn smoothed context word weights, from -1 (only false positives) to 1 (only secrets)."""
    counts, net_counts = Counter(), Counter()
    for finding, is_secret in zip(findings, labels):
        for context_id, words in enumerate(_extract_context_words(finding)):
            for word in set(words):
                counts[context_id, word] += 1
                net_counts[context_id, word] += 1 if is_secret else -1
    frequent_keys = (key for key, count in counts.items() if count >= _MIN_OCCURRENCES)
    return {
        key: net_counts[key] / (counts[key] + _MIN_OCCURRENCES) for key in frequent_keys
    }


def _extract_context_words(finding: Finding) -> tuple[list[str], ...]:
    """Return the path words, the word before the value, the two before that, and the two after."""
    path, before, after = (
        [word.lower() for word in _WORD_RE.findall(text)]
        for text in (finding.path, finding.before, finding.after)
    )
    return path, before[-1:], before[-3:-1], after[:2]


def _char_transition_features(value: str) -> list[float]:
    """Return rates of character class transitions, repeats and ascending runs, plus entropy."""
    char_classes = [
        char.islower() + 2 * char.isupper() + 3 * char.isdigit() for char in value
    ]
    transitions = Counter(zip(char_classes, char_classes[1:]))
    n_pairs = max(len(value) - 1, 1)
    deltas = Counter(ord(right) - ord(left) for left, right in zip(value, value[1:]))
    char_probs = [count / len(value) for count in Counter(value).values()]
    return [
        *(
            transitions[left, right] / n_pairs
            for left in range(4)
            for right in range(4)
        ),
        sum(count for (left, right), count in transitions.items() if left != right)
        / n_pairs,
        deltas[0] / n_pairs,
        deltas[1] / n_pairs,
        -sum(p * math.log2(p) for p in char_probs),
    ]
