"""Synthetic documents for tests."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Null, empty, blank, unusual and very long texts, with normal, duplicate, boundary and null IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "\0" * 70),
    (904, "a" + "\0" * 60 + "b"),
    (905, "Ünï çödé 漢字かな 🦀 ▁x ́İΣ " * 9),
    (906, "one row that the table holds twice, word for word and with the same id"),
    (906, "one row that the table holds twice, word for word and with the same id"),
    (906, "another text under that id"),
    (None, "one row that the table holds twice, word for word and with the same id"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the least id of all"),
    (2**63 - 1, "the least id of all"),
    (907, "x" * 30_000),
    (908, "ab " * 20_000),
    (909, "ab " * 300 + "end"),
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    _key _place _redacted address block bucket count digest ids kept label length lines node piece
    rank row row_key scan score size slot start team
""".split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate a text of random pseudo-words with two or more syllables each."""
    syllables = "an ble co da en fi go hu is jo".split()
    word_ids = (str(10 + rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2), 5
        ).split()
    return " ".join(words)


def assign_doc_ids(rng: random.Random, texts: list[str]) -> list[tuple[int, str]]:
    """Pair the texts with shuffled IDs that do not collide with ``EDGE_CASE_ROWS``."""
    return list(zip(rng.sample(range(1000, 1000 + len(texts)), len(texts)), texts))
