"""Secret scanning: broad regexes find candidates and a random forest filters false positives."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    left,
    lit,
    make_valid_utf8,
    right,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyworks.llm import arrays
from tallyworks.llm import secret_features as features
from tallyworks.llm.corpus import (
    doc_id,
    unique_column_name,
    valid_utf8_text,
    text_or_empty,
)
from tallyworks.llm.random_forest import RandomForest, fit_random_forest
from tallyworks.llm.secret_features import FeatureExtractor, Finding
from tallyworks.llm.starter_findings import CODE_WORDS, generate_synthetic_findings

REDACTION_MASK = "[SECRET]"
SECRET_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000
DICTIONARY_SIZE = 20_000

_FINDING_SCHEMA = (
    "struct<start: long, end: long, rule: string, score: double, is_secret: boolean>"
)
_SCAN_SCHEMA = f"findings array<{_FINDING_SCHEMA}>, redacted string"
_SLICE_BYTES = 16 << 20
_LOWERCASE_TABLE = bytes(
    ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
    for byte in range(256)
)


@dataclass(frozen=True)
class SecretModel:
    """Classifies candidates as real credentials or false positives."""

    describer: FeatureExtractor
    forest: RandomForest

    def scores(self, findings: list[Finding]) -> np.ndarray:
        """Return the probability that each finding is a secret."""
        if not findings:
            return np.empty(0)
        return self.forest.probabilities(
            np.array([self.describer.describe(f) for f in findings])
        )


def build_corpus_dictionary(docs: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """Return the corpus's ``size`` most frequent ASCII words, excluding those seen only once."""
    counts = docs.select(text_or_empty().cast("binary").alias("text")).mapInArrow(
        _count_words, "word string, count long"
    )
    totals = (
        counts.groupBy("word").agg(F.sum("count").alias("count")).where("count > 1")
    )
    return (
        totals.orderBy(desc("count"), "word").limit(size).toArrow()["word"].to_pylist()
    )


def train_secret_model(
    docs: DataFrame,
    labelled_df: DataFrame | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> SecretModel:
    """Build the dictionary from all documents and fit the forest on labelled findings.

    ``labelled_df`` has columns ``path``, ``before``, ``value``, ``after`` and ``is_secret``. Up to
    ``max_training_rows`` rows are sampled by hash. Null strings are treated as empty and
    unlabelled rows are ignored. Falls back to synthetic findings if there are no labelled rows.
    """
    words = build_corpus_dictionary(docs)
    examples = (
        [] if labelled_df is None else _sample_findings(labelled_df, max_training_rows)
    )
    findings, labels = zip(*(examples or generate_synthetic_findings(words)))
    extractor = FeatureExtractor(
        frozenset(words + CODE_WORDS), features.learn_context_weights(findings, labels)
    )
    feature_matrix = np.array([extractor.describe(finding) for finding in findings])
    return SecretModel(
        extractor, fit_random_forest(feature_matrix, np.array(labels, float))
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = SECRET_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``n_secrets``, ``findings`` and redacted ``text``.

    Each finding has ``start`` and ``end`` character offsets into the input, ``rule``, ``score``
    and ``is_secret``, but never the matched value. ``path_col`` names the column holding the
    document's source path, which may be null or missing. Null text has no findings and stays null.

    Rows are processed independently with no shuffle, so duplicate rows and null ids pass through.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    scanned_df = docs.select(
        doc_id(), "text", _scan_column(docs, model, path_col, threshold).alias("scan")
    )
    secrets = F.filter("scan.findings", lambda finding: finding["is_secret"])
    return scanned_df.select(
        "doc_id",
        F.size("scan.findings").cast("long").alias("n_candidates"),
        F.size(secrets).cast("long").alias("n_secrets"),
        "scan.findings",
        coalesce("scan.redacted", "text").alias("text"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = SECRET_THRESHOLD,
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns.

    If ``n_chars`` is present, it is recomputed for redacted rows.
    """
    redacted_col = unique_column_name(docs, "_redacted")
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    scanned_df = docs.withColumn(
        redacted_col, _scan_column(docs, model, path_col, threshold)["redacted"]
    )
    return scanned_df.withColumns(updates).drop(redacted_col)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
        data, offsets = arrays.unpack_binary(batch["text"])
        letters = np.frombuffer(data.tobytes().translate(_LOWERCASE_TABLE), np.uint8)
        words = pc.ascii_split_whitespace(
            arrays.pack_binary(letters, offsets).view(pa.string())
        ).flatten()
        lengths = pc.binary_length(words).to_numpy()
        in_range = (lengths >= features.SHORTEST_WORD) & (
            lengths <= features.LONGEST_WORD
        )
        yield pa.record_batch(
            pc.value_counts(words.filter(in_range)).flatten(), ["word", "count"]
        )


def _sample_findings(labelled_df: DataFrame, limit: int) -> list[tuple[Finding, bool]]:
    context_len = lit(features.CONTEXT_CHARACTERS)
    cleaned_df = (
        labelled_df.select(*Finding._fields, col("is_secret").cast("boolean"))
        .fillna("")
        .dropna()
        .withColumns(
            {
                "before": right("before", context_len),
                "after": left("after", context_len),
            }
        )
    )
    sample = cleaned_df.orderBy(xxhash64(*cleaned_df.columns)).limit(limit).collect()
    return [(Finding(*fields), is_secret) for *fields, is_secret in sample]


def _scan_column(
    docs: DataFrame, model: SecretModel, path_col: str, threshold: float
) -> Column:
    """Build a struct column of findings and redacted text (null unless a secret is found)."""
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def scan_text(text: str, path: str) -> tuple[list[tuple], str | None]:
        candidates = list(features.find_candidates(text, path))
        scores = model.scores([finding for *_, finding in candidates]).tolist()
        findings = [
            (*match, score, score >= threshold)
            for (*match, _), score in zip(candidates, scores)
        ]
        offsets = [
            pos
            for start, end, *_, is_secret in findings
            if is_secret
            for pos in (start, end)
        ]
        clean_parts = (
            text[start:end]
            for start, end in zip([0, *offsets[1::2]], [*offsets[::2], None])
        )
        return findings, REDACTION_MASK.join(clean_parts) if offsets else None

    @arrow_udf(schema)
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        for row in pc.indices_nonzero(
            features.may_contain_candidates(texts)
        ).to_pylist():
            results[row] = scan_text(texts[row].as_py(), paths[row].as_py() or "")
        return pa.array(results, arrow_type)

    source_path = col(path_col).cast("string") if path_col in docs.columns else lit("")
    # Mark the UDF as nondeterministic so that filters on its result do not evaluate it twice.
    return scan.asNondeterministic()(valid_utf8_text(), make_valid_utf8(source_path))
