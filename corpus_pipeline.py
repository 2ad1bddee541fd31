"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage but the last preserves the input schema, including extra columns. Null text is treated as
empty, rows with a null id get no special handling, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.corpus import read_corpus_table, materialize_parquet
from tallyworks.llm.exact_dedup import drop_exact_duplicates
from tallyworks.llm.jaccard_join import drop_near_duplicates
from tallyworks.llm.quality import drop_low_quality
from tallyworks.llm.queries import build_packed_pieces, build_quality_model
from tallyworks.llm.secret_scan import redact_secrets, train_secret_model
from tallyworks.workspace import new_folder_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7. Keep all if there are no negative labels."""
    return drop_low_quality(docs, build_quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, including duplicate rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts with no words are never clustered."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs, train_secret_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of length 2,048. Empty text yields only its EOS token."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    output_dir = new_folder_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
