"""Queries that run each operator on a full table in a directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from tallyworks.llm import packing, quality, secret_scan
from tallyworks.llm.corpus import (
    read_corpus_table,
    resolve_tokenizer_path,
    text_or_empty,
)
from tallyworks.llm.exact_dedup import find_exact_duplicates
from tallyworks.llm.jaccard_join import jaccard_components
from tallyworks.llm.line_dedup import remove_shared_lines
from tallyworks.llm.neighbours import nearest_neighbours
from tallyworks.llm.sentence_pieces import encode_texts
from tallyworks.llm.sharding import write_shards
from tallyworks.llm.suffix_dedup import remove_repeated_passages
from tallyworks.workspace import checkpoint_dataframe, new_folder_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_STRIDE = 50


def hash_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write shards of at most 64 MiB of text and return each document's shard and byte size."""
    docs = read_corpus_table(spark, tables, "documents")
    sharded_df = write_shards(docs, new_folder_path(spark, "shards"))
    text_bytes = octet_length(text_or_empty()).cast("long")
    return sharded_df.select("doc_id", "shard", text_bytes.alias("n_bytes"))


def sentencepiece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each text with an EOS token, decode it, and return SHA-256 digests of both results."""
    docs = read_corpus_table(spark, tables, "documents")
    ids_string = array_join(col("ids").cast("array<string>"), " ")
    return encode_texts(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document and flag those held out from training."""
    docs = read_corpus_table(spark, tables, "documents")
    scored_df = quality.score_quality(docs, build_quality_model(docs, tables))
    return scored_df.select(
        "doc_id", quality.is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's scored credential candidates and its text with secrets redacted."""
    docs = read_corpus_table(spark, tables, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.train_secret_model(docs))


def forest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector id, searching all embeddings."""
    vectors = read_corpus_table(spark, tables, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0), k=5
    )


def suffix_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarise each result."""
    deduped_df = remove_repeated_passages(read_corpus_table(spark, tables, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    docs = read_corpus_table(spark, tables, "documents")
    return find_exact_duplicates(docs, keep_largest=True).drop("row_key")


def jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_corpus_table(spark, tables, "documents")).drop(
        "row_key"
    )


def sequence_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return build_packed_pieces(read_corpus_table(spark, tables, "documents"))


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove blocks of lines that also occur in an earlier document."""
    return remove_shared_lines(read_corpus_table(spark, tables, "documents"))


def build_quality_model(docs: DataFrame, tables: str) -> quality.QualityModel:
    """Train a quality model on the documents and the labels table, excluding held-out labels."""
    labels = read_corpus_table(docs.sparkSession, tables, "labels")
    return quality.train_quality_model(docs, labels.filter(~quality.is_held_out()))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack the documents into sequences, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksummed_df = checkpoint_dataframe(_with_checksum(pieces))
    layout = packing.plan_layout(checksummed_df)
    if layout.cuts_pieces:
        return _with_checksum(
            packing.place_pieces(checkpoint_dataframe(pieces), layout)
        )
    return packing.place_pieces(checksummed_df, layout)


def _with_checksum(pieces: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        *(checksum if name == "ids" else name for name in pieces.columns)
    )
