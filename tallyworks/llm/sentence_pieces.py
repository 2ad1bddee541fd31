"""Shuffle-free SentencePiece encoding and decoding of a corpus.

With ``verify``, every Arrow batch is checked against the sentencepiece library and the job fails
on the first mismatch. Verification dominates the runtime, so disable it once a model is trusted.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from tallyworks.llm import arrays
from tallyworks.llm.corpus import doc_id, valid_utf8_text
from tallyworks.llm.piece_model import PieceModel

_SLICE_BYTES = 8 << 20
# Detects unsupported models: it encodes differently if a model normalises, trims or is not BPE.
_PROBE = "  Unbelievably \uff21\ufb01 na\u0131\u0308ve\ttokenizers,   1234\n\U0001f980 "


def encode_texts(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = False,
    add_eos: bool = True,
    decode: bool = False,
    verify: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, plus ``decoded`` text if ``decode`` is set.

    Null and empty texts produce only the requested BOS and EOS ids. Invalid UTF-8 is replaced with
    U+FFFD. Rows are processed independently, so duplicate rows and null ids pass through. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    proto, model = _load_model(model_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=proto)
        prefix = [processor.bos_id()] * add_bos
        suffix = [processor.eos_id()] * add_eos
        for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
            ids = _encode_batch(
                model, processor, batch["text"].cast(pa.string()), verify
            )
            result = {
                "doc_id": batch["doc_id"],
                "ids": arrays.add_prefix_suffix(ids, prefix, suffix),
            }
            if decode:
                result["decoded"] = _decode_batch(
                    model, processor, result["ids"], verify
                )
            yield pa.record_batch(result)

    schema = "doc_id long, ids array<int>" + ", decoded string" * decode
    return docs.select(doc_id(), valid_utf8_text().alias("text")).mapInArrow(
        encode_partition, schema
    )


def decode_ids(encoded: DataFrame, model_path: str, verify: bool = True) -> DataFrame:
    """Decode each row's token ``ids`` and return ``doc_id`` and ``decoded``.

    Null arrays decode to an empty string and null elements are skipped. An out-of-vocabulary id
    fails the job.
    """
    proto, model = _load_model(model_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=proto)
        for batch in arrays.slice_batches(batches, "ids", _SLICE_BYTES // 4):
            texts = _decode_batch(model, processor, batch["ids"], verify)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": texts})

    ids = coalesce(array_compact(col("ids").cast("array<int>")), array()).alias("ids")
    return encoded.select(doc_id(), ids).mapInArrow(
        decode_partition, "doc_id long, decoded string"
    )


def _load_model(path: str) -> tuple[bytes, PieceModel]:
    """Load and validate a model on the driver, so executors do not need a copy of the file."""
    proto = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=proto)
    model = PieceModel(processor)
    if model.encode(pa.array([_PROBE])).to_pylist() != processor.encode([_PROBE]):
        raise ValueError(f"{path} is not a merge-type model that leaves text unchanged")
    return proto, model


def _encode_batch(
    model: PieceModel, processor: SentencePieceProcessor, texts: pa.Array, verify: bool
):
    ids = model.encode(texts)
    for text, row_ids in zip(texts, ids) if verify else ():
        if not np.array_equal(processor.encode_as_numpy(text.as_py()), row_ids.values):
            raise ValueError(
                f"The sentencepiece library disagrees on {text.as_py()[:80]!r}"
            )
    return ids


def _decode_batch(
    model: PieceModel, processor: SentencePieceProcessor, ids: pa.Array, verify: bool
):
    texts = model.decode(ids)
    for text, row_ids in zip(texts, ids) if verify else ():
        if processor.decode(row_ids.values.to_numpy()) != text.as_py():
            raise ValueError(
                f"The sentencepiece library disagrees on {row_ids.as_py()[:80]}"
            )
    return texts
