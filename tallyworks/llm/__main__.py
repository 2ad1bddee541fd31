"""Run a corpus operator on a Parquet table and write the result to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyworks.llm import packing, quality, queries, secret_scan, sharding
from tallyworks.llm.corpus import resolve_tokenizer_path
from tallyworks.llm.exact_dedup import drop_exact_duplicates
from tallyworks.llm.jaccard_join import drop_near_duplicates
from tallyworks.llm.line_dedup import remove_shared_lines
from tallyworks.llm.neighbours import nearest_neighbours
from tallyworks.llm.sentence_pieces import decode_ids, encode_texts
from tallyworks.llm.suffix_dedup import remove_repeated_passages
from tallyworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator selected on the command line."""
    args = build_parser().parse_args(argv)
    df = build_session().read.parquet(args.input)
    if args.operator == "shard":
        sharding.write_shards(df, args.output, args.max_bytes)
    else:
        _apply_operator(df, args).write.parquet(args.output)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per operator."""
    parser = ArgumentParser(prog="tallyworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="operator", required=True)

    def add_operator(name: str, help_text: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("--input", required=True, help="Parquet table")
        subparser.add_argument("--output", required=True, help="new folder")
        return subparser

    shard_parser = add_operator(
        "shard", "write files that each stay within a byte limit"
    )
    shard_parser.add_argument("--max-bytes", type=int, default=sharding.MAX_SHARD_BYTES)
    for name, help_text in (
        ("encode", "turn texts into ids"),
        ("decode", "turn ids into texts"),
    ):
        add_operator(name, help_text).add_argument(
            "--model", help="SentencePiece model file"
        )
    quality_parser = add_operator(
        "quality", "keep the documents that are likely to be good"
    )
    quality_parser.add_argument(
        "--labels", required=True, help="Parquet table of doc_id and quality"
    )
    quality_parser.add_argument(
        "--threshold", type=float, default=quality.QUALITY_THRESHOLD
    )
    secrets_parser = add_operator("secrets", "mask credentials")
    secrets_parser.add_argument("--reviewed", help="Parquet table of labelled findings")
    knn_parser = add_operator("neighbours", "find the nearest embeddings")
    knn_parser.add_argument(
        "--queries", required=True, help="Parquet table of vec_id and embedding"
    )
    knn_parser.add_argument("--count", type=int, default=5)
    passages_parser = add_operator(
        "passages", "remove passages that an earlier document holds"
    )
    passages_parser.add_argument("--min-bytes", type=int, default=50)
    add_operator("copies", "keep one of each group of identical texts")
    near_dedup_parser = add_operator(
        "near-copies", "keep one of each group of similar texts"
    )
    near_dedup_parser.add_argument("--percent", type=int, default=80)
    pack_parser = add_operator("pack", "pack the tokens into padded sequences")
    pack_parser.add_argument("--tokenizer", help="file of the tokenizers library")
    pack_parser.add_argument("--window", type=int, default=packing.CONTEXT_WINDOW)
    pack_parser.add_argument(
        "--end-id", type=int, default=queries.END_OF_DOCUMENT_ID, help="also pads"
    )
    add_operator("lines", "remove blocks of lines that an earlier document holds")
    return parser


def _apply_operator(df: DataFrame, args: Namespace) -> DataFrame:
    read_parquet = df.sparkSession.read.parquet
    match args.operator:
        case "encode" | "decode":
            convert = encode_texts if args.operator == "encode" else decode_ids
            return convert(
                df, args.model or resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)
            )
        case "quality":
            model = quality.train_quality_model(df, read_parquet(args.labels))
            return quality.drop_low_quality(df, model, args.threshold)
        case "secrets":
            model = secret_scan.train_secret_model(
                df, args.reviewed and read_parquet(args.reviewed)
            )
            return secret_scan.redact_secrets(df, model)
        case "neighbours":
            return nearest_neighbours(df, read_parquet(args.queries), args.count)
        case "passages":
            return remove_repeated_passages(df, args.min_bytes)
        case "copies":
            return drop_exact_duplicates(df)
        case "near-copies":
            return drop_near_duplicates(df, percent=args.percent)
        case "pack":
            tokenizer_path = args.tokenizer or resolve_tokenizer_path(
                queries.PACKING_TOKENIZER
            )
            return packing.pack_documents(
                df, tokenizer_path, args.end_id, args.end_id, args.window
            )
        case _:
            return remove_shared_lines(df)


if __name__ == "__main__":
    main()
