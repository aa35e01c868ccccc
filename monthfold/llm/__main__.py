"""Run one corpus operator on a Parquet table: `python -m monthfold.llm --help`."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from monthfold.llm import bpe, chat, extraction, licenses, packing, quality, toxicity
from monthfold.llm.clustering import cluster_vectors
from monthfold.llm.embedding_dedup import find_embedding_duplicates
from monthfold.llm.jaccard_join import drop_near_duplicates
from monthfold.llm.lm_scoring import score_documents
from monthfold.llm.neighbours import search_neighbours
from monthfold.llm.prefix_trie import NODE_KEY, build_prefix_trie
from monthfold.session import build_session
from monthfold.sources.scratch import scratch_scope

# Maps each command to its help text and additional required option, if any.
_COMMANDS = {
    "extract": ("add the main text of each page's html", None),
    "quality": ("drop the documents that a quality rule rejects", None),
    "toxicity": (
        "drop toxic documents, learning from labels on some of them",
        "--labels",
    ),
    "dedup": ("keep one document of each class of near copies", None),
    "dedup-vectors": ("give each vector its class of near copies", None),
    "neighbours": (
        "find each query's 20 vectors with the largest inner product",
        "--queries",
    ),
    "cluster": ("assign each vector of 64 components to one of 16 centroids", None),
    "trie": (
        "list the openings that conversations share, and what sharing saves",
        None,
    ),
    "licenses": ("give each file the licence that it declares or inherits", None),
    "score": ("score each document against the trigrams of all others", None),
    "chats": ("write conversations as canonical JSON", "--tools"),
    "encode": ("add the token ids of each document", "--tokenizer"),
    "pack": ("pack the documents into sequences of 2048 tokens", "--tokenizer"),
}
_OPTIONS = {
    "--labels": "Parquet table of doc_id and toxic",
    "--queries": "Parquet table of vec_id and embedding",
    "--tools": "local JSON file that maps each tool's name to the schema of its arguments",
    "--tokenizer": "local file of a byte-level BPE tokenizer",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    df = build_session(args.master).read.parquet(args.input)
    with scratch_scope():
        _run_command(df, args).write.parquet(args.output)


def _run_command(df: DataFrame, args: Namespace) -> DataFrame:
    match args.command:
        case "extract":
            return extraction.extract_main_text(
                df, extraction.train_block_classifier(df)
            )
        case "quality":
            return quality.drop_low_quality(df)
        case "toxicity":
            labels_df = df.sparkSession.read.parquet(args.labels)
            return toxicity.drop_toxic(df, toxicity.train_toxicity(df, labels_df))
        case "dedup":
            return drop_near_duplicates(df)
        case "dedup-vectors":
            return find_embedding_duplicates(df)
        case "neighbours":
            return search_neighbours(
                df, df.sparkSession.read.parquet(args.queries)
            ).neighbours
        case "cluster":
            return cluster_vectors(df).members
        case "trie":
            trie = build_prefix_trie(df)
            return trie.nodes.join(trie.last_turns, NODE_KEY, "left")
        case "licenses":
            return licenses.scan_licenses(df)
        case "score":
            return score_documents(df)
        case "chats":
            return chat.format_chats(
                df, json.loads(Path(args.tools).read_text("utf-8"))
            )
    codec = bpe.BytePairCodec(Path(args.tokenizer).read_text("utf-8"))
    if args.command == "encode":
        return bpe.encode_texts(df, codec)
    return packing.assemble_sequences(
        packing.pack_pieces(packing.split_into_pieces(df, codec))
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="monthfold.llm", description="Prepare a training corpus on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (help_text, option) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if option:
            subparser.add_argument(option, required=True, help=_OPTIONS[option])
    return parser


if __name__ == "__main__":
    main()
