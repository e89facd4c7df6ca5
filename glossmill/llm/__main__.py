"""Run one training-data operator on a table or directory, writing to a new directory."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from glossmill.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    reply_trees,
    token_counts,
    token_shards,
    top_k,
    warc,
)
from glossmill.session import build_session

Options = argparse.Namespace


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _run_count_tokens(docs: DataFrame, options: Options) -> None:
    """Count each document's tokens using a SentencePiece model."""
    piece_scores = token_counts.read_piece_scores(options.tokenizer)
    token_counts.count_tokens(docs, piece_scores).write.parquet(options.output)


def _run_encode(docs: DataFrame, options: Options) -> None:
    """Encode each document with a byte-level BPE tokenizer."""
    bpe.encode_texts(docs, options.tokenizer).write.parquet(options.output)


def _run_decode(encoded: DataFrame, options: Options) -> None:
    """Decode the token ids written by `encode` back into text."""
    bpe.decode_ids(encoded, options.tokenizer).drop("ids").write.parquet(options.output)


def _run_write_shards(docs: DataFrame, options: Options) -> None:
    """Tokenize the documents and write them as binary token shards."""
    token_shards.write_token_shards(
        docs, options.output, options.tokenizer, options.end_id
    )


def _run_read_shards(documents: DataFrame, options: Options) -> None:
    """Convert a directory of token shards to a Parquet table of documents."""
    documents.write.parquet(options.output)


def _run_pack(docs: DataFrame, options: Options) -> None:
    """Pack the documents into training sequences."""
    limits = packing.SequenceLimits(*options.limits)
    sequences = packing.pack_sequences(
        docs, options.tokenizer, options.end_id, limits, options.prompt_column
    )
    sequences.write.parquet(options.output)


def _run_language_id(docs: DataFrame, options: Options) -> None:
    """Train a language classifier on documents with a `lang` label, then classify all documents."""
    model = language_id.train_language_model(docs)
    language_id.identify_languages(docs, model).write.parquet(options.output)


def _run_exact_dedup(docs: DataFrame, options: Options) -> None:
    """Remove exact duplicates, keeping one document per distinct text."""
    exact_dedup.drop_copies(docs).write.parquet(options.output)


def _run_near_dedup(docs: DataFrame, options: Options) -> None:
    """Remove near-duplicates, keeping one document per cluster."""
    jaccard_join.drop_near_duplicates(docs, threshold=options.threshold).write.parquet(
        options.output
    )


def _run_format_chats(messages: DataFrame, options: Options) -> None:
    """Format the best branches of reply trees."""
    reply_trees.format_reply_trees(messages, options.branches).write.parquet(
        options.output
    )


def _run_format_turns(turns: DataFrame, options: Options) -> None:
    """Format conversations that are given as numbered turns."""
    reply_trees.format_reply_chains(turns).write.parquet(options.output)


def _run_search(embeddings: DataFrame, options: Options) -> None:
    """Find the top-k embeddings by inner product for each query."""
    queries, candidates = (
        df.select("vec_id", top_k.quantize("embedding", options.scale).alias("vector"))
        for df in (_read_parquet(embeddings.sparkSession, options.queries), embeddings)
    )
    hits = top_k.top_inner_products(
        queries, candidates, options.k, options.exclude_own_id
    )
    hits.write.parquet(options.output)


def _archive(pages: DataFrame, options: Options) -> None:
    """Write pages as WARC files."""
    warc.write_archives(pages, options.output)


def _run_read_archives(records: DataFrame, options: Options) -> None:
    """Validate the records in a directory of WARC files and write them as a Parquet table."""
    records.write.parquet(options.output)


def _build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="glossmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[DataFrame, Options], None],
        reader: Callable[[SparkSession, str], DataFrame] = _read_parquet,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "input", help="the Parquet table or folder of files to read"
        )
        subparser.add_argument("output", help="the new folder to write")
        subparser.set_defaults(run=handler, read=reader)
        return subparser

    shard = add_command("shard", _run_write_shards)
    pack = add_command("pack", _run_pack)
    encode = add_command("encode", _run_encode)
    decode = add_command("decode", _run_decode)
    for cmd in (
        add_command("count-tokens", _run_count_tokens),
        encode,
        decode,
        shard,
        pack,
    ):
        cmd.add_argument("--tokenizer", required=True, help="the tokenizer's file")
    for cmd in (shard, pack):
        cmd.add_argument(
            "--end-id", type=int, required=True, help="the id that ends a document"
        )
    pack.add_argument(
        "--limits",
        type=int,
        nargs=3,
        default=(),
        metavar=packing.SequenceLimits._fields,
    )
    pack.add_argument("--prompt-column", help="a column of text that bears no loss")
    add_command("languages", _run_language_id)
    add_command("drop-copies", _run_exact_dedup)
    near_dedup = add_command("drop-near-copies", _run_near_dedup)
    near_dedup.add_argument(
        "--threshold", type=float, default=0.8, help="the least Jaccard similarity"
    )
    chats = add_command("format-chats", _run_format_chats)
    chats.add_argument(
        "--branches", type=int, default=1, help="the paths to take from each tree"
    )
    add_command("format-turns", _run_format_turns)
    search = add_command("search", _run_search)
    search.add_argument(
        "--queries", required=True, help="a table of vec_id and embedding"
    )
    search.add_argument("--k", type=int, default=10, help="the results per query")
    search.add_argument(
        "--scale", type=int, default=1024, help="the factor before rounding down"
    )
    search.add_argument(
        "--exclude-own-id", action="store_true", help="skip a query's own vec_id"
    )
    add_command("archive", _archive)
    add_command("read-archives", _run_read_archives, warc.read_archives)
    add_command("read-shards", _run_read_shards, token_shards.read_token_shards)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_argument_parser().parse_args(arguments)
    options.run(options.read(build_session(), options.input), options)


if __name__ == "__main__":
    main()
