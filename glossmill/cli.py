"""Annotate a corpus with Spark: run a batch job on an input folder, or save a query result."""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from glossmill.jobs import line_jobs, linking, parsing
from glossmill.jobs import queries as job_queries
from glossmill.jobs.annotate import CorpusAnnotation
from glossmill.learning import held_out
from glossmill.learning import queries as learning_queries
from glossmill.learning.saved_models import SavedModels
from glossmill.learning.token_models import ChunkModel
from glossmill.linking import queries as linking_queries
from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.linking.linker import choose_by_mean
from glossmill.operators import queries as operator_queries
from glossmill.operators.external_parser import ParserCommand
from glossmill.operators.tagging import RuleTagger
from glossmill.reports import queries as report_queries
from glossmill.session import build_session
from glossmill.sources.corpus import Corpus
from glossmill.sources.quarantine import ErrorPolicy
from glossmill.sources.record_files import read_batches
from glossmill.sources.records import TOKENS

QUERIES = {
    name: function
    for module in (
        job_queries,
        operator_queries,
        linking_queries,
        report_queries,
        learning_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _tag(spark: SparkSession, options: argparse.Namespace) -> None:
    """Generate part-of-speech tags, entity tags and lemmas from sentence files."""
    corpus = Corpus(spark, options.corpus)
    if options.models:
        tagger = SavedModels(corpus, options.models).tagger()
    else:
        tagger = RuleTagger.from_corpus(corpus)
    line_jobs.tag_files(
        spark,
        options.input,
        options.output,
        tagger,
        options.read_tasks,
        options.tasks,
        options.errors,
    )


def _chunk(spark: SparkSession, options: argparse.Namespace) -> None:
    """Generate chunk tags from files of tagged sentences."""
    chunker = (
        held_out.load(ChunkModel(), spark, options.models) if options.models else None
    )
    line_jobs.chunk_files(
        spark, options.input, options.output, options.tasks, chunker, options.errors
    )


def _build_parser_command(
    spark: SparkSession, options: argparse.Namespace
) -> ParserCommand:
    if options.parser is None:
        return ParserCommand.dry_run(spark)
    arguments = shlex.split(options.parser)
    return ParserCommand(
        arguments,
        options.file,
        options.archive,
        options.time_limit,
        folder=options.parser_folder,
    )


def _parse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse token files with an external parser."""
    parser = _build_parser_command(spark, options)
    parsing.parse_files(
        spark, options.input, options.output, parser, options.tasks, options.errors
    )


def _parse_batches(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse token files in batch_id=n partitions, skipping batches completed by earlier runs."""
    job = parsing.ResumableParse(
        spark, options.output, _build_parser_command(spark, options)
    )
    job.run(read_batches(spark, options.input, TOKENS), options.waves)
    job.summary().groupBy().sum("n_parsed", "n_failed", "n_rejected").show()


def _dependencies(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert parse files to typed dependencies."""
    grammar = (
        Corpus(spark, options.corpus).table("grammar_rules") if options.corpus else None
    )
    line_jobs.convert_dependency_files(
        spark, options.input, options.output, grammar, options.tasks, options.errors
    )


def _link(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run entity linking on the documents listed in the input manifests."""
    corpus = Corpus(spark, options.corpus)
    encyclopedia = Encyclopedia.from_corpus(corpus, options.indexes)
    chooser = choose_by_mean
    if options.models:
        chooser = SavedModels(corpus, options.models).chooser(encyclopedia)
    folders = (options.input, options.documents, options.output)
    settings = (options.tasks, chooser, options.errors)
    linking.link_files(
        spark, *folders, encyclopedia, *settings, misspelt=bool(options.models)
    )


def _annotate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run or resume all stages over a corpus folder, and show their row counts."""
    corpus = Corpus(spark, options.input)
    models = SavedModels(corpus, options.models) if options.models else None
    parser = _build_parser_command(spark, options) if options.parser else None
    annotation = CorpusAnnotation(corpus, options.output, models, parser)
    annotation.run()
    annotation.report().show()
    print(f"The annotated sentences are in {annotation.folders('annotated').table}")


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the models for tag, chunk and link on a corpus folder's hand-labelled sentences."""
    SavedModels(Corpus(spark, options.input), options.output).train_all()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a corpus folder and write its rows to `result` as Parquet."""
    query = QUERIES[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    query_kwargs = {"output_dir": options.output} if accepts_output_dir else {}
    query(spark, options.input, **query_kwargs).write.parquet(
        f"{options.output}/result"
    )


def _build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="glossmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument("output", help="the folder to write")
        subparser.set_defaults(run=handler)
        return subparser

    def add_file_job(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--tasks", type=int, help="number of tasks (default: Spark decides)"
        )
        subparser.add_argument(
            "--errors",
            type=ErrorPolicy,
            default=ErrorPolicy.QUARANTINE,
            help="what bad input does: fail, drop or quarantine (default)",
        )
        return subparser

    tag = add_file_job("tag", _tag)
    chunk = add_file_job("chunk", _chunk)
    link = add_file_job("link", _link)
    for command in (tag, link):
        command.add_argument(
            "--corpus",
            required=True,
            help="the folder with the lexicon and other tables",
        )
    annotate = add_command("annotate", _annotate)
    for command in (tag, chunk, link, annotate):
        command.add_argument(
            "--models", help="the output of `train`, to use instead of rules"
        )
    tag.add_argument(
        "--read-tasks", type=int, help="number of tasks that validate lines"
    )
    link.add_argument(
        "--documents", required=True, help="the folder that manifest paths start from"
    )
    link.add_argument(
        "--indexes", help="a folder in which to keep the encyclopedia's indexes"
    )

    parse = add_file_job("parse", _parse)
    parse_batches = add_command("parse-batches", _parse_batches)
    for command in (parse, parse_batches, annotate):
        command.add_argument("--parser", help="the external parser's command line")
        command.add_argument(
            "--file", action="append", default=[], help="a file for every worker"
        )
        command.add_argument(
            "--archive", action="append", default=[], help="path#folder to unpack"
        )
        command.add_argument(
            "--time-limit", type=float, default=600, help="seconds without a parse"
        )
        command.add_argument(
            "--parser-folder", default=".", help="the unpacked folder to start it in"
        )
    parse_batches.add_argument(
        "--waves", type=int, default=10, help="how often to commit"
    )

    add_file_job("dependencies", _dependencies).add_argument(
        "--corpus",
        help="the folder with grammar_rules (default: the built-in English grammar)",
    )
    add_command("train", _train)
    add_command("query", _query).add_argument(
        "--name", required=True, choices=sorted(QUERIES)
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_argument_parser().parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("glossmill").setLevel(logging.INFO)
    options.run(build_session(), options)
