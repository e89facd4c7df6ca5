"""Jobs that train models on a corpus and apply them. Each takes (spark, corpus_dir).

Every model is saved and reloaded before use. Models and held-out scores are written to
`output_dir`, which defaults to a scratch folder kept for the lifetime of the application. A job
given a `model_dir` loads its models from there and skips training.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from glossmill.functions import brackets, text
from glossmill.jobs.folders import JobFolders
from glossmill.jobs.linking import write_mention_lists
from glossmill.learning import parser
from glossmill.learning.chart import MAX_CHART_TOKENS
from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.plans.concurrency import run_in_parallel
from glossmill.plans.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)
from glossmill.sources import records
from glossmill.sources.commits import CommitLog
from glossmill.sources.corpus import Corpus
from glossmill.sources.quarantine import get_rejected_records
from glossmill.sources.records import SENTENCE_KEY

HELD_OUT_FROM = datetime(2024, 3, 15, tzinfo=UTC)


def _train_and_reload_parser(trees: DataFrame, output_dir: str) -> parser.LearnedParser:
    parser.LearnedParser.train(trees).save(f"{output_dir}/model")
    return parser.LearnedParser.load(trees.sparkSession, f"{output_dir}/model")


def parse_with_learned_grammar(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a grammar on the corpus trees and parse the tagged sentences with no matching tree.

    `made_by` is `grammar` for a full derivation, otherwise `fragments` or `pieces`.
    """
    corpus = Corpus(spark, corpus_dir)
    trees = materialize(corpus.trees().select("sent_id", "parse"))
    model = _train_and_reload_parser(trees, output_dir or create_scratch_folder(spark))
    unparsed = (
        corpus.chunk_inputs()
        .select("sent_id", "words", "pos")
        .join(trees.hint("merge"), "sent_id", "left")
        .filter(
            (size("words") > 0)
            & ~brackets.matches_tokens("parse", "words").eqNullSafe(True)
        )
        .select(
            "sent_id",
            *(
                brackets.to_leaf_words(column).alias(column)
                for column in ("words", "pos")
            ),
        )
    )
    parsed = model.parse(unparsed).withColumnRenamed("predicted_parse", "parse")
    return parsed.select("sent_id", "parse", "made_by")
