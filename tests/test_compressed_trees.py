"""Tests that tree queries are partitioned by uncompressed text size rather than file size."""

import uuid

import pytest
from glossmill.learning import queries as learning
from glossmill.operators import queries as operators
from glossmill.plans.portions import PARTITION_BYTES, count_portions
from glossmill.reports import queries as reports
from glossmill.session import changed_settings
from glossmill.sources.corpus import Corpus
from tests.support import (
    assert_rows_equal,
    timestamp_at_hour,
    make_sentence_fields,
    make_sentence_record,
    table,
)

N_TREES = 500
TOKENS = "Ada , a pilot met Bo"
TAGS = "NNP , DT NN VBD NNP"
TREE = (
    "(S (NP (NP (NNP Ada)) (, ,) (NP (DT a) (NN pilot))) (VP (VBD met) (NP (NNP Bo))))"
)
PADDED_TREE = TREE + " " * 200


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Build a corpus with N_TREES copies of a parsed sentence and one tagged but unparsed copy."""
    offsets = make_sentence_fields(TOKENS)[1]
    tables = {
        "sentence_records": [
            make_sentence_record(n, "d", TOKENS, (1, n)) for n in range(N_TREES)
        ],
        "chunk_inputs": [
            (n, TOKENS, offsets, TAGS, 1, n, timestamp_at_hour(0))
            for n in range(N_TREES + 1)
        ],
        "parse_records": [
            (n, PADDED_TREE, 1, n, timestamp_at_hour(0)) for n in range(N_TREES)
        ],
        "grammar_rules": [
            ("S", "VP", 1, False, None),
            ("S", "NP", None, False, "nsubj"),
            ("VP", "NP", None, False, "dobj"),
        ],
    }
    corpus_dir = tmp_path_factory.mktemp("compressed")
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return Corpus(spark, str(corpus_dir))


@pytest.fixture
def check(spark, corpus):
    """Yield a helper that checks a query's rows and parallelism.

    At least one stage must have more tasks than the input file size alone would produce.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    min_partitions = sc.defaultParallelism + 9

    def assert_rows_and_parallelism(query, expected):
        assert count_portions(corpus.table("parse_records")) < min_partitions
        assert_rows_equal(query(spark, corpus.folder), expected)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        assert max(stage.numTasks for stage in stages if stage) >= min_partitions

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    with changed_settings(
        spark, {PARTITION_BYTES: str(N_TREES * len(PADDED_TREE) // 4 // min_partitions)}
    ):
        yield assert_rows_and_parallelism
    sc.setLocalProperty("spark.jobGroup.id", None)


def repeat_per_tree(*rows):
    return [(n, *row) for n in range(N_TREES) for row in rows]


def project_query(query, *columns):
    return lambda spark, corpus_dir: query(spark, corpus_dir).select(
        "sent_id", *columns
    )


def test_constituents(check):
    check(
        project_query(operators.tree_constituents, "node_no", "last_tok"),
        repeat_per_tree(*enumerate([6, 4, 1, 1, 2, 4, 3, 4, 6, 5, 6, 6], start=1)),
    )


def test_heads(check):
    check(
        project_query(operators.constituent_heads, "node_no", "head_tok"),
        repeat_per_tree(*enumerate([5, 1, 1, 1, 2, 3, 3, 4, 5, 5, 6, 6], start=1)),
    )


def test_appositions(check):
    check(reports.search_tree_appositions, repeat_per_tree((3, "Ada", "a pilot")))


def test_learned_grammar(check):
    check(learning.parse_with_learned_grammar, [(N_TREES, TREE, "grammar")])


def test_production_counts(check):
    s_and_vp_rules = [
        ("S", "NP VP", N_TREES, N_TREES, 1.0),
        ("VP", "VBD NP", N_TREES, N_TREES, 1.0),
    ]
    np_rules = [
        ("NP", "NP , NP", N_TREES, N_TREES, 0.25),
        ("NP", "DT NN", N_TREES, N_TREES, 0.25),
    ]
    check(
        reports.grammar_production_counts,
        [*s_and_vp_rules, *np_rules, ("NP", "NNP", 2 * N_TREES, N_TREES, 0.5)],
    )
