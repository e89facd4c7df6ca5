"""Tests that tree operations scale partition count with input size to bound each task's sort."""

import uuid

import pytest
from pyspark.sql.functions import lit

from glossmill.jobs import line_jobs
from glossmill.learning.parser import LearnedParser
from glossmill.operators import trees
from glossmill.plans.portions import PARTITION_BYTES
from glossmill.plans.workspace import materialize
from glossmill.reports import patterns, statistics
from glossmill.session import changed_settings
from glossmill.sources.filesystem import FileSystem
from glossmill.sources.records import SENTENCE_KEY as KEY
from tests.support import assert_rows_equal, table, write_lines

N_TREES = 30
WORDS = ["Ada", "met", "Bo"]
PARSE = "(S (NP (NNP Ada)) (VP (VBD met) (NP (NNP Bo))))"
DEPS = "2 nsubj 1|0 root 2|2 dobj 3"


@pytest.fixture(scope="module")
def parses(spark):
    ids_df = spark.range(N_TREES, numPartitions=1).toDF("sent_id")
    return materialize(ids_df.withColumn("parse", lit(PARSE)))


@pytest.fixture(scope="module")
def sentences(spark):
    schema = "sent_id BIGINT, doc_name STRING, words ARRAY<STRING>, pos ARRAY<STRING>"
    return table(
        spark, schema, [(n, "d", WORDS, ["NNP", "VBD", "NNP"]) for n in range(N_TREES)]
    )


@pytest.fixture(scope="module")
def rules(spark):
    rows = [
        ("S", "VP", 1, False, None),
        ("S", "NP", None, False, "nsubj"),
        ("VP", "NP", None, False, "dobj"),
    ]
    return materialize(table(spark, "grammar_rules", rows))


@pytest.fixture
def check(spark, parses):
    """Yield a helper that checks a result's rows and parallelism.

    At least one stage must have enough tasks to split the parses at the target partition size.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    min_partitions = sc.defaultParallelism + 9
    partition_bytes = (
        FileSystem(spark).total_bytes(parses.inputFiles()) // min_partitions
    )

    def assert_rows_and_parallelism(build_df, expected):
        assert_rows_equal(build_df(), expected)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        assert max(stage.numTasks for stage in stages if stage) >= min_partitions

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    with changed_settings(spark, {PARTITION_BYTES: str(partition_bytes)}):
        yield assert_rows_and_parallelism
    sc.setLocalProperty("spark.jobGroup.id", None)


def repeat_per_tree(*rows):
    return [(n, *row) for n in range(N_TREES) for row in rows]


def test_paths_between_names(check, spark, sentences, parses, rules):
    gazetteer_df = table(spark, "gazetteer", [("Ada", "PERSON"), ("Bo", "PERSON")])
    check(
        lambda: patterns.find_name_pair_paths(sentences, parses, gazetteer_df, rules),
        repeat_per_tree((1, 3, "Ada", "Bo", "<nsubj >dobj", 2)),
    )


def test_dependency_conversion_scales_beyond_requested_task_count(
    check, spark, rules, tmp_path
):
    input_dir = write_lines(
        tmp_path / "in", [f"{n}\t{PARSE}" for n in range(N_TREES)] * 2
    )

    def convert():
        output_dirs = line_jobs.convert_dependency_files(
            spark, input_dir, str(tmp_path / "out"), rules, 2
        )
        return spark.read.text(output_dirs.lines).coalesce(1)

    check(convert, [(f"{n}\t{DEPS}",) for n in range(N_TREES)] * 2)


def test_token_ranges(check, parses):
    nodes_df = trees.add_last_token(trees.explode_tree_nodes(parses, KEY), KEY)
    check(
        lambda: nodes_df.select(*KEY, "node_no", "last_tok"),
        repeat_per_tree(*enumerate([3, 1, 1, 3, 2, 3, 3], start=1)),
    )


def test_heads(check, parses, rules):
    nodes_df = trees.add_heads(
        trees.add_rules(trees.explode_tree_nodes(parses, KEY), rules), KEY
    )
    check(
        lambda: nodes_df.select(*KEY, "node_no", "head_tok"),
        repeat_per_tree(*enumerate([2, 1, 1, 2, 2, 3, 3], start=1)),
    )


def test_appositions(check, parses):
    parse = lit("(NP (NP (NNP Ada)) (, ,) (NP (DT a) (NN pilot)))")
    check(
        lambda: patterns.extract_appositions(parses.withColumn("parse", parse)),
        repeat_per_tree((2, "Ada", "a pilot")),
    )


def test_learned_grammar(check, parses):
    check(
        lambda: LearnedParser.train(parses)
        .rules.filter("label = 'VP'")
        .select("left", "right"),
        [("VBD", "(NP VP")],
    )


def test_production_counts(check, parses):
    check(
        lambda: statistics.count_productions(parses).drop("probability"),
        [
            ("S", "NP VP", N_TREES, N_TREES),
            ("VP", "VBD NP", N_TREES, N_TREES),
            ("NP", "NNP", 2 * N_TREES, N_TREES),
        ],
    )
