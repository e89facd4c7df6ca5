"""Tests that deduplicating to the latest parse sorts a bounded amount of text per task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from glossmill.operators import queries as operators
from glossmill.plans.portions import PARTITION_BYTES
from glossmill.reports import queries as reports
from glossmill.session import changed_settings
from glossmill.sources.corpus import Corpus
from glossmill.sources.records import get_current_trees
from tests.support import (
    assert_rows_equal,
    timestamp_at_hour,
    plan_of,
    recording_scratch_tables,
    table,
)

N_TREES = 400
TREE = "(S (NP (NNP Ada)) (VP (VBD ran)))"
OUTDATED_TREE = "(S (NP (NNP Ada)) (NP (NNS ants)))"
# Synthetic example of a truncated parse.
MALFORMED_TREE = TREE[:-1]
MAX_TEXT_PER_TASK = 40 * len(TREE)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Build a corpus with four parse records per sentence.

    These are the current tree, a duplicate, a late-arriving older tree and a newer malformed one.
    """
    versions = [
        (TREE, 1, 1),
        (TREE, 1, 1),
        (OUTDATED_TREE, 2, 0),
        (MALFORMED_TREE, 3, 2),
    ]
    tables = {
        "parse_records": [
            (n, parse, batch_id, n, timestamp_at_hour(hour))
            for parse, batch_id, hour in versions
            for n in range(N_TREES)
        ],
        "grammar_rules": [
            ("S", "VP", 1, False, None),
            ("S", "NP", None, False, "nsubj"),
        ],
    }
    corpus_dir = tmp_path_factory.mktemp("versions")
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return Corpus(spark, str(corpus_dir))


@pytest.fixture(autouse=True)
def small_portions(spark):
    with changed_settings(spark, {PARTITION_BYTES: "64"}):
        yield


def sorts_before_shuffle(df):
    return "Sort" in plan_of(df).rpartition("Exchange")[2]


def assert_rows_and_bounded_sort(query, corpus, expected):
    """Assert that a query returns the expected rows and deduplicates in bounded partitions."""
    with recording_scratch_tables() as scratch_tables:
        assert_rows_equal(query(corpus.spark, corpus.folder), expected)
    trees_df = scratch_tables[0]
    partition_sizes_df = trees_df.groupBy(spark_partition_id()).agg(
        F.sum(octet_length("parse"))
    )
    assert (
        max(text_bytes for _, text_bytes in partition_sizes_df.collect())
        <= MAX_TEXT_PER_TASK
    )
    assert not sorts_before_shuffle(trees_df)


def repeat_per_tree(*rows):
    return [(n, *row) for n in range(N_TREES) for row in rows]


def test_deduplication_salts_skewed_sentence_ids(spark):
    outdated = [(1, OUTDATED_TREE, 1, n, timestamp_at_hour(0)) for n in range(N_TREES)]
    current = [
        (1, TREE, 1, N_TREES, timestamp_at_hour(0)),
        (2, TREE, 2, 0, timestamp_at_hour(0)),
    ]
    invalid = [
        (1, MALFORMED_TREE, 3, 0, timestamp_at_hour(1)),
        (2, None, 3, 1, timestamp_at_hour(1)),
    ]
    missing_id = [(None, TREE, 3, 2, timestamp_at_hour(1))]
    trees_df = get_current_trees(
        table(spark, "parse_records", outdated + current + invalid + missing_id)
    )
    assert "_salt" in plan_of(trees_df) and not sorts_before_shuffle(trees_df)
    assert_rows_equal(trees_df, current)


def test_deduplication_shuffles_once_without_skew(corpus):
    assert plan_of(corpus.trees()).count("Exchange") == 1


def test_empty_input_returns_no_trees(spark):
    assert_rows_equal(get_current_trees(table(spark, "parse_records", [])), [])


def test_constituents(corpus):
    nodes = repeat_per_tree(
        (1, None, 1, "S", None, 1, 2),
        (2, 1, 2, "NP", None, 1, 1),
        (3, 2, 3, "NNP", "Ada", 1, 1),
        (4, 1, 2, "VP", None, 2, 2),
        (5, 4, 3, "VBD", "ran", 2, 2),
    )
    assert_rows_and_bounded_sort(operators.tree_constituents, corpus, nodes)


def test_heads(corpus):
    noun_head = (1, "Ada", "NNP")
    verb_head = (2, "ran", "VBD")
    nodes = repeat_per_tree(
        (1, "S", *verb_head),
        (2, "NP", *noun_head),
        (3, "NNP", *noun_head),
        (4, "VP", *verb_head),
        (5, "VBD", *verb_head),
    )
    assert_rows_and_bounded_sort(operators.constituent_heads, corpus, nodes)


def test_production_counts(corpus):
    rules = [("S", "NP VP"), ("NP", "NNP"), ("VP", "VBD")]
    assert_rows_and_bounded_sort(
        reports.grammar_production_counts,
        corpus,
        [(*rule, N_TREES, N_TREES, 1.0) for rule in rules],
    )
