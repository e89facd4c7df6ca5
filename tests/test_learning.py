"""Tests for trained models: held-out quality, label leakage and degenerate training sets."""

import re
from math import exp
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, size, transform, when

from glossmill.functions import brackets, text
from glossmill.learning import queries
from glossmill.learning.parser import LearnedParser, add_leaf_columns
from glossmill.plans.workspace import materialize
from tests.support import assert_rows_equal, collect_sorted_rows, table

LEAF_PATTERN = r"\([^()]*\)"
PARSES_SCHEMA = "sent_id BIGINT, parse STRING"


def collect_label_pairs(predictions_df, corpus, field):
    """Return (predicted, expected) pairs for the labelled held-out tokens.

    Also assert that every held-out token has a prediction.
    """
    gold_labels = {
        (sentence.gold_id, position, token.word): token[field]
        for sentence in corpus.table("gold_sentences").filter("is_test").collect()
        for position, token in enumerate(sentence.tokens, start=1)
    }
    rows = predictions_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(gold_labels)
    assert all(row[3] is not None for row in rows)
    return [
        (row[3], gold_labels[row[:3]])
        for row in rows
        if gold_labels[row[:3]] is not None
    ]


def read_scores(spark, output_dir):
    return spark.read.parquet(str(output_dir / "scores")).first()


def with_held_out_values(gold_df, column, field, value):
    updated_array = transform(
        column, lambda element: element.withField(field, lit(value))
    )
    return gold_df.withColumn(
        column, when(col("is_test"), updated_array).otherwise(col(column))
    )


def join_aligned_trees(corpus, sentences_df, results_df):
    """Collect result rows whose tree matches the tokens, adding the tree and its leaf `labels`."""
    trees_df = corpus.trees().join(sentences_df.select("sent_id", "words"), "sent_id")
    aligned_df = trees_df.filter(brackets.matches_tokens("parse", "words")).join(
        results_df, "sent_id"
    )
    return aligned_df.withColumn("labels", brackets.leaf_labels("parse")).collect()


def extract_phrase_brackets(parse):
    spans, open_nodes, n_leaves = set(), [], 0
    for match in re.finditer(r"(\([^()]*\))|\(([^\s()]+)|\)", parse):
        if match[1]:
            n_leaves += 1
        elif match[2]:
            open_nodes.append((match[2], n_leaves))
        else:
            spans.add((*open_nodes.pop(), n_leaves))
    return spans


def predict_parses(train_df, target_parses):
    """Train a parser and return (predicted_parse, made_by) for each target's leaves, in order."""
    sentences_df = add_leaf_columns(
        table(train_df.sparkSession, PARSES_SCHEMA, enumerate(target_parses))
    )
    parsed_df = LearnedParser.train(train_df).parse(sentences_df).orderBy("sent_id")
    return [(row.predicted_parse, row.made_by) for row in parsed_df.collect()]


def test_parser_generalises_and_falls_back_to_partial_parses(spark):
    noun_phrase = "(NP (JJ a) (JJ b) (JJ c) (NN e))"
    clause = f"(S {noun_phrase} (VP (VB f)) (. .))"
    expected = {
        "(S1 (S (NP (JJ a) (JJ b) (JJ c) (JJ x) (NN )) (VP (VB 4 2)) (. .)))": "grammar",
        f"(S1 (VP (VB wrong)) (NEW tag) {noun_phrase})": "fragments",
        f"(S1 {' '.join([clause] * 10)})": "pieces",
    }
    assert predict_parses(
        table(spark, PARSES_SCHEMA, [(1, f"(S1 {clause})")]), expected
    ) == [*expected.items()]
    assert predict_parses(table(spark, PARSES_SCHEMA, []), ["(X (A a))"]) == [
        ("(S1 (A a))", "fragments")
    ]


def test_parser_preserves_rare_rules_and_long_unary_chains(spark):
    rare_parse = "(S1 (A (B (C (D (E (UH oh)))))))"
    parse = when(col("id") == 0, rare_parse).otherwise(
        "(S1 (S (NP (NN a)) (VP (VB b))))"
    )
    train_df = spark.range(12_000).select(
        col("id").alias("sent_id"), parse.alias("parse")
    )
    assert predict_parses(train_df, [rare_parse]) == [(rare_parse, "grammar")]


def test_learned_grammar_backfills_missing_parses_with_aligned_trees(
    spark, awkward_corpus
):
    backfilled_df = materialize(
        queries.parse_with_learned_grammar(spark, awkward_corpus.folder)
    )
    all_trees_df = backfilled_df.drop("made_by").union(
        awkward_corpus.trees().select("sent_id", "parse")
    )
    tagged_df = awkward_corpus.chunk_inputs().filter(size("words") > 0)
    aligned_df = tagged_df.join(all_trees_df, "sent_id").filter(
        brackets.is_tree("parse") & brackets.matches_tokens("parse", "words")
    )
    assert_rows_equal(
        aligned_df.select("sent_id"), collect_sorted_rows(tagged_df.select("sent_id"))
    )
    assert (
        mean(
            len(extract_phrase_brackets(row.parse)) > 1
            for row in backfilled_df.collect()
        )
        > 0.9
    )
