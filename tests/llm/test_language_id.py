"""Tests for the CRF against brute-force enumeration and for language ID on unseen text."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from glossmill.llm import crf
from glossmill.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from glossmill.llm.queries import document_languages, read_table
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import assert_rows_equal, table

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# Syllables of three synthetic languages, which all share "na".
SYLLABLES = {"aa": "ka lo mi su na", "bb": "ber sch ung ä na", "cc": "жа ли мо na"}


def generate_language_text(lang, n_words, seed=999):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_language_text(lang, 80, n), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]
    invalid_rows = [(None, None, "xx"), (1, "12 34", "yy"), (2, "ka lo", None)]
    return add_conflicting_columns(table(spark, LABELLED_SCHEMA, rows + invalid_rows))


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 4, 9, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for begin, end in pairwise(bounds):
        positions = np.arange(begin, end)
        paths = [np.array(path, int) for path in product(range(3), repeat=end - begin)]
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        crf.forward_backward(scores, bounds, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    first = f"😀 {generate_language_text('aa', 30)} na na {generate_language_text('aa', 30)} kalo, "
    second = f"Ber {generate_language_text('bb', 19)}!"
    (row,) = identify_languages(
        documents(spark, [(1, first + second)]), model
    ).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(63 / 83, abs=0.02))
    assert row.spans == [(0, len(first), "aa"), (len(first), len(first + second), "bb")]
    assert (model.field.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_edge_case_rows(spark, model):
    no_word_rows = [(1, None), (2, ""), (3, "12 -- 😀 … ́")]
    word_rows = [
        (4, "ЖАЛИ"),
        (4, "ЖАЛИ"),
        (None, "мо" * 100_000),
        (5, generate_language_text("cc", 60_000)),
    ]
    predictions_df = identify_languages(
        documents(spark, no_word_rows + word_rows), model
    )
    expected = [(doc_id, "und", 0.0) for doc_id, _ in no_word_rows] + [
        (doc_id, "cc", 1.0) for doc_id, _ in word_rows
    ]
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred", F.round("score")), expected
    )
    assert_rows_equal(identify_languages(documents(spark, []), model), [])
    assert_rows_equal(
        identify_languages(documents(spark, no_word_rows[:1]), model),
        [(1, "und", 0.0, [])],
    )


def test_training_is_invariant_to_ids_duplicates_and_partitioning(labelled, model):
    retrained = train_language_model(
        labelled.union(labelled).drop("doc_id").repartition(5)
    )
    assert retrained.languages == model.languages == list(SYLLABLES)
    assert np.array_equal(retrained.field.weights, model.field.weights)


def test_filter_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 30) for lang in SYLLABLES)
    docs = documents(
        spark,
        [(1, generate_language_text("bb", 9)), (2, mixed_text), (3, "404"), (4, None)],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.collect() == docs.filter("doc_id = 1").collect()


def test_empty_model_predicts_undetermined_and_keeps_texts_with_words(spark):
    model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, [(1, "words"), (2, None)])
    assert_rows_equal(
        identify_languages(docs, model), [(1, "und", 0.0, []), (2, "und", 0.0, [])]
    )
    assert_rows_equal(filter_by_language_score(docs, model).select("doc_id"), [(1,)])


def test_held_out_accuracy(spark, tables_dir):
    labels_df = read_table(spark, tables_dir, "documents")
    held_out_df = (
        document_languages(spark, tables_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_expr = avg((col("lang") == col("lang_pred")).cast("int"))
    n_rows, accuracy = held_out_df.agg(count("*"), accuracy_expr).first()
    assert n_rows > 250 and accuracy > 0.95
