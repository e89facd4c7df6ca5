"""Tests that approximate statistics stay within their stated error bounds."""

from collections import defaultdict

import pytest

from glossmill.reports import queries, statistics
from tests.support import assert_rows_equal, table


@pytest.fixture(scope="module", params=["medium_corpus", "awkward_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


def sentences_by_source(corpus):
    grouped = defaultdict(list)
    for doc_name, words in corpus.sentences().select("doc_name", "words").collect():
        grouped[doc_name.split("_")[0]].append([word.lower() for word in words])
    return grouped


def test_vocabulary_sizes(corpus):
    by_source = sentences_by_source(corpus)
    rows = queries.approx_vocabulary_sizes(corpus.spark, corpus.folder).collect()
    assert len(rows) == len(by_source) + 1
    for row in rows:
        sentences = (
            sum(by_source.values(), []) if row.is_total else by_source[row.source]
        )
        word_types = {word for words in sentences for word in words}
        bigrams = {pair for words in sentences for pair in zip(words, words[1:])}
        assert row.n_tokens == sum(map(len, sentences))
        assert row.approx_types == pytest.approx(len(word_types), rel=0.05, abs=2)
        assert row.approx_bigrams == pytest.approx(len(bigrams), rel=0.05, abs=2)


def test_vocabulary_estimates_are_zero_for_empty_input(spark):
    sentences_df = table(
        spark, "doc_name STRING, words ARRAY<STRING>", [("A_1", []), ("B_1", ["x"])]
    )
    assert_rows_equal(
        statistics.estimate_vocabulary_sizes(sentences_df),
        [("A", False, 0, 0, 0), ("B", False, 1, 1, 0), ("*", True, 1, 1, 0)],
    )
    assert_rows_equal(
        statistics.estimate_vocabulary_sizes(sentences_df.limit(0)),
        [("*", True, 0, 0, 0)],
    )


def test_length_quantiles(corpus):
    by_source = sentences_by_source(corpus)
    rows = queries.approx_sentence_length_quantiles(
        corpus.spark, corpus.folder
    ).collect()
    assert len(rows) == 3 * len(by_source)
    for row in rows:
        lengths, quantile = [
            len(words) for words in by_source[row.source]
        ], row.level_pct / 100
        assert row.n_sentences == len(lengths) and row.approx_length in lengths
        assert (
            sum(n <= row.approx_length for n in lengths)
            >= (quantile - 0.002) * len(lengths) - 1
        )
        assert (
            sum(n < row.approx_length for n in lengths)
            <= (quantile + 0.002) * len(lengths) + 1
        )
