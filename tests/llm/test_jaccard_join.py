"""Tests that the trie-based Jaccard join finds the same components as an all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from glossmill.llm import set_trie, tasks
from glossmill.llm.jaccard_join import drop_near_duplicates, find_similar_components
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal

THRESHOLD = Fraction(4, 5)


def shingles(text, n_words):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return {tuple(words[start : start + n_words]) for start in starts}


def are_similar(left, right, threshold=THRESHOLD):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def reference_components(rows, n_words=5, threshold=THRESHOLD):
    sets = [shingles(text, n_words) for _, text in rows]
    labels, n_links = list(range(len(rows))), Counter()
    for a, b in combinations(range(len(rows)), 2):
        if are_similar(sets[a], sets[b], threshold):
            n_links.update((a, b))
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for i, (doc_id, _) in enumerate(rows):
        ids = [row[0] for row, label in zip(rows, labels) if label == labels[i]]
        yield doc_id, len(sets[i]), min(set(ids) - {None}, default=None), len(
            ids
        ), n_links[i]


def generate_near_duplicates(seed, n_copies, n_words):
    """Generate texts by mutating earlier ones, so many similarities fall near the threshold."""
    rng = random.Random(seed)
    versions = [generate_text(seed, n_words).split()]
    while len(versions) < n_copies:
        words = list(rng.choice(versions))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices("xyz", k=rng.randrange(2))
        versions.append(words)
    return [" ".join(words) for words in versions]


def test_trie_search_matches_brute_force():
    rng = random.Random(1)
    trie = set_trie.SetTrie(THRESHOLD)
    sets = []
    for set_id in range(400):
        elements = sorted(rng.sample(range(12), rng.randint(1, 12)))
        full_set = {*elements, *((set_id, i) for i in range(rng.randrange(2)))}
        matches = trie.search(np.array(elements), len(full_set), set_trie.Wanted())
        assert sorted(matches) == [
            n for n, other in enumerate(sets) if are_similar(full_set, other)
        ]
        trie.insert(np.array(elements), len(full_set))
        sets.append(full_set)


def test_near_duplicate_cluster_avoids_pairwise_comparison(monkeypatch):
    trie = set_trie.SetTrie(THRESHOLD)
    monkeypatch.setattr(set_trie, "SetTrie", lambda _: trie)
    cluster = [(np.array([*range(100), 100 + n]), 101, n) for n in range(500)]
    assert list(set_trie.spanning_links(cluster, THRESHOLD)) == [
        (n, 0) for n in range(1, 500)
    ]
    assert trie.n_visits <= 2 * 500


def test_edge_case_rows_and_threshold_boundary(spark):
    texts = ["a b c d e f g h i", "a b c d e f g h", "k l m n o p q r", "k l m n o p q"]
    texts += [
        "Two\x0bWORDS",
        " two words\r\n",
        "two\xa0words",
        "É",
        "é",
        "a b c d e",
        "x " * 50,
    ]
    texts += texts[:1] * 40
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100), (None, "x x x x x"), (None, None)]
    components_df = find_similar_components(documents(spark, rows), count_links=True)
    assert_rows_equal(components_df, reference_components(rows))


@pytest.mark.parametrize("n_words, threshold", [(5, THRESHOLD), (2, Fraction(9, 10))])
def test_slicing_candidate_groups_preserves_all_links(
    spark, monkeypatch, request, n_words, threshold
):
    if n_words == 5:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(tasks, "BLOCK_SIZE", 20_000)
    passage = generate_text(0, 90)
    texts = [
        *generate_near_duplicates(1, 150, 70),
        *generate_near_duplicates(2, 30, 200),
    ]
    texts += [f"{passage} {generate_text(n, n)}" for n in range(3, 40)]
    rows = list(enumerate(random.Random(3).sample(texts, len(texts))))
    docs = documents(spark, rows)
    components_df = find_similar_components(
        docs, n_words, float(threshold), slice_sets=4, count_links=True
    )
    assert_rows_equal(components_df, reference_components(rows, n_words, threshold))


def test_keeps_one_unmodified_row_per_component(spark):
    text = generate_text(4, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, text.upper()),
        (5, ""),
        (6, ""),
        (None, "alone"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(deduped_df.select("doc_id", "text"), rows[2:])


def test_empty_input_and_null_text(spark):
    assert_rows_equal(find_similar_components(documents(spark, [])), [])
    assert_rows_equal(
        find_similar_components(documents(spark, [(1, None)])), [(1, 0, 1, 1)]
    )
