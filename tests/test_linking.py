"""Entity linking tests using small synthetic encyclopedias."""

import random
import re

import pytest
from pyspark.errors import AnalysisException

from glossmill.jobs import linking
from glossmill.linking import graph
from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.linking.mentions import ScannedTexts
from glossmill.linking.redirects import resolve_titles
from tests.support import assert_rows_equal, read_lines, table, write_lines

TEXTS_SCHEMA = "doc_name STRING, doc_text STRING"


def build_encyclopedia(spark, page_bodies, index_dir=None):
    pages = [
        (n, title, None, body, None)
        for n, (title, body) in enumerate(page_bodies.items())
    ]
    lexicon_df = table(spark, "lexicon", [("the", "DT", None, 1, True)])
    return Encyclopedia(table(spark, "kb_pages", pages), lexicon_df, index_dir)


@pytest.mark.parametrize("length", [2, 3, 4, 64])
def test_resolves_redirect_chains_of_any_length(spark, length):
    pages = [("ok0", None)]
    expected = [("ok0", "ok0", 0, "article")]
    for n in range(1, length + 1):
        pages += [(f"ok{n}", f"ok{n - 1}"), (f"lost{n}", f"lost{n - 1}")]
        expected += [
            (f"ok{n}", "ok0", n, "redirect"),
            (f"lost{n}", None, None, "missing"),
        ]
        pages.append((f"ring{n}", f"ring{n % length + 1}"))
        expected.append((f"ring{n}", None, None, "loop"))
    assert_rows_equal(
        resolve_titles(table(spark, "title STRING, redirect_to STRING", pages)),
        expected,
    )


def reference_mentions(text, names):
    words, position = list(re.finditer(r"[^\W_]+", text)), 0
    while position < len(words):
        ngrams = (words[position : position + n] for n in range(5, 0, -1))
        longest_match = next(
            (
                ngram
                for ngram in ngrams
                if " ".join(w[0].lower() for w in ngram) in names
            ),
            [],
        )
        if longest_match:
            begin = longest_match[0].start()
            end = longest_match[-1].end()
            yield begin, end, text[begin:end], " ".join(
                word[0].lower() for word in longest_match
            )
        position += max(len(longest_match), 1)


@pytest.mark.parametrize("block_words", [4, 7])
def test_block_boundaries_do_not_affect_mentions(spark, block_words):
    rng = random.Random(block_words)
    names = {"a a", "é", "a é b", "b b a é a", "é b", "b a a a"}
    texts = {
        f"d{n}": "".join(
            rng.choice("aaAébB") + rng.choice([" ", ",\n", " 🌦 "]) for _ in range(n)
        )
        for n in (0, 1, 4, 5, 7, 8, 60, 500)
    }
    texts["never in step"] = "é " + "a " * 101
    scanned = ScannedTexts(
        table(spark, TEXTS_SCHEMA, texts.items()),
        table(spark, "name_key STRING", zip(names)),
        block_words,
    )
    expected = [
        (doc, *mention)
        for doc in texts
        for mention in reference_mentions(texts[doc], names)
    ]
    assert_rows_equal(scanned.mentions().drop("is_long"), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_related_articles_match_brute_force_jaccard_similarity(spark, threshold):
    rng = random.Random(3)
    inlinks = {
        f"t{n:02}": set(rng.sample("abcdefghijkl", rng.randint(1, 9)))
        for n in range(50)
    }
    edges = [
        (source, title) for title, sources in inlinks.items() for source in sources
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for a, x in inlinks.items()
        for b, y in inlinks.items()
        if a < b and min(len(x), len(y)) >= 3 and len(x & y) / len(x | y) >= threshold
    ]
    related_df = graph.find_related_articles(
        table(spark, "from_title STRING, to_title STRING", edges), threshold
    )
    assert_rows_equal(related_df, expected)


def test_link_job_writes_one_escaped_line_per_document(spark, tmp_path):
    (tmp_path / "a").write_bytes(b" The A &\r\nB met Cy.\n")
    (tmp_path / "empty").write_bytes(b"")
    manifests_dir = write_lines(
        tmp_path / "manifests", ["one\ta", "none\tempty"], ["one\ta", "x\tgone"]
    )
    encyclopedia = build_encyclopedia(spark, {"A & B": "met [[Cy]]", "Cy": None})
    output_dirs = linking.link_files(
        spark, manifests_dir, str(tmp_path), str(tmp_path), encyclopedia, tasks=3
    )
    assert read_lines(output_dirs.lines) == [
        "none\t",
        "one\tA &amp; B 4:9 A & B 1.000000000000\tCy 14:16 Cy 0.666666666667",
    ]


def test_link_job_fails_before_writing_if_encyclopedia_is_invalid(spark, tmp_path):
    invalid_encyclopedia = Encyclopedia(spark.range(1), spark.range(1))
    manifests_dir = write_lines(tmp_path / "manifests", ["one\ta"])
    with pytest.raises(AnalysisException):
        linking.link_files(
            spark,
            manifests_dir,
            str(tmp_path),
            str(tmp_path / "out"),
            invalid_encyclopedia,
        )
    assert not (tmp_path / "out").exists()


def test_persisted_indexes_are_reused_across_runs(spark, tmp_path):
    edges_df = build_encyclopedia(
        spark, {"Ada": "[[Bo]]", "Bo": ""}, str(tmp_path)
    ).edges
    assert_rows_equal(edges_df, [("Ada", "Bo", 1)])
    assert_rows_equal(
        build_encyclopedia(spark, {}, str(tmp_path)).edges, [("Ada", "Bo", 1)]
    )
