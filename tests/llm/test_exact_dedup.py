"""Tests that tree-merge deduplication finds the same groups as grouping by raw text."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import create_map, lit, nvl, sha2

from glossmill.llm import exact_dedup
from glossmill.llm.exact_dedup import drop_copies, mark_duplicates
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal

ROWS = [
    *EDGE_CASE_ROWS,
    (None, "Same text, twice."),
    (None, "No id at all"),
    (9, "same text, twice."),
    *(
        (n, "a third of all rows" if n % 3 == 0 else f"text {n % 200}")
        for n in range(100, 700)
    ),
]


def reference_mark_duplicates(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), digest


@pytest.mark.parametrize(
    "keep, choose, fan_in", [("smallest", min, 2), ("largest", max, 3)]
)
def test_duplicate_groups_match_reference_for_any_fan_in(
    as_if_large, spark, keep, choose, fan_in
):
    docs = documents(spark, ROWS).repartition(8)
    assert_rows_equal(
        mark_duplicates(docs, keep, fan_in), reference_mark_duplicates(ROWS, choose)
    )


def test_keeps_one_unmodified_row_per_group(as_if_large, spark):
    docs = documents(spark, ROWS).withColumn("tags", create_map(lit("a"), lit(1)))
    deduped_df = drop_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (row[0], row[4], "extra")
        for row in reference_mark_duplicates(ROWS, min)
        if row[3]
    ]
    assert_rows_equal(
        deduped_df.select("doc_id", sha2(nvl("text", lit("")), 256), "digest"), expected
    )


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_digest", lambda: lit(bytes(32)))
    marked_df = mark_duplicates(
        documents(spark, [(1, "ab"), (2, "ba"), (3, "ab"), (4, "abc")])
    )
    assert_rows_equal(
        marked_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1), (4, 4)]
    )


def test_full_fingerprint_collision_raises(spark, monkeypatch):
    constant_fingerprint = {
        "digest": lit(bytes(32)),
        "n_bytes": lit(2),
        "witness": lit(0),
    }
    monkeypatch.setattr(exact_dedup, "_fingerprint", lambda: constant_fingerprint)
    with pytest.raises(RuntimeError, match="share a fingerprint"):
        mark_duplicates(documents(spark, [(1, "ab"), (2, "ba")]))


def test_empty_input(spark):
    assert_rows_equal(mark_duplicates(documents(spark, [])), [])
