"""Tests for reports and linking statistics on a synthetic corpus small enough to verify by hand."""

from math import log

import pyarrow.parquet as pq
import pytest

from glossmill.linking import queries as linking
from glossmill.reports import queries as reports
from tests.support import (
    assert_rows_equal,
    timestamp_at_hour,
    make_sentence_record,
    table,
)

NESTED_CLAUSE_TREE = "(S (NP (NNP Ada)) (VP (VBD said) (S (NP (NNP Bo)) (VP (VBD hired) (NP (NNP Cy))))))"

TABLES = {
    "sentence_records": [
        make_sentence_record(5, "d", "Ada said Bo hired Cy", (1, 1)),
        make_sentence_record(5, "d", "Ada said Bo hired Cy", (1, 1)),
        make_sentence_record(6, "d", " ", (1, 2)),
        make_sentence_record(9, "d", "So they say", (1, 3)),
        (
            20,
            "e",
            "😀 say it no",
            "0:1 2:5 6:8 9:12",
            "0 9",
            "😀 say It.",
            2,
            1,
            timestamp_at_hour(0),
        ),
        (21, "e", None, None, None, None, 2, 2, timestamp_at_hour(0)),
    ],
    "chunk_inputs": [
        (n, "x", "0", "NN", 1, n, timestamp_at_hour(0)) for n in (5, 6, 9, 77)
    ],
    "parse_records": [
        (5, NESTED_CLAUSE_TREE, 1, 1, timestamp_at_hour(0)),
        (9, "(S (RB So)", 1, 2, timestamp_at_hour(0)),
    ],
    "grammar_rules": [
        ("S", "VP", 1, False, None),
        ("S", "NP", None, False, "nsubj"),
        ("VP", "VBD", 1, False, None),
        ("VP", "NP", None, False, "dobj"),
        ("VP", "S", None, False, "ccomp"),
    ],
    "gazetteer": [(name, "PERSON") for name in ("Ada", "Bo", "Cy")],
    "lexicon": [("said", "VBD", "say", 9, False), ("say", "VB", None, 9, False)],
    "suffix_rules": [],
    "doc_manifest": [("d", "d.txt", "m")],
    "doc_files": [("d.txt", "Ada Troy", timestamp_at_hour(0))],
    "kb_pages": [
        (1, "Ada", None, "[[Troy (b)|Troy]]", None),
        (2, "Troy (a)", None, "Troy very far away", None),
        (3, "Troy (b)", None, None, None),
        (
            4,
            "List",
            None,
            "[[Ada]] [[Troy (b)|b]] [[Troy (a)|Troy]] [[Troy (a)|Troy]]",
            None,
        ),
    ],
    "kb_relations": [("Troy (b)", "home_of", "Ada"), ("Ada", "likes", "Nowhere")],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(table(spark, name, rows).toArrow(), data_dir / f"{name}.parquet")
    return lambda query: query(spark, str(data_dir))


def test_dependency_paths_ascend_then_descend(run):
    expected = [
        (5, 1, 3, "Ada", "Bo", "<nsubj >ccomp >nsubj", 3),
        (5, 1, 5, "Ada", "Cy", "<nsubj >ccomp >dobj", 3),
        (5, 3, 5, "Bo", "Cy", "<nsubj >dobj", 2),
    ]
    assert_rows_equal(run(reports.entity_pair_dependency_paths), expected)


def test_token_offset_audit_uses_code_points_and_is_case_sensitive(run):
    expected = [
        (20, 3, "it", 6, 8, "It", "mismatch"),
        (20, 4, "no", 9, 12, None, "out_of_range"),
    ]
    assert_rows_equal(run(reports.audit_token_offsets), expected)


def test_stage_losses_reports_each_missing_id_once_per_reason(run):
    expected = [
        ("unreadable", 21, None),
        ("no_tags", 20, "e"),
        ("no_tree", 6, "d"),
        ("no_tree", 9, "d"),
        ("no_tree", 20, "e"),
        ("no_document", 20, "e"),
        ("orphan_tags", 77, None),
    ]
    assert_rows_equal(run(reports.stage_losses), expected)


def test_parse_failure_and_id_gap_cause_positional_id_drift(run):
    expected = [(1, 1, 5, 5, False), (1, 3, 9, 6, True), (2, 1, 20, 20, False)]
    assert_rows_equal(run(reports.positional_parse_id_drift), expected)


def test_unlinked_mentions_lower_anchor_link_probability(run):
    troy_df = run(linking.anchor_link_probability).filter("name_key = 'troy'")
    assert_rows_equal(troy_df, [("troy", 3, 2, 2 / 3)])


def test_relatedness_is_zero_without_shared_inlinks(run):
    relatedness_df = run(linking.title_relatedness).select(
        "title_a", "title_b", "relatedness"
    )
    unrelated = [
        ("Ada", "List", 0.0),
        ("List", "Troy (a)", 0.0),
        ("List", "Troy (b)", 0.0),
    ]
    assert_rows_equal(
        relatedness_df, [("Ada", "Troy (b)", 1 - log(2 / 1) / log(4 / 1)), *unrelated]
    )


def test_pagerank_sums_to_one_and_reflects_link_graph(run):
    ranks = dict(run(linking.article_pagerank).select("title", "pagerank").collect())
    # Ranks are relative to List, which has no inlinks and contributes 0.85 / 3 to each other page.
    base_rank = 1 + 0.85 / 3
    relative_ranks = {
        "List": 1,
        "Ada": base_rank,
        "Troy (a)": base_rank,
        "Troy (b)": base_rank * 1.85,
    }
    total = sum(relative_ranks.values())
    assert ranks == pytest.approx(
        {title: rank / total for title, rank in relative_ranks.items()}
    )
