"""Test each report on its own small synthetic dataset against hand-computed results."""

from math import log

import pyarrow.parquet as pq
import pytest

from glossmill.linking import queries as linking
from glossmill.operators import queries as operators
from glossmill.reports import queries as reports
from tests.support import (
    assert_rows_equal,
    timestamp_at_hour,
    make_sentence_fields,
    make_sentence_record,
    table,
)

STOP_WORDS = {"lexicon": [("the", "DT", None, 9, True)]}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *table_groups, **extra_tables):
        for tables in (*table_groups, extra_tables):
            for name, rows in tables.items():
                pq.write_table(
                    table(spark, name, rows).toArrow(), tmp_path / f"{name}.parquet"
                )
        return query(spark, str(tmp_path))

    return run_query


def make_ingested_table(name, rows):
    return {
        name: [
            (*row, 1, line_no, timestamp_at_hour(0))
            for line_no, row in enumerate(rows, 1)
        ]
    }


def sentences(*rows):
    """Build sentence records from (sent_id, doc_name, tokens[, offset]) tuples.

    The offset is the sentence's position in the document and defaults to 0.
    """
    return make_ingested_table(
        "sentence_records",
        [(*row[:2], *make_sentence_fields(*row[2:])) for row in rows],
    )


def make_chunk_inputs(*rows):
    """Build chunk input records from (sent_id, tokens, tags) tuples."""
    records = [
        (sent_id, *make_sentence_fields(tokens)[:2], tags)
        for sent_id, tokens, tags in rows
    ]
    return make_ingested_table("chunk_inputs", records)


def trees(*rows):
    return make_ingested_table("parse_records", rows)


def documents(**texts):
    return {
        "doc_manifest": [(name, name, "manifest") for name in texts],
        "doc_files": [
            (name, text, timestamp_at_hour(0)) for name, text in texts.items()
        ],
    }


def articles(*titles):
    pages = [(page_id, title, None, None, None) for page_id, title in enumerate(titles)]
    return STOP_WORDS | {"kb_pages": pages}


def test_similar_names_have_edit_distance_one_and_exclude_known_words(run):
    candidates_df = run(
        linking.similar_name_candidates,
        documents(
            a="Marlowe Marlowe marlowe Barlow Mallow Marlo Marlow Malrow", b="Marlowe"
        ),
        lexicon=[("mallow", "NN", None, 1, False)],
        kb_pages=[
            (1, "Marlow", None, None, None),
            (2, "Marlow (town)", None, None, None),
            (3, "Harlow", None, "[[Marlow (town)|Marlow]]", None),
        ],
    )
    expected = [
        ("marlowe", "marlow", "Marlow (town)", 3, 2),
        ("barlow", "marlow", "Marlow (town)", 1, 1),
        ("barlow", "harlow", "Harlow", 1, 1),
    ]
    assert_rows_equal(candidates_df, expected)


def test_tf_idf_counts_empty_articles_and_excludes_redirects(run):
    terms = [f"t{n:02}" for n in range(21)]
    pages = [
        (1, "A", None, "The Fig fig [[Oak|elm]]", None),
        (2, "B", None, "elm", None),
        (3, "C", None, None, None),
        (4, "D", None, " ".join(reversed(terms)), None),
        (5, "R", "A", "fig", None),
    ]
    expected = [
        ("A", "fig", 2, 1, 2 * log(5), 1),
        ("A", "oak", 1, 1, log(5), 2),
        ("A", "elm", 1, 2, log(3), 3),
        ("B", "elm", 1, 2, log(3), 1),
        *(("D", term, 1, 1, log(5), rank) for rank, term in enumerate(terms[:20], 1)),
    ]
    assert_rows_equal(
        run(linking.page_term_index, STOP_WORDS, kb_pages=pages), expected
    )


def test_short_name_resolves_to_nearest_preceding_full_name_in_document(run):
    resolved_df = run(
        operators.resolve_short_names,
        sentences(
            (1, "d", "Troy , Ada Troy"),
            (2, "d", "Troy , Bo Troy , Troy"),
            (3, "e", "Troy"),
        ),
        gazetteer=[("Ada Troy", "PERSON"), ("Bo Troy", "PERSON"), ("Troy", "LOCATION")],
    )
    expected = [
        (1, 1, "d", "Troy", None, None, "LOCATION"),
        (2, 1, "d", "Troy", "Ada Troy", 1, "PERSON"),
        (2, 6, "d", "Troy", "Bo Troy", 2, "PERSON"),
        (3, 1, "e", "Troy", None, None, "LOCATION"),
    ]
    assert_rows_equal(resolved_df, expected)


def test_drifted_parse_is_reassigned_only_to_nearest_higher_matching_id(run):
    yes_tree = "(S (X Yes))"
    repaired_df = run(
        reports.repair_drifted_parse_ids,
        sentences((1, "d", "Yes"), (2, "d", "("), (5, "e", "Yes"), (7, "e", "Yes")),
        trees(
            (0, "(S (X -LRB-))"),
            (1, yes_tree),
            (2, yes_tree),
            (5, "(S (X yes))"),
            (8, yes_tree),
        ),
    )
    unmatched = [(5, None, "unmatched"), (8, None, "unmatched")]
    assert_rows_equal(
        repaired_df, [(0, 2, "moved"), (1, 1, "ok"), (2, 5, "moved"), *unmatched]
    )


def test_spans_are_validated_against_trimmed_text_with_normalized_newlines(run):
    records = sentences(
        (1, "d", "a b"),
        (2, "d", "😀", 4),
        (3, "d", "😀 C", 4),
        (4, "d", "cd", 6),
        (5, "e", "a"),
    )
    audit_df = run(reports.audit_sentence_spans, records, documents(d=" a\r\nb 😀 c "))
    expected = [
        (1, "d", "ok", None),
        (2, "d", "ok", 1),
        (3, "d", "mismatch", -1),
        (4, "d", "out_of_range", -1),
        (5, "e", "no_document", None),
    ]
    assert_rows_equal(audit_df, expected)


def test_tags_are_compared_only_when_tree_matches_tokens(run):
    confusion_df = run(
        reports.tagger_parser_confusion,
        make_chunk_inputs((1, "a b c", "NN NN null"), (2, "d", "NN"), (3, "e", "NN")),
        trees(
            (1, "(S (NN a) (VB b) (JJ c))"), (2, "(S (NN d))"), (3, "(S (VB other))")
        ),
    )
    assert_rows_equal(
        confusion_df,
        [("NN", "NN", 2, 2 / 3), ("NN", "VB", 1, 1 / 3), ("null", "JJ", 1, 1.0)],
    )


def test_each_gold_link_within_sentence_bounds_has_one_outcome(run):
    tokens = [(word, None, None, None, None) for word in ("TROY", "Zed")]
    titles = ["Troy (a)", "Troy (a)", "Troy (e)", "Troy (f)", "troy (a)", None]
    links = [
        *((1, 1, title) for title in titles),
        (2, 2, None),
        (2, 2, "Troy (a)"),
        (2, 3, "Zed"),
    ]
    outcomes_df = run(
        reports.evaluate_link_candidates,
        articles(*(f"Troy ({letter})" for letter in "abcdef")),
        gold_sentences=[(1, 1, True, tokens, links), (2, 1, False, tokens, None)],
    )
    other_outcomes = "top_five cut_off not_listed nil_with_candidates nil_without_candidates unknown_name"
    assert_rows_equal(
        outcomes_df,
        [("first", 2, 2 / 8), *((name, 1, 1 / 8) for name in other_outcomes.split())],
    )


def test_totals_are_additive_across_grains_but_distinct_counts_are_not(run):
    records = [
        make_sentence_record(1, "ap_1", "A a b", (1, 1), hour=31 * 24 - 1),
        make_sentence_record(2, "ap_1", "b c", (1, 2), hour=31 * 24),
        make_sentence_record(3, "wire", "c", (1, 3)),
    ]
    profile_df = run(
        reports.corpus_profile, trees((1, "(S (X other))")), sentence_records=records
    )
    expected = [
        ("month", "ap", "2024-01", 1, 1, 3, 2, 3, 1.0),
        ("month", "ap", "2024-02", 1, 1, 2, 2, 2, 0.0),
        ("month", "wire", "2024-01", 1, 1, 1, 1, 1, 0.0),
        ("source", "ap", "*", 1, 2, 5, 3, 3, 1 / 2),
        ("source", "wire", "*", 1, 1, 1, 1, 1, 0.0),
        ("all", "*", "*", 2, 3, 6, 3, 3, 1 / 3),
    ]
    assert_rows_equal(profile_df, expected)


def test_lexicon_proposals_exclude_proper_nouns_numbers_and_known_words(run):
    inputs = make_chunk_inputs(
        (1, "Zib zib Ada 42 The", "VB NN NNPS CD DT"),
        (2, "ZIB zib zib x1", "NN VB null JJ"),
    )
    proposals_df = run(reports.propose_lexicon_entries, STOP_WORDS, inputs)
    assert_rows_equal(
        proposals_df, [("zib", "NN", 4, 2, 1 / 2), ("x1", "JJ", 1, 1, 1.0)]
    )


def test_productions_count_occurrences_and_distinct_trees_separately(run):
    parses = trees(
        (1, "(S (NP (NN a)) (NP (NN b)))"), (2, "(S (NP (DT a) (NN b)))"), (3, "(S (NP")
    )
    expected = [
        ("S", "NP NP", 1, 1, 1 / 2),
        ("S", "NP", 1, 1, 1 / 2),
        ("NP", "NN", 2, 1, 2 / 3),
        ("NP", "DT NN", 1, 1, 1 / 3),
    ]
    assert_rows_equal(run(reports.grammar_production_counts, parses), expected)


def test_appositions_may_overlap_but_require_parent_noun_phrase(run):
    appositive = "(, ,) (NP (DT a) (NN poet))"
    parses = trees(
        (
            1,
            f"(NP (NP (NNP Ada) (NNP Quill)) (, ,) (NP (DT the) (NNP Boss)) {appositive})",
        ),
        (2, f"(S (NP (NNP Ada)) {appositive})"),
    )
    expected = [(1, 2, "Ada Quill", "the Boss"), (1, 6, "the Boss", "a poet")]
    assert_rows_equal(run(reports.search_tree_appositions, parses), expected)
