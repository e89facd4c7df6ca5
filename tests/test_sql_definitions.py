"""Check that each query with a SQL definition returns the same rows, including on edge cases."""

from pathlib import Path

import pytest

import glossmill
from glossmill.cli import QUERIES
from glossmill.session import changed_settings
from glossmill.sql_definitions import load_sql_definition
from tests.support import assert_matches_sql, plan_of

QUERIES_WITH_SQL = sorted(
    {file.stem for file in Path(glossmill.__file__).parent.rglob("*.sql")}
    & set(QUERIES)
)


def assert_query_matches_sql(name, corpus):
    result_df = QUERIES[name](corpus.spark, corpus.folder)
    plan = plan_of(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_matches_sql(result_df, load_sql_definition(name), corpus.folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(awkward_corpus, name):
    assert_query_matches_sql(name, awkward_corpus)


@pytest.mark.parametrize(
    "name",
    [
        "assemble_documents",
        "resolve_short_names",
        "title_relatedness",
    ],
)
def test_salting_and_slicing_do_not_affect_results(awkward_corpus, as_if_large, name):
    assert_query_matches_sql(name, awkward_corpus)


@pytest.mark.parametrize("name", ["corpus_profile"])
def test_time_zone_and_ansi_mode_do_not_affect_results(spark, awkward_corpus, name):
    overrides = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.ansi.enabled": "false",
    }
    with changed_settings(spark, overrides):
        assert_query_matches_sql(name, awkward_corpus)
