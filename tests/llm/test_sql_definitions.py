"""Tests that queries with a SQL definition return the same results as DuckDB."""

import pytest

from glossmill.llm import queries
from glossmill.sql_definitions import load_sql_definition
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.nearest_embeddings,
        queries.archived_pages,
        queries.near_copy_components,
    ],
)
def test_query_matches_sql_definition(spark, tables_dir, query):
    assert_matches_sql(
        query(spark, tables_dir), load_sql_definition(query.__name__), tables_dir
    )
