"""Tests that in-row features for regular documents match the join-based path for long ones."""

import pytest
from pyspark.sql.functions import explode, lit
from glossmill.linking.scoring import CandidateEvidence
from glossmill.plans.portions import PARTITION_BYTES
from glossmill.plans.workspace import materialize
from glossmill.session import changed_settings
from tests.support import assert_rows_equal, plan_of, collect_sorted_rows, table
from tests.test_linking import build_encyclopedia

PAGE_BODIES = {
    "Ada": "pilot [[Troy (village)|Troy]] [[Bo]]",
    "Bo": "[[Troy (city)|Troy]] [[Troy (city)|Troy]] [[Ada]]",
    "Troy (city)": "",
    "Troy (village)": "the small farm",
}
DOCUMENTS = {
    "1": "ada troy farm",
    "2": "troy",
    "3": "ada bo troy pilot",
    "4": "no names",
}


@pytest.fixture(scope="module")
def both_ways(spark):
    encyclopedia = build_encyclopedia(spark, PAGE_BODIES)
    rows = [(name, content.split()) for name, content in DOCUMENTS.items()]
    documents_df = materialize(
        table(spark, "doc_name STRING, words ARRAY<STRING>", rows)
    )

    def build_evidence(is_long):
        vocabulary_df = documents_df.withColumn("is_long", lit(is_long))
        names_df = vocabulary_df.withColumn("name_key", explode("words"))
        return CandidateEvidence(names_df, vocabulary_df, encyclopedia)

    with changed_settings(spark, {PARTITION_BYTES: "300"}):
        yield build_evidence(False), build_evidence(True)


def test_packed_features_avoid_shuffle_and_match_joined_features(both_ways):
    packed_df, joined_df = (evidence.features() for evidence in both_ways)
    assert "Exchange" not in plan_of(packed_df)
    supported_df = packed_df.filter("n_connected > 0 AND n_shared > 0").select(
        "doc_name", "title"
    )
    assert_rows_equal(
        supported_df, [("1", "Troy (village)"), ("3", "Ada"), ("3", "Bo")]
    )
    assert_rows_equal(packed_df, collect_sorted_rows(joined_df))
