"""Tests that steps exchange only the required rows of an encyclopedia too large to broadcast."""

from tests.support import assert_rows_equal, plan_of, recording_scratch_tables
from tests.test_linking import build_encyclopedia

PAGE_BODIES = {
    "Ada": "pilot [[Hub]]",
    "Bo": "[[Hub]]",
    "Hub": "[[Ada]] [[Zed]]",
    "Zed": "farm",
}


def test_edges_are_oriented_toward_hub_without_sort_merge_join(request, spark):
    encyclopedia = build_encyclopedia(spark, PAGE_BODIES)
    assert encyclopedia.edges.count() == 4
    request.getfixturevalue("as_if_large")
    with recording_scratch_tables() as scratch_tables:
        assert_rows_equal(
            encyclopedia.neighbours, [("Ada", "Hub"), ("Bo", "Hub"), ("Zed", "Hub")]
        )
    assert "SortMergeJoin" not in plan_of(scratch_tables[-1])
