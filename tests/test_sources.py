"""Tests for record files, document files and stored tables. Malformed input is synthetic."""

import os
from unittest import mock

import pytest
from pyspark.errors import PythonException
from glossmill.session import changed_settings
from glossmill.sources import documents
from glossmill.sources.commits import CommitLog
from glossmill.sources.document_files import read_files, read_folder_tree
from glossmill.sources.filesystem import FileSystem
from glossmill.sources.keyed_table import KeyedTable
from tests.support import assert_rows_equal, table, write_lines

GOOD_LINE = "10\td1\tAna 's dog\t0:3 3:5 6:9 9:9\t40 54\t \"Ana's\\ dog \tsurplus field"
BAD_LINES = {
    " 2\td\ta\t0:1\t0 1\ta": "bad_id",
    "99999999999999999999\td\ta\t0:1\t0 1\ta": "bad_id",
    "": "bad_id",
    "3\td\ta": "missing_field",
    "4\td\ta\t0:1\t0\ta": "bad_span",
    "5\td\tHi !\t0:2\t0 3\tHi!": "misaligned",
    "6\td\ta\t0-1\t0 1\ta": "bad_offset",
}


@pytest.fixture
def sentence_dir(tmp_path):
    return write_lines(tmp_path / "in", [GOOD_LINE, *BAD_LINES], [GOOD_LINE])


def test_read_folder_tree_preserves_paths_and_content(spark, tmp_path):
    files = {"a/x.txt": " é\r\n", "b c/deep/x.txt": "", "_x": "1", "a/.y%41.gz": "\x00"}
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content.encode())
    assert_rows_equal(
        read_folder_tree(spark, tmp_path.as_uri()),
        [
            (path, path.split("/")[-1], text, len(text.encode()))
            for path, text in files.items()
        ],
    )


def test_read_files_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(PythonException, match="does not exist"):
        read_files(
            table(spark, "path STRING", [("x",)]), str(tmp_path / "typo")
        ).collect()


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(InterruptedError), commit_log.commit("work") as commit:
        spark.range(5).write.parquet(f"{commit.folder}/rows")
        raise InterruptedError
    assert (
        commit_log.find("work") is None
        and commit_log.read("rows", "id BIGINT").isEmpty()
    )
    with commit_log.commit("work") as commit:
        spark.range(1).write.parquet(f"{commit.folder}/rows")
    assert_rows_equal(commit_log.read("rows", "id BIGINT"), [(0,)])


def test_keyed_table_handles_merges_replays_and_snapshots(spark, tmp_path):
    schema = "id INT, value STRING"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["id"], snapshot_every=2)
    assert keyed_table.read().isEmpty()

    keyed_table.merge(
        table(spark, schema, [(1, "a"), (2, "a"), (3, "a")]), label="first"
    )
    keyed_table.merge(table(spark, schema, [(2, "b")]), table(spark, "id INT", [(3,)]))
    assert_rows_equal(
        keyed_table.matching(table(spark, "value STRING", [("a",)])), [(1, "a")]
    )
    updates_df = table(spark, schema, [(1, "b"), (2, "b"), (3, "a")])
    assert_rows_equal(keyed_table.newer(updates_df, ["value"]), [(1, "b"), (3, "a")])

    keyed_table.merge(table(spark, schema, [(4, "c")]))
    assert list(tmp_path.glob("*/*.snapshot.*"))
    keyed_table.merge(table(spark, schema, [(2, "replayed")]), label="first")
    assert_rows_equal(keyed_table.read(), [(1, "a"), (2, "b"), (4, "c")])


def test_late_row_lookup_scans_only_matching_buckets(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id BIGINT", ["id"], bucket_width=1000
    )
    settings = {
        "parquet.page.row.count.limit": "1000",
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(spark, settings):
        keyed_table.merge(spark.range(200_000))
        matched_df = keyed_table.matching(
            table(spark, "id BIGINT", [(3,), (199_998,), (199_999,)])
        )
        assert sorted(matched_df.collect()) == [(3,), (199_998,), (199_999,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2 * 1000


def test_commit_listing_calls_do_not_grow_with_history(spark, tmp_path):
    # Simulate 1,000 earlier generations with fake commit markers.
    for generation in range(1, 1001):
        commit_dir = tmp_path / f"{generation:08d}" / "0000000001.snapshot.attempt"
        (commit_dir / "rows").mkdir(parents=True)
        (commit_dir / "_COMMITTED").touch()
    keyed_table = KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    with mock.patch.object(
        FileSystem, "glob", autospec=True, side_effect=FileSystem.glob
    ) as glob:
        keyed_table.merge(spark.range(1), label="first")
    assert glob.call_count < 50
    assert_rows_equal(keyed_table.read(), [(0,)])
    assert list(tmp_path.glob("00001000/*.first.*"))
