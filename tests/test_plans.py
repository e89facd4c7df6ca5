"""Tests that skew-resistant plans match standard Spark results and balance partitions."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from glossmill.plans import joins, ordering, workspace
from glossmill.plans.components import find_connected_components
from glossmill.plans.concurrency import run_in_parallel
from glossmill.plans.regroup import annotate_with_deduplication
from glossmill.plans.rules import collect_rules
from glossmill.sources.filesystem import FileSystem
from tests.support import assert_rows_equal, plan_of, collect_sorted_rows, table


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key and some keys are null."""
    keys = ["hot", "hot", "hot", "a", "b", None]
    return table(spark, "key STRING, n INT", ((keys[n % 6], n) for n in range(600)))


@pytest.fixture
def dimension(spark):
    return table(
        spark, "key STRING, label INT", [("hot", 1), ("hot", 2), ("a", 3), ("z", 4)]
    )


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((.*?)\)", plan_of(df))


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_lookup_join_broadcasts_small_table(skewed, dimension):
    joined_df = joins.lookup_join(skewed, dimension, "key")
    assert "BroadcastHashJoin" in plan_of(joined_df)
    assert_rows_equal(joined_df, collect_sorted_rows(skewed.join(dimension, "key")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_keys_above_broadcast_threshold(
    as_if_large, skewed, dimension, how
):
    joined_df = joins.lookup_join(skewed, dimension, "key", how)
    assert get_shuffle_keys(joined_df) and all(
        "_salt" in keys for keys in get_shuffle_keys(joined_df)
    )
    assert_rows_equal(
        joined_df, collect_sorted_rows(skewed.join(dimension, "key", how))
    )
    assert get_max_partition_share(joined_df) < 1 / 3


def test_lookup_join_skips_salting_without_hot_keys(as_if_large, skewed):
    joined_df = joins.lookup_join(skewed, skewed.select("n"), "n")
    assert "_salt" not in plan_of(joined_df)
    assert joined_df.count() == 600


def test_precomputed_hot_keys_do_not_change_join_result(
    as_if_large, spark, skewed, dimension
):
    counts_df = table(spark, "word STRING, uses INT", [("a", 500), ("unseen", 70)])
    hot_keys = joins.HotKeys(counts_df, "word", weight="uses")
    assert_rows_equal(hot_keys.salts, [("a", 50), ("unseen", 7)])
    joined_df = joins.lookup_join(skewed, dimension, "key", "left", hot_keys)
    assert_rows_equal(
        joined_df, collect_sorted_rows(skewed.join(dimension, "key", "left"))
    )


def test_pair_join_salts_skewed_group(as_if_large, spark):
    left_df = table(spark, "key INT, a INT", ((0, n) for n in range(4000)))
    right_df = table(spark, "key INT, b INT", [(0, 1), (0, 2), (1, 3)])
    pairs_df = joins.pair_join(left_df, right_df, ["key"])
    assert get_shuffle_keys(pairs_df) and all(
        "_salt" in keys for keys in get_shuffle_keys(pairs_df)
    )
    assert_rows_equal(pairs_df, [(0, a, b) for a in range(4000) for b in (1, 2)])
    assert get_max_partition_share(pairs_df) < 1 / 3


def test_overlap_join_returns_each_overlapping_pair_once(spark):
    rng = random.Random(1)
    spans = [("d", rng.randrange(2000), rng.randrange(2000)) for _ in range(60)]
    spans += [("d", 0, 2_000_000_000), ("d", 500, 100_000), ("other", 0, 2000)]
    mentions = [
        ("d", begin, begin + rng.randrange(1, 400)) for begin in range(0, 2000, 64)
    ]
    mentions += [("d", 2**24 - 1, 2**24 + 1), ("d", 2**16 - 1, 2**16 + 1)]
    joined_df = joins.overlap_join(
        table(spark, "doc_name STRING, b INT, e INT", spans),
        "b",
        "e",
        table(spark, "doc_name STRING, mention_begin INT, mention_end INT", mentions),
    )
    expected = [
        (span_doc, b, e, begin, end)
        for span_doc, b, e in spans
        for mention_doc, begin, end in mentions
        if span_doc == mention_doc and begin <= max(b, e) and min(b, e) <= end
    ]
    assert_rows_equal(joined_df, expected)


def test_ordering_helpers_match_window_functions(as_if_large, skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key").orderBy(desc("n"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    sparse_col = when(col("n") % 250 == 0, col("n"))
    args = (df, ["key"], [desc("n")])
    for actual_df, window_expr in [
        (ordering.add_row_number(*args, "x"), row_number().over(window)),
        (
            ordering.add_preceding_sum(*args, sparse_col, "x"),
            zeroifnull(F.sum(sparse_col).over(preceding)),
        ),
        (
            ordering.add_preceding_min(*args, sparse_col, "x"),
            F.min(sparse_col).over(preceding),
        ),
        (
            ordering.add_preceding_max(*args, sparse_col, "x"),
            F.max(sparse_col).over(preceding),
        ),
    ]:
        assert_rows_equal(
            actual_df, collect_sorted_rows(df.withColumn("x", window_expr))
        )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in plan_of(
        ordering.get_top_n_per_group(skewed, ["key"], ["n"], 3, "place")
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(1, 40)),
        (70, 70),
        (50, 1),
    ]
    components_df = find_connected_components(
        table(spark, "a INT, b INT", edges), "a", "b"
    )
    expected = [(node, 100) for node in range(101, 160)] + [
        (n, 1) for n in (*range(2, 40), 50)
    ]
    assert_rows_equal(components_df, expected)


def test_duplicate_lines_are_annotated_once_per_partition_and_preserved(spark):
    ids_df = spark.range(70_001, numPartitions=3)
    lines_df = ids_df.select(lit(7).alias("sent_id"), (col("id") > 0).alias("common"))

    def annotate(df, _key):
        assert df.count() == 3 + 1
        return df

    counts_df = (
        annotate_with_deduplication(lines_df, annotate)
        .groupBy("sent_id", "common")
        .count()
    )
    assert_rows_equal(counts_df, [(7, False, 1), (7, True, 70_000)])


def test_collect_rules_rejects_table_over_limit(spark):
    with pytest.raises(ValueError, match="at most 5 rules"):
        collect_rules(spark.range(6), "rules", limit=5)


def test_scratch_scope_removes_only_its_own_directories(spark, tmp_path):
    def create_scratch_dir():
        return Path(urlparse(workspace.create_scratch_folder(spark)).path)

    unscoped_dir = create_scratch_dir()
    with workspace.scratch_scope(spark):
        scoped_dirs = [
            create_scratch_dir(),
            *run_in_parallel(spark, create_scratch_dir, create_scratch_dir),
        ]
        assert all(path.exists() for path in scoped_dirs)
    FileSystem(spark).remove_temporary_folder(str(tmp_path))
    assert unscoped_dir.exists() and tmp_path.exists()
    assert not any(path.exists() for path in scoped_dirs)


def test_cleanup_drops_only_scratch_tables(spark, tmp_path):
    intermediate_files = []

    def build():
        intermediate_df = workspace.materialize(spark.range(3))
        intermediate_files.extend(get_input_files(intermediate_df))
        return intermediate_df

    result_df = workspace.materialize_result(spark, build)
    assert result_df.count() == 3 and not any(
        file.exists() for file in intermediate_files
    )
    output_df = workspace.write_table(result_df, str(tmp_path / "output"))
    workspace.drop_scratch_tables(result_df, output_df)
    assert not any(file.exists() for file in get_input_files(result_df))
    assert output_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
