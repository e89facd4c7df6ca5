"""Tests that name matching limits shuffled data when the dictionary is too large to broadcast."""

from pyspark.sql.functions import inline

from glossmill.linking import mentions
from glossmill.plans.workspace import materialize
from tests.support import assert_rows_equal, plan_of, recording_scratch_tables, table


def get_matches_and_stored_tables(spark):
    """Return the matches for a text with many near misses, and the scratch tables backing them."""
    content = " ".join(f"Ada x{n}" for n in range(100)) + " Ada Quill"
    texts_df = table(spark, "doc_name STRING, doc_text STRING", [("d", content)])
    names_df = materialize(table(spark, "name_key STRING", [("ada quill",)]))
    matched_df = mentions.match_names(mentions.split_into_blocks(texts_df), names_df)
    table_dirs = {file.rsplit("/", 1)[0] for file in matched_df.inputFiles()}
    return matched_df, [spark.read.parquet(table_dir) for table_dir in table_dirs]


def test_unmatchable_ngrams_are_filtered_before_join(as_if_large, spark):
    matched_df, scratch_tables = get_matches_and_stored_tables(spark)
    assert_rows_equal(matched_df.select(inline("matches")), [(201, 202, "ada quill")])
    assert [df.count() for df in scratch_tables if "phrase" in df.columns] == [3]


def test_blocks_are_materialized_without_redundant_words_column(as_if_large, spark):
    matched_df, scratch_tables = get_matches_and_stored_tables(spark)
    assert not any("words" in df.columns for df in scratch_tables)
    assert matched_df.first().words[-2:] == ["ada", "quill"]


def test_only_non_initial_blocks_are_shuffled_before_ngram_extraction(
    as_if_large, spark
):
    rows = [("short", "ADA, Quill"), ("long", "a b c Ada Quill d e f g Ada")]
    texts_df = table(spark, "doc_name STRING, doc_text STRING", rows)
    names_df = materialize(table(spark, "name_key STRING", [("ada quill",), ("ada",)]))
    with recording_scratch_tables() as scratch_tables:
        matched_df = mentions.match_names(
            mentions.split_into_blocks(texts_df, 4), names_df
        )
    blocks_plan, ngrams_plan = map(plan_of, scratch_tables)
    assert "Exchange" not in blocks_plan
    assert (
        "Union" in ngrams_plan and "Exchange hashpartitioning(doc_name" in ngrams_plan
    )
    assert_rows_equal(
        matched_df.select("doc_name", "block_no", inline("matches")).filter(
            "first_tok <= 4"
        ),
        [
            ("short", 0, 1, 1, "ada"),
            ("short", 0, 1, 2, "ada quill"),
            ("long", 0, 4, 4, "ada"),
            ("long", 0, 4, 5, "ada quill"),
            ("long", 2, 2, 2, "ada"),
        ],
    )
