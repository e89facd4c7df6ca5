"""Reassemble sentences in document order and assign documents to shards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    desc,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from glossmill.plans.joins import lookup_join
from glossmill.plans.ordering import add_row_number, add_preceding_sum
from glossmill.plans.workspace import materialize


def assemble_documents(sentences: DataFrame, segment_size: int = 1000) -> DataFrame:
    """Group typed sentence records, including duplicates, into ordered segments per document.

    Columns: doc_name, segment_no, sent_ids, n_tokens and segment_text. Regardless of document
    length, a row holds at most one segment of it and a task at most one slice.
    """
    sentence_rows = sentences.select(
        "doc_name",
        "sent_id",
        "sent_begin",
        "batch_id",
        "line_no",
        "sent_text",
        size("words").alias("n_tokens"),
        # Break ties on partition id so exact duplicates can be spread across slices.
        spark_partition_id().alias("split"),
    )
    order_cols = ["sent_id", "sent_begin", "batch_id", "line_no", "split"]
    numbered = add_row_number(sentence_rows, ["doc_name"], order_cols, "row_no")
    segment_no = ceil(col("row_no") / segment_size).cast("int").alias("segment_no")
    sorted_rows = sort_array(collect_list(struct("row_no", "sent_id", "sent_text")))
    return (
        numbered.groupBy("doc_name", segment_no)
        .agg(sorted_rows.alias("rows"), F.sum("n_tokens").alias("n_tokens"))
        .select(
            "doc_name",
            "segment_no",
            col("rows.sent_id").alias("sent_ids"),
            "n_tokens",
            array_join("rows.sent_text", "\n").alias("segment_text"),
        )
    )


def assign_shards(sentences: DataFrame, n_shards: int) -> DataFrame:
    """Add sent_no, shard and shard_line, keeping each document contiguous within one shard.

    Documents are assigned round-robin from longest to shortest, which keeps shards similar in
    size and leaves none empty as long as there are enough documents.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    numbered = add_row_number(sentences, ["doc_name"], ["sent_id"], "sent_no")
    doc_sizes = numbered.groupBy("doc_name").agg(count("*").alias("n_sentences"))
    doc_shards = add_row_number(
        doc_sizes, [], [desc("n_sentences"), "doc_name"], "turn"
    ).withColumn("shard", ((col("turn") - 1) % n_shards).cast("int"))
    doc_offsets = add_preceding_sum(
        doc_shards, ["shard"], ["turn"], col("n_sentences"), "lines_before"
    )
    shard_lookup = materialize(doc_offsets.select("doc_name", "shard", "lines_before"))
    return lookup_join(numbered, shard_lookup, "doc_name").select(
        *numbered.columns,
        "shard",
        (col("lines_before") + col("sent_no")).alias("shard_line")
    )
