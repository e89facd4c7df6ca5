"""Entity linking reports: document index, co-occurrence and unlinked names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, length, lit, when

from glossmill.linking import alignment
from glossmill.plans.joins import lookup_join, pair_join
from glossmill.plans.ordering import add_row_number
from glossmill.plans.workspace import materialize


def build_document_index(links: DataFrame) -> DataFrame:
    """Build an inverted index from each title to its documents, ranked by mention count."""
    postings = links.groupBy("title", "doc_name").agg(
        count("*").alias("n_mentions"),
        F.min("char_begin").alias("first_begin"),
        F.max("score").alias("best_score"),
    )
    return add_row_number(
        postings, ["title"], [desc("n_mentions"), "doc_name"], "doc_rank"
    )


def compute_cooccurrence(sentences: DataFrame, links: DataFrame) -> DataFrame:
    """Compute n_sentences, n_documents and lift for each pair of titles that share a sentence."""
    titles = materialize(
        alignment.sentence_links(sentences, links)
        .select("sent_id", "title", "doc_name")
        .distinct()
    )
    pairs = (
        pair_join(
            titles.withColumnRenamed("title", "title_a"),
            titles.select("sent_id", col("title").alias("title_b")),
            ["sent_id"],
        )
        .filter(col("title_a") < col("title_b"))
        .groupBy("title_a", "title_b")
        .agg(
            count("*").alias("n_sentences"),
            count_distinct("doc_name").alias("n_documents"),
        )
    )
    title_counts = materialize(titles.groupBy("title").count())
    for side in "ab":
        pairs = lookup_join(
            pairs, title_counts.toDF(f"title_{side}", f"n_{side}"), f"title_{side}"
        )
    n_linked_sentences = titles.select(count_distinct("sent_id")).scalar()
    lift = (col("n_sentences") / col("n_a")) * (n_linked_sentences / col("n_b"))
    return pairs.select(
        "title_a", "title_b", "n_sentences", "n_documents", lift.alias("lift")
    )


def find_unlinked_names(
    names: DataFrame, texts: DataFrame, links: DataFrame
) -> DataFrame:
    """Return n_spans, n_unlinked and n_documents for tagged names with a span no link overlaps.

    Spans beyond the end of their document's text are excluded, as they cannot have been linked.
    """
    doc_lengths = materialize(
        texts.select("doc_name", length("doc_text").alias("n_chars"))
    )
    valid_spans = materialize(
        lookup_join(names, doc_lengths, "doc_name").filter(
            col("char_end") <= col("n_chars")
        )
    )
    span_key = ["sent_id", "first_tok"]
    linked_spans = (
        alignment.overlapping_links(valid_spans, links).select(*span_key).distinct()
    )
    unlinked_doc_name = when(col("linked").isNull(), col("doc_name"))
    return (
        valid_spans.join(linked_spans.withColumn("linked", lit(True)), span_key, "left")
        .groupBy("entity_name", "entity_type")
        .agg(
            count("*").alias("n_spans"),
            count(unlinked_doc_name).alias("n_unlinked"),
            count_distinct(unlinked_doc_name).alias("n_documents"),
        )
        .filter(col("n_unlinked") > 0)
    )
