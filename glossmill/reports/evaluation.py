"""Evaluation of annotators against gold labels and against each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    stack,
    struct,
    when,
)

from glossmill.functions import brackets
from glossmill.functions.chunks import chunk_tags
from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.operators.tagging import SentenceTagger
from glossmill.plans.joins import lookup_join
from glossmill.plans.totals import add_share
from glossmill.sources import gold


def compute_tag_confusion(chunk_inputs: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute the tagger_pos vs. parser_pos confusion matrix over trees that match their tokens."""
    tag_pairs = arrays_zip(
        col("pos").alias("tagger_pos"),
        brackets.leaf_labels("parse").alias("parser_pos"),
    )
    counts = (
        chunk_inputs.select("sent_id", "words", "pos")
        .join(trees.select("sent_id", "parse").hint("merge"), "sent_id")
        .select(inline(when(brackets.matches_tokens("parse", "words"), tag_pairs)))
        .groupBy("tagger_pos", "parser_pos")
        .agg(count("*").alias("n_tokens"))
    )
    return add_share(counts, "n_tokens", ["tagger_pos"], "share")


def score_tagger(gold_sentences: DataFrame, tagger: SentenceTagger) -> DataFrame:
    """Compute counts and F1 per layer (pos, ner, chunk) and label, skipping null gold labels."""
    tagged = tagger.tag(
        gold.with_words(gold_sentences).select("gold_id", "words", "tokens"), gold.KEY
    )
    tokens = tagged.select(
        inline(arrays_zip("tokens", "pos", "ner", chunk_tags("pos").alias("chunk")))
    )
    layers = [
        struct(
            lit(layer).alias("layer"),
            col("tokens")[layer].alias("gold"),
            col(layer).alias("predicted"),
        )
        for layer in ("pos", "ner", "chunk")
    ]
    confusion = (
        tokens.select(inline(array(*layers)))
        .filter(col("gold").isNotNull())
        .groupBy("layer", "gold", "predicted")
        .count()
    )
    n, zero = col("count"), lit(0).cast("long")
    n_correct = when(col("gold") == col("predicted"), n).otherwise(zero)
    count_cols = ["n_gold", "n_predicted", "n_correct"]
    label_counts = stack(lit(2), "gold", n, zero, n_correct, "predicted", zero, n, zero)
    return (
        confusion.select("layer", label_counts.alias("label", *count_cols))
        .groupBy("layer", "label")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
        .withColumn("f1", 2 * col("n_correct") / (col("n_gold") + col("n_predicted")))
    )


def score_candidates(
    gold_sentences: DataFrame, encyclopedia: Encyclopedia
) -> DataFrame:
    """Count gold links by whether their article is in the candidate dictionary and at what rank."""
    join_keys = ["name_key", "title"]
    links = gold.links(gold_sentences).groupBy(*join_keys).count()
    known_names = encyclopedia.names.select("name_key", lit(True).alias("is_known"))
    is_unknown = col("is_known").isNull()
    outcome = (
        when(col("title").isNull() & is_unknown, "nil_without_candidates")
        .when(col("title").isNull(), "nil_with_candidates")
        .when(is_unknown, "unknown_name")
        .when(col("candidate_rank") == 1, "first")
        .when(col("candidate_rank") > 1, "top_five")
        .when(col("n_uses").isNotNull(), "cut_off")
        .otherwise("not_listed")
    )
    counts = (
        lookup_join(links, known_names, "name_key", "left")
        .join(encyclopedia.name_uses, join_keys, "left")
        .join(
            encyclopedia.candidates.select(*join_keys, "candidate_rank"),
            join_keys,
            "left",
        )
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum("count").alias("n_links"))
    )
    return add_share(counts, "n_links", [], "share")
