"""Corpus-wide counts and estimates.

The corpus can be heavily skewed by source, so every metric is partially aggregated in each task.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    date_format,
    desc,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    instr,
    lit,
    lower,
    map_from_arrays,
    min_by,
    percentile_approx,
    size,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from glossmill.functions import arrays, text
from glossmill.functions.times import utc_date
from glossmill.operators import trees as tree_tables
from glossmill.plans.joins import lookup_join
from glossmill.plans.ordering import get_top_n_per_group
from glossmill.plans.totals import add_share
from glossmill.plans.workspace import materialize
from glossmill.sources.records import SENTENCE_KEY

ALL = "*"

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def corpus_profile(sentences: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute size, vocabulary and parse coverage by source and month, by source, and overall."""
    enriched = sentences.select(
        "sent_id",
        "doc_name",
        "words",
        text.extract_source("doc_name").alias("source"),
        date_format(utc_date("written_at"), "yyyy-MM").alias("written_month"),
    )
    group_cols = ["source", "written_month"]

    def aggregate_rollup(grouped: GroupedData, *metrics: Column) -> DataFrame:
        grain = get(lit(["month", "source", None, "all"]), grouping_id().cast("int"))
        return grouped.agg(grain.alias("grain"), *metrics).fillna(ALL, group_cols)

    per_document = (
        enriched.join(
            trees.select("sent_id", lit(True).alias("parsed")), "sent_id", "left"
        )
        .groupBy(*group_cols, "doc_name")
        .agg(
            count("*").alias("n_sentences"),
            F.sum(size("words")).alias("n_tokens"),
            F.max(size("words")).alias("max_tokens"),
            count("parsed").alias("n_parsed"),
        )
    )
    sizes = aggregate_rollup(
        per_document.rollup(*group_cols),
        count_distinct("doc_name").alias("n_documents"),
        F.sum("n_sentences").alias("n_sentences"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("max_tokens").alias("max_tokens"),
        (F.sum("n_parsed") / F.sum("n_sentences")).alias("parsed_share"),
    )
    word_types = enriched.select(
        *group_cols, explode(text.lower_each("words")).alias("type")
    ).distinct()
    vocabulary = aggregate_rollup(
        word_types.rollup(*group_cols), count_distinct("type").alias("n_types")
    )
    return sizes.join(vocabulary, ["grain", *group_cols], "left").select(
        "grain",
        *group_cols,
        "n_documents",
        "n_sentences",
        "n_tokens",
        zeroifnull("n_types").alias("n_types"),
        "max_tokens",
        "parsed_share",
    )


def estimate_vocabulary_sizes(sentences: DataFrame) -> DataFrame:
    """Count tokens and estimate distinct words and bigrams, per source and in total.

    The total merges the per-source HyperLogLog sketches, so only sketches are shuffled.
    """
    bigrams = arrays_zip(
        col("words").alias("word"), arrays.shift("words", 1).alias("following")
    )
    word = lower("word")
    next_word = lower("following")
    sketches = (
        sentences.select(
            text.extract_source("doc_name").alias("source"), inline_outer(bigrams)
        )
        .select(
            "source",
            when(col("word").isNotNull(), xxhash64(word)).alias("type"),
            when(col("following").isNotNull(), xxhash64(word, next_word)).alias(
                "bigram"
            ),
        )
        .groupBy("source")
        .agg(
            count("type").alias("n_tokens"),
            hll_sketch_agg("type", _SKETCH_BITS).alias("types"),
            hll_sketch_agg("bigram", _SKETCH_BITS).alias("bigrams"),
        )
    )
    metrics = [
        zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
        hll_sketch_estimate(hll_union_agg("types")).alias("approx_types"),
        hll_sketch_estimate(hll_union_agg("bigrams")).alias("approx_bigrams"),
    ]
    per_source = sketches.groupBy("source").agg(lit(False).alias("is_total"), *metrics)
    return per_source.union(sketches.agg(lit(ALL), lit(True), *metrics))


def estimate_length_quantiles(
    sentences: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate token count percentiles per source, returned as level_pct and approx_length."""
    lengths = percentile_approx(
        size("words"),
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "lengths"))
    return (
        sentences.groupBy(text.extract_source("doc_name").alias("source"))
        .agg(count("*").alias("n_sentences"), lengths.alias("lengths"))
        .select(
            "source", "n_sentences", by_percentile.alias("level_pct", "approx_length")
        )
        .select("source", "level_pct", "n_sentences", "approx_length")
    )


def lexicon_proposals(chunk_inputs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return out-of-vocabulary words, excluding proper nouns, each with its most frequent tag."""
    tag = col("pos")
    tokens = (
        chunk_inputs.select("sent_id", inline(arrays_zip("words", "pos")))
        .filter(
            ~tag.startswith("NNP") & (tag != "null") & text.matches("words", r"\p{L}")
        )
        .select("sent_id", lower("words").alias("word"), "pos")
    )
    oov_tokens = materialize(
        lookup_join(tokens, lexicon.select("word"), "word", "left_anti")
    )
    most_frequent_tags = (
        oov_tokens.groupBy("word", "pos")
        .count()
        .groupBy("word")
        .agg(
            min_by("pos", struct(-col("count"), "pos")).alias("pos"),
            F.sum("count").alias("n_tokens"),
            (F.max("count") / F.sum("count")).alias("pos_share"),
        )
    )
    sentence_counts = oov_tokens.groupBy("word").agg(
        count_distinct("sent_id").alias("n_sentences")
    )
    return most_frequent_tags.join(sentence_counts, "word").select(
        "word", "pos", "n_tokens", "n_sentences", "pos_share"
    )


def get_top_noun_phrases(
    phrases: DataFrame, sentences: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each source's most frequent multi-word noun phrases, ignoring leading determiners."""
    has_determiner = col("first_pos") == "DT"
    after_first_word = substr("phrase", instr("phrase", " ") + 1)
    normalized = lower(when(has_determiner, after_first_word).otherwise(col("phrase")))
    is_multiword = col("last_tok") - col("first_tok") > has_determiner.cast("int")
    counts = (
        phrases.filter((col("phrase_type") == "NP") & is_multiword)
        .select("sent_id", normalized.alias("phrase"))
        .join(sentences.select("sent_id", "doc_name").hint("merge"), "sent_id")
        .groupBy(text.extract_source("doc_name").alias("source"), "phrase")
        .agg(
            count("*").alias("n_occurrences"),
            count_distinct("doc_name").alias("n_documents"),
        )
    )
    return get_top_n_per_group(
        counts, ["source"], [desc("n_occurrences"), "phrase"], top_n, "phrase_rank"
    )


def count_productions(trees: DataFrame) -> DataFrame:
    """Return each grammar production with n_uses, n_trees and its probability given the parent."""
    counts = (
        tree_tables.extract_productions(
            tree_tables.explode_tree_nodes(trees, SENTENCE_KEY), SENTENCE_KEY
        )
        .groupBy(
            "sent_id",
            "parent_label",
            text.join_with_spaces("children").alias("child_labels"),
        )
        .count()
        .groupBy("parent_label", "child_labels")
        .agg(F.sum("count").alias("n_uses"), count("*").alias("n_trees"))
    )
    return add_share(counts, "n_uses", ["parent_label"], "probability")
