"""Name dictionary analysis: link probability, ambiguity and spelling correction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    left,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    sequence,
    substr,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from glossmill.functions import text
from glossmill.linking import mentions
from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.plans.components import find_connected_components
from glossmill.plans.joins import lookup_join
from glossmill.plans.ordering import get_first_per_group
from glossmill.plans.workspace import materialize

_LINK_SURFACE_PATTERN = r"\[\[(?:[^\[\]|]*+\|)?+([^\[\]]*+)\]\]"


def compute_link_probabilities(encyclopedia: Encyclopedia) -> DataFrame:
    """Compute link_probability per name_key from the article counts n_linking / n_containing."""
    plain_texts = encyclopedia.articles.select(
        col("title").alias("doc_name"),
        regexp_replace("body", _LINK_SURFACE_PATTERN, " $1 ").alias("doc_text"),
    )
    containing_counts = (
        mentions.match_names(
            mentions.split_into_blocks(plain_texts), encyclopedia.names
        )
        .select("doc_name", explode(array_distinct("matches.label")).alias("name_key"))
        .groupBy("name_key")
        .agg(count_distinct("doc_name").alias("n_containing"))
    )
    linking_counts = encyclopedia.links.groupBy("name_key").agg(
        count_distinct("from_title").alias("n_linking")
    )
    return (
        encyclopedia.names.select("name_key")
        .join(containing_counts, "name_key", "left")
        .join(linking_counts, "name_key", "left")
        .fillna(0)
        .withColumn("link_probability", try_divide("n_linking", "n_containing"))
    )


def namesake_clusters(encyclopedia: Encyclopedia) -> DataFrame:
    """Cluster articles connected by shared names; return title, cluster_title and cluster_size."""
    name_uses = encyclopedia.name_uses
    # Connecting each title to its name's minimum title gives the same components as all pairs.
    min_titles = name_uses.groupBy("name_key").agg(F.min("title").alias("first_title"))
    components = find_connected_components(
        lookup_join(name_uses, min_titles, "name_key"), "title", "first_title"
    )
    sizes = components.groupBy(col("component").alias("cluster_title")).agg(
        count("*").alias("n_others")
    )
    clustered = (
        encyclopedia.articles.select("title")
        .join(components.toDF("title", "component"), "title", "left")
        .select("title", coalesce("component", "title").alias("cluster_title"))
    )
    return lookup_join(clustered, sizes, "cluster_title", "left").select(
        "title", "cluster_title", (zeroifnull("n_others") + 1).alias("cluster_size")
    )


def _wildcard_hashes(word: Column) -> Column:
    """Hash every pattern formed by inserting a wildcard or substituting one for a character.

    Two distinct words have edit distance 1 if and only if they share a pattern. The number of
    words per pattern is bounded by the alphabet size, so the join key is not skewed.
    """

    def hash_patterns(n_replaced: int) -> Column:
        return transform(
            sequence(lit(0), length(word) - n_replaced),
            lambda i: xxhash64(left(word, i), substr(word, i + 1 + n_replaced)),
        )

    return concat(hash_patterns(0), hash_patterns(1))


def find_similar_names(
    texts: DataFrame, encyclopedia: Encyclopedia, min_length: int = 6
) -> DataFrame:
    """Match unknown capitalised words to one-word names at edit distance 1.

    A word is unknown if it is in neither the lexicon nor the name dictionary.
    Columns: unknown_word, name_key, title, n_occurrences and n_documents.
    """
    names = encyclopedia.names
    known_words = (
        encyclopedia.lexicon.select("word")
        .union(names.select("name_key"))
        .toDF("unknown_word")
    )
    unknown_words = materialize(
        texts.select("doc_name", explode(text.words("doc_text")).alias("word"))
        .filter(text.is_capitalised("word"))
        .select("doc_name", lower("word").alias("unknown_word"))
        .filter(length("unknown_word") >= min_length)
        .groupBy("unknown_word")
        .agg(
            count("*").alias("n_occurrences"),
            count_distinct("doc_name").alias("n_documents"),
        )
        .join(known_words, "unknown_word", "left_anti")
    )

    def explode_patterns(df: DataFrame, word_col: str) -> DataFrame:
        return df.withColumn("pattern", explode(_wildcard_hashes(col(word_col))))

    one_word_names = names.filter(~col("name_key").contains(" "))
    max_name_length = one_word_names.select(F.max(length("name_key"))).scalar()
    return (
        explode_patterns(
            unknown_words.filter(length("unknown_word") <= max_name_length + 1),
            "unknown_word",
        )
        .join(explode_patterns(one_word_names, "name_key").hint("merge"), "pattern")
        .filter(levenshtein("unknown_word", "name_key", 1) == 1)
        .select("unknown_word", "name_key", "title", "n_occurrences", "n_documents")
        .distinct()
    )


def suggest_corrections(texts: DataFrame, encyclopedia: Encyclopedia) -> DataFrame:
    """For each unknown_word, pick the `find_similar_names` match whose top title is used most."""
    name_uses = encyclopedia.candidates.select("name_key", "title", "n_uses")
    candidates = find_similar_names(texts, encyclopedia).join(
        name_uses, ["name_key", "title"]
    )
    best_matches = get_first_per_group(
        candidates, ["unknown_word"], [desc("n_uses"), "name_key"]
    )
    return best_matches.select("unknown_word", "name_key")
