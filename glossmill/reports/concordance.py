"""Keyword-in-context (KWIC) concordance for a lemma."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from glossmill.functions import arrays, text
from glossmill.operators.tokens import word_rows
from glossmill.operators.word_tags import WordTagger
from glossmill.plans.joins import lookup_join
from glossmill.plans.ordering import add_row_number
from glossmill.plans.workspace import materialize


def _first_n(words: Column | str, n: int) -> Column:
    return F.slice(words, 1, n)


def _last_n(words: Column | str, n: int) -> Column:
    return F.slice(words, greatest(size(words) - n + 1, lit(1)), n)


def build_concordance(
    sentences: DataFrame, tagger: WordTagger, lemma: str, width: int = 5
) -> DataFrame:
    """Return every occurrence of `lemma` with `width` tokens of document context on each side.

    Context that crosses a sentence boundary comes from the first or last tokens of neighbouring
    sentences, joined on sentence number. Only those boundary tokens are sorted and shuffled, never
    the full text.
    """

    def slice_context(words: Column, start: Column) -> Column:
        indices = sequence(start - 1, start + width - 2)
        return array_compact(transform(indices, lambda idx: get(words, idx)))

    def build_occurrences(words: Column) -> Column:
        return transform(
            "hits",
            lambda tok_idx: struct(
                tok_idx.alias("tok_idx"),
                element_at(words, tok_idx).alias("word"),
                slice_context(words, tok_idx - width).alias("left"),
                slice_context(words, tok_idx + 1).alias("right"),
            ),
        )

    sentence_words = materialize(sentences.select("sent_id", "doc_name", "words"))
    # A lemma depends only on the word and whether it starts the sentence, so tag each form once.
    tokens = word_rows(sentence_words, ["sent_id"]).withColumn(
        "is_first", col("tok_idx") == 1
    )
    forms = tokens.groupBy("word", "is_first").agg(F.min("tok_idx").alias("tok_idx"))
    matching_forms = materialize(tagger.tag_tokens(forms).filter(col("lemma") == lemma))
    hits = (
        lookup_join(tokens, matching_forms, ["word", "is_first"], "left_semi")
        .groupBy("sent_id")
        .agg(collect_list("tok_idx").alias("hits"))
    )
    occurrences = materialize(
        hits.join(sentence_words, "sent_id").select(
            "sent_id", inline(arrays.bind("words", build_occurrences))
        )
    )

    boundary_tokens = add_row_number(
        sentence_words.filter(size("words") > 0).select(
            "sent_id",
            "doc_name",
            _first_n("words", width).alias("opening"),
            _last_n("words", width).alias("closing"),
        ),
        ["doc_name"],
        ["sent_id"],
        "sent_no",
    )
    neighbour_keys = (
        boundary_tokens.join(occurrences, "sent_id", "left_semi")
        .withColumn("distance", explode(sequence(lit(-width), lit(width))))
        .select(
            "sent_id",
            "doc_name",
            "distance",
            (col("sent_no") + col("distance")).alias("sent_no"),
        )
    )

    def collect_context(condition: Column, boundary_col: str) -> Column:
        neighbours = collect_list(when(condition, struct("distance", boundary_col)))
        return flatten(sort_array(neighbours)[boundary_col])

    neighbour_context = (
        neighbour_keys.join(boundary_tokens.drop("sent_id"), ["doc_name", "sent_no"])
        .groupBy("sent_id", "doc_name")
        .agg(
            collect_context(col("distance") < 0, "closing").alias("before"),
            collect_context(col("distance") > 0, "opening").alias("after"),
        )
    )
    return occurrences.join(neighbour_context, "sent_id").select(
        "sent_id",
        "tok_idx",
        "doc_name",
        "word",
        text.join_with_spaces(_last_n(concat("before", "left"), width)).alias(
            "left_context"
        ),
        text.join_with_spaces(_first_n(concat("right", "after"), width)).alias(
            "right_context"
        ),
    )
