"""Named entity tagging and span extraction using a gazetteer and numeric patterns."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    element_at,
    explode,
    inline,
    lit,
    named_struct,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from glossmill.functions import arrays, text
from glossmill.functions.chunks import OUTSIDE
from glossmill.operators import phrases
from glossmill.plans.ordering import add_preceding_max
from glossmill.plans.workspace import materialize

NAME_TYPES = ("PERSON", "LOCATION", "ORGANIZATION")

_DATE_PATTERN = r"^(?:19|20)[0-9]{2}(?:-[0-9]{2}-[0-9]{2})?\z"


@cache
def _gazetteer_token_labels() -> Column:
    """Return the label of the leftmost-longest match covering each token in `words`, or null."""
    selected_matches = phrases.select_non_overlapping_matches(
        phrases.keep_longest_per_start("matches"), lit(1)
    )
    return phrases.matches_to_token_labels("words", selected_matches)


def add_gazetteer_types(
    sentences: DataFrame, key_cols: list[str], gazetteer: DataFrame
) -> DataFrame:
    """Add `listed_types`: the type of the longest gazetteer match covering each token, or null."""
    labeled_phrases = (
        gazetteer.dropna(subset=["phrase", "entity_type"])
        .groupBy("phrase")
        .agg(F.min("entity_type").alias("label"))
    )
    return phrases.find_phrases(sentences, key_cols, "words", labeled_phrases).select(
        *sentences.columns, _gazetteer_token_labels().alias("listed_types")
    )


def classify_numeric_token(word: Column) -> Column:
    """Return DATE or NUMBER for a numeric token, `%` for the percent sign, otherwise null."""
    numeric_type = when(text.matches(word, _DATE_PATTERN), "DATE").otherwise("NUMBER")
    return when(word == "%", "%").when(text.is_numeric(word), numeric_type)


@cache
def _entity_tags() -> Column:
    tokens = zip_with(
        "words",
        "listed_types",
        lambda word, gazetteer_type: struct(
            gazetteer_type.alias("listed"),
            when(gazetteer_type.isNull(), classify_numeric_token(word)).alias("shape"),
        ),
    )

    def is_percent(number: Column, sign: Column) -> Column:
        return (sign.shape == "%") & (number.shape != "%")

    def tag_token(prev_token: Column, token: Column, next_token: Column) -> Column:
        percent_tag = when(
            is_percent(token, next_token) | is_percent(prev_token, token), "PERCENT"
        )
        numeric_tag = when(token.shape != "%", token.shape)
        return coalesce(token.listed, percent_tag, numeric_tag, lit(OUTSIDE))

    return arrays.map_with_neighbours(tokens, tag_token)


def add_entity_tags(
    sentences: DataFrame, key_cols: list[str], gazetteer: DataFrame
) -> DataFrame:
    """Add the array `ner`: gazetteer types first, then PERCENT, DATE or NUMBER by shape, else O."""
    with_gazetteer_types = add_gazetteer_types(sentences, key_cols, gazetteer)
    return with_gazetteer_types.select(*sentences.columns, _entity_tags().alias("ner"))


def tags_to_spans(words: Column | str, ner: Column | str) -> Column:
    """Merge consecutive equal entity tags into (first_tok, last_tok, entity_type, entity_name)."""

    def build_spans(sentence: Column) -> Column:
        def is_boundary(tag: Column, neighbour: Column) -> Column:
            return (tag != OUTSIDE) & ~tag.eqNullSafe(neighbour)

        is_start = arrays.map_with_neighbours(
            sentence.ner, lambda left, tag, _: is_boundary(tag, left)
        )
        is_end = arrays.map_with_neighbours(
            sentence.ner, lambda _, tag, right: is_boundary(tag, right)
        )
        return zip_with(
            arrays.true_positions(is_start),
            arrays.true_positions(is_end),
            lambda start, end: struct(
                start.alias("first_tok"),
                end.alias("last_tok"),
                element_at(sentence.ner, start).alias("entity_type"),
                text.join_with_spaces(arrays.between(sentence.words, start, end)).alias(
                    "entity_name"
                ),
            ),
        )

    return arrays.bind(named_struct(lit("words"), words, lit("ner"), ner), build_spans)


def extract_entity_spans(sentences: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return one row per entity span, with its token positions and document offsets."""
    projected = sentences.select(
        "sent_id", "doc_name", "sent_begin", "words", "begins", "ends"
    )

    def build_spans_with_offsets(offsets: Column) -> Column:
        return transform(
            tags_to_spans("words", "ner"),
            lambda span: span.withField(
                "rel_begin", element_at(offsets.begins, span.first_tok)
            ).withField("rel_end", element_at(offsets.ends, span.last_tok)),
        )

    spans = inline(arrays.bind(struct("begins", "ends"), build_spans_with_offsets))
    return (
        add_entity_tags(projected, ["sent_id"], gazetteer)
        .select("sent_id", spans, "doc_name", "sent_begin")
        .withColumns(
            {
                "char_begin": col("sent_begin") + col("rel_begin"),
                "char_end": col("sent_begin") + col("rel_end"),
            }
        )
        .drop("sent_begin", "rel_begin", "rel_end")
    )


def extract_name_spans(sentences: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the entity spans that name a person, location or organization."""
    return extract_entity_spans(sentences, gazetteer).filter(
        col("entity_type").isin(*NAME_TYPES)
    )


def resolve_short_names(name_spans: DataFrame) -> DataFrame:
    """Resolve each single-token name to its document's latest preceding full name with that token.

    Multi-token names are exploded to one row per distinct token, which turns the search into a
    running maximum per document and token.
    """
    is_single_token = col("first_tok") == col("last_tok")
    mentions = name_spans.select(
        "doc_name",
        explode(array_distinct(split("entity_name", " "))).alias("short_name"),
        "sent_id",
        "first_tok",
        "entity_type",
        when(~is_single_token, col("entity_name")).alias("long_name"),
    )
    antecedent = when(
        col("long_name").isNotNull(),
        struct("sent_id", "first_tok", "long_name", "entity_type"),
    )
    resolved = add_preceding_max(
        materialize(mentions),
        ["doc_name", "short_name"],
        ["sent_id", "first_tok"],
        antecedent,
        "full",
    )
    return resolved.filter(col("long_name").isNull()).select(
        "sent_id",
        col("first_tok").alias("tok_idx"),
        "doc_name",
        "short_name",
        col("full.long_name").alias("full_name"),
        col("full.sent_id").alias("full_sent_id"),
        coalesce("full.entity_type", "entity_type").alias("entity_type"),
    )
