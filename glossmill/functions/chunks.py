"""Rule-based phrase chunking and shallow parsing from part-of-speech tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    concat,
    concat_ws,
    lit,
    size,
    struct,
    substr,
    transform,
    when,
)

from glossmill.functions import arrays
from glossmill.functions.brackets import escape_brackets
from glossmill.functions.cases import is_true

OUTSIDE = "O"

# POS tags that belong to a noun phrase, in addition to noun and adjective tags.
_NOUN_PHRASE_TAGS = ("DT", "CD", "POS", "PRP", "PRP$", "WDT", "$")


def _phrase_class(tag: Column) -> Column:
    return (
        when(
            tag.startswith("NN") | tag.startswith("JJ") | tag.isin(*_NOUN_PHRASE_TAGS),
            "NP",
        )
        .when(tag.startswith("VB") | (tag == "MD"), "VP")
        .when(tag.isin("IN", "TO"), "PP")
        .when(tag.startswith("RB"), "ADVP")
    )


def chunk_tags(pos: Column | str) -> Column:
    """Map POS tags to BIO chunk tags. A change of phrase type or a determiner starts a phrase."""
    classified_tags = transform(
        pos,
        lambda tag: struct(
            _phrase_class(tag).alias("kind"), (tag == "DT").alias("opens")
        ),
    )
    return arrays.map_with_neighbours(
        classified_tags,
        lambda prev_token, token, _: when(token.kind.isNull(), OUTSIDE)
        .when(
            (prev_token.kind == token.kind) & ~token.opens,
            concat(lit("I-"), token.kind),
        )
        .otherwise(concat(lit("B-"), token.kind)),
    )


def phrase_type(chunk: Column) -> Column:
    """Extract the phrase type from a B- or I- tag."""
    return substr(chunk, lit(3))


def _is_phrase_end(chunk: Column, next_chunk: Column) -> Column:
    return (chunk != OUTSIDE) & ~is_true(next_chunk.startswith("I-"))


def phrase_spans(chunks: Column) -> Column:
    """Return the 1-based (first_tok, last_tok) span of each phrase in the chunk tags."""
    start_flags = transform(chunks, lambda chunk: chunk.startswith("B-"))
    end_flags = arrays.map_with_neighbours(
        chunks, lambda _, chunk, next_chunk: _is_phrase_end(chunk, next_chunk)
    )
    return arrays_zip(
        arrays.true_positions(start_flags).alias("first_tok"),
        arrays.true_positions(end_flags).alias("last_tok"),
    )


def flat_parse(words: Column, pos: Column, chunks: Column) -> Column:
    """Build a shallow parse such as `(S1 (S (NP (DT a) (NN dog)) (. .)))`, or null if empty."""

    def format_token(_: Column, token: Column, next_token: Column) -> Column:
        return concat_ws(
            "",
            when(
                token.chunk.startswith("B-"),
                concat(lit("("), phrase_type(token.chunk), lit(" ")),
            ),
            lit("("),
            escape_brackets(concat_ws(" ", token.tag, token.word)),
            lit(")"),
            when(_is_phrase_end(token.chunk, next_token.chunk), ")"),
        )

    tokens = arrays_zip(words.alias("word"), pos.alias("tag"), chunks.alias("chunk"))
    parse_body = array_join(arrays.map_with_neighbours(tokens, format_token), " ")
    return when(size(words) > 0, concat(lit("(S1 (S "), parse_body, lit("))")))
