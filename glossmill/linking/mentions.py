"""Dictionary-based mention detection.

Documents are split into blocks of words that are matched in parallel. Left-to-right matching is
sequential, but a block only needs to know how many of its leading words were consumed by the
previous block's last mention. Each block therefore precomputes a transition table over all
possible start positions, and only these small tables are chained per document.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    get,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from glossmill.functions import arrays, text
from glossmill.operators import phrases
from glossmill.plans.workspace import materialize

BLOCK_WORDS = 2048

_BLOCK_KEY = ["doc_name", "block_no"]
_NEXT_WORD_PATTERN = f"{text.WORD_GAP_PATTERN}{text.WORD_PATTERN}"
_LOOKAHEAD_WORDS = phrases.MAX_PHRASE_WORDS - 1


@cache
def _build_block_array(block_words: int) -> Column:
    lookahead_pattern = rf"^(?:{_NEXT_WORD_PATTERN}){{1,{_LOOKAHEAD_WORDS}}}+"

    def append_lookahead(_: Column, block: Column, next_block: Column) -> Column:
        return concat_ws("", block, regexp_extract(next_block, lookahead_pattern, 0))

    def build_block_structs(blocks: Column) -> Column:
        return zip_with(
            arrays.map_with_neighbours(blocks, append_lookahead),
            F.slice(arrays.piece_offsets(blocks), 1, array_size(blocks)),
            lambda block, begin: struct(
                block.alias("block_text"),
                begin.alias("block_begin"),
                size(blocks).alias("n_blocks"),
            ),
        )

    blocks = text.find_all(
        "doc_text", rf"\G(?:{_NEXT_WORD_PATTERN}){{1,{block_words}}}+"
    )
    return arrays.bind(blocks, build_block_structs)


def split_into_blocks(texts: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Split (doc_name, doc_text) rows into blocks of `block_words` words.

    `block_text` overlaps the next block by enough words to match names that cross the boundary.
    `block_begin` is its offset in the document.
    """
    if block_words < _LOOKAHEAD_WORDS:
        raise ValueError(f"block_words must be at least {_LOOKAHEAD_WORDS}.")
    blocks = posexplode(_build_block_array(block_words)).alias("block_no", "b")
    return texts.select("doc_name", blocks).select(*_BLOCK_KEY, "b.*")


def match_names(blocks: DataFrame, names: DataFrame) -> DataFrame:
    """Add `matches`: every word span in a block that equals a name_key, labelled with that key.

    Matches are shuffled as positions only; their keys are then rebuilt from the block's words.
    """
    dictionary = names.select(col("name_key").alias("phrase"), lit(True).alias("label"))
    words = text.lower_each(text.words("block_text"))
    matched = phrases.find_phrases(
        blocks, _BLOCK_KEY, words, dictionary, crowded=col("block_no") > 0
    )

    def set_label(tokens: Column, match: Column) -> Column:
        name_key = text.join_with_spaces(
            arrays.between(tokens, match.first_tok, match.last_tok)
        )
        return match.withField("label", name_key)

    labelled = arrays.bind(
        "words", lambda tokens: transform("matches", lambda m: set_label(tokens, m))
    )
    return matched.withColumn("words", words).withColumn("matches", labelled)


@cache
def _locate_longest_matches(block_words: int) -> Column:
    """Return the longest match at each non-lookahead word, with its document span and text."""
    matches = F.filter(
        phrases.keep_longest_per_start("matches"),
        lambda match: match.first_tok <= block_words,
    )

    def locate(block: Column, match: Column) -> Column:
        first_word = regexp_extract(
            element_at(block.pieces, match.first_tok), text.WORD_PATTERN, 0
        )
        begin = get(block.ends, match.first_tok) - length(first_word)
        remaining_words = when(
            match.last_tok > match.first_tok,
            arrays.between(block.pieces, match.first_tok + 1, match.last_tok),
        )
        return struct(
            match.first_tok.alias("first_tok"),
            match.last_tok.alias("last_tok"),
            (col("block_begin") + begin).alias("char_begin"),
            (col("block_begin") + get(block.ends, match.last_tok)).alias("char_end"),
            concat_ws("", first_word, remaining_words).alias("surface"),
            match.label.alias("name_key"),
        )

    tokens_with_offsets = arrays.bind(
        text.find_all("block_text", _NEXT_WORD_PATTERN),
        lambda tokens: struct(
            tokens.alias("pieces"), arrays.piece_offsets(tokens).alias("ends")
        ),
    )
    return arrays.bind(
        tokens_with_offsets,
        lambda block: transform(matches, lambda match: locate(block, match)),
    )


@cache
def _block_transitions(block_words: int) -> Column:
    """Map each possible first unconsumed token of a block to that of the next block."""

    def get_next_start(start_token: Column) -> Column:
        next_free = aggregate("matches", start_token, phrases.next_free_token)
        return greatest(next_free - block_words, lit(1))

    return transform(sequence(lit(1), lit(phrases.MAX_PHRASE_WORDS)), get_next_start)


@cache
def _select_non_overlapping_matches() -> Column:
    return phrases.select_non_overlapping_matches(
        "matches", coalesce("first_free", lit(1))
    )


def _is_multi_block() -> Column:
    return (col("n_blocks") > 1).alias("is_long")


class ScannedTexts:
    """The vocabulary and mentions of a set of documents, extracted in a single pass."""

    def __init__(
        self, texts: DataFrame, names: DataFrame, block_words: int = BLOCK_WORDS
    ) -> None:
        self._block_words = block_words
        self._blocks = materialize(
            match_names(split_into_blocks(texts, block_words), names).select(
                *_BLOCK_KEY,
                "n_blocks",
                array_distinct("words").alias("words"),
                _locate_longest_matches(block_words).alias("matches"),
            )
        )

    def vocabulary(self) -> DataFrame:
        """Return each block's distinct lower-cased `words`; is_long marks multi-block documents."""
        return self._blocks.select("doc_name", _is_multi_block(), "words")

    def _first_free_tokens(self) -> DataFrame:
        """Return the first unconsumed token of each block that starts partway through a mention."""
        transition = struct(
            "block_no", _block_transitions(self._block_words).alias("by_case")
        )
        start_tokens = arrays.scan(
            "effects", lit(1), lambda start, next_starts: element_at(next_starts, start)
        )
        return (
            self._blocks.filter(col("block_no") < col("n_blocks") - 1)
            .groupBy("doc_name")
            .agg(sort_array(collect_list(transition))["by_case"].alias("effects"))
            .select(
                "doc_name", posexplode(start_tokens).alias("block_no", "first_free")
            )
            .filter(col("first_free") > 1)
        )

    def mentions(self) -> DataFrame:
        """Return the non-overlapping mentions.

        Columns: doc_name, is_long, char_begin, char_end, surface and name_key.
        """
        is_first_block = col("block_no") == 0
        later_blocks = self._blocks.filter(~is_first_block)
        return (
            later_blocks.join(self._first_free_tokens(), _BLOCK_KEY, "left")
            .unionByName(self._blocks.filter(is_first_block), allowMissingColumns=True)
            .select(
                "doc_name", _is_multi_block(), inline(_select_non_overlapping_matches())
            )
            .drop("first_tok", "last_tok")
        )
