"""Match token sequences against a large phrase list; shared by entity tagging and linking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from glossmill.functions import arrays
from glossmill.plans.joins import can_broadcast, lookup_join
from glossmill.plans.regroup import annotate_and_regroup_tokens
from glossmill.plans.workspace import materialize

MAX_PHRASE_WORDS = 5

# Hashing first words into this many buckets bounds the broadcast size for any phrase list.
_FIRST_WORD_BUCKETS = 2**22

# Number of 64-bit blocks in the Bloom filter used when the phrase list is too large to broadcast.
_FILTER_BLOCKS = 2**19


def _hash_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(_FIRST_WORD_BUCKETS))


def _prefilter_ngrams(
    ngrams: DataFrame, phrases: DataFrame, always_keep: Column
) -> DataFrame:
    """Keep n-grams in `phrases` or satisfying `always_keep`, plus Bloom filter false positives."""
    phrase_hash = xxhash64("phrase")
    block = pmod(phrase_hash, lit(_FILTER_BLOCKS)).alias("_block")
    first_bit, second_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(phrase_hash, shift).bitwiseAND(63),
        )
        for shift in (32, 40)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = phrases.groupBy(block).agg(bit_or(bitmask).alias("_bits"))
    return (
        ngrams.select("*", block)
        .join(broadcast(bloom_filter), "_block", "left")
        .filter((col("_bits").bitwiseAND(bitmask) == bitmask) | always_keep)
        .select(ngrams.columns)
    )


def find_phrases(
    texts: DataFrame,
    key_cols: list[str],
    words: Column | str,
    phrases: DataFrame,
    crowded: Column | None = None,
) -> DataFrame:
    """Add `matches`: every space-joined n-gram of 1 to 5 `words` that appears in `phrases`.

    `phrases` has one row per `phrase`, with a `label`. A match is (first_tok, last_tok, label);
    matches may overlap and are sorted. N-grams are only built where a phrase could start, so most
    tokens skip the join with `phrases`. See `annotate_and_regroup_tokens` for `crowded`.
    """
    max_length_by_bucket = (
        phrases.select(split("phrase", " ").alias("words"))
        .filter(size("words") <= MAX_PHRASE_WORDS)
        .groupBy(_hash_bucket(col("words")[0]).alias("_slot"))
        .agg(F.max(size("words")).alias("_longest"))
    )
    word_fields = [f"word{offset}" for offset in range(MAX_PHRASE_WORDS)]
    fields_ddl = ", ".join(f"{field} STRING" for field in word_fields)
    word_windows = arrays.bind(
        words,
        lambda word_array: arrays_zip(
            *(arrays.shift(word_array, n) for n in range(MAX_PHRASE_WORDS))
        ),
    ).cast(f"ARRAY<STRUCT<{fields_ddl}>>")

    def match_ngrams(tokens: DataFrame) -> DataFrame:
        window_words = array(*(col("token")[field] for field in word_fields))
        length = col("_length")
        is_first_token = zeroifnull("tok_idx") <= 1
        ngram = when(
            get(window_words, length - 1).isNotNull(),
            concat_ws(" ", F.slice(window_words, 1, length)),
        )
        ngrams = (
            tokens.withColumn("_slot", _hash_bucket(col("token")[word_fields[0]]))
            .join(broadcast(max_length_by_bucket), "_slot", "left")
            .filter(col("_longest").isNotNull() | is_first_token)
            .withColumn("_length", explode_outer(sequence(lit(1), "_longest")))
            .withColumn("phrase", ngram)
            .drop("token", "_slot", "_longest")
        )
        if not can_broadcast(phrases):
            ngrams = materialize(_prefilter_ngrams(ngrams, phrases, is_first_token))
        match_struct = struct(
            col("tok_idx").alias("first_tok"),
            (col("tok_idx") + length - 1).alias("last_tok"),
            "label",
        )
        is_match = col("label").isNotNull()
        return (
            lookup_join(ngrams, phrases, "phrase", "left")
            .filter(is_match | is_first_token)
            .withColumn("matches", when(is_match, match_struct))
        )

    return annotate_and_regroup_tokens(
        texts, key_cols, word_windows, match_ngrams, "matches", phrases, crowded
    )


def keep_longest_per_start(matches: Column | str) -> Column:
    """Keep only the longest match at each start token. `matches` must be sorted."""
    return array_compact(
        arrays.map_with_neighbours(
            matches,
            lambda _, match, next_match: when(
                ~match.first_tok.eqNullSafe(next_match.first_tok), match
            ),
        )
    )


def next_free_token(free: Column, match: Column) -> Column:
    """Return the first unconsumed token position after `match` in a greedy left-to-right scan."""
    return when(match.first_tok >= free, match.last_tok + 1).otherwise(free)


def select_non_overlapping_matches(
    matches: Column | str, start_position: Column
) -> Column:
    """Greedily select matches left to right from `start_position`, skipping overlaps."""

    def select_matches(candidates: Column) -> Column:
        free_positions = arrays.scan(candidates, start_position, next_free_token)
        return array_compact(
            zip_with(
                candidates,
                free_positions,
                lambda match, position: when(match.first_tok >= position, match),
            )
        )

    return arrays.bind(matches, select_matches)


def matches_to_token_labels(words: Column | str, matches: Column) -> Column:
    """Return the label of the match covering each token, or null. `matches` must not overlap."""

    def label_gap_and_match(prev_match: Column, match: Column, _: Column) -> Column:
        gap = match.first_tok - zeroifnull(prev_match.last_tok) - 1
        return concat(
            array_repeat(lit(None).cast("string"), gap),
            array_repeat(match.label, match.last_tok - match.first_tok + 1),
        )

    unpadded_labels = flatten(arrays.map_with_neighbours(matches, label_gap_and_match))
    return zip_with(words, unpadded_labels, lambda _, label: label)
