"""Word extraction and word-level features for language identification."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from glossmill.llm import words
from glossmill.llm.crf import SequenceBatch

_HASH_BITS = 16
N_HASHED_FEATURES = 2**_HASH_BITS

_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4

# Odd multipliers that hash the same letters differently as an n-gram, a prefix and a suffix.
_NGRAM, _PREFIX, _SUFFIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)

# UTF-8 lead bytes of characters that may be letters; 0xE2 starts dashes, quotes and symbols.
_LETTERS = string.ascii_letters.encode() + bytes(set(range(0xC3, 0xF5)) - {0xE2})
_SPLIT_BEFORE_WORDS = words.build_split_table(
    (bytes(set(words.ANY_BYTE) - set(_LETTERS)), _LETTERS)
)


def extract_normalized_words(texts: pa.Array) -> words.PreTokenizedTexts:
    """Split non-null texts into lowercase words, keeping only Unicode letters and marks.

    The returned `offsets` are code point offsets relative to the start of each word's own text.
    """
    tokenized = words.split(texts, _SPLIT_BEFORE_WORDS)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokenized.distinct), r"[^\pL\pM]+", ""
    )
    has_letter = pc.match_substring_regex(normalized, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_positions = np.flatnonzero(has_letter[tokenized.index])
    bounds = word_positions.searchsorted(tokenized.bounds)
    text_starts = np.repeat(tokenized.offsets[tokenized.bounds[:-1]], np.diff(bounds))
    encoded = normalized.dictionary_encode()
    index = encoded.indices.to_numpy()[tokenized.index[word_positions]]
    return words.PreTokenizedTexts(
        encoded.dictionary,
        index,
        bounds,
        tokenized.offsets[word_positions] - text_starts,
    )


class WordFeatures(NamedTuple):
    """Feature extractor for hashed prefixes, suffixes, character n-grams and lexicon membership."""

    lexicons: list[list[str]]

    def n_features(self) -> int:
        """Return the size of the feature space, which is independent of the amount of text."""
        return N_HASHED_FEATURES + len(self.lexicons)

    def chains(self, tokenized: words.PreTokenizedTexts) -> SequenceBatch:
        """Build a batch of word sequences with the features of each distinct word."""
        code_points = np.frombuffer(
            "".join(tokenized.distinct_strings()).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(tokenized.distinct).to_numpy()
        ends = np.cumsum(lengths)
        char_to_word = np.repeat(np.arange(len(lengths)), lengths)
        word_ids, feature_ids = [], []

        def add_features(
            starts: np.ndarray, hashes: np.ndarray, multiplier: np.uint32
        ) -> None:
            word_ids.append(char_to_word[starts])
            feature_ids.append(
                hashes[starts] * multiplier >> np.uint32(32 - _HASH_BITS)
            )

        ngram_hashes = np.ones(len(code_points) + 1, np.uint32)
        for n in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = (ngram_hashes[:-1] + code_points[n - 1 :]) * _NGRAM
            ngram_hashes ^= ngram_hashes >> np.uint32(15)
            add_features((ends - lengths)[lengths >= n], ngram_hashes, _PREFIX)
            add_features(ends[lengths >= n] - n, ngram_hashes, _SUFFIX)
            if n <= _MAX_NGRAM_LENGTH:
                add_features(
                    np.flatnonzero(
                        char_to_word[: len(ngram_hashes)] == char_to_word[n - 1 :]
                    ),
                    ngram_hashes,
                    _NGRAM,
                )
        for lexicon_idx, lexicon in enumerate(self.lexicons):
            in_lexicon = pc.is_in(
                tokenized.distinct, pa.array(lexicon, tokenized.distinct.type)
            )
            word_ids.append(np.flatnonzero(in_lexicon.to_numpy(zero_copy_only=False)))
            feature_ids.append(
                np.full(len(word_ids[-1]), N_HASHED_FEATURES + lexicon_idx)
            )
        word_feature_pairs = np.concatenate(word_ids), np.concatenate(feature_ids)
        return SequenceBatch(
            tokenized.index, tokenized.bounds, len(lengths), *word_feature_pairs
        )
