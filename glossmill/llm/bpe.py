"""Exact byte-level BPE by dynamic programming over prefixes, without replaying the merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is (Berglund
and van der Merwe, 2023). So every prefix of a pre-token has one possible last token: of the tokens
that end there, the one that is compatible with the last token of the preceding prefix. An
Aho-Corasick automaton finds the tokens that are suffixes of each prefix, and the ids are recovered
by backtracking from the end. Runtime is linear in the length of the pre-token.
"""

import json
import math
import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import count, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from glossmill.llm import tasks, words
from glossmill.llm.tokenizer_files import get_safe_split_rule, read_tokenizer_file

_PAIR_CACHE_SIZE = 2**17
_UNMERGED = -1

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def _build_symbol_to_byte_map() -> dict[str, int]:
    code_points = count(0x100)
    return {
        chr(byte if byte in _PRINTABLE_BYTES else next(code_points)): byte
        for byte in range(256)
    }


class PrefixEncoder:
    """BPE encoder for a single word. All of the word's symbols must be in the vocabulary."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[tuple[str, str]]
    ) -> None:
        self._merge_rank = {
            (vocabulary[a], vocabulary[b]): n for n, (a, b) in enumerate(merges)
        }
        self._rank = {
            token: _UNMERGED for symbol, token in vocabulary.items() if len(symbol) == 1
        }
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, (first, second) in enumerate(merges):
            left = vocabulary[first]
            right = vocabulary[second]
            # A merge is unreachable if an earlier merge always consumes part of its operands.
            if (
                left in self._rank
                and right in self._rank
                and self._stay_apart(left, right, rank)
            ):
                self._rank[vocabulary[first + second]] = rank
                self._halves[vocabulary[first + second]] = left, right
        self._length = {token: len(symbols) for symbols, token in vocabulary.items()}
        self._suffixes = ahocorasick.Automaton()
        for symbols, token in vocabulary.items():
            if token in self._rank:
                self._suffixes.add_word(symbols, (token, len(symbols)))
        self._suffixes.make_automaton()
        self._are_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked before `rank_limit` crosses the boundary of two tokens.

        Undoes the tokens' own merges in reverse order, visiting every pair that was ever adjacent
        at the boundary, along with the rank up to which it stayed adjacent.
        """
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._halves[left][1]
            elif self._rank[right] != _UNMERGED:
                # Equal-rank merges apply left to right, so the boundary merge would win a tie.
                rank_limit = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Encode one pre-token as token ids."""
        last_token: list[int | None] = [None] * len(word)
        for end, (token, length) in self._suffixes.iter(word):
            if last_token[end] is None:
                if length > end or self._are_compatible(
                    last_token[end - length], token
                ):
                    last_token[end] = token
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= self._length[last_token[end]]
        return ids[::-1]


def _parse_merges(model: dict) -> list[tuple[str, str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or not _build_symbol_to_byte_map().keys() <= model["vocab"].keys()
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported.")
    seen_operands: set[str] = set()
    for first, second in _parse_merges(model):
        if first + second in seen_operands:
            raise ValueError(
                f"The token {first + second} is merged on before it is made."
            )
        seen_operands.update((first, second))


class _Encoder:
    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        self._prefixes = PrefixEncoder(
            config["model"]["vocab"], _parse_merges(config["model"])
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._splitter = ByteLevel(
            add_prefix_space=False,
            use_regex=config["pre_tokenizer"].get("use_regex", True),
        )
        self._cuts = get_safe_split_rule(config)
        self._words = words.WordEncodingCache()

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(word):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for pre_token, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._prefixes.encode(pre_token)
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        split_words = words.split(texts, self._cuts)
        ids, offsets = self._words.encode(split_words, partial(map, self._encode_word))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))


class _Decoder:
    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        byte_map = _build_symbol_to_byte_map()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = {
            token: (
                bytes(map(byte_map.get, text))
                if set(text) <= byte_map.keys()
                else text.encode()
            )
            for text, token in (config["model"]["vocab"] | added_tokens).items()
        }
        self._unknown = max(token_bytes) + 1
        self._spellings = pa.array(
            [token_bytes.get(token, b"") for token in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy().view(np.uint32)
        offsets = id_lists.offsets.to_numpy()
        data, byte_offsets = words.gather_bytes(
            self._spellings, ids.clip(max=self._unknown), offsets - offsets[0]
        )
        return [
            str(data[begin:end], "utf-8", "replace")
            for begin, end in pairwise(byte_offsets)
        ]


def _broadcast_tokenizer(
    spark: SparkSession, codec_cls: type, tokenizer_file: Path | str
) -> Callable:
    tokenizer_json = read_tokenizer_file(tokenizer_file)
    _check_supported(json.loads(tokenizer_json))
    return tasks.cache_per_worker(spark, codec_cls, tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_file: Path | str) -> DataFrame:
    """Encode (doc_id, text) rows as (doc_id, ids), matching the `tokenizers` library.

    Special tokens from the tokenizer file are recognised in the text but never inserted. Null or
    empty text yields no ids, and long text is not truncated. Null and duplicate doc_ids pass
    through, other columns are ignored, and empty input gives empty output. Requires no shuffle.
    """
    get_encoder = _broadcast_tokenizer(docs.sparkSession, _Encoder, tokenizer_file)
    return tasks.map_blocks(
        docs.select(tasks.doc_id(), tasks.text_or_empty()),
        lambda block: [block["doc_id"], get_encoder().encode(block["text"])],
        "doc_id BIGINT, ids ARRAY<INT>",
    )


def decode_ids(encoded: DataFrame, tokenizer_file: Path | str) -> DataFrame:
    """Decode (doc_id, ids) rows to (doc_id, ids, text), including special tokens.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is
    replaced with U+FFFD. Rows and other columns are handled as in `encode_texts`.
    """
    get_decoder = _broadcast_tokenizer(encoded.sparkSession, _Decoder, tokenizer_file)
    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    return tasks.map_blocks(
        encoded.select(tasks.doc_id(), ids),
        lambda block: [*block.columns, get_decoder().decode(block["ids"])],
        "doc_id BIGINT, ids ARRAY<INT>, text STRING",
        column="ids",
        size=tasks.BLOCK_SIZE // words.TOKEN_ID_DTYPE.itemsize,
    )
