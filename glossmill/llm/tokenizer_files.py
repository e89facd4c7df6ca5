"""Load tokenizer files and encode text with the `tokenizers` library."""

import json
import os
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from glossmill.llm import tasks, words

MAX_FILE_BYTES = 64 * 2**20

_CHARACTERS_PER_CALL = 2048
_WORD_SEPARATOR = " \x01 "

# UTF-8 leading bytes that never start a whitespace character.
_NON_SPACE_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_WORD_ENDS = words.build_split_table(
    (_NON_SPACE_BYTES, string.whitespace.encode()),
    (string.ascii_letters.encode(), b",.:;!?"),
)

# Split pattern used by lowercasing tokenizers that add end-of-word markers and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PIPELINE = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)

# (normalizer, pre-tokenizer) pairs that never operate across a `_WORD_ENDS` boundary.
_LOCAL_PIPELINES = ((None, {**_BYTE_LEVEL, "use_regex": True}), _WORD_PIPELINE)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)


def read_tokenizer_file(file: Path | str) -> bytes:
    """Read a tokenizer file, enforcing a size limit because it is broadcast to every executor."""
    if Path(file).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is larger than {MAX_FILE_BYTES} bytes.")
    return Path(file).read_bytes()


def get_safe_split_rule(config: dict) -> np.ndarray:
    """Return a split rule that preserves token ids, or a no-op rule for unrecognized tokenizers."""
    added_tokens = config["added_tokens"]
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    is_safe_to_split = (
        (config["normalizer"], config["pre_tokenizer"]) in _LOCAL_PIPELINES
        and not config["model"].get("dropout")
        and len(words.split(contents, _WORD_ENDS).index) == len(added_tokens)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    return _WORD_ENDS if is_safe_to_split else words.build_split_table()


def _can_join_words(config: dict) -> bool:
    """Check that `_WORD_SEPARATOR` is always its own pre-token and never affects adjacent ones."""
    return (
        config["normalizer"],
        config["pre_tokenizer"],
    ) == _WORD_PIPELINE and not any(
        re.search(rf"[\s{_WORD_SEPARATOR}]", token["content"])
        for token in config["added_tokens"]
    )


class LibraryEncoder:
    """Encoder for a `tokenizers` JSON file, without truncation, padding or added special tokens.

    Each distinct word is encoded only once when that gives the same ids as encoding full texts.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._cuts = get_safe_split_rule(config)
        self._divider_ids = (
            self._encode_each([_WORD_SEPARATOR])[0] if _can_join_words(config) else []
        )
        self._words = words.WordEncodingCache()
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_joined(self, batch: list[str]) -> list[list[int]]:
        """Encode words as one joined text, giving the same result as `_encode_each`.

        This avoids the library's per-text overhead, which costs about as much as encoding a word.
        """
        (ids,), (separator_id,) = (
            self._encode_each([_WORD_SEPARATOR.join([*batch, ""])]),
            self._divider_ids,
        )
        if ids.count(separator_id) != len(batch):
            return self._encode_each(batch)
        id_iter = iter(ids)
        return [list(iter(id_iter.__next__, separator_id)) for _ in batch]

    def _encode_words(self, uncached_words: list[str]) -> Iterator[list[int]]:
        encode = (
            self._encode_joined if len(self._divider_ids) == 1 else self._encode_each
        )
        for batch in tasks.batch_by_weight(uncached_words, len, _CHARACTERS_PER_CALL):
            yield from encode(batch)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must be non-null."""
        ids, bounds = self._words.encode(
            words.split(texts, self._cuts), self._encode_words
        )
        return np.split(ids, bounds[1:])[:-1]
