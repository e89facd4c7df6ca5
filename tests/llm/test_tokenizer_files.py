"""Tests that encoding words singly or in joined batches matches encoding the full text."""

import json

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from glossmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from glossmill.llm.tokenizer_files import (
    LibraryEncoder,
    read_tokenizer_file,
    tokenizer_path,
)
from tests.llm.support import get_reference_ids, generate_edge_case_texts

# Synthetic inputs: words that contain the separator or could merge with adjacent text.
SEPARATOR_TEXTS = ["\x01", "a \x01 b", "a\x01", "\x01\x01 \x01", "!\x01"]
BOUNDARY_SENSITIVE_TEXTS = [
    "̸x",
    "<",
    "́",
    "ΑΣ",
    "Σ",
    "'",
    "s",
    "<|endof",
    "text|>",
    " ",
    "a ",
    "",
]


def assert_same_ids(tokenizer_json: bytes, texts: list[str]) -> None:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    encoded = LibraryEncoder(tokenizer_json).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        get_reference_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("first", [SEPARATOR_TEXTS, BOUNDARY_SENSITIVE_TEXTS])
def test_batched_words_are_encoded_independently(name, first):
    assert_same_ids(
        read_tokenizer_file(tokenizer_path(name)),
        [*first, *generate_edge_case_texts(3000)],
    )


def test_added_token_with_leading_space_does_not_match_at_text_start():
    config = json.loads(read_tokenizer_file(tokenizer_path(WORD_TOKENIZER)))
    added_tokens = config["added_tokens"]
    added_tokens.append(
        {**added_tokens[0], "id": len(config["model"]["vocab"]), "content": " kalo"}
    )
    assert_same_ids(json.dumps(config).encode(), ["mi", "kalo", "mi kalo"])
