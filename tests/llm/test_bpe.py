"""Test the prefix encoder against naive BPE merging and the `tokenizers` library."""

import random
from hashlib import sha256
from itertools import pairwise, product

import pytest

from glossmill.llm.bpe import PrefixEncoder, decode_ids, encode_texts
from glossmill.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    read_table,
)
from glossmill.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_reference_ids,
    load_reference_tokenizer,
    generate_edge_case_texts,
)
from tests.support import assert_rows_equal, collect_sorted_rows, table


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(BYTE_TOKENIZER)


def apply_merges(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_short_words_match_naive_bpe_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = tuple(rng.choices(tokens, k=2))
        if "".join(pair) not in tokens and len("".join(pair)) <= 6:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for word in (
        "".join(letters) for n in range(9) for letters in product("ab", repeat=n)
    ):
        assert [tokens[token_id] for token_id in encoder.encode(word)] == apply_merges(
            word, merges
        )


def test_edge_cases_match_reference_ids_and_round_trip(spark, library):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(5000), 100)]
    path = tokenizer_path(BYTE_TOKENIZER)
    decoded = decode_ids(encode_texts(documents(spark, rows).coalesce(2), path), path)
    assert_rows_equal(
        decoded,
        [
            (doc_id, get_reference_ids(library, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(300), 50_256, 60_000], k=6) for _ in range(500)]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, -5, 64])]
    encoded = table(spark, "doc_id BIGINT, ids ARRAY<INT>", rows).coalesce(1)
    expected_rows = enumerate(library.decode_batch(id_lists, skip_special_tokens=False))
    decoded = decode_ids(encoded, tokenizer_path(BYTE_TOKENIZER)).drop("ids")
    assert_rows_equal(decoded, [*expected_rows, (-1, ""), (-2, "a")])


def test_empty_input_round_trips(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    assert_rows_equal(decode_ids(encode_texts(documents(spark, []), path), path), [])
    assert_rows_equal(
        decode_ids(encode_texts(documents(spark, [(1, "")]), path), path), [(1, [], "")]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        encode_texts(documents(spark, []), tokenizer_path(WORD_TOKENIZER))


def test_round_trip_query_returns_hashes_for_all_documents(spark, tables_dir, library):
    def build_expected_row(doc_id, text):
        ids = get_reference_ids(library, text)
        hashes = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *hashes

    rows = collect_sorted_rows(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
    assert_rows_equal(
        bpe_round_trip(spark, tables_dir), [build_expected_row(*row) for row in rows]
    )
