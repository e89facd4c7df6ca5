"""Tests that trie-based token counts match a unigram tokenizer run on each full text."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from glossmill.llm import scored_trie
from glossmill.llm.queries import PIECE_TOKENIZER, read_table, unigram_token_counts
from glossmill.llm.scored_trie import ScoredTrie, Vocabulary
from glossmill.llm.token_counts import count_tokens, read_piece_scores
from glossmill.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_reference_ids,
    generate_edge_case_texts,
)
from tests.support import assert_rows_equal, plan_of, collect_sorted_rows


@pytest.fixture(scope="module")
def piece_scores():
    return read_piece_scores(tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def unigram(piece_scores):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    pieces = [("<unk>", 0.0), *byte_pieces, *piece_scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.fixture(params=[1, 2**31], ids=["by levels", "node by node"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(scored_trie, "_WIDE_LEVEL", request.param)


def build_trie(scores: dict[str, float], pre_tokens: list[str]) -> ScoredTrie:
    return ScoredTrie(Vocabulary(scores), pa.array(pre_tokens, pa.string()))


def best_segmentation(scores: dict[str, float], word: str) -> tuple[float, int]:
    best = [(0.0, 0)]
    for end, character in enumerate(word, 1):
        candidates = [
            (score + scores[word[begin:end]], count + 1)
            for begin, (score, count) in enumerate(best)
            if word[begin:end] in scores
        ]
        if character not in scores:
            score, count = best[-1]
            candidates.append(
                (score + min(scores.values()) - 10, count + len(character.encode()))
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


def test_shared_prefix_is_scored_once(either_way):
    trie = build_trie(
        {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -1.5, "bc": -0.5}, ["ab", "abc", "abb"]
    )
    assert list(zip(*trie.terminals())) == [(-1.5, 1), (-1.5, 2), (-2.5, 2)]
    assert len(trie) == 4


def test_ties_prefer_longer_piece_and_unknown_characters_use_byte_fallback(either_way):
    trie = build_trie({"a": -1.0, "aa": -2.0}, ["aa", "a語"])
    assert list(zip(*trie.terminals())) == [(-2.0, 1), (-13.0, 4)]


def test_trie_scores_match_per_word_segmentation(either_way):
    rng = random.Random(0)

    def generate_strings(n: int, alphabet: str, lengths: range) -> list[str]:
        return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n)]

    for n_words in range(120):
        scores = {
            piece: -float(rng.randint(1, 4))
            for piece in generate_strings(12, "abé", range(1, 5))
        }
        words = generate_strings(n_words, "aaabbbé😀\0", range(12))
        trie = build_trie(scores, words)
        assert list(zip(*trie.terminals())) == [
            best_segmentation(scores, word) for word in words
        ]
        assert len(trie) == len(
            {word[: n + 1] for word in words for n in range(len(word))}
        )


def test_edge_case_counts_match_reference_without_shuffle(spark, piece_scores, unigram):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(2000), 100)]
    counts_df = count_tokens(documents(spark, rows).coalesce(2), piece_scores)
    assert "Exchange" not in plan_of(counts_df)
    expected = [
        (doc_id, len(get_reference_ids(unigram, text))) for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)


def test_empty_input_and_null_text(spark):
    assert_rows_equal(count_tokens(documents(spark, []), {"a": -1.0}), [])
    assert_rows_equal(
        count_tokens(documents(spark, [(1, None)]), {"a": -1.0}), [(1, 0, 0, 0.0)]
    )


def test_query_counts_tokens_for_all_documents(spark, tables_dir, unigram):
    counts_df = unigram_token_counts(spark, tables_dir)
    rows = collect_sorted_rows(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, len(get_reference_ids(unigram, text))) for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)
