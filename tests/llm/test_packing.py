"""Tests that packing places each token exactly once, within all limits and with little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from glossmill.llm.packing import (
    Example,
    SequenceLimits,
    fill_bins,
    pack_sequences,
    assign_pools,
)
from glossmill.llm.queries import WORD_TOKENIZER, packed_documents, read_table
from glossmill.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_reference_ids,
    load_reference_tokenizer,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows, table


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(WORD_TOKENIZER)


def pack(docs, *arguments, **kwargs):
    return pack_sequences(docs, tokenizer_path(WORD_TOKENIZER), 1, *arguments, **kwargs)


def count_packed_tokens(sequences, limits):
    """Validate the sequences and count each (doc_id, position, token_id, is_loss_token) tuple."""
    token_counts = Counter()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for _, id_bytes, n_tokens, n_loss, segments in sequences:
        ids = np.frombuffer(id_bytes, "<u4").tolist()
        n_used = 0
        for doc_id, start, length, _, offset, segment_n_loss in segments:
            assert offset == n_used and length > 0
            n_used += length
            for i in range(length):
                token_counts[
                    doc_id, start + i, ids[offset + i], i >= length - segment_n_loss
                ] += 1
        assert n_used == n_tokens <= limits.tokens and len(segments) <= limits.segments
        assert (
            sum(segment.n_loss for segment in segments) == n_loss <= limits.loss_tokens
        )
        assert len(ids) == (n_used if n_used.bit_count() == 1 else limits.tokens)
        assert not any(ids[n_used:])
    return token_counts


def test_complementary_examples_share_a_sequence():
    prompt_heavy = [Example(0, n, np.zeros(50), 45) for n in range(4)]
    answer_heavy = [Example(0, n, np.zeros(50), 5) for n in range(4, 8)]
    bins = list(
        fill_bins(prompt_heavy + answer_heavy, SequenceLimits(100, 4, 50), None)
    )
    assert [
        sorted(segment.example.loss_start for segment in segments) for segments in bins
    ] == [[5, 45]] * 4


def test_instructions_are_packed_unsplit_within_all_limits(spark, library):
    rows = [
        (n, generate_text(n, n % 9) if n % 7 else None, generate_text(-n, n % 5))
        for n in range(400)
    ]
    docs = table(spark, "doc_id BIGINT, question STRING, text STRING", rows)
    limits = SequenceLimits(tokens=96, segments=6, loss_tokens=32)
    sequences = pack(docs, limits, "question", min_cut=None).collect()
    expected = Counter()
    for doc_id, question, answer in rows:
        prompt_ids = get_reference_ids(library, question)
        for pos, token in enumerate(
            [*prompt_ids, *get_reference_ids(library, answer), 1]
        ):
            expected[doc_id, pos, token, pos >= len(prompt_ids)] += 1
    assert count_packed_tokens(sequences, limits) == expected
    assert sum(len(sequence.segments) for sequence in sequences) == len(rows)
    totals = (
        expected.total(),
        len(rows),
        sum(is_loss_token for *_, is_loss_token in expected),
    )
    assert len(sequences) <= 1.15 * max(
        total / limit for total, limit in zip(totals, limits)
    )


def test_packing_edge_case_rows_is_invariant_to_partitioning(spark, library):
    docs = documents(spark, EDGE_CASE_ROWS)
    packed_df = pack(docs, pool_bytes=100_000)
    expected = Counter(
        (doc_id, pos, token, True)
        for doc_id, text in EDGE_CASE_ROWS
        for pos, token in enumerate([*get_reference_ids(library, text), 1])
    )
    assert count_packed_tokens(packed_df.collect(), SequenceLimits()) == expected
    assert_rows_equal(
        pack(docs.repartition(3), pool_bytes=100_000), collect_sorted_rows(packed_df)
    )


def test_heavily_duplicated_rows_are_all_packed_without_pool_skew(spark, library):
    rows = [(n, "", generate_text(n, 6)) for n in range(1000)]
    rows += [(None, "", "")] * 1001 + [(7, "Again?", "And again.")] * 997
    docs = table(spark, "doc_id BIGINT, prompt STRING, text STRING", rows)
    pool_bytes = 50_000
    pooled_df, n_pools = assign_pools(docs, pool_bytes)
    pool_sizes = [
        size
        for _, size in collect_sorted_rows(pooled_df.groupBy("pool").sum("repeats"))
    ]
    assert sum(pool_sizes) == len(rows) and max(pool_sizes) < 3 * len(rows) / n_pools

    expected = Counter()
    for doc_id, question, answer in rows:
        prompt_ids = get_reference_ids(library, question)
        for pos, token in enumerate(
            [*prompt_ids, *get_reference_ids(library, answer), 1]
        ):
            expected[doc_id, pos, token, pos >= len(prompt_ids)] += 1
    pack_kwargs = {"prompt_column": "prompt", "pool_bytes": pool_bytes}
    packed_df = pack(docs, **pack_kwargs)
    assert count_packed_tokens(packed_df.collect(), SequenceLimits()) == expected
    assert_rows_equal(
        pack(docs.repartition(5), **pack_kwargs), collect_sorted_rows(packed_df)
    )


def test_empty_input_and_invalid_limits(spark):
    assert_rows_equal(pack(documents(spark, [])), [])
    with pytest.raises(ValueError, match="at least 1"):
        pack(documents(spark, []), SequenceLimits(loss_tokens=0))


def test_query_packs_all_documents_with_little_padding(spark, tables_dir, library):
    segments = packed_documents(spark, tables_dir).collect()
    segments_by_doc = defaultdict(list)
    for segment in sorted(segments):
        segments_by_doc[segment.doc_id].append(segment)
    for doc_id, text, *_ in collect_sorted_rows(
        read_table(spark, tables_dir, "documents")
    ):
        ids = np.array([*get_reference_ids(library, text), 1], "<u4")
        start = 0
        for segment in segments_by_doc[doc_id]:
            crc = zlib.crc32(ids[start : start + segment.length])
            assert (segment.start, segment.ids_crc32, segment.doc_tokens) == (
                start,
                crc,
                len(ids),
            )
            start += segment.length
        assert start == len(ids)
    capacity = 2048 * len({segment.sequence_id for segment in segments})
    assert 0.995 * capacity < sum(segment.length for segment in segments) <= capacity
