"""Round-trip tests for Elias-Fano sequences and token shards."""

import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from glossmill.llm import elias_fano, queries
from glossmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from glossmill.llm.token_shards import TokenShard, read_token_shards, write_token_shards
from glossmill.llm.tokenizer_files import LibraryEncoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_reference_ids,
    load_reference_tokenizer,
    generate_edge_case_texts,
)
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0],
        [7] * 1000,
        [0, 1, 2**63, 2**64 - 1],
        [*range(600), 10**9, *range(10**9, 10**9 + 600)],
        sorted(random.Random(1).choices(range(10**8), k=40_000)),
    ],
)
def test_elias_fano_supports_random_access(values):
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    indices = random.Random(2).sample(range(len(values)), len(values))
    assert sequence.take(indices).tolist() == [values[i] for i in indices]
    with pytest.raises(IndexError):
        sequence.take([len(values)])


def test_elias_fano_meets_size_bound_and_rejects_unsorted_input():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < np.log2(1000) + 3
    with pytest.raises(ValueError, match="decrease"):
        elias_fano.encode([2, 1])


@pytest.mark.parametrize(
    "name, changes",
    [
        (WORD_TOKENIZER, {}),
        (BYTE_TOKENIZER, {}),
        (BYTE_TOKENIZER, {"normalizer": {"type": "Prepend", "prepend": "x"}}),
    ],
)
def test_per_word_encoding_matches_reference(name, changes):
    tokenizer_json = json.dumps(json.loads(tokenizer_path(name).read_bytes()) | changes)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = generate_edge_case_texts(20_000)
    encoded = LibraryEncoder(tokenizer_json.encode()).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        get_reference_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_in_order(as_if_large, spark, tmp_path, end_id):
    shard_dir = str(tmp_path / "shards")
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(40), 100)]
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    manifest_df = write_token_shards(
        documents(spark, rows), shard_dir, tokenizer_file, end_id, shard_tokens=40
    )
    assert manifest_df.count() > 8
    shard_rows = sorted(
        read_token_shards(spark, shard_dir).collect(), key=lambda row: row.start
    )
    assert [row.start for row in shard_rows] == [
        0,
        *accumulate(row.n_tokens for row in shard_rows[:-1]),
    ]
    assert [row.doc_id for row in shard_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id),
        None,
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in shard_rows
    ]
    expected = [
        (doc_id, [*get_reference_ids(tokenizer, text), end_id]) for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_reads_shard_without_spark_and_detects_corruption(spark, tmp_path):
    shard_dir = tmp_path / "shards"
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    write_token_shards(
        documents(spark, [(2, "b"), (1, "a a")]), str(shard_dir), tokenizer_file, 1
    )
    (path,) = shard_dir.glob("*.tokens")
    assert np.memmap(path, "<u2", "r", shape=5).tolist() == [320, 320, 1, 321, 1]
    with path.open("r+b") as shard:
        assert TokenShard(shard).ids(1).tolist() == [321, 1]
        # Deliberately corrupt the shard: overwrite an index byte, then truncate the file.
        shard.seek(12)
        shard.write(b"\xff")
        with pytest.raises(ValueError, match="damaged"):
            TokenShard(shard)
        shard.truncate(20)
        with pytest.raises(ValueError, match="not a complete"):
            TokenShard(shard)
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), str(shard_dir), tokenizer_file, 1)


def test_empty_input_writes_manifest_without_shards(spark, tmp_path):
    shard_dir = str(tmp_path / "shards")
    write_token_shards(
        documents(spark, []), shard_dir, tokenizer_path(WORD_TOKENIZER), 1
    )
    assert_rows_equal(read_token_shards(spark, shard_dir), [])
    with pytest.raises(FileNotFoundError):
        read_token_shards(spark, str(tmp_path))


def test_query_round_trips_all_documents(spark, tables_dir):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = []
    start = 0
    docs = queries.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    for doc_id, text in sorted(collect_sorted_rows(docs)):
        ids = np.array([*get_reference_ids(tokenizer, text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.token_shard_contents(spark, tables_dir), expected)
