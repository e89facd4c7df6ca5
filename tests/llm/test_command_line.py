"""Test that each CLI command reads its input table and writes its output."""

import pytest

from glossmill.llm import __main__ as command_line
from glossmill.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from glossmill.llm.tokenizer_files import tokenizer_path
from tests.support import assert_rows_equal, table

# Two synthetic rows that serve as documents, pages, embeddings and the messages of one chat.
SCHEMA = "doc_id BIGINT, parent_id BIGINT, text STRING"
ROWS = [(1, None, "same words"), (2, 1, "same words")]
OTHER_COLUMNS = (
    "doc_id page_id, doc_id message_id, text html, '' url, 'en' lang, 0 conv_id, '' role, "
    "0 score, doc_id turn, doc_id vec_id, array(doc_id / 2) embedding"
).split(", ")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Write the test rows to `in` and return a command runner. Paths are relative to `tmp_path`."""
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    input_df = table(spark, SCHEMA, ROWS).selectExpr("*", *OTHER_COLUMNS)
    input_df.coalesce(1).write.parquet(str(tmp_path / "in"))

    def run_command(command, source, target, tokenizer=None):
        options = ["--tokenizer", str(tokenizer_path(tokenizer))] if tokenizer else []
        paths = [str(tmp_path / source), str(tmp_path / target)]
        command_line.main([*command.split(), *paths, *options])
        return paths[1]

    return run_command


@pytest.mark.parametrize(
    "command, tokenizer, result, n_rows",
    [
        ("count-tokens", PIECE_TOKENIZER, "", 2),
        ("encode", BYTE_TOKENIZER, "", 2),
        ("shard --end-id 50256", BYTE_TOKENIZER, "_manifest/files", 1),
        ("pack --end-id 50256 --limits 8 1 8", BYTE_TOKENIZER, "", 2),
        ("languages", None, "", 2),
        ("drop-copies", None, "", 1),
        ("drop-near-copies", None, "", 1),
        ("format-chats", None, "", 1),
        ("format-turns", None, "", 1),
        ("archive", None, "_manifest/files", 1),
    ],
)
def test_command_writes_expected_row_count(
    spark, run, command, tokenizer, result, n_rows
):
    output_dir = run(command, "in", "out", tokenizer)
    assert spark.read.parquet(f"{output_dir}/{result}").count() == n_rows


def test_search_returns_neighbours_excluding_self(spark, run, tmp_path):
    output_dir = run(
        f"search --queries {tmp_path / 'in'} --scale 4 --exclude-own-id", "in", "out"
    )
    assert_rows_equal(spark.read.parquet(output_dir), [(1, 1, 2, 8), (2, 1, 1, 8)])


def test_encode_decode_round_trip(spark, run):
    run("encode", "in", "ids", BYTE_TOKENIZER)
    decoded = spark.read.parquet(run("decode", "ids", "out", BYTE_TOKENIZER))
    assert_rows_equal(decoded, [(1, "same words"), (2, "same words")])


def test_shards_round_trip(spark, run):
    run("shard --end-id 50256", "in", "shards", BYTE_TOKENIZER)
    documents = spark.read.parquet(run("read-shards", "shards", "out"))
    assert_rows_equal(
        documents.select("doc_id", "start", "n_tokens"), [(1, 0, 3), (2, 3, 3)]
    )


def test_archives_round_trip(spark, run):
    run("archive", "in", "archives")
    records = spark.read.parquet(run("read-archives", "archives", "out"))
    assert_rows_equal(
        records.select("page_id", "payload"), [(1, b"same words"), (2, b"same words")]
    )
