"""Test helpers for building small DataFrames and comparing results."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glossmill.plans import workspace
from glossmill.sources.corpus import SCHEMAS
from glossmill.sources.filesystem import FileSystem


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or the name of a corpus table."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_sentence_fields(tokens: str, begin: int = 0) -> tuple[str, str, str, str]:
    """Return (tokens, token_offsets, sent_span, sent_text), using `tokens` as the sentence text."""
    offsets, position = [], 0
    for token in tokens.split(" "):
        offsets.append(f"{position}:{position + len(token)}")
        position += len(token) + 1
    return tokens, " ".join(offsets), f"{begin} {begin + len(tokens)}", tokens


def make_sentence_record(
    sent_id: int | None,
    doc_name: str,
    tokens: str,
    position: tuple[int, int],
    hour: float = 0,
) -> tuple:
    """Build a sentence_records row; `position` is (batch_id, line_no)."""
    return (
        sent_id,
        doc_name,
        *make_sentence_fields(tokens),
        *position,
        timestamp_at_hour(hour),
    )


def _normalize_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    def normalize_value(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return sorted(
        (tuple(map(normalize_value, row)) for row in rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def collect_sorted_rows(frame: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted so that the order does not depend on partitioning."""
    return _normalize_and_sort(
        zip(*(column.to_pylist() for column in frame.toArrow().columns))
    )


def assert_rows_equal(frame: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert the rows equal `expected` in any order, with a relative float tolerance of 1e-9."""
    approx_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _normalize_and_sort(expected)
    ]
    actual = collect_sorted_rows(frame)
    for actual_row, expected_row in zip(actual, approx_rows):
        assert actual_row == expected_row, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        approx_rows
    ), f"{len(actual)} rows instead of {len(approx_rows)}"


def run_sql(query: str, corpus_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `corpus_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for file in Path(corpus_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(frame: DataFrame, query: str, corpus_dir: str) -> None:
    """Assert the DataFrame's columns and rows match the query result, which must be non-empty."""
    columns, expected = run_sql(query, corpus_dir)
    assert frame.columns == columns
    assert expected
    assert_rows_equal(frame, expected)


def write_lines(directory: Path, *files: list[str]) -> str:
    """Write each list of lines to its own part file in a new directory."""
    directory.mkdir(parents=True)
    for i, lines in enumerate(files):
        (directory / f"part-{i}.tsv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(directory)


def read_lines(directory: str) -> list[str]:
    """Return the sorted lines of all part files under a directory."""
    contents = (file.read_bytes().decode() for file in Path(directory).rglob("part-*"))
    return sorted(line for content in contents for line in content.split("\n")[:-1])


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_scratch_tables() -> Iterator[list[DataFrame]]:
    """Record DataFrames written as scratch tables; the yielded list is populated on exit."""
    written_dfs: list[DataFrame] = []
    with mock.patch.object(
        workspace, "write_table", wraps=workspace.write_table
    ) as write_spy:
        yield written_dfs
    written_dfs.extend(call.args[0] for call in write_spy.call_args_list)


@contextmanager
def dying_before_commit(part_of_path: str) -> Iterator[None]:
    """Simulate a crash after a matching directory is written but before it is marked complete."""
    original_touch = FileSystem.touch

    def failing_touch(fs: FileSystem, path: str) -> None:
        if part_of_path in path:
            raise InterruptedError
        original_touch(fs, path)

    with mock.patch.object(FileSystem, "touch", failing_touch):
        yield
