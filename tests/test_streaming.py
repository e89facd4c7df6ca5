"""Tests for streaming jobs with duplicates, late-arriving rows, restarts and failures."""

import pytest
from pyspark.errors import StreamingQueryException

from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.sources import records
from glossmill.streaming.base import read_table_stream
from glossmill.streaming.documents import LinkedDocuments, WeeklyEntityCounts
from glossmill.streaming.sentences import (
    DocumentSummaries,
    FeedErrorRates,
    ParseDeadlines,
)
from tests.support import (
    assert_rows_equal,
    timestamp_at_hour,
    dying_before_commit,
    make_sentence_record,
    table,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends a file to a table's input directory and returns its stream."""

    def append_rows(table_name, rows):
        input_dir = str(tmp_path / table_name)
        table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        return read_table_stream(spark, input_dir, table_name, files_per_increment=1)

    return append_rows


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def encyclopedia(spark):
    pages = [(1, "Ada", None, "", None), (2, "Bo", None, "", None)]
    return Encyclopedia(table(spark, "kb_pages", pages), table(spark, "lexicon", []))


def test_correction_reassigns_sentence_despite_mid_batch_failure(
    spark, deliver, output_dir
):
    job = DocumentSummaries(spark, output_dir)
    initial_rows = [
        make_sentence_record(1, "wrong", "a b c", (1, 1), 1),
        make_sentence_record(2, "d", "a", (1, 2), 9),
    ]
    job.start(deliver("sentence_records", initial_rows)).awaitTermination()

    updates = [
        make_sentence_record(1, "d", "a b", (2, 1), 2),
        make_sentence_record(2, "stale", "a", (2, 2), 0),
    ]
    stream = deliver("sentence_records", updates)
    with dying_before_commit("/table/"), pytest.raises(StreamingQueryException):
        job.start(stream).awaitTermination()
    job.start(stream).awaitTermination()
    assert_rows_equal(job.table.read(), [("d", 2, 3, 1, 2, timestamp_at_hour(9))])


def test_parse_matches_within_0_to_48_hours_regardless_of_arrival_order(
    spark, deliver, output_dir
):
    sentences = [make_sentence_record(n, "d", "a", (1, n), hour=10) for n in range(4)]
    parses = [
        (sent_id, parse, 1, line_no, timestamp_at_hour(hour))
        for line_no, (sent_id, parse, hour) in enumerate(
            [
                (0, "(X a)", 20),
                (1, "(X a)", 58),
                (2, "(X a)", 58.001),
                (2, "(X a)", 9.999),
            ]
            + [(3, "(X a", 11), (0, "(X a)", 10)]
        )
    ]
    job = ParseDeadlines(spark, output_dir)
    for new_sentences, new_parses in [
        (sentences[:1], parses[:5]),
        (sentences[1:], parses[5:]),
    ]:
        streams = deliver("sentence_records", new_sentences), deliver(
            "parse_records", new_parses
        )
        job.start(*streams).awaitTermination()
    assert_rows_equal(
        job.table.read().select("sent_id", "parsed_at", "overdue"),
        [
            (0, timestamp_at_hour(10), False),
            (1, timestamp_at_hour(58), False),
            (2, None, True),
            (3, None, True),
        ],
    )


def test_late_rows_are_aggregated_by_event_date(spark, deliver, output_dir):
    job = FeedErrorRates(spark, output_dir)
    batches = [
        [
            (1, "(X a)", 1, 1, timestamp_at_hour(1)),
            (2, None, 1, 2, timestamp_at_hour(2400)),
        ],
        [(3, "(X a", 2, 1, timestamp_at_hour(23))] * 3,
    ]
    for rows in batches:
        job.start({records.PARSES: deliver("parse_records", rows)}).awaitTermination()
    expected = [
        (timestamp_at_hour(0), 4, 3, 0.75),
        (timestamp_at_hour(2400), 1, 0, 0.0),
    ]
    assert_rows_equal(job.table.read().drop("feed"), expected)


def test_only_newer_readable_version_replaces_links(
    spark, encyclopedia, deliver, output_dir
):
    manifest_rows = [("d", "1"), ("d", "2"), ("d", "3"), ("e", "4"), ("e", "5")]
    manifest_df = table(spark, "doc_name STRING, path STRING", manifest_rows)
    deliver(
        "doc_files",
        [("1", "Ada", timestamp_at_hour(2)), ("4", "Ada", timestamp_at_hour(2))],
    )
    updates = [
        ("2", "Bo", 1),
        ("3", None, 3),
        ("5", "nobody", 3),
        ("unlisted", "Bo", 3),
    ]
    stream = deliver(
        "doc_files",
        [(path, text, timestamp_at_hour(hour)) for path, text, hour in updates],
    )
    job = LinkedDocuments(spark, output_dir, manifest_df, encyclopedia)
    job.start(stream).awaitTermination()
    expected = [("d", "1", "Ada 0:3 Ada", 1), ("e", "5", "", 0)]
    assert_rows_equal(job.table.read().drop("modified_at"), expected)


def test_weekly_counts_are_idempotent_on_batch_replay(
    spark, encyclopedia, deliver, output_dir
):
    class FailingAfterMerge(WeeklyEntityCounts):
        def apply(self, batch_df, label):
            super().apply(batch_df, label)
            raise InterruptedError

    stream = deliver(
        "doc_files",
        [("1", "Ada, ada", timestamp_at_hour(24)), ("2", None, timestamp_at_hour(24))],
    )
    with pytest.raises(StreamingQueryException):
        FailingAfterMerge(spark, output_dir, encyclopedia).start(
            stream
        ).awaitTermination()
    job = WeeklyEntityCounts(spark, output_dir, encyclopedia)
    job.start(
        deliver("doc_files", [("3", "Ada", timestamp_at_hour(23.9))])
    ).awaitTermination()

    counts = {-6: (1, 1), **dict.fromkeys(range(-5, 1), (3, 2)), 1: (2, 1)}
    assert_rows_equal(
        job.table.read(),
        [(timestamp_at_hour(24 * day), "Ada", *n) for day, n in counts.items()],
    )
