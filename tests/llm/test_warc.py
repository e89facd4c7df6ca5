"""Tests that WARC archives round-trip and that corruption is isolated to the affected record."""

import gzip
import io
import random
from hashlib import sha1, sha256

import pytest

from glossmill.llm.warc import read_archives, write_archives
from glossmill.llm.warc_format import build_gzipped_record, read_records
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal, table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

VALID_RECORD = build_gzipped_record({"WARC-Type": "resource"}, b"sound")


def read_gzip_members(*members, limit=2**30):
    return list(read_records(io.BytesIO(b"".join(members)), limit))


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


# Deliberately corrupted gzip members.
@pytest.mark.parametrize(
    "damaged, error",
    [
        (make_modified_record(b"sound", b"round"), "wrong_block_digest"),
        (make_modified_record(b"Length: 5", b"Length: 3"), "wrong_length"),
        (make_modified_record(b"Length: 5", b"Length: 500"), "wrong_length"),
        (make_modified_record(b"Length: 5", b"Length: -5"), "bad_header"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "bad_header"),
        (
            build_gzipped_record({"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"x"),
            "wrong_payload_digest",
        ),
        (VALID_RECORD[:-8] + bytes(8), "bad_gzip"),
        (b"stray \x1f\x8b\x08 bytes" * 10_000, "bad_gzip"),
    ],
    ids=range(8),
)
def test_corruption_affects_only_one_record(damaged, error):
    records = read_gzip_members(VALID_RECORD, damaged, VALID_RECORD)
    assert [record.error for record in records] == [None, error, None]
    assert records[2].offset == len(VALID_RECORD) + len(damaged)


def test_detects_truncation_at_any_offset():
    for end in range(1, len(VALID_RECORD)):
        assert [
            record.error
            for record in read_gzip_members(VALID_RECORD, VALID_RECORD[:end])
        ] == [None, "truncated"]
    assert read_gzip_members() == []


def test_content_length_delimits_nested_records_and_oversized_payloads():
    payloads = [
        VALID_RECORD,
        gzip.decompress(VALID_RECORD),
        b"",
        random.Random(0).randbytes(2**21),
        bytes(2**24),
    ]
    records = read_gzip_members(
        *(build_gzipped_record({}, payload) for payload in payloads), limit=2**21
    )
    assert [record.payload for record in records] == [*payloads[:-1], None]
    assert [(r.error, r.payload_sha1) for r in records] == [
        (None, sha1(payload).hexdigest()) for payload in payloads
    ]


def test_parses_header_variants_from_other_writers():
    header = (
        "WARC/1.0\r\nwarc-type:resource\r\nNote: one\r\n two\r\nCONTENT-LENGTH: 2\r\n"
        f"WARC-Block-Digest: SHA-256:{sha256(b'hi').hexdigest()}\r\n\r\n"
    )
    (record,) = read_gzip_members(gzip.compress(f"{header}hi\r\n\r\n".encode()))
    assert (record.error, record.payload, record.fields["note"]) == (
        None,
        b"hi",
        "one two",
    )


def test_edge_case_pages_round_trip_with_revisit_records(as_if_large, spark, tmp_path):
    shared_html = "é" * 500
    short_html = "x" * 999
    long_html = "long " * 400_000
    # The CRLF in the first URL simulates a header injection attempt.
    responses = [
        (1, "http://a.example/\r\nPage-ID: 99", None),
        (2, None, ""),
        (3, "", short_html),
        (4, "http://a.example/é", short_html),
        (None, None, long_html),
        (90, "http://b.example/", shared_html),
    ]
    revisits = [
        responses[-1],
        (None, None, shared_html),
        *((n, None, shared_html) for n in range(10, 60)),
    ]
    pages_df = add_conflicting_columns(table(spark, PAGES_SCHEMA, responses + revisits))
    archive_dir = tmp_path / "archives"
    assert write_archives(pages_df, str(archive_dir), archive_bytes=2000).count() > 8
    records_df = read_archives(spark, str(archive_dir))

    def make_expected_row(page, record_type):
        payload = (page[2] or "").encode()
        payload_and_ref = (payload, None) if record_type == "response" else (None, 90)
        return (
            page[0],
            record_type,
            len(payload),
            sha1(payload).hexdigest(),
            *payload_and_ref,
            None,
        )

    columns = "page_id record_type payload_bytes payload_digest payload refers_to error".split()
    assert_rows_equal(
        records_df.select(columns),
        [make_expected_row(p, "response") for p in responses]
        + [make_expected_row(p, "revisit") for p in revisits],
    )
    fields_by_id = {
        row.fields["warc-record-id"]: row.fields
        for row in records_df.select("fields").collect()
    }
    assert len(fields_by_id) == len(responses + revisits)
    referenced_ids = {
        fields.get("warc-refers-to") for fields in fields_by_id.values()
    } - {None}
    assert [fields_by_id[record_id]["warc-type"] for record_id in referenced_ids] == [
        "response"
    ]
    assert all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/")
        for f in archive_dir.glob("*.gz")
    )


def test_empty_input(spark, tmp_path):
    assert_rows_equal(
        write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path / "archives")), []
    )
    assert_rows_equal(read_archives(spark, str(tmp_path / "archives")), [])
