"""Read and write WARC archives, using revisit records to deduplicate web page payloads."""

import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, struct, unhex, when

from glossmill.llm import output_files, tasks, warc_format
from glossmill.plans.joins import HotKeys, lookup_join
from glossmill.plans.workspace import materialize
from glossmill.sources.document_files import list_files
from glossmill.sources.filesystem import FileSystem, open_filesystem

_EXTENSION = ".warc.gz"
_RECORD_SCHEMA = (
    "path STRING, offset BIGINT, record_type STRING, fields MAP<STRING, STRING>, payload BINARY, "
    "payload_bytes BIGINT, payload_digest STRING, error STRING"
)

# Standard WARC profile for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None

    def target(self) -> str:
        """Return the URL percent-encoded for use in a header, or a placeholder URN if missing."""
        return (
            quote(self.url, string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )

    def record_id(self, payload_digest: str, occurrence: int = 0) -> str:
        name = f"{self.target()} {self.page_id} {payload_digest} {occurrence}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(
    page: _Page, occurrence: int, payload: bytes, original: _Page | None, date: str
) -> bytes:
    digest = warc_format.format_sha1(hashlib.sha1(payload).digest())
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": page.record_id(digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return warc_format.build_gzipped_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return warc_format.build_gzipped_record(fields | revisit_fields, http_header)


def _add_original_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return page_id, url, html and, for duplicate payloads, the `original` page that stores them.

    Rows are sorted deterministically within each partition, and all duplicate rows of an original
    are adjacent in the same partition.
    """
    html = tasks.text_or_empty("html")
    digest = when(octet_length(html) >= min_revisit_bytes, unhex(sha2(html, 256)))
    page = struct("page_id", "url")
    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        html,
        digest.alias("digest"),
    )
    digest_counts = df.groupBy("digest").agg(
        F.max(page).alias("original"), count("*").alias("n")
    )
    duplicates = materialize(digest_counts.filter(col("n") > 1))
    joined = lookup_join(
        df, duplicates, "digest", "left", HotKeys(duplicates, "digest", "n")
    )
    is_original = page.eqNullSafe(col("original"))
    originals = joined.filter(is_original).repartition("digest")
    return (
        joined.filter(~is_original)
        .union(originals)
        .select("page_id", "url", "html", "original")
        .sortWithinPartitions("page_id", "url", "html")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**27,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder of `.warc.gz` files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    page_id (then url) is written as a response, and the rest as revisits containing only the HTTP
    header. Files roll over at `archive_bytes`. Returns the manifest: path, n_records and n_bytes.

    Null html becomes an empty payload, and payloads are never truncated. A null page_id sorts
    lowest, a missing url becomes `urn:page:<page_id>`, and exact duplicates of a response's row are
    ordinary revisits. Extra columns are ignored, and empty input produces no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        previous_row, occurrence = None, 0
        for row in tasks.iter_tuples(tasks.split_batches(batches, "html")):
            previous_row, occurrence = row, occurrence + 1 if row == previous_row else 0
            page_id, url, html, original_fields = row
            page = _Page(page_id, url)
            original = original_fields and _Page(**original_fields)
            is_response = original == page and not occurrence
            yield _serialize_record(
                page, occurrence, html.encode(), None if is_response else original, date
            )

    def write_partition(
        batches: Iterable[pa.RecordBatch], files: output_files.TaskFiles
    ) -> Iterator[tuple]:
        members = serialize_pages(batches)
        for first_member in members:
            n_records = n_bytes = 0
            with files.create() as (name, stream):
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= archive_bytes:
                        break
            yield name, n_records, n_bytes

    return output_files.write_files(
        _add_original_pages(pages, min_revisit_bytes),
        folder,
        _EXTENSION,
        write_partition,
        "path STRING, n_records BIGINT, n_bytes BIGINT",
    )


def _record_to_row(path: str, record: warc_format.Record) -> tuple:
    record_type = record.fields.get("warc-type")
    payload = record.payload
    n_bytes = record.payload_bytes
    sha1 = record.payload_sha1
    if record_type == "revisit":
        algorithm, hex_digest = warc_format.parse_digest(
            record.fields.get("warc-payload-digest", "")
        )
        payload = None
        sha1 = hex_digest if algorithm == "sha1" else None
        n_bytes = warc_format.parse_length(record.http_fields.get("content-length", ""))
    return (
        path,
        record.offset,
        record_type,
        record.fields,
        payload,
        n_bytes,
        sha1,
        record.error,
    )


def read_archives(
    spark: SparkSession, folder: str, max_payload_bytes: int = 2**26
) -> DataFrame:
    """Read all `.warc.gz` files under a folder, one row per record. Each file is read by one task.

    Columns: path, offset (of the record's gzip member), record_type, fields (lowercase keys),
    payload, payload_bytes, payload_digest (SHA-1 in hex), error, url, page_id and refers_to.
    Revisits have no payload; their size and digest come from their headers and describe the
    original. Payloads over `max_payload_bytes` are fully measured and verified but returned as null.

    A corrupt record never fails the job or affects other records. Its `error` is one of bad_gzip,
    truncated, bad_header, wrong_length, wrong_block_digest or wrong_payload_digest. Empty files
    produce no rows.
    """
    schema = tasks.arrow_schema(_RECORD_SCHEMA)
    folder_uri = FileSystem(spark).uri(folder)

    def estimate_size(record: warc_format.Record) -> int:
        return len(record.payload or b"") + 1024

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in tasks.iter_tuples(batches):
            with open_filesystem(folder_uri).open_input_file(path) as file:
                records = warc_format.read_records(file, max_payload_bytes)
                for batch in tasks.batch_by_weight(
                    records, estimate_size, tasks.BLOCK_SIZE
                ):
                    yield tasks.to_record_batch(
                        (_record_to_row(path, record) for record in batch), schema
                    )

    archives = list_files(spark, folder).filter(col("path").endswith(_EXTENSION))
    fields = col("fields")
    return (
        output_files.repartition_by_file(archives)
        .mapInArrow(read_partition, _RECORD_SCHEMA)
        .select(
            "*",
            fields["warc-target-uri"].alias("url"),
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
        )
    )
