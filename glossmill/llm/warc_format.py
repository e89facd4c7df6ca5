"""Serialize and parse WARC 1.1 (ISO 28500) records, stored as one gzip member per record."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 2**16
_FILE_READ_BYTES = 2**20
_MAX_HEADER_BYTES = 2**20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class _MalformedRecordError(Exception):
    """Raised when a record violates the WARC format. The message is the reported error code."""


@dataclass
class Record:
    """A fully or partially parsed record from one gzip member. Field names are lowercased.

    `payload` is the content block without its HTTP header, or None if it exceeds the size limit.
    """

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    http_fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_sha1: str | None = None
    error: str | None = None


def format_sha1(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value (`sha1:<base32>`)."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(header_value: str) -> tuple[str, str | None]:
    """Parse a base32 or hex `label:value` digest into (algorithm, hex value or None if invalid)."""
    label, _, value = header_value.partition(":")
    algorithm = label.lower().replace("-", "")
    value = value.strip().rstrip("=")
    try:
        if (
            algorithm in _DIGEST_ALGORITHMS
            and len(value) == 2 * hashlib.new(algorithm).digest_size
        ):
            return algorithm, bytes.fromhex(value).hex()
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError:
        return algorithm, None


def parse_length(value: str) -> int | None:
    """Parse a Content-Length value, returning None unless it is 1 to 18 ASCII digits."""
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 19 else None
    )


def build_gzipped_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Build a record's gzip member, omitting None fields and adding the block digest and length."""
    block_fields = {
        "WARC-Block-Digest": format_sha1(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {v}"
        for name, v in {**fields, **block_fields}.items()
        if v is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=6, mtime=0
    )


class _GzipMember:
    """Streaming reader that lazily decompresses the gzip member at a given offset."""

    def __init__(self, archive: "_Archive", offset: int) -> None:
        self._archive = archive
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._inflated = b""
        self._read_up_to = offset

    def _inflate_more(self) -> bool:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._archive.chunk_at(self._read_up_to)
                self._read_up_to += len(compressed)
            if decompressed := self._inflater.decompress(compressed, _CHUNK_BYTES):
                self._inflated += decompressed
                return True
            if not compressed:
                raise _MalformedRecordError("truncated")
        return False

    def _take(self, n_bytes: int) -> bytes:
        data, self._inflated = self._inflated[:n_bytes], self._inflated[n_bytes:]
        return data

    def header(self, max_bytes: int) -> bytes:
        """Read through the next blank line, or return empty bytes if none is within `max_bytes`."""
        while (pos := self._inflated.find(_BLANK_LINE, 0, max_bytes)) < 0:
            if len(self._inflated) >= max_bytes or not self._inflate_more():
                return b""
        return self._take(pos + len(_BLANK_LINE))

    def chunks(self, n_bytes: int) -> Iterator[bytes]:
        """Yield exactly the next `n_bytes` in size-bounded chunks."""
        while n_bytes:
            if not self._inflated and not self._inflate_more():
                raise _MalformedRecordError("wrong_length")
            chunk = self._take(n_bytes)
            n_bytes -= len(chunk)
            yield chunk

    def finish(self) -> int:
        """Verify that only the record terminator remains and return the next member's offset."""
        terminator = b"".join(self.chunks(len(_BLANK_LINE)))
        if terminator != _BLANK_LINE or self._inflated or self._inflate_more():
            raise _MalformedRecordError("wrong_length")
        return self._read_up_to - len(self._inflater.unused_data)


class _Archive:
    """Buffered archive reader that serves small chunks from large file reads."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._start, self._held = 0, b""

    def chunk_at(self, offset: int) -> bytes:
        """Return `_CHUNK_BYTES` bytes starting at `offset`, or fewer at EOF."""
        buffer_reaches_eof = 0 < len(self._held) < _FILE_READ_BYTES
        max_chunk_offset = self._start + len(self._held) - _CHUNK_BYTES
        if offset < self._start or (
            offset > max_chunk_offset and not buffer_reaches_eof
        ):
            self._file.seek(offset)
            self._start, self._held = offset, self._file.read(_FILE_READ_BYTES)
        return self._held[offset - self._start : offset - self._start + _CHUNK_BYTES]

    def next_record_after(self, offset: int) -> int:
        """Return the offset of the next gzip member starting with `WARC/`, or the EOF offset."""
        offset += 1
        while len(chunk := self.chunk_at(offset)) >= len(_GZIP_MAGIC):
            pos = chunk.find(_GZIP_MAGIC)
            if pos >= 0 and self._opens_record(offset + pos):
                return offset + pos
            offset += pos + 1 if pos >= 0 else len(chunk) - len(_GZIP_MAGIC) + 1
        return offset + len(chunk)

    def _opens_record(self, offset: int) -> bool:
        try:
            inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
            return inflater.decompress(self.chunk_at(offset), len(b"WARC/")) == b"WARC/"
        except zlib.error:
            return False


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in pairs
        if colon
    }


class _DigestVerifier:
    """Verify data against a digest header. Passes if it is missing or uses an unknown algorithm."""

    def __init__(self, header_value: str) -> None:
        algorithm, self._expected = parse_digest(header_value)
        self._hash = hashlib.new(algorithm) if algorithm in _DIGEST_ALGORITHMS else None

    def update(self, data: bytes) -> None:
        if self._hash:
            self._hash.update(data)

    def agrees(self) -> bool:
        return not self._hash or self._hash.hexdigest() == self._expected


def _read_into(record: Record, member: _GzipMember, max_payload_bytes: int) -> None:
    header = member.header(_MAX_HEADER_BYTES)
    fields = record.fields = _parse_fields(header)
    length = parse_length(fields.get("content-length", ""))
    if not header.startswith(b"WARC/") or length is None:
        raise _MalformedRecordError("bad_header")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = member.header(min(length, _MAX_HEADER_BYTES)) if is_http else b""
    record.http_fields = _parse_fields(http_header)

    # The payload digest of a revisit or segment covers content stored in other records.
    has_full_payload = (
        fields.get("warc-type") != "revisit" and "warc-segment-number" not in fields
    )
    payload_verifier = _DigestVerifier(
        fields.get("warc-payload-digest", "") if has_full_payload else ""
    )
    block_verifier = _DigestVerifier(fields.get("warc-block-digest", ""))
    block_verifier.update(http_header)
    n_bytes = length - len(http_header)
    sha1 = hashlib.sha1()
    payload_chunks = []
    for chunk in member.chunks(n_bytes):
        for hasher in (block_verifier, payload_verifier, sha1):
            hasher.update(chunk)
        if n_bytes <= max_payload_bytes:
            payload_chunks.append(chunk)
    record.payload = b"".join(payload_chunks) if n_bytes <= max_payload_bytes else None
    record.payload_bytes, record.payload_sha1 = n_bytes, sha1.hexdigest()
    if not block_verifier.agrees():
        record.error = "wrong_block_digest"
    elif not payload_verifier.agrees():
        record.error = "wrong_payload_digest"


def read_records(file: BinaryIO, max_payload_bytes: int) -> Iterator[Record]:
    """Yield records from a seekable file in order, with memory use bounded by `max_payload_bytes`.

    A corrupt member yields a record with `error` set, and reading resumes at the next valid one.
    """
    archive, offset = _Archive(file), 0
    while archive.chunk_at(offset):
        record = Record(offset)
        member = _GzipMember(archive, offset)
        try:
            _read_into(record, member, max_payload_bytes)
            offset = member.finish()
        except (_MalformedRecordError, zlib.error) as exc:
            record.error = (
                str(exc) if isinstance(exc, _MalformedRecordError) else "bad_gzip"
            )
            offset = archive.next_record_after(offset)
        yield record
