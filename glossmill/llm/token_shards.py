"""Read and write token ids as binary shards that can be memory-mapped for training.

A shard starts with a raw little-endian array of its documents' token ids, two bytes each if the
vocabulary fits and four otherwise. This is followed by two Elias-Fano sequences (document
boundaries and doc_ids relative to the first) and a fixed-size footer. Together they take about two
bytes per document, compared with sixteen for 64-bit tables. The shards in a folder, sorted by name,
form one logical array.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, zip_longest
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from glossmill.llm import elias_fano, output_files, tasks
from glossmill.llm.tokenizer_files import LibraryEncoder, read_tokenizer_file
from glossmill.llm.words import TOKEN_ID_DTYPE
from glossmill.plans.ordering import add_preceding_sum
from glossmill.plans.workspace import materialize
from glossmill.sources.filesystem import FileSystem, open_filesystem

_MAGIC = b"GLOSSEF1"
_MAX_SHARD_DOCS = 2**19

# First doc_id, byte lengths of the boundaries and doc_ids, CRC-32 of both, bytes per token, magic.
_FOOTER_FORMAT = "<qIIIB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)

Document = tuple[int | None, np.ndarray]


def _write_shard(
    stream: BinaryIO,
    documents: Iterator[Document],
    id_type: np.dtype,
    shard_tokens: int,
) -> tuple[int, int]:
    """Write documents until the shard is full and return its document and token counts."""
    doc_ids, boundaries = [], [0]
    for doc_id, ids in documents:
        stream.write(ids.astype(id_type).tobytes())
        boundaries.append(boundaries[-1] + len(ids))
        if doc_id is not None:
            doc_ids.append(doc_id)
        if boundaries[-1] >= shard_tokens or len(boundaries) > _MAX_SHARD_DOCS:
            break
    first_id = min(doc_ids, default=0)
    sequences = [
        elias_fano.encode(boundaries),
        elias_fano.encode([i - first_id for i in doc_ids]),
    ]
    index = b"".join(sequences)
    footer = (
        first_id,
        *map(len, sequences),
        zlib.crc32(index),
        id_type.itemsize,
        _MAGIC,
    )
    stream.write(index + struct.pack(_FOOTER_FORMAT, *footer))
    return len(boundaries) - 1, boundaries[-1]


class TokenShard:
    """Reader for a shard in a seekable binary file. Does not require a Spark session."""

    def __init__(self, file: BinaryIO) -> None:
        footer_offset = max(file.seek(0, 2) - _FOOTER_BYTES, 0)
        file.seek(footer_offset)
        footer = file.read(_FOOTER_BYTES)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token shard.")
        first_id, boundary_bytes, doc_id_bytes, crc, id_bytes, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        file.seek(footer_offset - boundary_bytes - doc_id_bytes)
        index = file.read(boundary_bytes + doc_id_bytes)
        if zlib.crc32(index) != crc:
            raise ValueError("The index of this token shard is damaged.")
        self._file = file
        self._first_id = first_id
        self._doc_ids = elias_fano.EliasFano(index[boundary_bytes:])
        self.boundaries = elias_fano.EliasFano(index[:boundary_bytes])
        self.id_type = np.dtype(f"<u{id_bytes}")

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def _read(self, start: int, end: int) -> np.ndarray:
        self._file.seek(start * self.id_type.itemsize)
        return np.frombuffer(
            self._file.read((end - start) * self.id_type.itemsize), self.id_type
        )

    def ids(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at a zero-based index, using a single read."""
        return self._read(*self.boundaries.take([doc_index, doc_index + 1]).tolist())

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield (doc_id, offset in the shard, token ids) for each document, batching the reads."""
        offsets = self.boundaries.take(np.arange(len(self) + 1)).tolist()
        deltas = self._doc_ids.take(np.arange(len(self._doc_ids))).tolist()
        spans = zip_longest(
            offsets[:-1], offsets[1:], (self._first_id + delta for delta in deltas)
        )
        for batch in tasks.batch_by_weight(
            spans, lambda span: span[1] - span[0], tasks.BLOCK_SIZE
        ):
            batch_start = batch[0][0]
            ids = self._read(batch_start, batch[-1][1])
            for start, end, doc_id in batch:
                yield doc_id, start, ids[start - batch_start : end - batch_start]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: Path | str,
    eos_id: int,
    shard_tokens: int = 2**26,
) -> DataFrame:
    """Tokenize (doc_id, text) rows and write shards to a new folder in ascending doc_id order.

    `eos_id` is appended to each document, and a shard is closed once it reaches `shard_tokens`.
    Texts are range-partitioned in a single shuffle and encoded once. Returns the manifest: path,
    n_docs and n_tokens.

    A null or empty text produces only `eos_id`, and documents are never truncated or split across
    shards. Every row is written: null doc_ids sort last, and duplicates are ordered by text hash.
    Extra columns are ignored, and empty input produces no shards.
    """
    get_encoder = tasks.cache_per_worker(
        docs.sparkSession, LibraryEncoder, read_tokenizer_file(tokenizer_file)
    )
    eos_suffix = np.array([eos_id], TOKEN_ID_DTYPE)

    def encode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Document]:
        for block in tasks.split_batches(batches):
            for doc_id, ids in zip(
                block["doc_id"].to_pylist(), get_encoder().encode(block["text"])
            ):
                yield doc_id, np.concatenate([ids, eos_suffix])

    def write_partition(
        batches: Iterable[pa.RecordBatch], files: output_files.TaskFiles
    ) -> Iterator[tuple]:
        documents = encode_documents(batches)
        for first_doc in documents:
            id_type = (
                np.dtype("<u2")
                if max(get_encoder().largest_id, eos_id) < 2**16
                else TOKEN_ID_DTYPE
            )
            with files.create() as (name, stream):
                counts = _write_shard(
                    stream, chain([first_doc], documents), id_type, shard_tokens
                )
            yield name, *counts

    sort_keys = [asc_nulls_last("doc_id"), "tie_break"]
    sorted_docs = (
        docs.select(tasks.doc_id(), tasks.text_or_empty())
        .withColumn("tie_break", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return output_files.write_files(
        sorted_docs,
        folder,
        ".tokens",
        write_partition,
        "path STRING, n_docs BIGINT, n_tokens BIGINT",
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of shards into one row per document: doc_id, start, n_tokens, ids and path.

    `start` is the token offset across all shards, and `ids` holds little-endian 32-bit values.
    """
    ddl = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY, path STRING"
    schema = tasks.arrow_schema(ddl)
    folder_uri = FileSystem(spark).uri(folder)

    def iter_shard_rows(path: str, shard_start: int) -> Iterator[tuple]:
        with open_filesystem(folder_uri).open_input_file(path) as file:
            for doc_id, offset, ids in TokenShard(file).documents():
                yield doc_id, shard_start + offset, len(ids), ids.astype(
                    TOKEN_ID_DTYPE
                ).tobytes(), path

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in tasks.iter_tuples(batches):
            rows = iter_shard_rows(*shard)
            for row_batch in tasks.batch_by_weight(
                rows, lambda row: len(row[3]) + 256, tasks.BLOCK_SIZE
            ):
                yield tasks.to_record_batch(row_batch, schema)

    manifest = output_files.read_manifest(spark, folder)
    shards = add_preceding_sum(manifest, [], ["path"], col("n_tokens"), "start").select(
        "path", "start"
    )
    return output_files.repartition_by_file(materialize(shards)).mapInArrow(
        read_partition, ddl
    )
