"""List and read whole document files on the executors.

Spark's built-in file sources list all files in a single process, and skip empty files and names
starting with a dot or an underscore. Neither is acceptable for a store of millions of documents.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, timestamp_micros

from glossmill.functions import text
from glossmill.plans.workspace import materialize
from glossmill.sources.documents import NON_CANONICAL_SEGMENT_PATTERN
from glossmill.sources.filesystem import FileSystem, open_filesystem

_FILE_SCHEMA = "path STRING, content STRING, n_bytes BIGINT, modified_micros BIGINT"
_BATCH_BYTES = 32 * 2**20
_PATHS_PER_TASK = 10_000


def _repartition_paths(paths: DataFrame, n_paths: int) -> DataFrame:
    """Size partitions by path count, since each path is small but expensive to process."""
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    return paths.repartition(
        max(min(parallelism, n_paths), n_paths // _PATHS_PER_TASK + 1), "path"
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative `path` of every file under `root`, using one Spark job per folder level."""
    root_uri = FileSystem(spark).uri(root)

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(root_uri)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                entries = iter(filesystem.get_file_info(fs.FileSelector(folder)))
                while chunk := list(islice(entries, _PATHS_PER_TASK)):
                    is_folder = [entry.type == fs.FileType.Directory for entry in chunk]
                    yield pa.record_batch(
                        {"path": [e.path for e in chunk], "is_folder": is_folder}
                    )

    files_by_level = []
    folders = spark.range(1).select(lit("").alias("path"))
    n_folders = 1
    while n_folders:
        entries = materialize(
            _repartition_paths(folders, n_folders).mapInArrow(
                list_folders, "path STRING, is_folder BOOLEAN"
            )
        )
        files_by_level.append(entries.filter(~col("is_folder")).select("path"))
        folders = entries.filter("is_folder").select("path")
        n_folders = folders.count()
    return reduce(DataFrame.union, files_by_level)


def read_files(
    paths: DataFrame, root: str, n_partitions: int | None = None
) -> DataFrame:
    """Read each distinct `path` under `root` into one row: path, content, n_bytes and modified_at.

    Missing or unreadable files are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    Any other filesystem error fails the task so that Spark retries it.
    """
    root_uri = FileSystem(paths.sparkSession).uri(root)

    def read_file(filesystem: fs.FileSystem, path: str) -> dict | None:
        try:
            info = filesystem.get_file_info(path)
            if not info.is_file:
                return None
            with filesystem.open_input_stream(path, compression=None) as stream:
                data = stream.read()
        except (FileNotFoundError, PermissionError):
            return None
        return {
            "path": path,
            "content": data.decode("utf-8", errors="replace"),
            "n_bytes": len(data),
            "modified_micros": info.mtime_ns // 1000,
        }

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(root_uri)
        if filesystem.get_file_info("").type != fs.FileType.Directory:
            raise FileNotFoundError(f"The document folder {root} does not exist.")
        file_paths = (path for batch in batches for path in batch["path"].to_pylist())
        buffer, buffered_bytes = [], 0
        for file in filter(None, (read_file(filesystem, path) for path in file_paths)):
            buffer.append(file)
            buffered_bytes += file["n_bytes"]
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    valid_paths = materialize(
        paths.select("path")
        .filter(~text.matches("path", NON_CANONICAL_SEGMENT_PATTERN))
        .distinct()
    )
    repartitioned = (
        valid_paths.repartition(n_partitions, "path")
        if n_partitions
        else _repartition_paths(valid_paths, valid_paths.count())
    )
    return repartitioned.mapInArrow(read_partition, _FILE_SCHEMA).select(
        "path",
        "content",
        "n_bytes",
        timestamp_micros("modified_micros").alias("modified_at"),
    )


def read_folder_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under `root` as is: path, doc_name (its base name), content and n_bytes."""
    return read_files(list_files(spark, root), root).select(
        "path", substring_index("path", "/", -1).alias("doc_name"), "content", "n_bytes"
    )
