"""Write folders of custom-format files from the executors.

A task writes each file under a hidden temporary name and renames it on completion. File names and
contents depend only on the task's rows, so task retries are idempotent. Spark commits the list of
all files as the `_manifest` table once every task has succeeded.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from glossmill.llm import tasks
from glossmill.plans.workspace import write_table
from glossmill.sources.filesystem import FileSystem, open_filesystem

_MANIFEST = "_manifest"


class TaskFiles:
    """The numbered part files of one task. Names sort by partition ID, then by write order."""

    def __init__(self, folder_uri: str, extension: str) -> None:
        self._store = open_filesystem(folder_uri)
        self._extension = extension
        self._n_files = 0

    @contextmanager
    def create(self) -> Iterator[tuple[str, pa.NativeFile]]:
        """Yield the next file's name and output stream, then move it into place on success."""
        name = f"part-{TaskContext.get().partitionId():08d}-{self._n_files:06d}{self._extension}"
        temp_name = f".{uuid.uuid4().hex}.unfinished"
        self._n_files += 1
        with self._store.open_output_stream(temp_name, buffer_size=2**20) as stream:
            yield name, stream
        self._store.move(temp_name, name)


def write_files(
    df: DataFrame,
    folder: str,
    extension: str,
    writer: Callable[[Iterable[pa.RecordBatch], TaskFiles], Iterable[tuple]],
    manifest_ddl: str,
) -> DataFrame:
    """Create a new folder, write each partition to it with `writer`, and return the manifest.

    `writer` yields one manifest row per file. Row order within a partition must be deterministic.
    """
    fs = FileSystem(df.sparkSession)
    fs.make_folder(folder)
    folder_uri = fs.uri(folder)
    schema = tasks.arrow_schema(manifest_ddl)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield tasks.to_record_batch(
            writer(batches, TaskFiles(folder_uri, extension)), schema
        )

    return write_table(
        df.mapInArrow(write_partition, manifest_ddl), _manifest_folder(folder)
    )


def _manifest_folder(folder: str) -> str:
    return f"{folder}/{_MANIFEST}/files"


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest, raising FileNotFoundError if the write never completed."""
    if not FileSystem(spark).glob(f"{_manifest_folder(folder)}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} has no complete manifest.")
    return spark.read.parquet(_manifest_folder(folder))


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition to about one file per task, since the list is small but each row is expensive."""
    return files.repartitionByRange(max(files.count(), 1), "path")
