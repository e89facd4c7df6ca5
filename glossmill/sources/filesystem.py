"""Filesystem operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import SparkSession


def open_filesystem(root_uri: str) -> fs.FileSystem:
    """Open an executor-side filesystem rooted at a URI, e.g. `file:`, `hdfs:`, `s3a:` or `gs:`."""
    filesystem, base_path = fs.FileSystem.from_uri(
        root_uri.replace("s3a://", "s3://", 1)
    )
    return fs.SubTreeFileSystem(base_path, filesystem)


class FileSystem:
    """A wrapper for any filesystem accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path

    def uri(self, location: str) -> str:
        """Return the fully qualified URI that Spark would resolve a path to."""
        hadoop_fs, path = self._locate(location)
        return hadoop_fs.makeQualified(path).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        hadoop_fs, path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in hadoop_fs.globStatus(path) or []
        )

    def _sizes(self, file_uris: list[str]) -> Iterator[int]:
        resolved = (self._locate(unquote(uri)) for uri in file_uris)
        return (hadoop_fs.getFileStatus(path).getLen() for hadoop_fs, path in resolved)

    def total_bytes(self, file_uris: list[str]) -> int:
        """Return the total size of the files in bytes."""
        return sum(self._sizes(file_uris))

    def fit_within(self, file_uris: list[str], max_bytes: int) -> bool:
        """Return whether the files total at most `max_bytes`, short-circuiting once exceeded."""
        return all(total <= max_bytes for total in accumulate(self._sizes(file_uris)))

    def touch(self, file: str) -> None:
        """Create an empty file, failing if it already exists."""
        hadoop_fs, path = self._locate(file)
        hadoop_fs.create(path, False).close()

    def make_folder(self, folder: str) -> None:
        """Create a folder, failing if it already exists."""
        hadoop_fs, path = self._locate(folder)
        if hadoop_fs.exists(path):
            raise FileExistsError(folder)
        hadoop_fs.mkdirs(path)

    def make_temporary_folder(self, folder: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        self.make_folder(folder)
        hadoop_fs, path = self._locate(folder)
        hadoop_fs.deleteOnExit(path)

    def remove_temporary_folder(self, folder: str) -> None:
        """Delete a temporary folder created by this application; a no-op for any other folder."""
        hadoop_fs, path = self._locate(folder)
        if hadoop_fs.cancelDeleteOnExit(path):
            hadoop_fs.delete(path, True)
