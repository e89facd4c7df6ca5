"""Atomic output commits on any filesystem.

Each attempt writes to its own folder and adds a commit marker on success. Readers ignore folders
without a marker, so an interrupted run needs no cleanup and nothing is ever overwritten.
Commit numbers are sequential only if there are no concurrent writers.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from glossmill.sources.filesystem import FileSystem

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Commit:
    """A committed folder, with its sequence number and a label identifying the write."""

    number: int
    label: str
    folder: str


def read_parquet(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    """Recursively read the Parquet files under `folders`, which may be an empty list."""
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of the committed folders under `folder`."""

    spark: SparkSession
    folder: str

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        commits = []
        for marker in FileSystem(self.spark).glob(f"{self.folder}/*/{_COMMIT_MARKER}"):
            folder = marker.removesuffix(f"/{_COMMIT_MARKER}")
            number, label, _attempt = folder.rsplit("/", 1)[1].split(".")
            commits.append(Commit(int(number), label, folder))
        return commits

    def find(self, label: str) -> Commit | None:
        """Return the first commit with this label, or None if there is none."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    @contextmanager
    def commit(self, label: str) -> Iterator[Commit]:
        """Yield a commit with a new output folder, marked committed only if the block succeeds."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label may hold letters, digits, '_' and '-' only: {label!r}"
            )
        number = max((commit.number for commit in self.commits()), default=0) + 1
        folder = f"{self.folder}/{number:010d}.{label}.{uuid.uuid4().hex[:12]}"
        yield Commit(number, label, folder)
        FileSystem(self.spark).touch(f"{folder}/{_COMMIT_MARKER}")

    def read(self, subfolder: str, schema: str) -> DataFrame:
        """Read the Parquet files in `subfolder` across all commits."""
        folders = [f"{commit.folder}/{subfolder}" for commit in self.commits()]
        return read_parquet(self.spark, folders, schema)
