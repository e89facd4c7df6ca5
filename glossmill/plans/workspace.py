"""Intermediate tables on the cluster's shared storage.

Lineage is truncated by writing Parquet under `spark.checkpoint.dir`. These tables survive executor
loss, support column pruning, and have a known size for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, SparkSession

from glossmill.sources.filesystem import FileSystem

_SPLIT_BYTES = 64 * 2**20

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
_written_tables: WeakSet[DataFrame] = WeakSet()
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, creating one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="glossmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when its `scratch_scope` or the application ends."""
    folder = f"{get_shared_folder(spark)}/glossmill-{uuid.uuid4().hex}"
    FileSystem(spark).make_temporary_folder(folder)
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so streaming jobs do not leak them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            FileSystem(spark).remove_temporary_folder(folder)


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back. Fails if `folder` already exists."""
    rows.write.parquet(folder)
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _written_tables.add(table)
    return table


def _write_scratch_table(rows: DataFrame, folder: str) -> DataFrame:
    table = write_table(rows, f"{folder}/table")
    _scratch_tables[table] = folder
    return table


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return it, unless they are already materialized."""
    if rows in _written_tables:
        return rows
    return _write_scratch_table(rows, create_scratch_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `build` to a scratch table and delete its intermediate tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _write_scratch_table(build(), folder)


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_tables.pop(table, None):
            FileSystem(table.sparkSession).remove_temporary_folder(folder)


def write_result(rows: DataFrame, output_dir: str | None) -> DataFrame:
    """Write a result to `<output_dir>/table`, or to a scratch folder if `output_dir` is not set."""
    return write_table(rows, f"{output_dir}/table") if output_dir else materialize(rows)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores; a large one already has enough splits."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = FileSystem(rows.sparkSession).fit_within(
        rows.inputFiles(), parallelism * _SPLIT_BYTES
    )
    return rows.repartition(parallelism) if is_small else rows
