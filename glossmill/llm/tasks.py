"""Helpers for running Python code on a DataFrame in size-bounded batches."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_SIZE = 4 * 2**20

T = TypeVar("T")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def doc_id() -> Column:
    """Return the doc_id column cast to BIGINT."""
    return col("doc_id").cast("long").alias("doc_id")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def estimate_num_partitions(
    df: DataFrame, size: Column | str, partition_size: int
) -> int:
    """Return the partition count (at least 1) needed for a target size of `partition_size`."""
    total_size = df.agg(F.sum(size)).first()[0] or 1
    return -(-total_size // partition_size)


def hash_partition_id(n_partitions: int, *columns: str) -> Column:
    """Return a zero-based partition id computed from the hash of `columns`."""
    return pmod(xxhash64(*columns), lit(n_partitions)).cast("int")


def repartition_round_robin(
    df: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    """Assign partition ids to tasks round-robin, avoiding the skew that hashing would cause."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(n_partitions, max_partitions), partition_col)


def _release_unused_memory() -> None:
    """Free pooled memory so reused workers don't retain both Arrow's and NumPy's peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about `size` bytes (or list elements) of `column`.

    Rows are never split, so a block's last row may take it over `size`.
    """
    for batch in filter(len, batches):
        _release_unused_memory()
        size_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = size_fn(batch[column]).fill_null(0).to_numpy()
        block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    ddl: str,
    column: str = "text",
    size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply `func` to each block of `df`. It must return columns matching the schema `ddl`."""
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, column, size):
            yield pa.record_batch(func(block), schema=schema)

    return df.mapInArrow(map_partition, ddl)


def batch_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each once its weight reaches `limit`."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a possibly empty iterable of tuples to a record batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(list(map(pa.array, columns, schema.types)), schema=schema)


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def cache_per_worker(
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Return a getter that lazily evaluates `build(*arguments)` once per Python worker.

    The arguments are broadcast, so their size must be bounded. A worker reuses its copy of a
    broadcast across tasks. The instance is stored in that copy, so its own caches stay warm for
    the whole stage.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_create() -> T:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            # An instance built for an earlier stage may still be awaiting garbage collection.
            gc.collect()
            _release_unused_memory()
            worker_cache["built"] = build(*worker_cache["arguments"])
        return worker_cache["built"]

    return get_or_create
