"""Size-based partitioning for data that expands heavily within a task.

Spark sizes a partition by its shuffle bytes. A packed sentence or tree is then exploded into
dozens of rows, and every window or aggregation sorts all of the partition's rows again. The
partition count must therefore scale with the input size, not the number of cores.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    count,
    expr,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from glossmill.plans.ordering import get_latest_per_group
from glossmill.plans.workspace import materialize
from glossmill.sources.filesystem import FileSystem

PARTITION_BYTES = "spark.glossmill.portionBytes"

_DEFAULT_PARTITION_BYTES = 2**20

# Typical ratio for plain text, so that text size and file size give similar partition counts.
_TEXT_COMPRESSION_RATIO = 4

# A join sorts its rows once and explodes nothing, so its partitions can be this many times larger.
_JOIN_SIZE_FACTOR = 16

# Deduplication explodes nothing either; this much text fits in one page of Spark's sorter.
_DEDUP_SIZE_FACTOR = 8


def _estimate_partition_count(rows: DataFrame, file_bytes: float) -> int:
    target_bytes = int(
        rows.sparkSession.conf.get(PARTITION_BYTES, str(_DEFAULT_PARTITION_BYTES))
    )
    return math.ceil(file_bytes / target_bytes)


def _repartition_by_key(
    rows: DataFrame,
    key_cols: list[str],
    required_partitions: int,
    min_partitions: int | None,
) -> DataFrame:
    if min_partitions is None and required_partitions <= 1:
        return rows.repartition(*key_cols)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(required_partitions, min_partitions or parallelism), *key_cols
    )


def count_portions(rows: DataFrame) -> int:
    """Return the number of `PARTITION_BYTES`-sized partitions needed for the input files."""
    return _estimate_partition_count(
        rows, FileSystem(rows.sparkSession).total_bytes(rows.inputFiles())
    )


def repartition_by_size(
    rows: DataFrame, key_cols: list[str], min_partitions: int | None = None
) -> DataFrame:
    """Repartition by `key_cols` based on input file size, into at least `min_partitions`.

    A small input uses the session's default partitioning, which avoids a shuffle if it is already
    partitioned by its key.
    """
    return _repartition_by_key(rows, key_cols, count_portions(rows), min_partitions)


def repartition_by_text_size(
    rows: DataFrame,
    key_cols: list[str],
    text_col: str,
    min_partitions: int | None = None,
) -> DataFrame:
    """Like `repartition_by_size`, but also bound the text size per partition.

    Returns only `key_cols` and `text_col`. File size underestimates highly compressible data and is
    unavailable for non-file sources, so the rows are materialized and their text is measured.
    """
    columns = [*key_cols, text_col]
    materialized = materialize(
        rows if rows.columns == columns else rows.select(columns)
    )
    (text_bytes,) = materialized.agg(zeroifnull(F.sum(octet_length(text_col)))).first()
    required_partitions = max(
        count_portions(rows),
        _estimate_partition_count(rows, text_bytes / _TEXT_COMPRESSION_RATIO),
    )
    return _repartition_by_key(
        materialized, key_cols, required_partitions, min_partitions
    )


def get_latest_with_bounded_sort(
    rows: DataFrame,
    key_cols: list[str],
    version_cols: list[str],
    text_col: str,
    filter_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `filter_rows` and return the latest row per key, bounding the text size per sort.

    On its own, `get_latest_per_group` sorts each entire file split, and then a fixed fraction of
    all rows. Here, one pass measures `text_col` without running the expensive `filter_rows`, and
    input too large for one task is repartitioned before any sort. If a key has more rows than one
    partition should hold, a salted deduplication pass runs first.
    """
    n_rows, text_bytes, max_rows_per_key = (
        rows.select(text_col, xxhash64(*key_cols).alias("_key"))
        .agg(
            count("*"),
            zeroifnull(F.sum(octet_length(text_col))),
            zeroifnull(array_max(expr("approx_top_k(_key, 1).count"))),
        )
        .first()
    )
    required_partitions = _estimate_partition_count(
        rows, text_bytes / _TEXT_COMPRESSION_RATIO / _DEDUP_SIZE_FACTOR
    )
    filtered = filter_rows(rows)
    if required_partitions <= 1:
        return get_latest_per_group(filtered, key_cols, version_cols)
    n_partitions = max(
        required_partitions,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def deduplicate(df: DataFrame, group_cols: list[str]) -> DataFrame:
        return get_latest_per_group(
            df.repartition(n_partitions, *group_cols), group_cols, version_cols
        )

    if max_rows_per_key > n_rows / required_partitions:
        salt = pmod(xxhash64(spark_partition_id(), *version_cols), n_partitions)
        filtered = deduplicate(
            filtered.withColumn("_salt", salt), [*key_cols, "_salt"]
        ).drop("_salt")
    return deduplicate(filtered, key_cols)


def join_with_sized_partitions(
    rows: DataFrame, layers: list[DataFrame], key_cols: list[str]
) -> DataFrame:
    """Left-join each layer on `key_cols`, raising the partition count for large inputs."""
    required_partitions = sum(map(count_portions, (rows, *layers))) // _JOIN_SIZE_FACTOR
    if required_partitions > int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        rows = rows.repartition(required_partitions, *key_cols)
    for layer in layers:
        rows = rows.join(layer.hint("merge"), key_cols, "left")
    return rows
