"""Skew-resistant ranking and running aggregates for groups of any size.

A window partitioned by document would send the whole document to one task. Instead, rows are
range-partitioned into similarly sized partitions, regardless of group boundaries. Windows run
within a partition, and a group that spans several partitions carries one partial aggregate from
each partition to the later ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from glossmill.plans.workspace import materialize

SortOrder = Sequence[Column | str]


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `output_col`.

    Spark keeps only `n` rows per group and task before it shuffles, so group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def get_first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return get_top_n_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def get_latest_per_group(
    df: DataFrame, group_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row of each group with the greatest values in `version_cols`."""
    return get_first_per_group(
        df, group_cols, [desc(column) for column in version_cols]
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range bounds are resampled on every execution; materialize to keep the partition ids stable.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    frame = (Window.unboundedPreceding, -1)
    partition_window = (
        Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(*frame)
    )
    row_window = (
        Window.partitionBy(*group_cols, "_slice").orderBy(*order_by).rowsBetween(*frame)
    )
    # Only a partition's first group can have started earlier: at most one row per partition.
    carryover = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(aggregate(value).alias("_summary"))
        .select(
            *group_cols,
            "_slice",
            aggregate(col("_summary")).over(partition_window).alias("_carry")
        )
        .filter(col("_carry").isNotNull())
    )
    return (
        partitioned.withColumn("_within", aggregate(value).over(row_window))
        .join(broadcast(carryover), [*group_cols, "_slice"], "left")
        .select(*df.columns, merge(col("_carry"), col("_within")).alias(output_col))
    )


def add_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value` over the group's preceding rows, or 0 for its first row."""

    def merge_sums(carryover_sum: Column, local_sum: Column) -> Column:
        return zeroifnull(carryover_sum) + zeroifnull(local_sum)

    return _aggregate_preceding_rows(
        df, group_cols, order_by, value, output_col, F.sum, merge_sums
    )


def add_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based BIGINT row number within each group."""
    return add_preceding_sum(df, group_cols, order_by, lit(1), output_col).withColumn(
        output_col, col(output_col) + 1
    )


def add_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum non-null `value` over the group's preceding rows.

    If `value` is a struct that starts with the sort columns, this is the nearest preceding value.
    """
    return _aggregate_preceding_rows(
        df, group_cols, order_by, value, output_col, F.max, greatest
    )


def add_preceding_min(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the minimum non-null `value` over the group's preceding rows."""
    return _aggregate_preceding_rows(
        df, group_cols, order_by, value, output_col, F.min, least
    )
