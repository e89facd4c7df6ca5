"""Share-of-total calculations without a window, which would send a whole group to one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from glossmill.plans.joins import lookup_join
from glossmill.plans.workspace import materialize


def add_share(
    counts: DataFrame, count_col: str, group_cols: list[str], output_col: str
) -> DataFrame:
    """Add each row's share of its group's `count_col` total, or of the grand total if ungrouped."""
    materialized = materialize(counts)
    totals = materialized.groupBy(*group_cols).agg(F.sum(count_col).alias("_total"))
    if group_cols:
        with_total = lookup_join(materialized, totals, group_cols)
    else:
        with_total = materialized.withColumn("_total", totals.scalar())
    return with_total.select(
        *counts.columns, (col(count_col) / col("_total")).alias(output_col)
    )
