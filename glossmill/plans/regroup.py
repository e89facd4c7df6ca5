"""Explode texts into token rows and aggregate them back in a single pass.

A text's non-key columns are stored on its first token row only. This avoids duplicating them per
token or rereading the input for a join, and input already partitioned by key is not reshuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from glossmill.plans.joins import can_broadcast
from glossmill.plans.workspace import materialize


def _collect_sorted(column: str) -> Column:
    annotation = when(col("tok_idx").isNotNull(), col(column))
    return sort_array(collect_list(annotation)).alias(column)


def annotate_and_regroup_tokens(
    texts: DataFrame,
    key_cols: list[str],
    tokens: Column | str,
    annotate: Callable[[DataFrame], DataFrame],
    output_col: str,
    lookup_table: DataFrame | None = None,
    is_skewed: Column | None = None,
) -> DataFrame:
    """Annotate each text's tokens and collect the results into the array column `output_col`.

    `annotate` receives rows with `tok_idx` (1-based; null for an empty text) and `token`, and adds
    the struct column `output_col`, whose non-null values are collected in sorted order. It must
    pass through unknown columns and keep each text's first row. `key_cols` must be unique per text.

    `lookup_table` is a table that `annotate` joins. If it is too large to broadcast, only the keys
    and tokens go through that shuffle, and the results are joined back to the materialized texts.

    `is_skewed` flags texts that may be heavily concentrated in one partition. They are
    repartitioned before the explode. All other texts are shuffled only once, for the aggregation.
    """
    if lookup_table is not None and not can_broadcast(lookup_table):
        balanced = materialized = materialize(texts)
        if is_skewed is not None:
            balanced = materialized.filter(~is_skewed).union(
                materialized.filter(is_skewed).repartition(*key_cols)
            )
        token_rows = balanced.select(
            *key_cols, posexplode_outer(tokens).alias("tok_idx", "token")
        )
        annotated = annotate(token_rows.withColumn("tok_idx", col("tok_idx") + 1))
        return materialized.join(
            annotated.groupBy(*key_cols).agg(_collect_sorted(output_col)).hint("merge"),
            key_cols,
        )
    if is_skewed is not None:
        texts = texts.repartition(*key_cols)
    non_key_cols = [column for column in texts.columns if column not in key_cols]
    exploded = texts.select("*", posexplode_outer(tokens).alias("_at", "token")).select(
        *key_cols,
        when(zeroifnull("_at") == 0, struct(*non_key_cols)).alias("_text"),
        (col("_at") + 1).alias("tok_idx"),
        "token",
    )
    # `first` would copy the text once for each of its tokens.
    text = collect_list("_text")[0]
    return (
        annotate(exploded)
        .groupBy(*key_cols)
        .agg(text.alias("_text"), _collect_sorted(output_col))
        .select(*key_cols, "_text.*", output_col)
    )


def annotate_with_deduplication(
    lines: DataFrame,
    annotate: Callable[[DataFrame, list[str]], DataFrame],
    n_partitions: int | None = None,
) -> DataFrame:
    """Run `annotate(lines, key_cols)` on the lines of a file that may contain duplicate sent_ids.

    Identical lines within a split are deduplicated, annotated once and expanded to their original
    count, so heavily duplicated input keeps its original distribution. The key is a hash of the
    line and its split, which, unlike a generated id, is stable across task retries.
    """
    fields = [column for column in lines.columns if column != "sent_id"]
    deduplicated = (
        lines.withColumn("_variant", xxhash64(spark_partition_id(), *fields))
        .groupBy("sent_id", "_variant")
        .agg(
            count("*").alias("_copies"),
            *(first(field).alias(field) for field in fields),
        )
    )
    if n_partitions is not None:
        deduplicated = deduplicated.repartition(n_partitions, "sent_id", "_variant")
    return (
        annotate(deduplicated, ["sent_id", "_variant", "_copies"])
        .withColumn("_copy", explode(sequence(lit(1), "_copies")))
        .drop("_variant", "_copies", "_copy")
    )
