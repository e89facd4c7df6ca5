"""Filter documents down to one row per duplicate group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, unhex

from glossmill.llm import tasks
from glossmill.plans.joins import HotKeys, lookup_join
from glossmill.plans.ordering import get_first_per_group


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the `text` column, treating null as empty."""
    return unhex(sha2(tasks.text_or_empty(), 256))


def deduplicate_groups(
    docs: DataFrame, join_keys: dict[str, Column], groups: DataFrame
) -> DataFrame:
    """Return all ungrouped rows and exactly one row per duplicate group, with all their columns.

    `groups` is a materialized table with one row per distinct text in a duplicate group. It holds
    the `join_keys` columns that identify the text, its n_rows and group_key, and the group's
    keep_id. If several rows in a group have that doc_id, the one that sorts first as a string is
    kept.
    """
    key_cols = list(join_keys)
    # Pack the input columns into a struct to avoid name collisions with the helper columns.
    keyed = docs.select(
        struct("*").alias("row"),
        tasks.doc_id(),
        *(join_keys[name].alias(name) for name in key_cols)
    )
    joined = lookup_join(
        keyed, groups, key_cols, "left", HotKeys(groups, key_cols, "n_rows")
    )
    is_singleton = col("group_key").isNull()
    candidates = joined.filter(~is_singleton & col("doc_id").eqNullSafe(col("keep_id")))
    deduplicated = get_first_per_group(
        candidates, ["group_key"], [col("row").cast("string")]
    )
    return joined.filter(is_singleton).union(deduplicated).select("row.*")
