"""Joins on potentially skewed keys: words, names, titles and documents."""

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from glossmill.plans.workspace import materialize
from glossmill.sources.filesystem import FileSystem

BROADCAST_LIMIT = "spark.glossmill.broadcastLimitBytes"
ROWS_PER_SALT = "spark.glossmill.rowsPerSalt"

_DEFAULTS = {BROADCAST_LIMIT: 16 * 2**20, ROWS_PER_SALT: 100_000}
_MAX_HOT_KEYS = 50_000
_PAIR_ROWS_PER_SALT = 128

# Bin widths, in bits, of the grids that `overlap_join` uses to bin document offsets.
_GRID_BITS = (8, 16, 24)


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _names(on: str | list[str]) -> list[str]:
    return [on] if isinstance(on, str) else on


class HotKeys:
    """Skewed join keys: values of the `on` columns with too many rows in `df` for one task.

    Keys are counted once, on first use, reading only those columns. An instance can be shared
    across joins, even if their key columns have different names. Hot keys affect only a join's
    partitioning, never its result, so a materialized table with a similar key distribution is
    sufficient. For pre-aggregated input, `weight` gives the count each row represents.
    """

    def __init__(
        self,
        df: DataFrame,
        on: str | list[str],
        weight: Column | str | None = None,
        rows_per_salt: int | None = None,
    ) -> None:
        self._rows = df
        self._keys = _names(on)
        self._weight = weight
        self._rows_per_salt = rows_per_salt

    @cached_property
    def salts(self) -> DataFrame | None:
        """The hot keys and the number of salt buckets each needs, or None if no key is hot.

        Only the most frequent keys are listed, to bound the broadcast size. An omitted key is still
        joined, and accounts for at most 1 / `_MAX_HOT_KEYS` of all rows.
        """
        n_rows = count("*") if self._weight is None else F.sum(self._weight)
        rows_per_salt = self._rows_per_salt or _get_int_setting(
            self._rows, ROWS_PER_SALT
        )
        top_keys = (
            self._rows.groupBy(*self._keys)
            .agg(ceil(n_rows / rows_per_salt).cast("int").alias("_salts"))
            .filter(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(_MAX_HOT_KEYS)
        )
        # Embed the salts as a literal so both join sides and every retry see the same values.
        keys_json = ",".join(
            row for (row,) in top_keys.select(to_json(struct("*"))).collect()
        )
        rows = inline(from_json(lit(f"[{keys_json}]"), ArrayType(top_keys.schema)))
        return (
            self._rows.sparkSession.range(1, numPartitions=1).select(rows)
            if keys_json
            else None
        )


def _ensure_materialized(table: DataFrame) -> DataFrame:
    return table if table.inputFiles() else materialize(table)


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table is file-backed and its files fit within `BROADCAST_LIMIT`."""
    files = table.inputFiles()
    limit = _get_int_setting(table, BROADCAST_LIMIT)
    return bool(files) and FileSystem(table.sparkSession).fit_within(files, limit)


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    Broadcasts `table` if its files fit within `BROADCAST_LIMIT`. Otherwise uses a shuffle join that
    salts the `hot` keys, which are computed from `facts` by default. `table` must be no larger than
    its input files: materialize it first if it is the result of a join or an explode. `how` is
    `inner`, `left`, `left_semi` or `left_anti`.
    """
    table = _ensure_materialized(table)
    if can_broadcast(table):
        return facts.join(broadcast(table), on, how)
    return salted_join(facts, table, on, how, hot)


def unsalted_lookup_join(
    facts: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, without skew detection or salting, for facts with few rows per key."""
    return facts.join(broadcast(table) if can_broadcast(table) else table, on, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like `lookup_join`, but always a sort-merge join, for a right side that scales with the left.

    A hot key's left rows are distributed across its salt buckets, and its right rows are replicated
    to every bucket.
    """
    keys, hot = _names(on), hot or HotKeys(left, on)
    if hot.salts is None:
        return left.join(right.hint("merge"), keys, how)
    salt_counts = broadcast(hot.salts.toDF(*keys, "_salts"))
    n_salts = coalesce("_salts", lit(1))
    row_hash = F.hash(*(name for name, dtype in left.dtypes if "map<" not in dtype))
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, n_salts))
    salted_left = left.join(salt_counts, keys, "left").select(
        *left.columns, salt.alias("_salt")
    )
    replicated_right = right.join(salt_counts, keys, "left").select(
        *right.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_left.join(replicated_right.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def pair_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Generate pairs, such as two names in one sentence, with a many-to-many inner join.

    Keys with many left rows are salted, so the pairs of a very long sentence are generated in
    parallel across the cluster. `left` is read twice; pass a materialized table.
    """
    return salted_join(
        left, right, on, hot=HotKeys(left, on, rows_per_salt=_PAIR_ROWS_PER_SALT)
    )


def overlap_join(
    spans: DataFrame, begin_col: str, end_col: str, mentions: DataFrame
) -> DataFrame:
    """Range-join spans to the mentions they touch or overlap in each `doc_name`, once per pair.

    `mentions` has doc_name, mention_begin and mention_end; callers apply their exact predicate.
    The join key includes an offset bin, so a long document is distributed across many tasks.
    Longer spans use wider bins, so even a badly corrupted offset covers few bins.
    """
    low = least(begin_col, end_col)
    high = greatest(begin_col, end_col)
    grid_candidates = [
        when(high - low < 2**next_bits, bits)
        for bits, next_bits in zip(_GRID_BITS, _GRID_BITS[1:])
    ]

    def to_bin(offset: Column) -> Column:
        return call_function("shiftright", offset, col("_grid"))

    binned_spans = spans.withColumn(
        "_grid", coalesce(*grid_candidates, lit(_GRID_BITS[-1]))
    ).withColumn("_cell", explode(sequence(to_bin(low), to_bin(high))))
    binned_mentions = mentions.withColumn(
        "_grid", explode(lit(list(_GRID_BITS)))
    ).withColumn(
        "_cell",
        explode(sequence(to_bin(col("mention_begin")), to_bin(col("mention_end")))),
    )
    intersects = (col("mention_begin") <= high) & (low <= col("mention_end"))
    is_first_shared_bin = col("_cell") == to_bin(greatest(low, "mention_begin"))
    return (
        binned_spans.join(binned_mentions.hint("merge"), ["doc_name", "_grid", "_cell"])
        .filter(intersects & is_first_shared_bin)
        .drop("_grid", "_cell")
    )
