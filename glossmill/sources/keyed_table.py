"""A merge-on-read Parquet table whose upserts and deletes write only the changed rows."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, struct, xxhash64, zeroifnull

from glossmill.plans.ordering import get_latest_per_group
from glossmill.sources.commits import CommitLog

ID_BUCKET_WIDTH = 1024

_SNAPSHOT = "snapshot"
_N_BUCKETS = 2**16
_MAX_BUCKET_RANGES = 64


def _semi_join(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return df.join(lookup.distinct(), lookup.columns, "left_semi").select(*df.columns)


def _build_bucket_range_filter(buckets: list[int]) -> str:
    """Build a range filter for Parquet predicate pushdown, split at the widest bucket gaps."""
    widest_first = sorted(pairwise(buckets), key=lambda gap: gap[0] - gap[1])
    gaps = sorted(widest_first[: _MAX_BUCKET_RANGES - 1])
    bounds = [*buckets[:1], *(bound for gap in gaps for bound in gap), *buckets[-1:]]
    ranges = map("_bucket >= {} AND _bucket <= {}".format, bounds[::2], bounds[1::2])
    return " OR ".join(ranges) or "false"


class KeyedTable:
    """A table with one row per key. Each merge commits a folder of changes; reads use the latest.

    Files are sorted by a bucket of the first key column, so a lookup reads only the Parquet pages
    for its buckets. That column is hash-bucketed or, if it is numeric and `bucket_width` is set,
    bucketed into ranges of that many consecutive values.

    After `snapshot_every` merges the table is compacted into a full snapshot, which starts the next
    numbered generation. Only the last two generations are ever listed; the table's owner may delete
    older ones but must keep the snapshots' commit markers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: list[str],
        bucket_width: int | None = None,
        snapshot_every: int = 64,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, _removed BOOLEAN, _commit BIGINT, _bucket INT"
        self._key = key
        self._bucket_width = bucket_width
        self._snapshot_every = snapshot_every
        self._generation = 0

    def _log_of(self, generation: int) -> CommitLog:
        return CommitLog(self._spark, f"{self._folder}/{generation:08d}")

    def _log(self) -> CommitLog:
        """Return the latest generation's log, using exponential search from the last known one."""
        step = 1
        while step:
            if self._log_of(self._generation + step).find(_SNAPSHOT):
                self._generation, step = self._generation + step, 2 * step
            else:
                step //= 2
        return self._log_of(self._generation)

    def _bucket(self) -> Column:
        leading_key = col(self._key[0])
        width = self._bucket_width
        raw_bucket = floor(leading_key / width) if width else xxhash64(leading_key)
        return pmod(zeroifnull(raw_bucket), lit(_N_BUCKETS)).cast("int")

    def _changes(self) -> DataFrame:
        return self._log().read("rows", self._schema)

    def _settle(self, changes: DataFrame) -> DataFrame:
        latest = get_latest_per_group(changes, self._key, ["_commit"])
        return latest.filter(~col("_removed")).drop("_removed", "_commit", "_bucket")

    def _write(self, log: CommitLog, label: str, changes: DataFrame) -> None:
        with log.commit(label) as commit:
            metadata_cols = {
                "_commit": lit(commit.number).cast("long"),
                "_bucket": self._bucket(),
            }
            sorted_changes = changes.withColumns(metadata_cols).sortWithinPartitions(
                "_bucket", self._key[0]
            )
            sorted_changes.write.parquet(f"{commit.folder}/rows")

    def read(self) -> DataFrame:
        """Read the current table state; later merges do not affect the returned DataFrame."""
        return self._settle(self._changes())

    def matching(self, lookup: DataFrame) -> DataFrame:
        """Return the current rows that match a row of `lookup` on all of its columns.

        If `lookup` includes the first key column, only the buckets for its values are read.
        """
        changes = self._changes()
        if self._key[0] in lookup.columns:
            buckets = lookup.select(self._bucket()).distinct().collect()
            changes = changes.filter(
                _build_bucket_range_filter(sorted(bucket for (bucket,) in buckets))
            )
        matched = _semi_join(changes, lookup)
        if set(lookup.columns) <= set(self._key):
            return self._settle(matched)
        # Non-key values may have been updated since, so resolve each key's latest row and rematch.
        return _semi_join(
            self._settle(_semi_join(changes, matched.select(*self._key))), lookup
        )

    def newer(self, incoming: DataFrame, version_cols: list[str]) -> DataFrame:
        """Return incoming rows whose key is new or whose version is higher than the stored one."""
        stored = self.matching(incoming.select(*self._key))
        stored_versions = stored.select(
            *self._key, struct(*version_cols).alias("_stored")
        )
        return (
            incoming.join(stored_versions, self._key, "left")
            .filter(col("_stored").isNull() | (struct(*version_cols) > col("_stored")))
            .drop("_stored")
        )

    def has_merged(self, label: str) -> bool:
        """Return whether the current or previous generation has a committed merge with `label`."""
        return bool(
            self._log().find(label) or self._log_of(self._generation - 1).find(label)
        )

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Apply upserts and deletes atomically. A key may occur at most once across both inputs.

        A merge with a `label` is idempotent: repeating it within `snapshot_every` merges is a no-op.
        """
        if label is not None and self.has_merged(label):
            return
        changes = upserts.withColumn("_removed", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self._key, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        log = self._log()
        self._write(log, label or "merge", changes)
        if len(log.commits()) > self._snapshot_every:
            snapshot = self.read().withColumn("_removed", lit(False))
            repartitioned = snapshot.repartitionByRange(self._bucket(), *self._key)
            self._write(self._log_of(self._generation + 1), _SNAPSHOT, repartitioned)
