"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts its rows' fingerprints into one run. Every round merges `fan_in` adjacent runs
and aggregates equal fingerprints into one entry with their count and smallest identifier.
A plain binomial tree would end with all digests in one task, so each round also splits every digest
range into `fan_in` subranges. Each range has its own tree, and no merge is larger than an initial
run. Even a heavily skewed text takes only one entry per run from the start.

Two entries are merged only if their SHA-256, length and an independent second hash all match.
Afterwards the texts of each group are compared in full.
"""

import heapq
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    lower,
    octet_length,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from glossmill.llm import tasks
from glossmill.llm.keepers import deduplicate_groups, text_digest
from glossmill.plans.joins import HotKeys, lookup_join
from glossmill.plans.workspace import materialize, drop_scratch_tables

KeepPolicy = Literal["smallest", "largest"]

_FINGERPRINT_KEY = ["digest", "n_bytes", "witness"]

# Entry layout: the fingerprint, the sort key to minimise (no_id, rank), and the row count.
_ENTRY_FORMAT = "<32sqq?qq"
_ENTRY_SCHEMA = "digest BINARY, n_bytes BIGINT, witness BIGINT, no_id BOOLEAN, rank BIGINT, n_rows BIGINT"
_RUN_SCHEMA = "target BIGINT, digest_range BIGINT, entries BINARY"
_GROUPS_PER_BATCH = 2**16


def _fingerprint() -> dict[str, Column]:
    text = tasks.text_or_empty()
    return dict(
        zip(
            _FINGERPRINT_KEY,
            [text_digest(), octet_length(text).cast("long"), xxhash64(text)],
        )
    )


def _fingerprint_columns() -> list[Column]:
    return [column.alias(name) for name, column in _fingerprint().items()]


def _aggregate_entries(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the first entry per fingerprint with the summed row count. Input must be sorted."""
    for _, group in groupby(entries, itemgetter(0, 1, 2)):
        *first_fields, n_rows = next(group)
        yield *first_fields, n_rows + sum(entry[-1] for entry in group)


def _merge_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    runs = (run.as_buffer() for batch in batches for run in batch["entries"])
    return _aggregate_entries(
        heapq.merge(*(struct.iter_unpack(_ENTRY_FORMAT, run) for run in runs))
    )


class _MergeTree:
    """A multi-round merge. Each run is shuffled as one row per digest range of the next round."""

    def __init__(self, n_runs: int, fan_in: int) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2.")
        self._fan_in = fan_in
        self._n_rounds = 1
        while fan_in**self._n_rounds < n_runs:
            self._n_rounds += 1
        self._run_schema = tasks.arrow_schema(_RUN_SCHEMA)
        self._entry_schema = tasks.arrow_schema(_ENTRY_SCHEMA)

    def _send(
        self, entries: Iterable[tuple], run: int, round_no: int
    ) -> Iterator[pa.RecordBatch]:
        n_ranges = self._fan_in**round_no
        for range_id, group in groupby(
            entries, lambda e: int.from_bytes(e[0][:8]) * n_ranges >> 64
        ):
            packed = b"".join(struct.pack(_ENTRY_FORMAT, *entry) for entry in group)
            yield tasks.to_record_batch(
                [(run // self._fan_in, range_id, packed)], self._run_schema
            )

    def _first_runs(self, entries: DataFrame) -> DataFrame:
        def build_run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            run = TaskContext.get().partitionId() % self._fan_in**self._n_rounds
            return self._send(_aggregate_entries(tasks.iter_tuples(batches)), run, 1)

        return entries.sortWithinPartitions(*entries.columns).mapInArrow(
            build_run, _RUN_SCHEMA
        )

    def _round(self, runs: DataFrame, round_no: int) -> DataFrame:
        def merge(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return self._send(_merge_runs(batches), key[0].as_py(), round_no + 1)

        return runs.groupBy("target", "digest_range").applyInArrow(merge, _RUN_SCHEMA)

    def _last_round(self, runs: DataFrame) -> DataFrame:
        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            duplicates = (entry for entry in _merge_runs(batches) if entry[-1] > 1)
            for chunk in tasks.batch_by_weight(
                duplicates, lambda _: 1, _GROUPS_PER_BATCH
            ):
                yield tasks.to_record_batch(chunk, self._entry_schema)

        return runs.groupBy("target", "digest_range").applyInArrow(merge, _ENTRY_SCHEMA)

    def repeated_entries(self, entries: DataFrame) -> DataFrame:
        """Return one aggregated entry for each fingerprint that occurs more than once."""
        runs = self._first_runs(entries)
        for round_no in range(1, self._n_rounds):
            runs = self._round(runs, round_no)
        return self._last_round(runs)


def _check_fingerprint_collisions(docs: DataFrame, groups: DataFrame) -> None:
    texts = docs.select(*_fingerprint_columns(), tasks.text_or_empty(), tasks.doc_id())
    duplicates = lookup_join(
        texts,
        groups,
        _FINGERPRINT_KEY,
        "left_semi",
        HotKeys(groups, _FINGERPRINT_KEY, "n_rows"),
    )
    if duplicates.select("text").distinct().count() != groups.count():
        raise RuntimeError(
            "Different texts share a fingerprint, or the input changed meanwhile."
        )


def _find_duplicate_groups(
    docs: DataFrame, keep: KeepPolicy, fan_in: int, compare_texts: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's doc_id and fingerprint, and each duplicate group's keep_id and n_rows."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'.")

    def apply_keep_order(value: Column) -> Column:
        return value if keep == "smallest" else bitwise_not(value)

    fingerprints = materialize(docs.select(tasks.doc_id(), *_fingerprint_columns()))
    entries = fingerprints.select(
        *_FINGERPRINT_KEY,
        isnull("doc_id").alias("no_id"),
        apply_keep_order(zeroifnull("doc_id")).alias("rank"),
        lit(1).alias("n_rows"),
    )
    duplicates = _MergeTree(
        fingerprints.rdd.getNumPartitions(), fan_in
    ).repeated_entries(entries)
    keep_id = when(~col("no_id"), apply_keep_order(col("rank"))).alias("keep_id")
    groups = materialize(duplicates.select(*_FINGERPRINT_KEY, keep_id, "n_rows"))
    if compare_texts:
        _check_fingerprint_collisions(docs, groups)
    return fingerprints, groups


def mark_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each (doc_id, text) row.

    Rows with identical texts form a group, and `keep` selects its smallest or largest doc_id.
    `compare_texts` reads the texts a second time and raises on a hash collision; without it only
    fingerprints are shuffled.

    Null text is treated as empty, and texts are never truncated. A row with a null doc_id is kept
    only if every doc_id in its group is null. Repeated rows are all counted and returned, and
    exactly one row per group is kept. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints, groups = _find_duplicate_groups(docs, keep, fan_in, compare_texts)
    row_counts = fingerprints.groupBy("doc_id", *_FINGERPRINT_KEY).agg(
        count("*").alias("repeats")
    )
    keep_id = when(col("n_rows").isNull(), col("doc_id")).otherwise(col("keep_id"))
    return (
        lookup_join(
            row_counts,
            groups,
            _FINGERPRINT_KEY,
            "left",
            HotKeys(groups, _FINGERPRINT_KEY, "n_rows"),
        )
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("n_rows", lit(1)).alias("group_size"),
            (keep_id.eqNullSafe(col("doc_id")) & (col("repeat") == 1)).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_copies(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return the rows that `mark_duplicates` keeps, with all their columns unchanged."""
    fingerprints, groups = _find_duplicate_groups(docs, keep, fan_in, compare_texts)
    drop_scratch_tables(fingerprints)
    return deduplicate_groups(
        docs,
        _fingerprint(),
        groups.withColumn("group_key", F.struct(*_FINGERPRINT_KEY)),
    )
