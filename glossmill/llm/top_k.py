"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Candidates are hash-partitioned into size-bounded shards. Each shard builds one sorted list per
dimension, and all queries are streamed through it. A query scans each list in descending order for
a positive weight or ascending order for a negative one, scoring the rows it visits. The values at
the current depth give an upper bound on the score of any unseen row, so the scan stops once that
bound falls below the k-th best score. The per-shard results are then merged.

Queries are processed in blocks so that one matrix multiplication scores all the rows they visit.
Each query tracks its own bound and is removed from the active set when it finishes.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    size,
    transform,
    when,
)

from glossmill.llm import tasks
from glossmill.plans.ordering import get_top_n_per_group

_HIT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
_HITS_PER_BATCH = 2**16
_SCORES_PER_BLOCK = 2**19
_LONG = np.iinfo(np.int64)
_NO_SCORE = _LONG.min

Vectors = list[tuple[int | None, np.ndarray]]


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""

    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x) < float("inf"), lit(False))

    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(forall(vector, is_finite), quantized)


def _to_matrix(rows: Vectors, n_dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(rows), n_dimensions), np.int64)
    for matrix_row, (_, vector) in zip(matrix, rows):
        matrix_row[: len(vector)] = vector[:n_dimensions]
    return matrix


def _as_long(scores: np.ndarray) -> np.ndarray:
    clipped = scores.clip(-_LONG.max, _LONG.max) if scores.dtype == object else scores
    return clipped.astype(np.int64)


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` rows and scores in rank order. Each needs at least `k` rows."""
    query_idx, col_idx = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    )
    query_starts = query_idx.searchsorted(np.arange(len(scores)))
    rows = rows[query_idx, col_idx]
    scores = scores[query_idx, col_idx]
    top_idx = np.lexsort((rows, ~scores, query_idx))[
        query_starts[:, None] + np.arange(k)
    ]
    return rows[top_idx], scores[top_idx]


class SortedLists:
    """Index of integer vectors with one list of rows per dimension, sorted by ascending value."""

    def __init__(self, rows: Vectors) -> None:
        rows = sorted(rows, key=itemgetter(0))
        self._ids = [vec_id for vec_id, _ in rows]
        self._row_of = {vec_id: row for row, vec_id in enumerate(self._ids)}
        self._vectors = _to_matrix(
            rows, max((len(vector) for _, vector in rows), default=0)
        )
        self._lists = np.argsort(self._vectors.T, axis=1).astype(np.int32)
        self._magnitudes = np.abs(self._vectors.astype(float)).max(axis=0, initial=0)
        self.n_scored = 0

    def __len__(self) -> int:
        return len(self._ids)

    def _in_exact_type(self, weights: np.ndarray) -> np.ndarray:
        """Cast query weights to the fastest dtype that avoids rounding and overflow in scoring."""
        bound = (np.abs(weights.astype(float)) @ self._magnitudes).max(initial=0)
        return weights.astype(
            float if bound < 2**52 else np.int64 if bound < 2**62 else object
        )

    def _read(
        self, weights: np.ndarray, depths: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of rows visited at `depths` and per-query upper bounds on unseen scores."""
        bottom = self._lists[:, depths]
        top = self._lists[:, ::-1][:, depths]
        # If all weights are zero, there is no list to scan: all rows score 0, so visit them at once.
        is_visited = np.full(len(self), not weights.any())
        is_visited[bottom[(weights < 0).any(axis=0)]] = True
        is_visited[top[(weights > 0).any(axis=0)]] = True
        frontier_rows = np.where(weights > 0, top[:, -1], bottom[:, -1])
        values = self._vectors[frontier_rows, np.arange(weights.shape[1])]
        return is_visited, _as_long((weights * values).sum(axis=1))

    def search(self, queries: Vectors, k: int) -> list[list[tuple[int, int]]]:
        """Return the top `k` (vec_id, score) pairs for each (excluded id, vector) query.

        Results are sorted by descending score, then ascending id.
        """
        k = min(k, len(self))
        weights = self._in_exact_type(_to_matrix(queries, self._vectors.shape[1]))
        excluded_rows = np.array(
            [self._row_of.get(excluded_id, -1) for excluded_id, _ in queries]
        )
        rows, scores = np.full((2, len(queries), k), _NO_SCORE)
        active = np.arange(len(queries))
        unseen = np.ones(len(self), bool)
        depth = 0
        while len(active) and unseen.any():
            is_visited, thresholds = self._read(
                weights[active], slice(depth, 2 * depth + k)
            )
            new_rows = np.flatnonzero(is_visited & unseen)
            unseen[new_rows], depth = False, 2 * depth + k
            new_scores = _as_long(
                weights[active] @ self._vectors[new_rows].T.astype(weights.dtype)
            )
            new_scores[excluded_rows[active, None] == new_rows] = _NO_SCORE
            self.n_scored += new_scores.size
            rows[active], scores[active] = _select_top_k(
                np.hstack([rows[active], np.broadcast_to(new_rows, new_scores.shape)]),
                np.hstack([scores[active], new_scores]),
                k,
            )
            # An unseen row that equals the k-th score could still win the tie-break on id.
            active = active[scores[active, -1] <= thresholds]
        return [
            [
                (self._ids[row], score)
                for row, score in zip(*top_hits)
                if score != _NO_SCORE
            ]
            for top_hits in zip(rows.tolist(), scores.tolist())
        ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (shard, is_query, vec_id, vector) for each row."""
    for batch in batches:
        keys = tasks.iter_tuples([batch.select(["shard", "is_query", "vec_id"])])
        for key, vector in zip(keys, batch["vector"].to_numpy(zero_copy_only=False)):
            yield *key, vector


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    shard_components: int = 2**19,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query: query_id, rank (1-based), vec_id, score.

    Both inputs need a vec_id and an integer `vector` (see `quantize`). Either can be arbitrarily
    large: a task holds one shard of about `shard_components` values, and nothing is broadcast.

    Ties are broken by the smaller vec_id. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the greatest vector. Short or empty vectors are
    zero-padded, and scores are clamped to the BIGINT range. Extra columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    candidates = _filter_valid_vectors(candidates)
    n_shards = tasks.estimate_num_partitions(
        candidates, size("vector") + 1, shard_components
    )
    schema = tasks.arrow_schema(_HIT_SCHEMA)

    def search_shard(index: SortedLists, rows: Iterable[tuple]) -> Iterator[tuple]:
        for block in tasks.batch_by_weight(
            rows, lambda row: len(index) + len(row[1]), _SCORES_PER_BLOCK
        ):
            block_queries = (
                block if exclude_own_id else [(None, vector) for _, vector in block]
            )
            for (query_id, _), top_hits in zip(block, index.search(block_queries, k)):
                yield from ((query_id, *hit) for hit in top_hits)

    def iter_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, shard in groupby(_rows(batches), itemgetter(0)):
            index = SortedLists([])
            for is_query, rows in groupby(shard, itemgetter(1)):
                if not is_query:
                    index = SortedLists([row[2:] for row in rows])
                elif len(index):
                    yield from search_shard(index, (row[2:] for row in rows))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hit_batch in tasks.batch_by_weight(
            iter_hits(batches), lambda _: 1, _HITS_PER_BATCH
        ):
            yield tasks.to_record_batch(hit_batch, schema)

    shard_id = tasks.hash_partition_id(n_shards, "vec_id")
    all_shard_ids = explode(sequence(lit(0), lit(n_shards - 1)))
    sharded_vectors = (
        _deduplicate_by_id(candidates)
        .select("*", shard_id.alias("shard"), lit(False).alias("is_query"))
        .union(
            _deduplicate_by_id(_filter_valid_vectors(queries)).select(
                "*", all_shard_ids, lit(True)
            )
        )
    )
    hits = (
        tasks.repartition_round_robin(sharded_vectors, "shard", n_shards)
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(search_partition, _HIT_SCHEMA)
    )
    ranked_hits = get_top_n_per_group(
        hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_hits.select("query_id", "rank", "vec_id", "score")
