"""Pack examples into training sequences subject to multiple capacity limits.

Each sequence is a bin with three capacities: tokens, segments and loss tokens. Bins are filled with
the dot-product heuristic for vector bin packing (Panigrahy et al., 2011): among the pieces that
fit, select the one whose demand vector best aligns with the remaining capacity. This favors long
prompts when the loss budget is low, and places short examples early when segments are scarce.

Examples are hashed into bounded-size pools that are packed independently, so the output depends
only on the input rows, not on partitioning or task retries. A row with enough duplicates to
overflow its pool (a hot key) is salted across many pools, each of which receives one copy of the
row and a share of the repeat count.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby, repeat
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from glossmill.llm import tasks
from glossmill.llm.tokenizer_files import LibraryEncoder, read_tokenizer_file
from glossmill.llm.words import TOKEN_ID_DTYPE

_SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, ids BINARY, n_tokens BIGINT, n_loss_tokens BIGINT, segments ARRAY<STRUCT<"
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, offset BIGINT, n_loss BIGINT>>"
)

# Minimum weight of an example, in bytes or tokens. Bounds the candidates compared per packing step.
_MIN_ROW_WEIGHT = 512

# No unsalted hot key or single salt of a hot key exceeds 1 / _HOT_KEY_SPREAD of the total bytes.
_HOT_KEY_SPREAD = 10_000


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Example(NamedTuple):
    """A tokenized row. Tokens from `loss_start` onward contribute to the loss."""

    pool: int
    doc_id: int | None
    ids: np.ndarray
    loss_start: int


class Piece(NamedTuple):
    """A contiguous slice of an example's tokens."""

    example: Example
    start: int
    length: int

    def n_free(self) -> int:
        """Return the number of leading tokens excluded from the loss."""
        return min(max(self.example.loss_start - self.start, 0), self.length)

    def demand(self) -> tuple[int, int, int]:
        """Return the capacity this piece requires in each `SequenceLimits` dimension."""
        return self.length, 1, self.length - self.n_free()

    def cut(self, tokens: int, loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that fits the given capacity and the remainder."""
        head_length = min(self.length, tokens, self.n_free() + loss_tokens)
        remainder = Piece(
            self.example, self.start + head_length, self.length - head_length
        )
        return Piece(self.example, self.start, head_length), remainder


def _split_to_fit(example: Example, limits: SequenceLimits) -> Iterator[Piece]:
    remainder = Piece(example, 0, len(example.ids))
    while remainder.length:
        head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
        yield head


def fill_bins(
    examples: list[Example], limits: SequenceLimits, min_cut: int | None
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence until all tokens have been packed."""
    pending = [
        piece for example in examples for piece in _split_to_fit(example, limits)
    ]
    demands = (
        np.array([piece.demand() for piece in pending], float).reshape(-1, 3).T.copy()
    )
    capacity = np.array(limits, float)
    while pending:
        remaining, packed = capacity.copy(), []
        # Normalize demand and remaining space by capacity, and weight scarcer dimensions higher.
        scarcity = demands[:, : len(pending)].sum(axis=1) / capacity
        weights = scarcity / capacity**2
        # A plain dot product favors large pieces, leaving too few segments for the small ones.
        # Shift the score toward cosine similarity as segments become scarcer.
        damping = (scarcity[1] / scarcity.max()) ** 2 / 2
        while pending and remaining[0] and remaining[1]:
            candidates = demands[:, : len(pending)]
            alignment = (
                (weights * remaining)
                @ candidates
                / (weights @ candidates**2) ** damping
            )
            fits = (candidates[0] <= remaining[0]) & (candidates[2] <= remaining[2])
            best_idx = (alignment * fits).argmax()
            if fits[best_idx]:
                piece = pending[best_idx]
                pending[best_idx], demands[:, best_idx] = pending[-1], candidates[:, -1]
                pending.pop()
            else:
                best_idx = alignment.argmax()
                piece, remainder = pending[best_idx].cut(
                    int(remaining[0]), int(remaining[2])
                )
                if min_cut is None or piece.length < min_cut:
                    break
                pending[best_idx], demands[:, best_idx] = remainder, remainder.demand()
            packed.append(piece)
            remaining -= piece.demand()
        yield packed


def _build_sequence_row(pieces: list[Piece], max_length: int, pad_id: int) -> tuple:
    """Build the output row for one sequence, excluding sequence_id."""
    ids = np.full(max_length, pad_id, TOKEN_ID_DTYPE)
    segments = []
    offset = 0
    loss_tokens = 0
    for piece in pieces:
        example, start, length = piece
        n_loss = length - piece.n_free()
        ids[offset : offset + length] = example.ids[start : start + length]
        segments.append(
            (example.doc_id, start, length, len(example.ids), offset, n_loss)
        )
        offset = offset + length
        loss_tokens = loss_tokens + n_loss
    return (
        ids[: offset if offset.bit_count() == 1 else max_length].tobytes(),
        offset,
        loss_tokens,
        segments,
    )


def assign_pools(df: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Return (doc_id, prompt, text) rows with `pool` and `repeats` added, and the pool count."""
    key = xxhash64(*df.columns)
    n_bytes = greatest(
        octet_length("prompt") + octet_length("text"), lit(_MIN_ROW_WEIGHT)
    )
    is_hot_key = (col("load") > pool_bytes) & (col("n_rows") > 1)
    # The rollup finds the largest hot keys and the total size (under the null key) in one pass.
    hot_keys = dict(
        df.select(key.alias("key"), n_bytes.alias("n_bytes"))
        .rollup("key")
        .agg(F.sum("n_bytes").alias("load"), F.count("*").alias("n_rows"))
        .filter(isnull("key") | is_hot_key)
        .select("key", "load")
        .orderBy(desc("load"), "key")
        .take(_HOT_KEY_SPREAD + 1)
    )
    n_pools = -(-(hot_keys.pop(None, None) or 1) // pool_bytes)

    def add_pool_columns(
        subset_df: DataFrame, salt: Column, repeats: Column
    ) -> DataFrame:
        pool = (pmod(key, lit(n_pools)) + salt) % n_pools
        return subset_df.select(
            *df.columns, pool.cast("int").alias("pool"), repeats.alias("repeats")
        )

    unsalted_df = add_pool_columns(df.filter(~key.isin(list(hot_keys))), lit(0), lit(1))
    if not hot_keys:
        return unsalted_df, n_pools
    n_salts = least(
        ceil(n_bytes / pool_bytes * col("count")), "count", lit(_HOT_KEY_SPREAD)
    )
    salted_df = (
        df.filter(key.isin(list(hot_keys)))
        .groupBy(*df.columns)
        .count()
        .withColumn("n_shares", n_salts)
        .withColumn("share", explode(sequence(lit(1), "n_shares")))
    )
    repeats = expr("(count + share - 1) DIV n_shares")
    return (
        unsalted_df.union(add_pool_columns(salted_df, col("share"), repeats)),
        n_pools,
    )


def pack_sequences(
    docs_df: DataFrame,
    tokenizer_file: Path | str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    min_cut: int | None = 8,
    pad_id: int = 0,
    pool_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize (doc_id, text) rows and pack them into training sequences.

    Each example consists of the tokens of `prompt_column` (if given), the tokens of its text, and
    `end_id`. Prompt tokens are excluded from the loss. Examples too large for one sequence are
    split. If no piece fits a sequence's remaining capacity, one is split to fill it, provided that
    adds at least `min_cut` tokens. With `min_cut=None`, examples are split only when necessary.

    Returns sequence_id, ids, n_tokens, n_loss_tokens and segments. `ids` holds little-endian
    32-bit values, padded to `limits.tokens` unless n_tokens is a power of two. Each segment has
    doc_id, start (within the example), length, doc_tokens (the example's length), offset (within
    the sequence) and n_loss (the number of trailing tokens included in the loss). Sequence ids are
    unique but not consecutive.

    Null text is treated as empty and produces only the end id. Every row is an example, even if
    its doc_id is null or duplicated; ties are broken by sorting on the row values. Other columns
    are ignored, and empty input produces no sequences.
    """
    if min(limits) < 1 or (min_cut is not None and min_cut < 1):
        raise ValueError("All limits and min_cut must be at least 1.")
    prompt = tasks.text_or_empty(prompt_column) if prompt_column else lit("")
    input_df = docs_df.select(
        tasks.doc_id(), prompt.alias("prompt"), tasks.text_or_empty()
    )
    pooled_df, n_pools = assign_pools(input_df, pool_bytes)
    get_encoder = tasks.cache_per_worker(
        docs_df.sparkSession, LibraryEncoder, read_tokenizer_file(tokenizer_file)
    )
    schema = tasks.arrow_schema(_SEQUENCE_SCHEMA)
    end_ids = np.array([end_id], TOKEN_ID_DTYPE)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[Example]:
        for batch in tasks.split_batches(tasks.split_batches(batches), "prompt"):
            prompts = get_encoder().encode(batch["prompt"])
            texts = get_encoder().encode(batch["text"])
            metadata = tasks.iter_tuples([batch.select(["pool", "doc_id", "repeats"])])
            for (pool, doc_id, repeats), prompt_ids, text_ids in zip(
                metadata, prompts, texts
            ):
                ids = np.concatenate([prompt_ids, text_ids, end_ids])
                yield from repeat(Example(pool, doc_id, ids, len(prompt_ids)), repeats)

    def iter_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for pool, examples in groupby(encode(batches), attrgetter("pool")):
            # A pool normally fits in one chunk; chunking bounds memory use for oversized pools.
            chunks = tasks.batch_by_weight(
                examples, lambda e: len(e.ids) + _MIN_ROW_WEIGHT, 2 * pool_bytes
            )
            bins = chain.from_iterable(
                fill_bins(chunk, limits, min_cut) for chunk in chunks
            )
            for sequence_id, pieces in zip(count(pool, n_pools), bins):
                yield sequence_id, *_build_sequence_row(pieces, limits.tokens, pad_id)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tasks.batch_by_weight(
            iter_sequences(batches), lambda row: len(row[1]), tasks.BLOCK_SIZE
        ):
            yield tasks.to_record_batch(rows, schema)

    return (
        tasks.repartition_round_robin(pooled_df, "pool", n_pools)
        .sortWithinPartitions("pool", *input_df.columns)
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def explode_segments(sequences_df: DataFrame) -> DataFrame:
    """Return one row per segment with sequence_id, the segment fields and its slice of `ids`."""
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    segment_ids = substring(
        "ids", col("offset") * bytes_per_id + 1, col("length") * bytes_per_id
    )
    return sequences_df.select("sequence_id", inline("segments"), "ids").withColumn(
        "ids", segment_ids
    )
