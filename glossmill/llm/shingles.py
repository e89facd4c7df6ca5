"""Build word n-gram (shingle) sets in a single corpus-wide order, most frequent first.

Each shingle is a 58-bit hash. Document frequencies are computed over distinct texts without
exploding to one row per shingle: texts are hash-partitioned into blocks, and each block sends one
packed list of distinct shingles to each counting bucket and receives one byte per shingle in reply.
A passage shared by a third of the corpus is therefore sent only once per block. Shingles that
collide within a bucket are counted together, which can only overestimate their frequency. This may
add a false candidate but never loses a match.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData

from glossmill.llm import tasks

_HASH_BITS = np.uint64(58)
_TAG_BITS = np.uint64(32)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RAREST = np.uint64(63)
_BLOCKS_PER_BUCKET = 2

_COUNT_SCHEMA = "bucket INT, sender INT, tags BINARY, counts BINARY"
_REPLY_SCHEMA = "receiver INT, from_bucket INT, magnitudes BINARY"
_SET_SCHEMA = (
    "node BIGINT, digest BINARY, size BIGINT, signature ARRAY<BIGINT>, shared BINARY"
)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text.

    A text with fewer than `n_words` words produces one shingle, or none if it has no words.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded_words = word_lists.flatten().dictionary_encode()
    vocabulary = encoded_words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_ids = encoded_words.indices.to_numpy()
    is_word = (vocabulary != b"")[word_ids]
    text_idx = np.repeat(np.arange(len(texts)), pc.list_value_length(word_lists))[
        is_word
    ]

    # Zero-pad each text to complete a short text's only shingle and stop shingles spanning texts.
    pad_len = n_words - 1
    lengths = np.bincount(text_idx, minlength=len(texts))
    padded = np.zeros(len(text_idx) + pad_len * (len(texts) + 1), np.uint64)
    padded[np.arange(len(text_idx)) + pad_len * text_idx] = hashes[word_ids[is_word]]
    shingles = np.zeros(len(padded) - pad_len, np.uint64)
    for offset in range(n_words):
        shingles = (
            shingles + padded[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> _TAG_BITS
    shingles >>= np.uint64(64) - _HASH_BITS

    sets = []
    for start, length in zip(np.cumsum(lengths + pad_len) - lengths - pad_len, lengths):
        text_shingles = np.sort(
            shingles[start : start + max(length - pad_len, min(length, 1))]
        )
        sets.append(
            np.concatenate(
                [
                    text_shingles[:1],
                    text_shingles[1:][text_shingles[1:] != text_shingles[:-1]],
                ]
            )
        )
    return sets


def _deduplicate_by_digest(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seen: set[bytes] = set()
    for batch in batches:
        is_new = []
        for digest in batch["digest"].to_pylist():
            is_new.append(digest not in seen)
            seen.add(digest)
        yield batch.filter(pa.array(is_new, pa.bool_()))


class _Block:
    """The shingle sets of a block's deduplicated texts, sorted by digest."""

    def __init__(self, texts: pa.Table, n_words: int, n_buckets: int) -> None:
        distinct_texts = pa.Table.from_batches(
            _deduplicate_by_digest(texts.to_batches())
        ).sort_by("digest")
        self.number = texts["block"][0].as_py()
        self.digests = distinct_texts["digest"].to_pylist()
        self.sets = shingle_sets(distinct_texts["text"].combine_chunks(), n_words)
        self.shingles = np.concatenate(self.sets)
        buckets = (self.shingles >> _TAG_BITS) % np.uint64(n_buckets)
        self.counters = buckets << _TAG_BITS | self.shingles.astype(np.uint32)

    def counts(self) -> Iterator[tuple]:
        """Yield one row per bucket with this block's sorted tags and their document counts."""
        counter_keys, counts = np.unique(self.counters, return_counts=True)
        buckets, starts = np.unique(counter_keys >> _TAG_BITS, return_index=True)
        chunks = (
            np.split(values.astype(np.uint32), starts[1:])
            for values in (counter_keys, counts)
        )
        for bucket, tags, doc_counts in zip(buckets.tolist(), *chunks):
            yield bucket, self.number, tags.tobytes(), doc_counts.tobytes()

    def ordered_sets(self, replies: pa.Table, threshold: Fraction) -> Iterator[tuple]:
        """Yield this block's `ordered_sets` rows using the frequency replies to `counts`."""
        log_frequencies = b"".join(
            replies.sort_by("from_bucket")["magnitudes"].to_pylist()
        )
        _, inverse_idx = np.unique(self.counters, return_inverse=True)
        rarity = _RAREST - np.frombuffer(log_frequencies, np.uint8)[inverse_idx]
        ranked_sets = np.split(
            rarity << _HASH_BITS | self.shingles, np.cumsum([*map(len, self.sets)])
        )
        for text_idx, (digest, shingles) in enumerate(zip(self.digests, ranked_sets)):
            shared = np.sort(shingles[shingles < _RAREST << _HASH_BITS])
            signature = shared[max(ceil(threshold * len(shingles)) - 1, 0) :].view(
                np.int64
            )
            shared_bytes = shared.tobytes() if len(signature) else None
            yield self.number << 32 | text_idx, digest, len(
                shingles
            ), signature, shared_bytes


def _compute_frequency_replies(counts: pa.Table) -> Iterator[tuple]:
    """Sum a bucket's counts by tag and yield ceil(log2(total)) for each block's tags."""
    tags, doc_counts = (
        np.frombuffer(b"".join(counts[name].to_pylist()), np.uint32)
        for name in ("tags", "counts")
    )
    _, inverse_idx = np.unique(tags, return_inverse=True)
    log_frequencies = np.ceil(np.log2(np.bincount(inverse_idx, doc_counts))).astype(
        np.uint8
    )[inverse_idx]
    ends = np.cumsum(pc.binary_length(counts["tags"]).to_numpy() // tags.itemsize)
    for block_id, chunk in zip(
        counts["sender"].to_pylist(), np.split(log_frequencies, ends)
    ):
        yield block_id, counts["bucket"][0].as_py(), chunk.tobytes()


def ordered_sets(
    texts_df: DataFrame, n_blocks: int, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return a `node` id, digest, size, signature and shared for each distinct (digest, text) row.

    `shared` packs the shingles that may also occur in another text, in corpus-wide order. A set
    needs at least `threshold * size` of them to meet the threshold with any other set. `signature`
    is the suffix starting at that position, so the last common shingle of two similar sets appears
    in both signatures. Sets with too few shared shingles get an empty signature and null `shared`.
    """
    n_buckets = ceil(n_blocks / _BLOCKS_PER_BUCKET)
    count_schema, reply_schema, set_schema = map(
        tasks.arrow_schema, (_COUNT_SCHEMA, _REPLY_SCHEMA, _SET_SCHEMA)
    )

    def deduplicate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _deduplicate_by_digest(tasks.split_batches(batches))

    def count_shingles(block: pa.Table) -> pa.Table:
        return pa.table(
            tasks.to_record_batch(
                _Block(block, n_words, n_buckets).counts(), count_schema
            )
        )

    def aggregate_counts(counts: pa.Table) -> pa.Table:
        return pa.table(
            tasks.to_record_batch(_compute_frequency_replies(counts), reply_schema)
        )

    def sort_shingles(block: pa.Table, replies: pa.Table) -> pa.Table:
        sets = _Block(block, n_words, n_buckets).ordered_sets(replies, threshold)
        return pa.table(tasks.to_record_batch(sets, set_schema))

    def repartition_and_group(
        df: DataFrame, partition_col: str, n_partitions: int
    ) -> GroupedData:
        return tasks.repartition_round_robin(df, partition_col, n_partitions).groupBy(
            partition_col
        )

    deduped_df = texts_df.mapInArrow(deduplicate_partition, texts_df.schema)
    # Both passes over the blocks reuse the same shuffle output.
    blocks = repartition_and_group(
        deduped_df.withColumn("block", tasks.hash_partition_id(n_blocks, "digest")),
        "block",
        n_blocks,
    )
    counts_df = blocks.applyInArrow(count_shingles, _COUNT_SCHEMA)
    replies_df = repartition_and_group(counts_df, "bucket", n_buckets).applyInArrow(
        aggregate_counts, _REPLY_SCHEMA
    )
    return blocks.cogroup(
        repartition_and_group(replies_df, "receiver", n_blocks)
    ).applyInArrow(sort_shingles, _SET_SCHEMA)
