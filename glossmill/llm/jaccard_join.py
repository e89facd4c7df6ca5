"""An exact join of documents by the Jaccard similarity of their word n-gram sets.

1. Identical texts become one node, whose shingle set is ordered by corpus frequency.
2. Two similar sets share a signature shingle. Each such shingle has one leader node, and a set is
   assigned to the candidate groups of its shingles' leaders: usually one, however long the text.
3. Each candidate group is self-joined using a prefix tree. A large group is hash-partitioned into
   slices of bounded size, twice with different seeds, which connects a cluster of near-duplicates
   in linear time. Members left outside the group's largest component are then compared with the
   whole group, tile by tile.
4. Connected components are computed from the edges. No task emits more edges than it has sets.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from glossmill.llm import tasks
from glossmill.llm.keepers import deduplicate_groups, text_digest
from glossmill.llm.set_trie import SetTrie, Wanted, spanning_links
from glossmill.llm.shingles import ordered_sets
from glossmill.plans.components import find_connected_components
from glossmill.plans.joins import (
    HotKeys,
    unsalted_lookup_join,
    lookup_join,
    salted_join,
)
from glossmill.plans.ordering import get_first_per_group
from glossmill.plans.workspace import materialize, materialize_result

_TILE_KEY = ["leader", "row", "column"]
_ROWS_PER_BATCH = 2**16
_SLICE_SHINGLES = 2**21
_BYTES_PER_ROW = 64
_HOT_KEY_ROWS = 32
_MAX_HOT_KEYS = 100_000


def _hash_partition_id(n_partitions_col: str, *seed: Column | str) -> Column:
    return pmod(xxhash64("node", *seed), col(n_partitions_col))


def _explode_partition_ids(n_partitions_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(n_partitions_col) - 1))


def _map_tiles(
    tiles: DataFrame,
    columns: list[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each tile's (elements, size, *columns) rows, in deterministic order."""
    schema = tasks.arrow_schema(ddl)

    def iter_results(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = tasks.iter_tuples(tasks.split_batches(batches, "shared"))
        for _, tile in groupby(rows, itemgetter(0, 1, 2)):
            yield from func(
                [(np.frombuffer(row[3], np.uint64), *row[4:]) for row in tile]
            )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tasks.batch_by_weight(
            iter_results(batches), lambda _: 1, _ROWS_PER_BATCH
        ):
            yield tasks.to_record_batch(chunk, schema)

    return (
        tiles.select(*_TILE_KEY, "shared", "size", *columns)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, columns[0])
        .mapInArrow(map_partition, ddl)
    )


class _JaccardJoin:
    """The materialized stages of one Jaccard similarity join."""

    def __init__(
        self, docs: DataFrame, n_words: int, threshold: float, slice_sets: int
    ) -> None:
        if n_words < 1 or slice_sets < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n_words and slice_sets must be positive, and threshold in (0, 1]."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._slice_sets = slice_sets
        text = tasks.text_or_empty()
        digest = text_digest().alias("digest")
        self.rows = materialize(
            docs.select(tasks.doc_id(), digest, octet_length(text).alias("n_bytes"))
        )
        self.copies = materialize(
            self.rows.groupBy("digest", "n_bytes").agg(
                count("*").alias("n_rows"), F.min("doc_id").alias("first_id")
            )
        )
        weight = col("n_bytes") + _BYTES_PER_ROW
        n_blocks = tasks.estimate_num_partitions(self.copies, weight, tasks.BLOCK_SIZE)
        texts = self._without_floods(docs.select(tasks.doc_id(), digest, text))
        self._sets = materialize(
            ordered_sets(texts, n_blocks, n_words, self._threshold)
        )
        self._members = materialize_result(docs.sparkSession, self._circles)

    def _without_floods(self, texts: DataFrame) -> DataFrame:
        """Return digest and text, with the most frequent texts deduplicated up front.

        Other duplicates are removed when their block is read, but a hot key would overfill a block.
        """
        hot_digests = materialize(
            self.copies.filter(col("n_rows") > _HOT_KEY_ROWS)
            .orderBy(desc(col("n_rows") * col("n_bytes")), "digest")
            .limit(_MAX_HOT_KEYS)
        )
        return (
            texts.join(broadcast(hot_digests), "digest", "left")
            .filter(col("n_rows").isNull() | col("doc_id").eqNullSafe(col("first_id")))
            .select("digest", "text")
        )

    def _n_slices(self) -> Column:
        weight = greatest("size", lit(_SLICE_SHINGLES // self._slice_sets))
        return ceil(F.sum(weight) / _SLICE_SHINGLES)

    def _circles(self) -> DataFrame:
        """Return leader, node, size and n_slices for members of non-singleton candidate groups."""
        numerator, denominator = self._threshold.as_integer_ratio()
        size = col("size")
        # `reach` is an upper bound on the overlap of two sets if this is their last shared shingle.
        entries = self._sets.select("node", size, posexplode("signature")).select(
            "node",
            size,
            col("col").alias("shingle"),
            expr(
                f"(size * {numerator} + {denominator - 1}) DIV {denominator} + pos"
            ).alias("reach"),
        )

        def can_meet_threshold(other_size: Column) -> Column:
            return (
                col("reach") * (numerator + denominator)
                >= (size + other_size) * numerator
            )

        # The smaller set of a pair needs the higher `reach`; only entries with that can be leaders.
        leaders = materialize(
            entries.groupBy("shingle")
            .agg(
                F.min(when(can_meet_threshold(size), col("node"))).alias("leader"),
                F.min(when(can_meet_threshold(size), size)).alias("least_size"),
                count("*").alias("n_sets"),
            )
            .filter(col("leader").isNotNull() & (col("n_sets") > 1))
        )
        members = materialize(
            salted_join(
                entries, leaders, "shingle", hot=HotKeys(leaders, "shingle", "n_sets")
            )
            .filter((size >= col("least_size")) & can_meet_threshold(col("least_size")))
            .select("leader", "node", size)
            .distinct()
        )
        groups = members.groupBy("leader").agg(
            count("*").alias("n_sets"), self._n_slices().alias("n_slices")
        )
        return lookup_join(
            members, groups.filter(col("n_sets") > 1).drop("n_sets"), "leader"
        )

    def _with_sets(self, members: DataFrame) -> DataFrame:
        shingle_sets = self._sets.filter(col("shared").isNotNull()).select(
            "node", "shared"
        )
        return unsalted_lookup_join(shingle_sets, members, "node")

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return edges, as label pairs, that connect the similar sets within each tile."""
        find_edges = partial(spanning_links, threshold=self._threshold)
        return _map_tiles(tiles, ["label"], find_edges, "one BIGINT, other BIGINT")

    def _slices(self) -> DataFrame:
        n_passes = least("n_slices", lit(2))
        return (
            self._with_sets(self._members)
            .withColumn("n_deals", n_passes)
            .withColumn("row", _explode_partition_ids("n_deals"))
            .withColumns(
                {"column": _hash_partition_id("n_slices", "row"), "label": col("node")}
            )
        )

    def _remaining_tiles(self, components: DataFrame) -> DataFrame | None:
        """Build tiles pairing each sliced group with its members outside its largest component."""
        sliced = self._members.filter(col("n_slices") > 1)
        if sliced.isEmpty():
            return None
        labelled = materialize(_add_component_labels(sliced, components))
        hot_keys = HotKeys(labelled, "leader")
        sizes = labelled.groupBy("leader", col("label").alias("main")).count()
        largest = get_first_per_group(sizes, ["leader"], [desc("count"), "main"]).drop(
            "count"
        )
        joined = lookup_join(labelled, largest, "leader", hot=hot_keys)
        is_outside = col("label") != col("main")
        unresolved = materialize(
            joined.filter(is_outside)
            .groupBy("leader")
            .agg(self._n_slices().alias("n_rows"))
        )
        if unresolved.isEmpty():
            return None
        members = self._with_sets(
            materialize(lookup_join(joined, unresolved, "leader", hot=hot_keys))
        )
        left = members.select(
            "*", _explode_partition_ids("n_rows"), _hash_partition_id("n_slices")
        )
        right = members.filter(is_outside).select(
            "*", _hash_partition_id("n_rows"), _explode_partition_ids("n_slices")
        )
        return left.union(right).toDF(*members.columns, "row", "column")

    def link_counts(self) -> DataFrame:
        """Count, as n_similar, the rows with a different but similar text for each linked node."""
        threshold = self._threshold

        def count_similar(rows: list[tuple]) -> Iterator[tuple[int, int]]:
            trie = SetTrie(threshold)
            build_rows = [row for row in rows if row[-1]]
            for elements, size, *_ in build_rows:
                trie.insert(elements, size)
            for elements, size, node, _, groups, leader, is_build_side in rows:
                matches = () if is_build_side else trie.search(elements, size, Wanted())
                # A pair may share several candidate groups; count it only in the first.
                yield node, sum(
                    n_rows
                    for other_node, n_rows, other_groups in (
                        build_rows[i][2:5] for i in matches
                    )
                    if other_node != node and min({*groups} & {*other_groups}) == leader
                )

        row_counts = self.copies.join(self._sets, "digest").select("node", "n_rows")
        node_groups = self._members.groupBy("node").agg(
            collect_list("leader").alias("circles")
        )
        enriched = node_groups.join(row_counts, "node").join(self._members, "node")
        members = self._with_sets(materialize(enriched))
        own_slice = _hash_partition_id("n_slices")
        all_slices = _explode_partition_ids("n_slices")
        tiles = (
            members.select("*", all_slices, own_slice, lit(True))
            .union(members.select("*", own_slice, all_slices, lit(False)))
            .toDF(*members.columns, "row", "column", "is_host")
        )
        columns = ["node", "n_rows", "circles", "leader", "is_host"]
        counts = _map_tiles(tiles, columns, count_similar, "node BIGINT, n BIGINT")
        return counts.groupBy("node").agg(F.sum("n").alias("n_similar"))

    def texts(self) -> DataFrame:
        """Return node, digest, size and component `label` for each distinct text."""
        components = find_connected_components(
            self._links(self._slices()), "one", "other"
        )
        tiles = self._remaining_tiles(components)
        if tiles is not None:
            components = find_connected_components(
                self._links(tiles).union(components), "one", "other"
            )
        return _add_component_labels(
            self._sets.select("node", "digest", "size"), components
        )


def _add_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return unsalted_lookup_join(nodes, components, "node", "left").select(
        *nodes.columns, coalesce("component", "node").alias("label")
    )


def _assign_components(
    docs: DataFrame, *join_args, count_links: bool = False
) -> DataFrame:
    """Materialize each row's doc_id, digest, size, component `label` and optionally n_links."""

    def build() -> DataFrame:
        join = _JaccardJoin(docs, *join_args)
        texts = join.texts()
        if count_links:
            n_links = when(col("size") > 0, col("n_rows") - 1 + zeroifnull("n_similar"))
            texts = (
                texts.join(join.link_counts(), "node", "left")
                .join(join.copies, "digest")
                .select(*texts.columns, zeroifnull(n_links).alias("n_links"))
            )
        hot_keys = HotKeys(join.copies, "digest", "n_rows")
        return salted_join(
            join.rows.drop("n_bytes"), texts.drop("node"), "digest", hot=hot_keys
        )

    return materialize_result(docs.sparkSession, build)


def _get_multi_row_components(rows: DataFrame) -> DataFrame:
    """Return label, keep_id and n_members for each component with more than one row."""
    return materialize(
        rows.filter(col("size") > 0)
        .groupBy("label")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )


def find_similar_components(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    slice_sets: int = 128,
    count_links: bool = False,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size for each (doc_id, text) row.

    Text is split on ASCII whitespace, with A-Z lower-cased. Its shingles are its distinct n-grams
    of `n_words` words; a shorter text forms a single shingle. Two rows are linked if their Jaccard
    similarity is at least `threshold`, and component_id is the smallest doc_id in the connected
    component. Candidates are never sampled or capped: `slice_sets` bounds the sets per prefix tree
    without affecting the result. `count_links` adds n_links, the number of directly linked rows.
    This visits every pair without emitting it, which takes quadratic time in a cluster of distinct
    near-duplicates.

    A text that is null or has no words matches nothing, and texts are never truncated. Every row is
    returned, even with a duplicate or null doc_id; component_id is null if all of the component's
    IDs are null. Other columns are ignored. Empty input gives empty output.
    """
    rows = _assign_components(
        docs, n_words, threshold, slice_sets, count_links=count_links
    )
    components = _get_multi_row_components(rows)
    is_singleton = col("n_members").isNull()
    return lookup_join(
        rows, components, "label", "left", HotKeys(components, "label", "n_members")
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_singleton, col("doc_id"))
        .otherwise(col("keep_id"))
        .alias("component_id"),
        coalesce("n_members", lit(1)).alias("component_size"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8, slice_sets: int = 128
) -> DataFrame:
    """Keep one row with the smallest doc_id, unchanged, per `find_similar_components` component."""
    rows = _assign_components(docs, n_words, threshold, slice_sets)
    texts = rows.groupBy("label", "digest").agg(count("*").alias("n_rows"))
    groups = lookup_join(texts, _get_multi_row_components(rows), "label").select(
        "digest", "n_rows", col("label").alias("group_key"), "keep_id"
    )
    return deduplicate_groups(docs, {"digest": text_digest()}, materialize(groups))
