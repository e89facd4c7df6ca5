"""Candidate features for regular-length documents, packed into one row per document.

A single-block document has a bounded number of candidates, so they fit into an array. Documents
are hashed into groups and cogrouped with articles, so an article's terms and links are shuffled
once per group that needs them rather than once per document. All later steps are row-local.
"""

from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from glossmill.functions import arrays, text
from glossmill.functions.cases import safe_divide
from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.plans.portions import count_portions

_SLICES_PER_GROUP = 4
_CANDIDATE_FIELDS = ["name_key", "title", "n_uses", "candidate_rank", "prior"]
_COUNT_FIELDS = dict.fromkeys(["at", "title_no", "n_terms", "n_shared"], pa.int32())
_FEATURES_TYPE = pa.list_(pa.struct({**_COUNT_FIELDS, "linked": pa.list_(pa.int32())}))


def _compute_group_features(documents: pa.Table, articles: pa.Table) -> pa.Table:
    """Compute term overlap and link features for the candidates of one document group.

    In each `measures` entry, `at` is the index into `candidates`, `title_no` is the index among the
    document's distinct titles, and `linked` lists the title_no of titles linked in either direction.
    """
    refs_by_title = defaultdict(list)
    features = [[] for _ in range(len(documents))]
    for words, candidates, doc_features in zip(
        documents["words"], documents["candidates"], features
    ):
        titles = candidates.values.field("title").to_pylist()
        vocabulary = set(words.as_py().split())
        title_index = {
            title: (title_no, [])
            for title_no, title in enumerate(dict.fromkeys(titles))
        }
        for candidate_idx, title in enumerate(titles):
            refs_by_title[title].append(
                (candidate_idx, vocabulary, title_index, doc_features)
            )
    for row in zip(articles["title"], articles["terms"], articles["neighbours"]):
        title, terms, neighbours = (value.as_py() for value in row)
        terms = set(terms.split())
        neighbours = set(neighbours or ())
        for candidate_idx, vocabulary, title_index, doc_features in refs_by_title[
            title
        ]:
            title_no, linked = title_index[title]
            for neighbour_no, backlinks in map(
                title_index.get, title_index.keys() & neighbours
            ):
                linked.append(neighbour_no)
                backlinks.append(title_no)
            doc_features.append(
                (candidate_idx, title_no, len(terms), len(terms & vocabulary), linked)
            )
    doc_candidates = documents.select(["doc_name", "candidates"])
    return doc_candidates.append_column("measures", pa.array(features, _FEATURES_TYPE))


def compute_candidate_features(
    candidates: DataFrame, vocabulary: DataFrame, encyclopedia: Encyclopedia
) -> DataFrame:
    """Return doc_name and a `candidates` array with lexical features, title_no and `linked`."""
    n_groups = count_portions(vocabulary) // _SLICES_PER_GROUP + 1
    group = pmod(xxhash64("doc_name"), lit(n_groups)).alias("group")
    words = vocabulary.select(
        group, "doc_name", text.join_with_spaces("words").alias("words")
    )
    documents = (
        candidates.select(
            group, "doc_name", struct(*_CANDIDATE_FIELDS).alias("candidate")
        )
        .unionByName(words, allowMissingColumns=True)
        .repartition("group")
        .groupBy("group", "doc_name")
        .agg(
            collect_list("candidate").alias("candidates"),
            text.join_with_spaces(collect_list("words")).alias("words"),
        )
    )
    terms = encyclopedia.article_terms.select(
        "title", text.join_with_spaces("terms").alias("terms")
    )
    neighbours = encyclopedia.neighbours.groupBy("title").agg(
        collect_list("neighbour").alias("neighbours")
    )
    groups_by_title = candidates.groupBy("title").agg(
        collect_set(group).alias("groups")
    )
    articles = (
        groups_by_title.join(terms.hint("merge"), "title")
        .join(neighbours.hint("merge"), "title", "left")
        .select(explode("groups").alias("group"), "title", "terms", "neighbours")
    )

    def enrich_candidate(features: Column) -> Column:
        candidate = get("candidates", features.at)
        return struct(
            *(candidate[name].alias(name) for name in _CANDIDATE_FIELDS),
            *(
                features[name].alias(name)
                for name in ("title_no", "n_terms", "n_shared")
            ),
            safe_divide(features.n_shared, features.n_terms).alias("lexical"),
            array_distinct(features.linked).alias("linked"),
        )

    schema = StructType([documents.schema[name] for name in ("doc_name", "candidates")])
    return (
        documents.groupBy("group")
        .cogroup(articles.groupBy("group"))
        .applyInArrow(
            _compute_group_features,
            schema.add("measures", from_arrow_type(_FEATURES_TYPE)),
        )
        .select("doc_name", transform("measures", enrich_candidate).alias("candidates"))
    )


def first_choices() -> Column:
    """Filter a document's `candidates` to the most frequent candidate for each name."""
    return F.filter("candidates", lambda candidate: candidate.candidate_rank == 1)


def select_titles(choices: Column) -> Column:
    """Project each struct in `choices` to its title and title_no fields."""
    return transform(
        choices, lambda c: struct(c.title.alias("title"), c.title_no.alias("title_no"))
    )


def with_coherence(choices: Column) -> Column:
    """Add n_context, n_connected and coherence to `candidates`, using `choices` as the context."""

    def add_fields(context: Column, candidate: Column) -> Column:
        n_context = size(context) - array_contains(context, candidate.title_no).cast(
            "int"
        )
        n_connected = size(array_intersect(context, candidate.linked))
        return (
            candidate.withField("n_context", n_context)
            .withField("n_connected", n_connected)
            .withField("coherence", safe_divide(n_connected, n_context))
        )

    return arrays.bind(
        array_distinct(choices.title_no),
        lambda context: transform(
            "candidates", lambda candidate: add_fields(context, candidate)
        ),
    )


def best_per_name(
    candidates: Column | str, score: Callable[[Column], Column]
) -> Column:
    """Return the top-scoring candidate per name, sorted by name_key, breaking ties by title."""

    def with_sort_key(candidate: Column) -> Column:
        return struct(
            candidate.name_key.alias("name_key"),
            (-score(candidate)).alias("shortfall"),
            candidate.title.alias("title"),
            candidate.alias("candidate"),
        )

    def keep_first_per_name(previous: Column, entry: Column, _: Column) -> Column:
        return when(~entry.name_key.eqNullSafe(previous.name_key), entry.candidate)

    sorted_candidates = sort_array(transform(candidates, with_sort_key))
    return array_compact(
        arrays.map_with_neighbours(sorted_candidates, keep_first_per_name)
    )
