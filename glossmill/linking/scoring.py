"""Score the candidate articles for the names in a document.

Features are computed once per document and distinct article, however often a name is repeated.
Regular-length documents are scored within a single row (see `packed`). A long document's rows are
shuffled by article or term, so no single task has to process the whole document.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    stack,
    struct,
    transform,
    zeroifnull,
)

from glossmill.functions.cases import safe_divide
from glossmill.linking import packed
from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.plans.joins import HotKeys, lookup_join
from glossmill.plans.ordering import get_first_per_group
from glossmill.plans.workspace import materialize

NAME_KEY = ["doc_name", "name_key"]
TITLE_KEY = ["doc_name", "title"]
SCORE_DECIMALS = 9

_COUNT_COLUMNS = ("n_terms", "n_shared", "n_context", "n_connected")


def quantize_score(score: Column | str) -> Column:
    """Round a score so that it does not depend on the order of floating-point operations."""
    return F.round(score, SCORE_DECIMALS)


def select_best_candidates(scored: DataFrame) -> DataFrame:
    """Return the row with the highest `score` per document and name, breaking ties by title."""
    return get_first_per_group(
        scored, NAME_KEY, [quantize_score("score").desc(), "title"]
    )


def mean_score(get_field: Callable[[str], Column] = col) -> Column:
    """Return the default candidate score: the mean of prior, lexical and coherence."""
    return (get_field("prior") + get_field("lexical") + get_field("coherence")) / 3


class JoinBasedEvidence:
    """Join-based features for documents of any length; `candidates` must be materialized."""

    def __init__(
        self, candidates: DataFrame, vocabulary: DataFrame, encyclopedia: Encyclopedia
    ) -> None:
        self.candidates = candidates
        self.encyclopedia = encyclopedia
        self._vocabulary = vocabulary
        self._hot_titles = HotKeys(self.candidates, "title")
        self._hot_documents = HotKeys(self.candidates, "doc_name")

    def _by_title(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return lookup_join(df, lookup_df, "title", hot=self._hot_titles)

    @property
    def _titles(self) -> DataFrame:
        return self.candidates.select(*TITLE_KEY).distinct()

    @property
    def first_choices(self) -> DataFrame:
        """The most frequent candidate for each name."""
        return self.candidates.filter(col("candidate_rank") == 1)

    def lexical(self) -> DataFrame:
        """Compute term overlap (n_terms, n_shared, lexical) per document and candidate article.

        A long document has too many words to replicate to each of its many candidates, so the
        words are exploded and joined on term.
        """
        doc_terms = self._vocabulary.select(
            "doc_name", explode("words").alias("term"), lit(True).alias("present")
        )
        return (
            self._by_title(self._titles, self.encyclopedia.article_terms)
            .select(*TITLE_KEY, explode_outer("terms").alias("term"))
            .join(doc_terms.distinct(), ["doc_name", "term"], "left")
            .groupBy(*TITLE_KEY)
            .agg(count("term").alias("n_terms"), count("present").alias("n_shared"))
            .withColumn("lexical", safe_divide("n_shared", "n_terms"))
        )

    @cached_property
    def connections(self) -> DataFrame:
        """Symmetric (doc_name, title, neighbour) edges between a document's linked candidates.

        Edges come from joining each candidate to its links, avoiding a cross join of the names.
        """
        edges = self._by_title(self._titles, self.encyclopedia.neighbours)
        candidate_titles = self.candidates.select(
            "doc_name", col("title").alias("neighbour")
        )
        doc_edges = edges.join(candidate_titles, ["doc_name", "neighbour"], "left_semi")
        symmetric_pairs = stack(lit(2), "title", "neighbour", "neighbour", "title")
        return materialize(
            doc_edges.select("doc_name", symmetric_pairs.alias("title", "neighbour"))
        )

    def add_coherence(self, df: DataFrame, choices: DataFrame) -> DataFrame:
        """Add n_context, n_connected and coherence to a DataFrame with doc_name and title.

        A document's context is the distinct titles in `choices`, which must be materialized.
        Coherence is the fraction of the other context titles that the title is linked with.
        """
        context = choices.select(*TITLE_KEY).distinct()
        sizes = context.groupBy("doc_name").agg(count("*").alias("context_size"))
        context_edges = self.connections.join(
            context.withColumnRenamed("title", "neighbour"), ["doc_name", "neighbour"]
        )
        counts = (
            context_edges.unionByName(context, allowMissingColumns=True)
            .groupBy(*TITLE_KEY)
            .agg(
                count("neighbour").alias("connected"),
                count_if(col("neighbour").isNull()).alias("in_context"),
            )
        )
        return (
            lookup_join(
                df.join(counts, TITLE_KEY, "left"),
                sizes,
                "doc_name",
                hot=self._hot_documents,
            )
            .select(
                *df.columns,
                (col("context_size") - zeroifnull("in_context")).alias("n_context"),
                zeroifnull("connected").alias("n_connected"),
            )
            .withColumn("coherence", safe_divide("n_connected", "n_context"))
        )

    def coherence(self) -> DataFrame:
        """Compute coherence per document and title, using the top-ranked candidates as context."""
        return self.add_coherence(self._titles, self.first_choices)

    def with_lexical(self) -> DataFrame:
        """Return the candidates with their lexical features."""
        return self.candidates.join(self.lexical(), TITLE_KEY)

    def features(self) -> DataFrame:
        """Return the candidates with their prior, lexical and coherence features."""
        return self.add_coherence(self.with_lexical(), self.first_choices)


class CandidateEvidence:
    """Scoring features for the candidates of each (doc_name, name_key) in `names`.

    `vocabulary` holds each document's lower-cased `words` in any number of rows. Both `vocabulary`
    and `names` must include the document's is_long flag.
    """

    def __init__(
        self, names: DataFrame, vocabulary: DataFrame, encyclopedia: Encyclopedia
    ) -> None:
        distinct_names = names.select(*NAME_KEY, "is_long").distinct()
        hot_keys = HotKeys(names, "name_key")
        self.candidates = materialize(
            lookup_join(
                distinct_names, encyclopedia.candidates, "name_key", hot=hot_keys
            )
        )
        self.encyclopedia = encyclopedia
        self._vocabulary = vocabulary

    @cached_property
    def ordinary(self) -> DataFrame:
        """One row per regular-length document, from `packed.compute_candidate_features`."""
        inputs = (
            df.filter(~col("is_long")) for df in (self.candidates, self._vocabulary)
        )
        return materialize(
            packed.compute_candidate_features(*inputs, self.encyclopedia)
        )

    @cached_property
    def long(self) -> JoinBasedEvidence | None:
        """Join-based features for the long documents, or None if there are none."""
        candidates = self.candidates.filter("is_long")
        if candidates.isEmpty():
            return None
        return JoinBasedEvidence(
            candidates, self._vocabulary.filter("is_long"), self.encyclopedia
        )

    def _with_long(
        self, df: DataFrame, feature_fn: Callable[[JoinBasedEvidence], DataFrame]
    ) -> DataFrame:
        counts = {
            name: col(name).cast("long")
            for name in _COUNT_COLUMNS
            if name in df.columns
        }
        df = df.withColumns(counts)
        return df.union(feature_fn(self.long).select(df.columns)) if self.long else df

    def _per_title(self, candidates: Column | str, *fields: str) -> DataFrame:
        projected = transform(
            candidates, lambda c: struct(*(c[f].alias(f) for f in ("title", *fields)))
        )
        return self.unpack(array_distinct(projected))

    def unpack(self, structs: Column) -> DataFrame:
        """Explode `structs` over `self.ordinary` into rows of doc_name and the struct fields."""
        return self.ordinary.select("doc_name", inline(structs))

    def lexical(self) -> DataFrame:
        """Compute term overlap (n_terms, n_shared, lexical) per document and candidate article."""
        df = self._per_title("candidates", "n_terms", "n_shared", "lexical")
        return self._with_long(df, JoinBasedEvidence.lexical)

    def coherence(self) -> DataFrame:
        """Compute coherence per document and title, using the top-ranked candidates as context."""
        scored = packed.with_coherence(packed.first_choices())
        df = self._per_title(scored, "n_context", "n_connected", "coherence")
        return self._with_long(df, JoinBasedEvidence.coherence)

    def features(self) -> DataFrame:
        """Return the candidates with their prior, lexical and coherence features."""
        df = self.unpack(packed.with_coherence(packed.first_choices()))
        return self._with_long(
            df.drop("title_no", "linked"), JoinBasedEvidence.features
        )
