"""The indexes that linking needs, built from an encyclopedia's pages."""

from collections.abc import Callable
from contextvars import Context
from functools import cached_property, wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    greatest,
    instr,
    least,
    lit,
    pmod,
    size,
    split,
    struct,
    substr,
    substring_index,
)

from glossmill.functions import text
from glossmill.linking.redirects import resolve_titles
from glossmill.operators.phrases import MAX_PHRASE_WORDS
from glossmill.plans.concurrency import run_in_parallel
from glossmill.plans.joins import lookup_join
from glossmill.plans.ordering import get_top_n_per_group
from glossmill.plans.rules import collect_rules
from glossmill.plans.workspace import (
    materialize,
    materialize_result,
    scratch_scope,
    write_table,
)
from glossmill.sources.commits import CommitLog
from glossmill.sources.corpus import Corpus

CANDIDATES_PER_NAME = 5

_LINK_PATTERN = r"\[\[([^\[\]]*+)\]\]"

# Links are counted in this many slots of titles, which bounds the broadcast for any encyclopedia.
_TITLE_SLOTS = 2**20


def link_surface(link: Column) -> Column:
    """The shown part of the text between a link's brackets: what follows the first bar, or all."""
    return substr(link, instr(link, "|") + 1)


def _index(build: Callable[["Encyclopedia"], DataFrame]) -> property:
    """Turn a method into a table that is built and stored on first use."""

    @wraps(build)
    def stored(encyclopedia: "Encyclopedia") -> DataFrame:
        return encyclopedia.indexes.get(build.__name__, lambda: build(encyclopedia))

    return property(stored)


class _IndexCache:
    """Named tables that are each built once, also when several threads ask for them."""

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self._spark = spark
        self._log = CommitLog(spark, folder) if folder else None
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._tables:
                # In a context of its own, so that the table outlives the caller's scratch scope.
                self._tables[name] = Context().run(self._store, name, build)
            return self._tables[name]

    def _store(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self._log is None:
            return materialize_result(self._spark, build)
        if done := self._log.find(name):
            return self._spark.read.parquet(f"{done.folder}/rows")
        with scratch_scope(self._spark), self._log.commit(name) as commit:
            return write_table(build(), f"{commit.folder}/rows")


class Encyclopedia:
    """Pages with `[[target|surface]]` links and redirects, and the tables derived from them.

    Each index is computed once, when first needed. With an `index_dir` the indexes are kept there
    and later runs reuse them, so that folder must belong to one version of the pages and lexicon.
    """

    def __init__(
        self, pages: DataFrame, lexicon: DataFrame, index_dir: str | None = None
    ) -> None:
        self.pages = pages
        self.lexicon = lexicon
        self.indexes = _IndexCache(pages.sparkSession, index_dir)

    @classmethod
    def from_corpus(
        cls, corpus: Corpus, index_dir: str | None = None
    ) -> "Encyclopedia":
        """The encyclopedia in a corpus's kb_pages table."""
        return cls(corpus.table("kb_pages"), corpus.table("lexicon"), index_dir)

    def load_for_linking(self) -> None:
        """Build the indexes that linking reads, so that a job fails before it writes anything."""
        run_in_parallel(
            self.pages.sparkSession,
            lambda: self.candidates,
            lambda: self.article_terms,
            lambda: self.neighbours,
        )

    @cached_property
    def _stop_words(self) -> list[str]:
        stop_words = self.lexicon.filter("is_stop").select("word").distinct()
        return sorted({row.word for row in collect_rules(stop_words, "stop words")})

    def is_stop_word(self, word: Column) -> Column:
        """Whether the lexicon marks a lower-cased word as a stop word."""
        return word.isin(self._stop_words)

    def terms(self, body: Column | str) -> Column:
        """A text's lower-cased words other than stop words, repeats included."""
        return F.filter(
            text.lower_each(text.words(body)), lambda word: ~self.is_stop_word(word)
        )

    @property
    def articles(self) -> DataFrame:
        """title and body of the pages that are not redirects; a null body reads as empty."""
        return self.pages.filter(col("redirect_to").isNull()).select(
            "title", coalesce("body", lit("")).alias("body")
        )

    @cached_property
    def n_articles(self) -> int:
        """The number of articles."""
        return self.articles.count()

    @_index
    def titles(self) -> DataFrame:
        """title, article_title, hops and status of every page."""
        return resolve_titles(self.pages)

    def resolve(self, rows: DataFrame, title: str, article: str) -> DataFrame:
        """Add column `article`: the article that column `title` leads to, or null."""
        index = self.titles.select(
            col("title").alias(title), col("article_title").alias(article)
        )
        return lookup_join(rows, index, title, "left")

    @_index
    def links(self) -> DataFrame:
        """Every link: from_title, its surface's name_key, and to_title if the target resolves."""
        link = col("link")
        written = self.articles.select(
            "title", explode(text.find_all("body", _LINK_PATTERN, 1)).alias("link")
        ).select(
            col("title").alias("from_title"),
            substring_index(link, "|", 1).alias("target"),
            text.name_key(link_surface(link)).alias("name_key"),
        )
        return self.resolve(written, "target", "to_title").drop("target")

    @_index
    def edges(self) -> DataFrame:
        """from_title, to_title and n_links of the resolved links between different articles."""
        between_articles = self.links.filter(col("from_title") != col("to_title"))
        return between_articles.groupBy("from_title", "to_title").agg(
            count("*").alias("n_links")
        )

    @_index
    def neighbours(self) -> DataFrame:
        """Each linked pair once, as (title, neighbour) with the better connected one as neighbour.

        A title counts as connected as all titles of its hash slot together. Turned this way, no
        title has more rows than about the square root of (edges x titles per slot), so following
        them from an article that everything links to costs little.
        """

        def slot(title: str) -> Column:
            return pmod(F.hash(title), lit(_TITLE_SLOTS))

        ends = self.edges.select(
            explode(array("from_title", "to_title")).alias("title")
        )
        degrees = broadcast(ends.groupBy(slot("title").alias("slot")).count())
        ranked = self.edges
        for end in ("from", "to"):
            title = f"{end}_title"
            standing = struct("count", col(title).alias("title")).alias(f"{end}_end")
            counted = ranked.withColumn("slot", slot(title)).join(degrees, "slot")
            ranked = counted.select(*ranked.columns, standing)
        return ranked.select(
            least("from_end", "to_end")["title"].alias("title"),
            greatest("from_end", "to_end")["title"].alias("neighbour"),
        ).distinct()

    @_index
    def name_uses(self) -> DataFrame:
        """name_key, title and n_uses: how often links and page titles give an article a name."""
        in_links = self.links.select("name_key", col("to_title").alias("title"))
        in_titles = self.titles.select(
            text.name_key(substring_index("title", "(", 1)), col("article_title")
        )
        words = split("name_key", " ")
        is_usable = (size(words) <= MAX_PHRASE_WORDS) & exists(
            words, lambda word: (word != "") & ~self.is_stop_word(word)
        )
        return (
            in_links.union(in_titles)
            .filter(col("title").isNotNull() & is_usable)
            .groupBy("name_key", "title")
            .agg(count("*").alias("n_uses"))
        )

    def with_prior(self, uses: DataFrame) -> DataFrame:
        """Add to rows of `name_uses` their share of all uses of the name."""
        totals = self.name_uses.groupBy("name_key").agg(
            F.sum("n_uses").alias("all_uses")
        )
        return lookup_join(uses, totals, "name_key").select(
            *uses.columns, (col("n_uses") / col("all_uses")).alias("prior")
        )

    @_index
    def candidates(self) -> DataFrame:
        """The five most used titles of each name_key, with n_uses, candidate_rank and prior."""
        most_used = [desc("n_uses"), "title"]
        return self.with_prior(
            get_top_n_per_group(
                self.name_uses,
                ["name_key"],
                most_used,
                CANDIDATES_PER_NAME,
                "candidate_rank",
            )
        )

    @property
    def names(self) -> DataFrame:
        """Every name_key once, with its most used title."""
        return self.candidates.filter(col("candidate_rank") == 1).select(
            "name_key", "title"
        )

    @_index
    def article_terms(self) -> DataFrame:
        """Every article's title with the array of its distinct terms."""
        return self.articles.select(
            "title", array_distinct(self.terms("body")).alias("terms")
        )

    def facts(self, relations: DataFrame) -> DataFrame:
        """The distinct (subject_title, predicate, object_title) between two different articles."""
        resolved = self.resolve(relations.dropna(), "subject_title", "subject")
        return materialize(
            self.resolve(resolved, "object_title", "object")
            .filter(col("subject") != col("object"))
            .select(
                col("subject").alias("subject_title"),
                "predicate",
                col("object").alias("object_title"),
            )
            .distinct()
        )
