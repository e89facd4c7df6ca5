"""Entity linking queries over a corpus directory. Each function takes (spark, corpus_dir).

Persisted results are written to `output_dir`, or to a scratch directory if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossmill.linking import graph, names, terms
from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.linking.mentions import ScannedTexts
from glossmill.linking.scoring import CandidateEvidence
from glossmill.plans.joins import lookup_join
from glossmill.plans.workspace import materialize, write_result
from glossmill.sources.corpus import Corpus


def _encyclopedia(spark: SparkSession, corpus_dir: str) -> Encyclopedia:
    return Encyclopedia.from_corpus(Corpus(spark, corpus_dir))


def resolve_redirects(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the title index, mapping pages to articles and flagging cyclic or broken redirects."""
    return write_result(_encyclopedia(spark, corpus_dir).titles, output_dir)


def page_link_graph(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edge list of the article link graph, with redirects resolved."""
    return write_result(_encyclopedia(spark, corpus_dir).edges, output_dir)


def anchor_dictionary(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dictionary mapping names to all candidate articles, with prior probabilities."""
    encyclopedia = _encyclopedia(spark, corpus_dir)
    return write_result(encyclopedia.with_prior(encyclopedia.name_uses), output_dir)


def anchor_link_probability(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each name's link probability, which separates entity names from common phrases."""
    return names.compute_link_probabilities(_encyclopedia(spark, corpus_dir))


def page_term_index(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the index of each article's top 20 terms by TF-IDF."""
    return write_result(terms.top_terms(_encyclopedia(spark, corpus_dir)), output_dir)


def title_relatedness(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute the relatedness of each pair of linked articles from their shared incoming links."""
    return graph.compute_relatedness(_encyclopedia(spark, corpus_dir))


def approx_related_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find pairs of articles, linked or not, that share at least half of their incoming links."""
    return graph.find_related_articles(_encyclopedia(spark, corpus_dir).edges)


def article_pagerank(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each article's PageRank in the link graph, a name-independent prior."""
    return graph.pagerank(_encyclopedia(spark, corpus_dir))


def namesake_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster articles that are connected by shared names, directly or transitively."""
    return names.namesake_clusters(_encyclopedia(spark, corpus_dir))


def detect_mentions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find non-overlapping mentions of dictionary names in each document, longest match first."""
    corpus = Corpus(spark, corpus_dir)
    scanned = ScannedTexts(corpus.texts(), Encyclopedia.from_corpus(corpus).names)
    return scanned.mentions().drop("is_long")


def mention_candidates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return up to five candidate articles per mention, ranked by prior probability."""
    corpus = Corpus(spark, corpus_dir)
    encyclopedia = Encyclopedia.from_corpus(corpus)
    mentions = ScannedTexts(corpus.texts(), encyclopedia.names).mentions()
    return lookup_join(mentions, encyclopedia.candidates, "name_key").select(
        "doc_name", "char_begin", "candidate_rank", "name_key", "title", "prior"
    )


def similar_name_candidates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find candidates for unknown capitalised words at edit distance 1 from a dictionary name."""
    corpus = Corpus(spark, corpus_dir)
    return names.find_similar_names(corpus.texts(), Encyclopedia.from_corpus(corpus))
