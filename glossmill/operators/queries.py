"""Sentence-level annotation queries over a corpus directory. Each takes (spark, corpus_dir)."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.operators import (
    documents,
    entities,
    example_annotators,
    hooks,
    trees,
)
from glossmill.sources.corpus import Corpus
from glossmill.sources.records import SENTENCE_KEY


def assemble_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all well-formed sentence lines in document order, in segments of 1,000."""
    return documents.assemble_documents(Corpus(spark, corpus_dir).sentence_lines())


def document_annotator_hook(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's vocabulary growth, as an example of a document annotator."""
    return hooks.annotate_documents(
        Corpus(spark, corpus_dir).sentences(),
        example_annotators.load_vocabulary_growth,
        example_annotators.VOCABULARY_GROWTH_SCHEMA,
    )


def entity_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return named entity spans with their token positions and document offsets."""
    corpus = Corpus(spark, corpus_dir)
    return entities.extract_entity_spans(corpus.sentences(), corpus.table("gazetteer"))


def resolve_short_names(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Resolve single-token names to full names mentioned earlier in the same document."""
    corpus = Corpus(spark, corpus_dir)
    name_spans = entities.extract_name_spans(
        corpus.sentences(), corpus.table("gazetteer")
    )
    return entities.resolve_short_names(name_spans)


def tree_constituents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return every node of the current parse trees with its parent, depth and token range."""
    nodes = trees.explode_tree_nodes(Corpus(spark, corpus_dir).trees(), SENTENCE_KEY)
    return trees.add_last_token(nodes, SENTENCE_KEY).drop("parent_label")


def constituent_heads(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the head word of every node in the current trees using the corpus's grammar rules."""
    corpus = Corpus(spark, corpus_dir)
    nodes = trees.explode_tree_nodes(corpus.trees(), SENTENCE_KEY)
    with_heads = trees.add_heads(
        trees.add_rules(nodes, corpus.table("grammar_rules")), SENTENCE_KEY
    )
    return with_heads.select(
        "sent_id", "node_no", "label", "head_tok", "head_word", "head_pos"
    )
