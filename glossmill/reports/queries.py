"""Reports on a corpus folder. Each function takes (spark, corpus_dir)."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.operators import dry_run_parser
from glossmill.operators.entities import extract_name_spans
from glossmill.plans.workspace import write_result
from glossmill.reports import (
    audits,
    concordance,
    entities,
    evaluation,
    patterns,
    statistics,
)
from glossmill.sources.corpus import Corpus
from glossmill.sources.records import SENTENCE_KEY


def stage_losses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find sentences dropped between pipeline stages, and orphan rows with no matching sentence."""
    corpus = Corpus(spark, corpus_dir)
    return audits.find_missing_ids(
        corpus.table("sentence_records"),
        corpus.sentences(),
        corpus.chunk_inputs(),
        corpus.trees(),
        corpus.texts(),
    )


def positional_parse_id_drift(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report which parses would get the wrong id if parser output were numbered by position."""
    sentence_records = Corpus(spark, corpus_dir).table("sentence_records")
    return audits.compute_positional_ids(sentence_records, dry_run_parser.MAX_TOKENS)


def repair_drifted_parse_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Match each ingested parse tree to its sentence, even if the tree's id is too low."""
    corpus = Corpus(spark, corpus_dir)
    return audits.repair_tree_ids(corpus.sentences(), corpus.trees())


def audit_token_offsets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find tokens that do not match the sentence text at their offsets."""
    return audits.find_invalid_token_offsets(Corpus(spark, corpus_dir).sentences())


def audit_sentence_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check whether sentence records and document files agree on character offsets."""
    corpus = Corpus(spark, corpus_dir)
    return audits.check_sentence_spans(corpus.sentences(), corpus.texts())


def tagger_parser_confusion(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compare the ingested part-of-speech tags with the parser's tags for the same tokens."""
    corpus = Corpus(spark, corpus_dir)
    return evaluation.compute_tag_confusion(corpus.chunk_inputs(), corpus.trees())


def evaluate_link_candidates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Measure how often the dictionary's candidates include the gold article, and at which rank."""
    corpus = Corpus(spark, corpus_dir)
    encyclopedia = Encyclopedia.from_corpus(corpus)
    return evaluation.score_candidates(corpus.table("gold_sentences"), encyclopedia)


def corpus_profile(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report size, vocabulary and parse coverage by source and month, with subtotals."""
    corpus = Corpus(spark, corpus_dir)
    return statistics.corpus_profile(corpus.sentences(), corpus.trees())


def approx_vocabulary_sizes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Estimate distinct word and bigram counts, for sizing lexicons and models."""
    return statistics.estimate_vocabulary_sizes(Corpus(spark, corpus_dir).sentences())


def approx_sentence_length_quantiles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Estimate sentence length percentiles, for choosing parser limits."""
    return statistics.estimate_length_quantiles(Corpus(spark, corpus_dir).sentences())


def propose_lexicon_entries(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Propose a part-of-speech tag for each corpus word missing from the lexicon."""
    corpus = Corpus(spark, corpus_dir)
    return statistics.lexicon_proposals(corpus.chunk_inputs(), corpus.table("lexicon"))


def grammar_production_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Derive a probabilistic context-free grammar from the current parse trees."""
    return statistics.count_productions(Corpus(spark, corpus_dir).trees())


def entity_pair_dependency_paths(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the dependency path between each pair of named entities in a sentence."""
    corpus = Corpus(spark, corpus_dir)
    return patterns.find_name_pair_paths(
        corpus.sentences(),
        corpus.trees(),
        corpus.table("gazetteer"),
        corpus.table("grammar_rules"),
    )


def search_tree_appositions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find names followed by a comma and a phrase that describes them."""
    return patterns.extract_appositions(Corpus(spark, corpus_dir).trees())
