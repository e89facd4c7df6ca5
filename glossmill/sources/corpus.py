"""Schemas and readers for the Parquet tables in a corpus folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from glossmill.functions import text
from glossmill.sources import documents, records
from glossmill.sources.filesystem import FileSystem
from glossmill.sources.quarantine import get_rejected_records

_INGESTION_METADATA_SCHEMA = "batch_id BIGINT, line_no BIGINT, written_at TIMESTAMP"

SCHEMAS = {
    "sentence_records": (
        "sent_id BIGINT, doc_name STRING, tokens STRING, token_offsets STRING, sent_span STRING, "
        f"sent_text STRING, {_INGESTION_METADATA_SCHEMA}"
    ),
    "chunk_inputs": (
        f"sent_id BIGINT, tokens STRING, token_offsets STRING, pos_tags STRING, {_INGESTION_METADATA_SCHEMA}"
    ),
    "parse_records": f"sent_id BIGINT, parse STRING, {_INGESTION_METADATA_SCHEMA}",
    "feature_sentences": "sent_id BIGINT, doc_name STRING, tokens STRING, parse STRING",
    "documents": "doc_id BIGINT, text STRING",
    "doc_manifest": "doc_name STRING, path STRING, manifest_file STRING",
    "doc_files": "path STRING, content STRING, modified_at TIMESTAMP",
    "kb_pages": (
        "page_id BIGINT, title STRING, redirect_to STRING, body STRING, created_at TIMESTAMP"
    ),
    "kb_relations": "subject_title STRING, predicate STRING, object_title STRING",
    "gazetteer": "phrase STRING, entity_type STRING",
    "gold_sentences": (
        "gold_id BIGINT, passage_id BIGINT, is_test BOOLEAN, "
        "tokens ARRAY<STRUCT<word STRING, pos STRING, lemma STRING, ner STRING, chunk STRING>>, "
        "links ARRAY<STRUCT<first_tok INT, last_tok INT, title STRING>>"
    ),
    "lexicon": "word STRING, pos STRING, lemma STRING, freq BIGINT, is_stop BOOLEAN",
    "suffix_rules": "priority BIGINT, suffix STRING, pos STRING, replacement STRING",
    "time_patterns": "priority BIGINT, pattern STRING, time_type STRING",
    "grammar_rules": (
        "parent_label STRING, child_label STRING, head_rank INT, from_right BOOLEAN, "
        "relation STRING"
    ),
}


def _union_with_precedence(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
    fallback_only = fallback.join(preferred.hint("merge"), "sent_id", "left_anti")
    return preferred.unionByName(fallback_only, allowMissingColumns=True)


@dataclass(frozen=True)
class Corpus:
    """A folder with one `<name>.parquet` per table in `SCHEMAS`; unused tables may be absent."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table without validation or deduplication."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def optional_table(self, name: str) -> DataFrame:
        """Read a raw table, or return an empty DataFrame if it does not exist."""
        paths = FileSystem(self.spark).glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def sentence_lines(self) -> DataFrame:
        """Return all valid sentence records, typed, including duplicates and older versions."""
        raw_records = self.table("sentence_records")
        return records.to_typed_sentences(
            records.filter_valid_records(raw_records, records.SENTENCES)
        )

    def sentences(self) -> DataFrame:
        """Return the current version of each sentence."""
        return records.get_current_sentences(self.table("sentence_records"))

    def chunk_inputs(self) -> DataFrame:
        """Return the current POS-tagged version of each sentence."""
        return records.get_current_chunk_inputs(self.table("chunk_inputs"))

    def trees(self) -> DataFrame:
        """Return the current parse tree of each sentence."""
        return records.get_current_trees(self.table("parse_records"))

    def pooled_sentences(self) -> DataFrame:
        """Union valid feature sentences, which have no span, with current ones for other ids."""
        feature_sentences = records.filter_valid_records(
            self.optional_table("feature_sentences"), records.FEATURES
        )
        current = self.sentences().select(
            "sent_id", "doc_name", "words", "sent_begin", "sent_end"
        )
        words = text.items("tokens").alias("words")
        return _union_with_precedence(
            feature_sentences.select("sent_id", "doc_name", words), current
        )

    def rejected_pooled_sentences(self) -> DataFrame:
        """Return malformed sentence records and feature sentences with their rejection reasons."""
        rejected_features = get_rejected_records(
            self.optional_table("feature_sentences"), records.FEATURES
        )
        rejected_sentences = get_rejected_records(
            self.table("sentence_records"), records.SENTENCES
        )
        return rejected_sentences.unionByName(
            rejected_features, allowMissingColumns=True
        )

    def pooled_trees(self) -> DataFrame:
        """Union well-formed feature sentence parses with the current trees for other ids."""
        feature_trees = records.well_formed_trees(
            self.optional_table("feature_sentences")
        )
        return _union_with_precedence(
            feature_trees.select("sent_id", "parse"),
            self.trees().select("sent_id", "parse"),
        )

    def texts(self) -> DataFrame:
        """Return doc_name and doc_text for each manifest document that has a readable file."""
        return documents.get_document_texts(
            self.table("doc_manifest"), self.table("doc_files")
        )
