"""A persistent table of tagged sentences that supports out-of-order upserts."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.functions import text
from glossmill.jobs.folders import JobFolders
from glossmill.operators.word_tags import WordTagger
from glossmill.plans.workspace import materialize, scratch_scope
from glossmill.sources import records
from glossmill.sources.keyed_table import ID_BUCKET_WIDTH, KeyedTable
from glossmill.sources.quarantine import open_quarantine_table, get_rejected_records

_SCHEMA = (
    "sent_id BIGINT, doc_name STRING, tokens STRING, pos STRING, "
    "batch_id BIGINT, line_no BIGINT, written_at TIMESTAMP"
)


class SentenceStore:
    """Stores each sentence's latest version in `sentences` and malformed lines in `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str, tagger: WordTagger) -> None:
        folders = JobFolders(folder)
        self.sentences = KeyedTable(
            spark, folders.table, _SCHEMA, records.SENTENCE_KEY, ID_BUCKET_WIDTH
        )
        self.quarantine = open_quarantine_table(spark, folders.quarantine)
        self._tagger = tagger

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert sentence records, tagging and writing only new sentences and newer versions."""
        self.quarantine.merge(
            get_rejected_records(batch_df, records.SENTENCES).distinct()
        )
        latest_df = records.get_current_sentences(batch_df).select(
            "sent_id", "doc_name", "words", *records.VERSION_COLUMNS
        )
        with scratch_scope(batch_df.sparkSession):
            upserts = materialize(
                self.sentences.newer(materialize(latest_df), records.VERSION_COLUMNS)
            )
            if upserts.isEmpty():
                return
            tagged_df = self._tagger.tag_sentences(upserts, records.SENTENCE_KEY, "pos")
            serialized_cols = {
                "tokens": text.join_with_spaces("words"),
                "pos": text.join_with_spaces("pos"),
            }
            self.sentences.merge(tagged_df.withColumns(serialized_cols).drop("words"))
