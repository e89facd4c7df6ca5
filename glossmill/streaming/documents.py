"""Streaming jobs over incoming document files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, window
from pyspark.sql.streaming import StreamingQuery

from glossmill.linking import linker
from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.linking.mentions import ScannedTexts
from glossmill.plans.joins import lookup_join
from glossmill.plans.workspace import materialize
from glossmill.sources.documents import FILE_VERSION_COLUMNS, get_document_texts
from glossmill.streaming.base import TableStream


class LinkedDocuments(TableStream):
    """Upsert the mention list of each document in the manifest when a newer file arrives."""

    schema = "doc_name STRING, path STRING, mentions STRING, n_mentions BIGINT, modified_at TIMESTAMP"
    key = ["doc_name"]

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        manifest: DataFrame,
        encyclopedia: Encyclopedia,
    ) -> None:
        super().__init__(spark, output_dir)
        self._manifest = manifest
        self._encyclopedia = encyclopedia
        encyclopedia.load_for_linking()

    def start(
        self, doc_files: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume entity linking on a stream of (path, content, modified_at)."""
        return self._start(doc_files, interval)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        incoming_texts = get_document_texts(self._manifest, batch_df)
        updated_texts = materialize(
            self.table.newer(incoming_texts, FILE_VERSION_COLUMNS)
        )
        links = linker.links(updated_texts, self._encyclopedia)
        mention_lists = linker.mention_lists(updated_texts.drop("doc_text"), links)
        self.table.merge(
            mention_lists.drop("scored_mentions", "score_sum"), label=label
        )


class WeeklyEntityCounts(TableStream):
    """Count mentions and files per title in seven-day sliding windows, one per UTC midnight.

    Each name resolves to its most frequent title. Each file must arrive only once, because its
    counts are added to the stored totals of its seven windows.
    """

    schema = "window_start TIMESTAMP, title STRING, n_mentions BIGINT, n_files BIGINT"
    key = ["window_start", "title"]

    def __init__(
        self, spark: SparkSession, output_dir: str, encyclopedia: Encyclopedia
    ) -> None:
        super().__init__(spark, output_dir)
        self._names = encyclopedia.names

    def start(
        self, doc_files: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume counting mentions in a stream of (path, content, modified_at)."""
        texts = doc_files.withColumnsRenamed(
            {"path": "doc_name", "content": "doc_text"}
        )
        return self._start(texts, interval)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        sum_exprs = [
            F.sum(column).alias(column) for column in ("n_mentions", "n_files")
        ]
        daily_counts = (
            lookup_join(
                ScannedTexts(batch_df, self._names).mentions(), self._names, "name_key"
            )
            .groupBy("doc_name", "title")
            .agg(count("*").alias("n_mentions"), lit(1).alias("n_files"))
            .join(batch_df.select("doc_name", "modified_at"), "doc_name")
            .groupBy(window("modified_at", "1 day").start.alias("day"), "title")
            .agg(*sum_exprs)
        )
        week_start = window("day", "7 days", "1 day").start.alias("window_start")
        batch_counts = materialize(
            daily_counts.groupBy(week_start, "title").agg(*sum_exprs)
        )
        existing_counts = self.table.matching(batch_counts.select(*self.key))
        self.table.merge(
            batch_counts.unionByName(existing_counts)
            .groupBy(*self.key)
            .agg(*sum_exprs),
            label=label,
        )
