"""Streaming jobs over the record feeds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    make_interval,
    size,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from glossmill.functions import text
from glossmill.operators.tagging import SentenceTagger, tag_fields
from glossmill.plans.ordering import add_preceding_min, get_latest_per_group
from glossmill.plans.workspace import materialize
from glossmill.sources import records
from glossmill.sources.keyed_table import ID_BUCKET_WIDTH, KeyedTable
from glossmill.sources.quarantine import open_quarantine_table, get_rejected_records
from glossmill.sources.records import POSITION_COLUMNS, SENTENCE_KEY, VERSION_COLUMNS
from glossmill.streaming.base import TableStream

_FACT_KEY = ["id_range", "sent_id"]
_PARTIAL_SUMMARY_KEY = ["doc_name", "id_range"]


class TaggedLines(TableStream):
    """Tag each valid sentence line, deduplicating lines that arrive more than once."""

    schema = "batch_id BIGINT, line_no BIGINT, sent_id BIGINT, pos STRING, ner STRING, lemma STRING"
    key = POSITION_COLUMNS

    def __init__(
        self, spark: SparkSession, output_dir: str, tagger: SentenceTagger
    ) -> None:
        super().__init__(spark, output_dir)
        self.quarantine = open_quarantine_table(spark, f"{output_dir}/quarantine")
        self._tagger = tagger

    def start(
        self, sentence_records: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume tagging a stream of sentence records."""
        return self._start(sentence_records, interval)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.merge(
            get_rejected_records(batch_df, records.SENTENCES).distinct(), label=label
        )
        valid_lines = records.filter_valid_records(
            batch_df, records.SENTENCES
        ).dropDuplicates(POSITION_COLUMNS)
        new_lines = valid_lines.join(
            self.table.matching(batch_df.select(*POSITION_COLUMNS)),
            POSITION_COLUMNS,
            "left_anti",
        )
        tagged_lines = self._tagger.tag(
            new_lines.select(
                *POSITION_COLUMNS,
                "sent_id",
                "doc_name",
                text.items("tokens").alias("words"),
            ),
            POSITION_COLUMNS,
        )
        self.table.merge(
            tagged_lines.select(*POSITION_COLUMNS, "sent_id", *tag_fields()),
            label=label,
        )


class DocumentSummaries(TableStream):
    """Maintain a summary of each document's current sentences.

    A correction can shorten a document or move a sentence out of it, which running totals cannot
    undo. The job therefore stores per-sentence facts and a partial aggregate per document and id
    range. Each micro-batch recomputes only the affected ranges, regardless of document length.
    """

    schema = (
        "doc_name STRING, n_sentences BIGINT, n_tokens BIGINT, first_sent_id BIGINT, "
        "last_sent_id BIGINT, last_written_at TIMESTAMP"
    )
    key = ["doc_name"]

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        fact_schema = (
            "id_range BIGINT, sent_id BIGINT, doc_name STRING, n_tokens INT, written_at TIMESTAMP, "
            "batch_id BIGINT, line_no BIGINT, former_doc_name STRING"
        )
        self._sentences = KeyedTable(
            spark, f"{output_dir}/sentences", fact_schema, _FACT_KEY, bucket_width=1
        )
        partial_summary_schema = f"id_range BIGINT, {self.schema}"
        self._parts = KeyedTable(
            spark, f"{output_dir}/parts", partial_summary_schema, _PARTIAL_SUMMARY_KEY
        )

    def start(
        self, sentence_records: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume summarising a stream of sentence records."""
        facts = records.filter_valid_records(
            sentence_records, records.SENTENCES
        ).select(
            "sent_id",
            "doc_name",
            size(text.items("tokens")).alias("n_tokens"),
            *VERSION_COLUMNS,
        )
        return self._start(facts, interval)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        id_range = expr(f"sent_id DIV {ID_BUCKET_WIDTH}")
        incoming_facts = get_latest_per_group(
            batch_df, SENTENCE_KEY, VERSION_COLUMNS
        ).withColumn("id_range", id_range)
        batch_keys = batch_df.select(id_range.alias("id_range"), "sent_id")
        # Store the previous document name with the sentence so it is available after a failure.
        existing_facts = self._sentences.matching(batch_keys).select(
            "sent_id",
            col("doc_name").alias("former_doc_name"),
            struct(*VERSION_COLUMNS).alias("old"),
        )
        is_newer = col("old").isNull() | (struct(*VERSION_COLUMNS) > col("old"))
        upserts = (
            incoming_facts.join(existing_facts, "sent_id", "left")
            .filter(is_newer)
            .drop("old")
        )
        self._sentences.merge(upserts, label=label)

        range_facts = materialize(
            self._sentences.matching(batch_keys.select("id_range"))
        )
        doc_names = explode(array_compact(array("doc_name", "former_doc_name")))
        batch_facts = range_facts.join(batch_keys, _FACT_KEY, "left_semi")
        affected_keys = materialize(
            batch_facts.select(doc_names.alias("doc_name"), "id_range").distinct()
        )
        sentence_summaries = range_facts.join(
            affected_keys, _PARTIAL_SUMMARY_KEY, "left_semi"
        ).withColumns(
            {
                "n_sentences": lit(1),
                "first_sent_id": col("sent_id"),
                "last_sent_id": col("sent_id"),
                "last_written_at": col("written_at"),
            }
        )
        self._sum_up(self._parts, sentence_summaries, affected_keys, label)
        affected_docs = affected_keys.select("doc_name").distinct()
        self._sum_up(
            self.table, self._parts.matching(affected_docs), affected_docs, label
        )

    @staticmethod
    def _sum_up(
        table: KeyedTable, partials: DataFrame, affected_keys: DataFrame, label: str
    ) -> None:
        """Upsert aggregates for `affected_keys`, deleting keys that have no rows in `partials`."""
        summaries = partials.groupBy(*affected_keys.columns).agg(
            F.sum("n_sentences").alias("n_sentences"),
            F.sum("n_tokens").alias("n_tokens"),
            F.min("first_sent_id").alias("first_sent_id"),
            F.max("last_sent_id").alias("last_sent_id"),
            F.max("last_written_at").alias("last_written_at"),
        )
        table.merge(
            summaries,
            affected_keys.join(partials, affected_keys.columns, "left_anti"),
            label,
        )


class ParseDeadlines(TableStream):
    """Track when each sentence line was first parsed, or flag it as overdue.

    A line is overdue until a parse written within its deadline arrives. Late and out-of-order
    arrivals still update the result.
    """

    schema = "batch_id BIGINT, line_no BIGINT, sent_id BIGINT, parsed_at TIMESTAMP, overdue BOOLEAN"
    key = POSITION_COLUMNS

    def __init__(
        self, spark: SparkSession, output_dir: str, deadline_hours: int = 48
    ) -> None:
        super().__init__(spark, output_dir)
        event_schema = (
            "sent_id BIGINT, is_parse BOOLEAN, "
            "batch_id BIGINT, line_no BIGINT, written_at TIMESTAMP"
        )
        self._events = KeyedTable(
            spark,
            f"{output_dir}/events",
            event_schema,
            ["sent_id", "is_parse", *POSITION_COLUMNS],
            ID_BUCKET_WIDTH,
        )
        self._deadline_hours = deadline_hours

    def start(
        self,
        sentence_records: DataFrame,
        parse_records: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume matching sentence records to parse records."""

        def to_events(df: DataFrame, is_parse: bool) -> DataFrame:
            return df.select(
                "sent_id", lit(is_parse).alias("is_parse"), *VERSION_COLUMNS
            )

        sentence_events = to_events(
            records.filter_valid_records(sentence_records, records.SENTENCES), False
        )
        parse_events = to_events(records.well_formed_trees(parse_records), True)
        return self._start(sentence_events.union(parse_events), interval)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._events.merge(batch_df.distinct(), label=label)
        history = self._events.matching(batch_df.select("sent_id"))
        # In descending time order, the running minimum parse time is the line's next parse.
        descending_order = [desc("written_at"), desc("is_parse"), *POSITION_COLUMNS]
        parse_time = when(col("is_parse"), col("written_at"))
        deadline = col("written_at") + make_interval(hours=lit(self._deadline_hours))
        parsed_at = when(col("next_parse") <= deadline, col("next_parse"))
        line_statuses = (
            add_preceding_min(
                history, SENTENCE_KEY, descending_order, parse_time, "next_parse"
            )
            .filter(~col("is_parse"))
            .select(*POSITION_COLUMNS, "sent_id", parsed_at.alias("parsed_at"))
            .withColumn("overdue", col("parsed_at").isNull())
        )
        self.table.merge(line_statuses, label=label)


class FeedErrorRates(TableStream):
    """Track the rejection rate per feed and UTC day. Streaming state is two counts per group."""

    schema = "feed STRING, day_start TIMESTAMP, n_lines BIGINT, n_rejected BIGINT, error_rate DOUBLE"
    key = ["feed", "day_start"]
    output_mode = "update"

    def start(
        self,
        feeds: Mapping[records.RecordLayout, DataFrame],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the aggregation; `feeds` maps each layout to its stream.

        A stream's partition count is fixed when it first starts, and this state is tiny. On a large
        cluster, read the feeds in a `newSession()` with a low `spark.sql.shuffle.partitions`.
        """
        feed_streams = (
            stream_df.select(
                lit(layout.name).alias("feed"),
                "written_at",
                layout.problem().alias("reason"),
            )
            for layout, stream_df in feeds.items()
        )
        daily_rates = (
            reduce(DataFrame.union, feed_streams)
            .groupBy("feed", window("written_at", "1 day"))
            .agg(count("*").alias("n_lines"), count("reason").alias("n_rejected"))
            .select(
                "feed", col("window.start").alias("day_start"), "n_lines", "n_rejected"
            )
            .withColumn("error_rate", col("n_rejected") / col("n_lines"))
        )
        return self._start(daily_rates, interval)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.merge(batch_df, label=label)
