"""External parser jobs: a single-pass run, a resumable run and a backfill."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from glossmill.functions import brackets, text
from glossmill.functions.cases import is_true
from glossmill.jobs.folders import JobFolders
from glossmill.operators.external_parser import ParserCommand, add_parses
from glossmill.plans.joins import lookup_join
from glossmill.plans.workspace import materialize, scratch_scope
from glossmill.sources import records
from glossmill.sources.commits import CommitLog
from glossmill.sources.keyed_table import ID_BUCKET_WIDTH, KeyedTable
from glossmill.sources.quarantine import (
    ErrorPolicy,
    get_failed_records,
    apply_error_policy,
)
from glossmill.sources.record_files import read_records, write_records


def _parse_lines(lines: DataFrame, parser: ParserCommand) -> DataFrame:
    """Add a `parse` or `failure` to each token line, materializing so the parser runs only once."""
    parser_input = when(col("sent_id").isNotNull(), col("tokens"))
    return materialize(add_parses(lines, parser, parser_input))


def _get_parse_failures(parsed_df: DataFrame) -> DataFrame:
    reason = when(col("tokens").isNull(), "missing_field").otherwise(col("failure"))
    return get_failed_records(parsed_df, records.TOKENS, reason)


def parse_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    parser: ParserCommand,
    tasks: int | None = None,
    policy: ErrorPolicy = ErrorPolicy.QUARANTINE,
) -> JobFolders:
    """Parse `sent_id, tokens` lines into `sent_id, parse` lines, applying `policy` to failures."""
    folders = JobFolders(output_dir)
    parsed_df = _parse_lines(
        read_records(spark, input_dir, records.TOKENS, tasks), parser
    )
    apply_error_policy(_get_parse_failures(parsed_df), folders.quarantine, policy)
    write_records(
        parsed_df.filter(col("parse").isNotNull()), folders.lines, records.PARSES
    )
    return folders


class ResumableParse:
    """A parsing job that can be interrupted at any point and resumed.

    Input files (batches) are parsed in groups called waves. Each wave atomically commits its
    parses, quarantined lines and batch IDs, so a batch is never partially committed.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, parser: ParserCommand
    ) -> None:
        self.log = CommitLog(spark, output_dir)
        self._parser = parser

    def run(
        self, lines: DataFrame, num_waves: int = 10, stop_after: int | None = None
    ) -> None:
        """Parse the pending batches in `lines`, which has batch_id, sent_id and tokens columns.

        Results are committed in up to `num_waves` waves; `stop_after` limits how many are run.
        """
        pending_batches = materialize(
            lines.select("batch_id")
            .distinct()
            .join(self.finished_batches(), "batch_id", "left_anti")
        )
        quantiles = pending_batches.agg(
            percentile_approx(
                "batch_id", [n / num_waves for n in range(1, num_waves + 1)]
            )
        ).first()[0]
        # Quantiles are approximate, so the last wave is unbounded to cover all remaining batches.
        upper_bounds = [
            col("batch_id") <= quantile for quantile in sorted(set(quantiles or []))
        ]
        bounds = [lit(False), *upper_bounds[:-1], lit(True)] if upper_bounds else []
        for in_earlier_wave, within_bound in list(pairwise(bounds))[:stop_after]:
            # Filtering on a batch_id range lets the scan prune the files of all other waves.
            with scratch_scope(self.log.spark), self.log.commit("wave") as commit:
                wave_df = lookup_join(
                    lines.filter(~in_earlier_wave & within_bound),
                    pending_batches,
                    "batch_id",
                    "left_semi",
                )
                self.write_wave(wave_df, commit.folder)
        if stop_after is None:
            if unfinished := pending_batches.join(
                self.finished_batches(), "batch_id", "left_anti"
            ).first():
                raise RuntimeError(
                    f"The batch {unfinished.batch_id} is unfinished after a full run."
                )

    def write_wave(self, lines: DataFrame, folder: str) -> None:
        """Parse lines and write the results to `folder`; they are visible only once committed."""
        parsed_df = _parse_lines(lines, self._parser)
        parses = parsed_df.filter(col("parse").isNotNull()).select(
            "batch_id", "sent_id", "parse"
        )
        for subfolder, df in (
            ("parses", parses),
            ("quarantine", _get_parse_failures(parsed_df)),
        ):
            writer = df.withColumn("batch", col("batch_id")).write.partitionBy("batch")
            writer.parquet(f"{folder}/{subfolder}")
        parsed_df.select("batch_id").distinct().write.parquet(f"{folder}/batches")

    def finished_batches(self) -> DataFrame:
        """Return the batch_id of every committed batch."""
        return self.log.read("batches", "batch_id BIGINT")

    def parses(self) -> DataFrame:
        """Return batch_id, sent_id and parse from the committed batches."""
        return self.log.read("parses", "batch_id BIGINT, sent_id BIGINT, parse STRING")

    def quarantine(self) -> DataFrame:
        """Return the unparsed lines from committed batches, with their failure reasons."""
        schema = "batch_id BIGINT, sent_id BIGINT, reason STRING, line STRING"
        return self.log.read("quarantine", schema)

    def summary(self) -> DataFrame:
        """Return n_parsed, n_failed, n_rejected and parse_chars for each committed batch.

        Rejected lines were never sent to the parser.
        """
        was_rejected = col("reason").isin("bad_id", "missing_field")
        results = self.parses().unionByName(self.quarantine(), allowMissingColumns=True)
        return results.groupBy("batch_id").agg(
            count("parse").alias("n_parsed"),
            count_if(~was_rejected).alias("n_failed"),
            count_if(was_rejected).alias("n_rejected"),
            zeroifnull(F.sum(length("parse"))).alias("parse_chars"),
        )


def parse_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the parse table, keyed by sentence."""
    schema = "sent_id BIGINT, parse STRING"
    return KeyedTable(spark, folder, schema, records.SENTENCE_KEY, ID_BUCKET_WIDTH)


def backfill_parses(
    store: KeyedTable,
    sentences: DataFrame,
    parser: ParserCommand,
    quarantine_dir: str,
    policy: ErrorPolicy = ErrorPolicy.QUARANTINE,
) -> DataFrame:
    """Parse only the sentences with no stored tree matching their tokens, and upsert the results.

    Orphaned trees are deleted, and a sentence that fails again is stored with a null parse.
    Returns all stored rows with an `action` column: kept, replaced, inserted or failed.
    """
    has_sentence = col("words").isNotNull()
    mismatched_df = materialize(
        sentences.select("sent_id", "words")
        .join(store.read(), "sent_id", "full")
        .filter(~is_true(brackets.matches_tokens("parse", "words")))
        .select(
            "sent_id",
            when(has_sentence, text.join_with_spaces("words")).alias("tokens"),
            col("parse").isNotNull().alias("had_tree"),
        )
    )
    parsed_df = _parse_lines(mismatched_df.filter(col("tokens").isNotNull()), parser)
    apply_error_policy(_get_parse_failures(parsed_df), quarantine_dir, policy)
    store.merge(
        parsed_df.select("sent_id", "parse"),
        mismatched_df.filter(col("tokens").isNull()),
    )

    action = (
        when(col("parse").isNull(), "failed")
        .when(col("had_tree"), "replaced")
        .otherwise("inserted")
    )
    actions = parsed_df.select("sent_id", action.alias("action"))
    return store.read().join(actions, "sent_id", "left").fillna("kept", ["action"])
