"""Error handling policies and quarantine tables for invalid input records."""

from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from glossmill.sources.keyed_table import KeyedTable
from glossmill.sources.records import (
    POSITION_COLUMNS,
    RecordLayout,
    filter_valid_records,
)


class ErrorPolicy(Enum):
    """How to handle an invalid row: fail, drop it silently, or quarantine it with a reason."""

    FAIL = "fail"
    DROP = "drop"
    QUARANTINE = "quarantine"


class BadInputError(ValueError):
    """Raised when a row is rejected under `ErrorPolicy.FAIL`."""


def get_rejected_records(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return invalid records as (feed, position columns if present, sent_id, reason, line)."""
    line = col("line") if "line" in records.columns else layout.line()
    return records.select(
        lit(layout.name).alias("feed"),
        *(column for column in POSITION_COLUMNS if column in records.columns),
        "sent_id",
        layout.problem().alias("reason"),
        line.alias("line"),
    ).filter(col("reason").isNotNull())


def get_failed_records(
    records: DataFrame, layout: RecordLayout, reason: Column
) -> DataFrame:
    """Like `get_rejected_records`, but using the failure `reason` from a downstream step."""
    return get_rejected_records(
        records, RecordLayout(layout.name, layout.fields, lambda: reason)
    )


def apply_error_policy(
    rejected_df: DataFrame, quarantine_dir: str, policy: ErrorPolicy
) -> None:
    """Apply the policy to rejected rows. Quarantined rows go to `quarantine_dir` as Parquet."""
    if policy is ErrorPolicy.QUARANTINE:
        rejected_df.write.parquet(quarantine_dir)
    elif policy is ErrorPolicy.FAIL:
        sample_row = rejected_df.first()
        if sample_row is not None:
            raise BadInputError(f"Rejected input: {sample_row.asDict()}")


def validate_records(
    records: DataFrame, layout: RecordLayout, quarantine_dir: str, policy: ErrorPolicy
) -> DataFrame:
    """Apply the error policy to invalid records and return the valid ones."""
    apply_error_policy(get_rejected_records(records, layout), quarantine_dir, policy)
    return filter_valid_records(records, layout)


def open_quarantine_table(spark: SparkSession, quarantine_dir: str) -> KeyedTable:
    """Open a persistent table of rejected lines across batches, keyed by position and feed."""
    schema = "feed STRING, batch_id BIGINT, line_no BIGINT, sent_id BIGINT, reason STRING, line STRING"
    return KeyedTable(spark, quarantine_dir, schema, [*POSITION_COLUMNS, "feed"])
