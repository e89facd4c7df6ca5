"""Shared source reader and base class for the streaming jobs.

Data can arrive months late and must still be processed, so no job uses a watermark. History is
stored in Parquet tables rather than in executor state, which would grow without bound.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from glossmill.plans.workspace import create_scratch_folder, scratch_scope
from glossmill.sources.corpus import SCHEMAS
from glossmill.sources.keyed_table import KeyedTable


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the schema of the corpus table `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_increment is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    return reader.parquet(input_dir)


class TableStream(ABC):
    """A streaming job that merges each micro-batch into `table` exactly once.

    The checkpoint and tables are stored together in `output_dir`. Each commit is labelled with its
    micro-batch id, so a micro-batch that Spark replays after a failure is detected and skipped.
    """

    schema: str
    key: list[str]
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.table = KeyedTable(spark, f"{output_dir}/table", self.schema, self.key)

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Merge a micro-batch under the commit `label`: helper tables first, `table` last."""

    def _start(self, stream_df: DataFrame, interval: str | None) -> StreamingQuery:
        """Process available data and stop, or keep running at an `interval` such as "1 minute"."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .trigger(**trigger)
            .foreachBatch(self._process)
            .start()
        )

    def _process(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        label = f"increment-{micro_batch_id}"
        with scratch_scope(self.spark):
            # Stage the micro-batch once so it can be reused and is planned like a regular table.
            staging_dir = f"{create_scratch_folder(self.spark)}/increment"
            batch_df.write.parquet(staging_dir)
            if not self.table.has_merged(label):
                self.apply(
                    self.spark.read.schema(batch_df.schema).parquet(staging_dir), label
                )
