"""Pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last only filter `docs`, preserving any extra columns. The first stage drops texts that are null
or contain no letters, and the second drops duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from glossmill.llm import exact_dedup, jaccard_join, language_id
from glossmill.llm.queries import packed_pieces, read_table
from glossmill.plans.workspace import materialize_result, drop_scratch_tables
from glossmill.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which at least half of the words belong to one labelled language."""
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest doc_id."""
    return exact_dedup.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (shingle similarity >= 0.8), keeping the smallest doc_id per cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_result(spark, lambda: stage(spark, docs, sf_dir))
        drop_scratch_tables(docs)
        docs = result
    return docs


if __name__ == "__main__":
    command = argparse.ArgumentParser(description=__doc__)
    command.add_argument("tables", help="the folder with documents.parquet")
    command.add_argument("output", help="the new folder to write")
    options = command.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
