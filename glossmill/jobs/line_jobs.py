"""File-based jobs that write one output line per valid input line, preserving duplicates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from glossmill.functions import text
from glossmill.jobs.folders import JobFolders
from glossmill.operators import dependencies, english, hooks
from glossmill.operators.chunking import Chunker, add_rule_chunks
from glossmill.operators.tagging import SentenceTagger, tag_fields
from glossmill.plans.regroup import annotate_with_deduplication
from glossmill.plans.workspace import materialize, drop_scratch_tables
from glossmill.sources import records
from glossmill.sources.quarantine import (
    ErrorPolicy,
    get_failed_records,
    validate_records,
    apply_error_policy,
)
from glossmill.sources.record_files import read_records, write_records

_TAG_ARRAYS = "pos ARRAY<STRING>, ner ARRAY<STRING>, lemma ARRAY<STRING>"


def tag_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tagger: SentenceTagger | Callable[[], hooks.DocumentAnnotator],
    read_tasks: int | None = None,
    tag_tasks: int | None = None,
    policy: ErrorPolicy = ErrorPolicy.QUARANTINE,
    segment_size: int | None = None,
) -> JobFolders:
    """Tag sentence files and write `sent_id, pos, ner, lemma` lines.

    `tagger` is a built-in tagger or a factory for a custom document annotator, which must yield
    the pos, ner and lemma lists for each sentence (see `hooks.annotate_documents`). If
    `segment_size` is set, the annotator processes long documents in parallel, in segments of that
    many sentences.
    """
    folders = JobFolders(output_dir)
    lines = read_records(spark, input_dir, records.SENTENCES, read_tasks)
    sentences = validate_records(lines, records.SENTENCES, folders.quarantine, policy)
    if callable(tagger):
        typed_df = records.to_typed_sentences(sentences)
        tagged_df = hooks.annotate_documents(
            typed_df, tagger, _TAG_ARRAYS, tag_tasks, segment_size
        )
    else:
        tagged_df = annotate_with_deduplication(
            sentences.select("sent_id", "doc_name", "tokens"),
            lambda df, key_cols: tagger.tag(
                df.select(*key_cols, "doc_name", text.items("tokens").alias("words")),
                key_cols,
            ),
            tag_tasks,
        )
    write_records(
        tagged_df.select("sent_id", *tag_fields()), folders.lines, records.TAGS
    )
    return folders


def chunk_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tasks: int | None = None,
    chunker: Chunker | None = None,
    policy: ErrorPolicy = ErrorPolicy.QUARANTINE,
) -> JobFolders:
    """Chunk tagged sentences into `sent_id, chunks` lines, using rules if no `chunker` is given."""
    folders = JobFolders(output_dir)
    lines = read_records(spark, input_dir, records.CHUNK_INPUTS, tasks)
    valid_df = validate_records(lines, records.CHUNK_INPUTS, folders.quarantine, policy)
    tagged_df = records.to_typed_chunk_inputs(valid_df).select(
        "sent_id", "words", "pos"
    )
    chunked_df = (
        annotate_with_deduplication(tagged_df, chunker.chunk)
        if chunker
        else add_rule_chunks(tagged_df)
    )
    write_records(
        chunked_df.withColumn("chunks", text.join_with_spaces("chunks")),
        folders.lines,
        records.CHUNKS,
    )
    return folders


def convert_dependency_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    grammar_rules: DataFrame | None = None,
    tasks: int | None = None,
    policy: ErrorPolicy = ErrorPolicy.QUARANTINE,
) -> JobFolders:
    """Convert parse files to `sent_id, deps` lines; a line without a parse gets empty deps.

    Edges are derived from `grammar_rules`, defaulting to the built-in English grammar. Large inputs
    use more than `tasks` tasks to limit the number of trees per task.
    """

    def convert_trees(df: DataFrame, key_cols: list[str]) -> DataFrame:
        if grammar_rules is None:
            edge_lists = english.typed_edge_lists(df, key_cols, tasks)
        else:
            edge_lists = dependencies.collapsed_edge_lists(
                df, key_cols, grammar_rules, tasks
            )
        return edge_lists.select(
            *key_cols, dependencies.render_edges("edges").alias("deps")
        )

    folders = JobFolders(output_dir)
    # Tree validation is expensive, so read and validate each line once and materialize the result.
    # Each row stores its content in only one column: `parse` if valid, otherwise `line`.
    is_valid = col("reason").isNull()
    parse = col("parse")
    validated_df = materialize(
        read_records(spark, input_dir, records.PARSES)
        .withColumn("reason", records.PARSES.problem())
        .withColumn("line", when(~is_valid, col("line")))
        .withColumn("parse", when(is_valid & records.has_parse(), parse))
    )
    apply_error_policy(
        get_failed_records(validated_df, records.PARSES, col("reason")),
        folders.quarantine,
        policy,
    )
    trees = validated_df.filter(parse.isNotNull()).select("sent_id", "parse")
    unparsed_df = validated_df.filter(is_valid & parse.isNull()).select(
        "sent_id", lit("")
    )
    converted_df = annotate_with_deduplication(trees, convert_trees).union(unparsed_df)
    write_records(converted_df, folders.lines, records.DEPENDENCIES)
    drop_scratch_tables(validated_df)
    return folders
