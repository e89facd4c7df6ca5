"""Run user-defined Python annotators over sentences or whole documents.

An annotator is supplied as a zero-argument factory that loads its model and returns the annotation
callable. The factory is called once per task; if it raises, the job fails.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glossmill.plans.ordering import add_row_number

_ROWS_PER_BATCH = 2_000
_SEGMENT_KEY = ("doc_name", "segment_no")


class Sentence(NamedTuple):
    """A sentence record passed to a document annotator. Offsets are relative to the document."""

    sent_id: int
    text: str
    words: list[str]
    begins: list[int]
    ends: list[int]


SentenceAnnotator = Callable[[list[str]], Sequence[str | None]]
DocumentAnnotator = Callable[[str, Iterator[Sentence]], Iterable[Mapping[str, Any]]]


def _batch_to_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    """Convert a batch without nulls to dicts. List columns convert much faster through NumPy."""
    columns = []
    for column in batch.columns:
        values = column.to_numpy(zero_copy_only=False).tolist()
        columns.append(
            [v.tolist() for v in values] if pa.types.is_list(column.type) else values
        )
    column_names = batch.schema.names
    return (dict(zip(column_names, row)) for row in zip(*columns))


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform` as dicts, transferred in Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in _batch_to_dicts(batch))
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(transform_batches, spark_schema)


def annotate_sentences(
    sentences: DataFrame, load_annotator: Callable[[], SentenceAnnotator]
) -> DataFrame:
    """Tag each sentence's `words` and return sent_id, the array `tags`, and `error`.

    If the annotator raises, or does not return one tag or None per token, only that sentence
    fails: its `tags` is null and `error` holds the message.
    """

    def annotate_partition(rows: Iterator[dict]) -> Iterator[dict]:
        annotate = load_annotator()
        for row in rows:
            try:
                tags = [
                    tag if tag is None else str(tag)
                    for tag in annotate(list(row["words"]))
                ]
                if len(tags) != len(row["words"]):
                    raise ValueError(f"{len(tags)} tags for {len(row['words'])} tokens")
                result = {"tags": tags}
            except Exception as error:
                result = {"error": f"{type(error).__name__}: {error}"}
            yield {"sent_id": row["sent_id"], **result}

    schema = "sent_id BIGINT, tags ARRAY<STRING>, error STRING"
    return _map_rows(sentences.select("sent_id", "words"), annotate_partition, schema)


def _annotate_document(
    annotate: DocumentAnnotator, doc_name: str, rows: Iterator[dict]
) -> Iterator[dict]:
    """Lazily pass a document's sentences to the annotator and pair each result with its sent_id."""
    pending_ids: deque[int] = deque()

    def iter_sentences() -> Iterator[Sentence]:
        for row in rows:
            pending_ids.append(row["sent_id"])
            yield Sentence(*(row[field] for field in Sentence._fields))

    sentences = iter_sentences()
    for annotation in annotate(doc_name, sentences):
        if not pending_ids:
            raise ValueError(
                f"The annotator returned more results than sentences of {doc_name}."
            )
        yield {**annotation, "sent_id": pending_ids.popleft(), "doc_name": doc_name}
    if pending_ids or next(sentences, None):
        raise ValueError(
            f"The annotator left sentences of {doc_name} without a result."
        )


def annotate_documents(
    sentences: DataFrame,
    load_annotator: Callable[[], DocumentAnnotator],
    schema: str,
    tasks: int | None = None,
    segment_size: int | None = None,
) -> DataFrame:
    """Annotate whole documents, returning one row per sentence with sent_id, doc_name and `schema`.

    The annotator receives a document's name and an iterator over its sentences in ascending sent_id
    order, and yields one mapping per sentence in that order. Each document is processed by a single
    task, but Spark sorts it on disk and streams it, so memory holds only what the annotator retains.
    If the annotator does not need the whole document, set `segment_size` to split long documents
    into segments of that many sentences, which are processed in parallel.
    """

    def annotate_partition(rows: Iterator[dict]) -> Iterator[dict]:
        annotate = load_annotator()
        for (doc_name, _), segment in groupby(rows, itemgetter(*_SEGMENT_KEY)):
            yield from _annotate_document(annotate, doc_name, segment)

    sentence_rows = sentences.select(
        "doc_name",
        "sent_id",
        "sent_begin",
        col("sent_text").alias("text"),
        "words",
        F.transform("begins", lambda offset: offset + col("sent_begin")).alias(
            "begins"
        ),
        F.transform("ends", lambda offset: offset + col("sent_begin")).alias("ends"),
        lit(1).alias("segment_no"),
    )
    order_cols = ["sent_id", "sent_begin", "text"]
    if segment_size is not None:
        numbered = add_row_number(sentence_rows, ["doc_name"], order_cols, "row_no")
        sentence_rows = numbered.withColumn(
            "segment_no", ceil(col("row_no") / segment_size)
        )
    partitioned = (
        sentence_rows.repartition(*_SEGMENT_KEY)
        if tasks is None
        else sentence_rows.repartition(tasks, *_SEGMENT_KEY)
    )
    ordered = partitioned.sortWithinPartitions(*_SEGMENT_KEY, *order_cols)
    return _map_rows(
        ordered, annotate_partition, f"sent_id BIGINT, doc_name STRING, {schema}"
    )
