"""Tests for user-defined annotators."""

import uuid

import pytest
from pyspark.errors import PythonException
from glossmill.operators import hooks
from glossmill.sources import records
from tests.support import assert_rows_equal, make_sentence_record, table


@pytest.fixture
def sentences(spark):
    samples = [(10, "a", "fine words"), (2, "a", "explode"), (3, "b", "one too many")]
    input_rows = [make_sentence_record(*sample, (1, sample[0])) for sample in samples]
    return records.get_current_sentences(table(spark, "sentence_records", input_rows))


def test_model_load_error_fails_job(sentences):
    def load_annotator():
        raise OSError("model file is missing")

    with pytest.raises(PythonException, match="model file is missing"):
        hooks.annotate_sentences(sentences, load_annotator).collect()


def test_document_annotator_loads_once_per_task_and_supports_lookahead(sentences):
    def load_annotator():
        instance_id = uuid.uuid4().hex

        def annotate(_doc_name, document):
            sent_ids = [sentence.sent_id for sentence in document]
            return [{"instance": instance_id, "ids": sent_ids}] * len(sent_ids)

        return annotate

    schema = "instance STRING, ids ARRAY<BIGINT>"
    rows = hooks.annotate_documents(
        sentences, load_annotator, schema, tasks=1
    ).collect()
    assert {row.sent_id: row.ids for row in rows} == {2: [2, 10], 10: [2, 10], 3: [3]}
    assert len({row.instance for row in rows}) == 1


def test_document_annotator_must_return_result_for_every_sentence(sentences):
    with pytest.raises(PythonException, match="without a result"):
        hooks.annotate_documents(sentences, lambda: lambda *_: [], "x INT", 1).collect()


def test_long_documents_can_be_annotated_in_segments(spark):
    def load_annotator():
        return lambda _, document: ({"place": n} for n, _ in enumerate(document))

    input_rows = [make_sentence_record(n * 10, "d", "a", (1, n)) for n in range(7)]
    sentences_df = records.get_current_sentences(
        table(spark, "sentence_records", input_rows)
    )
    annotated_df = hooks.annotate_documents(
        sentences_df, load_annotator, "place INT", segment_size=3
    )
    assert_rows_equal(annotated_df, [(n * 10, "d", n % 3) for n in range(7)])
