"""End-to-end tests for the file-based jobs. The malformed input lines are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from glossmill.jobs import line_jobs
from tests.support import (
    assert_rows_equal,
    read_lines,
    make_sentence_fields,
    table,
    write_lines,
)


def make_sentence_line(sent_id, tokens, doc_name="d", begin=0):
    return "\t".join([str(sent_id), doc_name, *make_sentence_fields(tokens, begin)])


def test_custom_tagger_receives_whole_documents_in_order_with_absolute_offsets(
    spark, tmp_path
):
    def load_tagger():
        return lambda doc_name, sentences: (
            {
                "pos": [f"{doc_name}{n}"],
                "ner": [None],
                "lemma": [f"{s.begins[0]}:{s.ends[0]}"],
            }
            for n, s in enumerate(sentences)
        )

    input_dir = write_lines(
        tmp_path / "in",
        [make_sentence_line(10, "ten", begin=40), make_sentence_line(7, "No", "e", 5)],
        [
            make_sentence_line(2_000_000_000, "z"),
            make_sentence_line(2, "b"),
            make_sentence_line(-2_000_000_000, "a"),
        ],
    )
    output_dirs = line_jobs.tag_files(
        spark, input_dir, str(tmp_path / "out"), load_tagger, tag_tasks=2
    )
    assert read_lines(output_dirs.lines) == [
        "-2000000000\td0\tnull\t0:1",
        "10\td2\tnull\t40:43",
        "2\td1\tnull\t0:1",
        "2000000000\td3\tnull\t0:1",
        "7\te0\tnull\t5:7",
    ]


def test_chunking_writes_once_and_never_overwrites(spark, tmp_path):
    lines = [
        "1\tthe cat sat on\t0 4:7 8 12 15\tDT NN VBD IN DT",
        "2\t\t\t",
        "3\ta b\t0 1\tDT",
    ]
    input_dir = write_lines(tmp_path / "in", lines)
    output_dirs = line_jobs.chunk_files(
        spark, input_dir, str(tmp_path / "out"), tasks=2
    )
    with pytest.raises(AnalysisException, match="already exists"):
        line_jobs.chunk_files(spark, input_dir, output_dirs.root)
    assert read_lines(output_dirs.lines) == ["1\tB-NP I-NP B-VP B-PP", "2\t"]
    assert spark.read.parquet(output_dirs.quarantine).first().reason == "misaligned"


def test_dependency_conversion_keeps_ids_without_a_parse(spark, small_corpus, tmp_path):
    lines = [
        "1\t(S1 (S (NP (DT The) (NN cat)) (VP (VBD sat) (PP (IN On) (NP (NN a|b))))))",
        "1\t(S1 (NP (SYM |)))",
        "2",
        "3\t ",
        "5\t(S1 (NP (NN x))",
    ]
    output_dirs = line_jobs.convert_dependency_files(
        spark,
        write_lines(tmp_path / "in", lines),
        str(tmp_path),
        small_corpus.table("grammar_rules"),
    )
    expected = [
        "1\t0 root 1",
        "1\t2 det 1|3 nsubj 2|0 root 3|3 prep-on 5",
        "2\t",
        "3\t",
    ]
    assert read_lines(output_dirs.lines) == expected
    assert_rows_equal(
        spark.read.parquet(output_dirs.quarantine).select("sent_id", "reason"),
        [(5, "bad_tree")],
    )
