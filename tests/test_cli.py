"""End-to-end CLI tests, from raw text to dependencies and entity links."""

import pytest

from glossmill import cli
from tests.support import read_lines, write_lines


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_dependencies_command_reads_parse_output(run, tmp_path):
    run(
        "parse",
        write_lines(tmp_path / "in", ["1\tHi !"]),
        tmp_path / "parses",
        "--errors",
        "fail",
    )
    run("dependencies", tmp_path / "parses" / "lines", tmp_path / "deps", "--tasks", 2)
    assert read_lines(tmp_path / "deps" / "lines") == ["1\t0 root 1|1 dep 2"]


def test_parse_batches_is_idempotent(run, tmp_path):
    write_lines(tmp_path / "in" / "batch_id=7", ["1\tHi !"])
    for _ in range(2):
        run("parse-batches", tmp_path / "in", tmp_path / "out")
    assert len(list(tmp_path.glob("out/*/parses/batch=7"))) == 1


def test_jobs_use_trained_models(run, small_corpus, tmp_path):
    model_args = ["--models", tmp_path / "models"]
    corpus_args = ["--corpus", small_corpus.folder]
    run("train", small_corpus.folder, tmp_path / "models")

    sentences_dir = write_lines(
        tmp_path / "sentences", ["1\td\tHe said\t0:2 3:7\t0 7\tHe said"] * 2
    )
    run("tag", sentences_dir, tmp_path / "tags", *corpus_args, *model_args)
    assert read_lines(tmp_path / "tags" / "lines") == ["1\tPRP VBD\tO O\the say"] * 2

    tagged_dir = write_lines(
        tmp_path / "tagged", ["1\tHe said\t0 3\tPRP VBD", "2\t\t\t"]
    )
    run("chunk", tagged_dir, tmp_path / "chunks", *model_args)
    assert read_lines(tmp_path / "chunks" / "lines") == ["1\tB-NP B-VP", "2\t"]

    (tmp_path / "story").write_text("Nothing to link.")
    manifests_dir = write_lines(tmp_path / "manifests", ["d\tstory"])
    run(
        "link",
        manifests_dir,
        tmp_path / "links",
        "--documents",
        tmp_path,
        *corpus_args,
        *model_args
    )
    assert read_lines(tmp_path / "links" / "lines") == ["d\t"]
