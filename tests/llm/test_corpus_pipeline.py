"""Test that each pipeline stage drops the expected documents and retains clean ones."""

import corpus_pipeline
from glossmill.plans.workspace import materialize
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_rows_equal, table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = {n: generate_text(n, 80) for n in range(10)}
    texts |= {
        10: generate_text(10, 30_000),
        None: generate_text(11, 9),
        20: None,
        21: "",
        22: "1 2 3",
    }
    texts |= {30: texts[0], 31: f"{texts[1]} more", 32: texts[2].upper()}
    rows = [
        (doc_id, text, "aa" if doc_id != 5 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs = input_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows + rows[3:4])
    )
    expected_ids = [*texts, 3]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(20, 21, 22), (0, 3), (31, 32)]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == input_df.dtypes
        assert_rows_equal(
            docs.select("doc_id", "text"), [(key, texts[key]) for key in expected_ids]
        )

    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    output_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        output_df.filter("start = 0").select("doc_id"), [(key,) for key in expected_ids]
    )
    assert (tmp_path / "documents.parquet").exists()


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
