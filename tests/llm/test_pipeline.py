"""End-to-end tests that run the corpus pipeline's stages in order on synthetic documents."""

import pytest

import corpus_pipeline
from lakeloom.sources.scratch import materialise
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def input_dir(spark, tmp_path):
    """Write synthetic documents: 0-39 clean, 40-59 toxic, 60 a duplicate of 1, 61 a near-duplicate of 2, then edge cases."""
    texts = [
        " ".join(random_text(doc_id, 80) + ["blockhead", "dimwit"] * (doc_id >= 40))
        for doc_id in range(60)
    ]
    texts += [
        texts[1].replace(" ", "\n"),
        f"{texts[2]} more",
        *EDGE_CASE_TEXTS,
        " ".join(random_text("long", 30_000)),
    ]
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    docs_df = make_documents(
        spark, [*rows, rows[5], (None, "no id", None, None)], SCHEMA
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = make_documents(
        spark,
        [(doc_id, int(doc_id >= 40)) for doc_id in range(55)],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, input_dir):
    docs_df, ids_by_stage = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    input_columns = docs_df.columns
    input_rows = set(docs_df.collect())
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns and set(docs_df.collect()) <= input_rows
        docs_df = materialise(stage(spark, docs_df, input_dir))
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        ids_by_stage
    )
    assert non_toxic_ids == [*range(40), *range(60, 70)]
    assert exact_dedup_ids == [
        doc_id for doc_id in non_toxic_ids if doc_id not in (60, 63)
    ]
    assert near_dedup_ids == [doc_id for doc_id in exact_dedup_ids if doc_id != 61]
    assert (
        set(mixed_ids) <= set(near_dedup_ids)
        and max(map(mixed_ids.count, mixed_ids)) == 2
    )
    assert encoded_ids == mixed_ids
    assert to_multiset(corpus_pipeline.run(spark, input_dir)) == to_multiset(docs_df)


def test_empty_input_returns_no_rows(spark, input_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, make_documents(spark, [], SCHEMA), input_dir).collect() == []
        )
