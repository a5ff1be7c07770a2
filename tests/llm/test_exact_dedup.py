"""Tests for exact deduplication within a batch, across restarts, and under hash collisions."""

import hashlib
import re
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from lakeloom.llm import jobs
from lakeloom.llm.exact_dedup import DedupStream, exact_duplicate_groups
from lakeloom.llm.expected import EXACT_DUPLICATES_SQL
from lakeloom.session import clone_session
from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_sql, make_documents
from tests.support import to_multiset


def reference_dedup(texts):
    texts = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in texts.items()
    }
    groups = {
        doc_id: [other_id for other_id in texts if texts[other_id] == text]
        for doc_id, text in texts.items()
    }
    return [
        (
            doc_id,
            min(group),
            len(group),
            doc_id == min(group),
            hashlib.sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, group in groups.items()
    ]


@pytest.fixture
def stream(tmp_path):
    return DedupStream(str(tmp_path / "the source"), str(tmp_path / "the state"))


def write_stream_batch(spark, stream, texts):
    make_documents(spark, texts.items()).coalesce(1).write.parquet(
        stream.source, mode="append"
    )


def test_duplicate_groups_match_reference(spark):
    long_text = "word " * 400_000
    variants = ["a b", "a \t\n b", "a\x0bb", "a\n b", " a b", "a b", "A b"]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS * 2, *variants, long_text, long_text, long_text + "!"], -3
        )
    )
    docs_df = make_documents(spark, [*texts.items(), (0, texts[0]), (None, "a b")])
    assert to_multiset(exact_duplicate_groups(docs_df)) == to_multiset(
        reference_dedup(texts)
    )


def test_state_persists_across_sessions_and_crashes(
    spark, tmp_path, stream, monkeypatch
):
    first_batch = {5: "old", 6: "other", 9: "old"}
    second_batch = {1: "old", 7: "new", 8: "new"}
    write_stream_batch(spark, stream, first_batch)
    stream.advance(spark)
    write_stream_batch(spark, stream, second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        original_method = DedupStream._judge
        patch.setattr(
            DedupStream, "_judge", lambda *args: original_method(*args) or 1 / 0
        )
        stream.advance(spark)
    stream.advance(clone_session(spark))
    assert to_multiset(stream.groups(spark)) == to_multiset(
        reference_dedup(first_batch | second_batch)
    )
    first_ids = dict(stream.verdicts(spark).select("doc_id", "first_id").collect())
    assert first_ids == {5: 5, 6: 6, 9: 5, 1: 5, 7: 7, 8: 7}
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "the state/state/offsets/1").read_text()
    )


def test_hash_collisions_do_not_drop_documents(spark, stream):
    first_batch = {1: "abc", 2: "xyz", 3: "abc", 4: "ab"}
    second_batch = {5: "xyz", 6: "abc", 7: "cd"}
    write_stream_batch(spark, stream, first_batch)
    write_stream_batch(spark, stream, second_batch)
    replace(
        stream, files_per_batch=1, digest=lambda text: length(text).cast("string")
    ).advance(spark)
    assert to_multiset(stream.groups(spark).drop("digest")) == to_multiset(
        [row[:4] for row in reference_dedup(first_batch | second_batch)]
    )


def test_redelivered_document_counts_once_and_edited_document_counts_as_new(
    spark, stream
):
    for texts in (
        {1: "same", 2: "same", 3: "draft", 4: None, None: "same"},
        {2: "same", 3: "edited", 5: ""},
    ):
        write_stream_batch(spark, stream, texts)
        stream.advance(spark)
    expected = [(1, 1, 2), (2, 1, 2), (3, 3, 1), (3, 3, 1), (4, 4, 2), (5, 4, 2)]
    assert to_multiset(
        stream.groups(spark).select("doc_id", "keep_id", "group_size")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, larger_sample_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, larger_sample_dir),
        larger_sample_dir,
        EXACT_DUPLICATES_SQL,
    )
