"""Test token counts against the sentencepiece library."""

import pytest
from sentencepiece import SentencePieceProcessor

from lakeloom.llm import jobs, token_counts
from lakeloom.llm.token_counts import TokenCounter, count_tokens
from lakeloom.llm.vocabulary import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    make_documents,
    read_column_by_id,
)
from tests.support import to_multiset

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(spark):
    return SentencePieceProcessor(model_proto=read_tokenizer(spark, MODEL))


def reference_token_counts(tokenizer, rows, limit):
    counts = (
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    )
    return [(*row, row[2] > limit) for row in counts]


@pytest.mark.parametrize(("chunk", "lookback"), [(192, 24), (7, 1), (16, 16)])
def test_counts_are_independent_of_chunk_boundaries(spark, library, chunk, lookback):
    texts = generate_edge_case_texts()
    counter = TokenCounter(read_tokenizer(spark, MODEL), chunk, lookback)
    assert counter.count(texts).tolist() == list(map(len, library.encode(texts)))


def test_counts_unchanged_after_transition_cache_eviction(spark, library, monkeypatch):
    monkeypatch.setattr(token_counts, "_MOST_TRANSITIONS", 1)
    counter = TokenCounter(read_tokenizer(spark, MODEL))
    texts = generate_edge_case_texts()[:9]
    assert [counter.count([text])[0] for text in texts] == list(
        map(len, library.encode(texts))
    )


def test_counts_edge_case_rows(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "two words"),
        (1, "two words"),
        (9, "long text " * 200_000),
    ]
    assert to_multiset(
        count_tokens(make_documents(spark, rows), MODEL, limit=2)
    ) == to_multiset(reference_token_counts(library, rows, 2))
    assert count_tokens(make_documents(spark, []), MODEL).collect() == []


def test_job_matches_sentencepiece_counts(spark, library, sample_dir):
    expected = reference_token_counts(
        library, read_column_by_id(sample_dir).items(), 4096
    )
    assert to_multiset(jobs.token_counts(spark, sample_dir)) == to_multiset(expected)
