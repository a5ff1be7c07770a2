"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from lakeloom.llm import bpe, jobs
from lakeloom.llm.batches import lengths_to_offsets
from lakeloom.llm.merges import MergeTable
from lakeloom.llm.vocabulary import PartwiseEncoder, id_array, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    make_documents,
    read_column_by_id,
)
from tests.support import to_multiset

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_encode_and_decode_match_reference_tokenizer(spark, file):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(spark, file))
    rows = [
        *enumerate(EDGE_CASE_TEXTS + generate_edge_case_texts()),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
    ]
    expected_ids = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    encoded_df = bpe.encode(make_documents(spark, rows), file)
    assert to_multiset(encoded_df.select("doc_id", id_array("ids"))) == to_multiset(
        expected_ids
    )
    expected_texts = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    ]
    assert to_multiset(bpe.decode(encoded_df, file)) == to_multiset(expected_texts)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    tokenizer_json = read_tokenizer(spark, BYTES)
    rng = np.random.default_rng(1)
    rows = [
        rng.integers(upper_bound, size=20, dtype=np.uint32)
        for upper_bound in (256, 60_000) * 50
    ]
    decoded = bpe.load_codec(tokenizer_json).decode(
        pa.array([row.tobytes() for row in rows])
    )
    expected = Tokenizer.from_buffer(tokenizer_json).decode_batch(
        [row.tolist() for row in rows], False
    )
    assert decoded.to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=120), min_size=1), st.randoms())
def test_batched_merges_match_sequential_merges(words, rng):
    vocabulary, merges = {"a": 0, "b": 1}, []
    for _ in range(12):
        left = rng.choice(list(vocabulary))
        right = rng.choice(list(vocabulary))
        if left + right not in vocabulary and len(left + right) < 6:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
    symbols = np.array([vocabulary[letter] for letter in "".join(words)])
    tokens, offsets = MergeTable(vocabulary, merges).merge(
        symbols, lengths_to_offsets(list(map(len, words)))
    )
    expected = [
        [token.id for token in BPE(vocabulary, merges).tokenize(word)] for word in words
    ]
    assert [
        word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])
    ] == expected


def test_rejects_tokenizer_that_cannot_encode_words_independently(spark):
    spec = json.loads(read_tokenizer(spark, BYTES))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="independently"):
        PartwiseEncoder(json.dumps(spec).encode())


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(bpe.encode(make_documents(spark, []), WORDS), WORDS).collect() == []
    )


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(spark, WORDS))
    expected = []
    for doc_id, text in read_column_by_id(sample_dir).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert to_multiset(jobs.bpe_round_trip(spark, sample_dir)) == to_multiset(expected)
