"""Test write/read round trips through bit-packed token shards."""

import zlib
from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeloom.errors import UnsafeLocation
from lakeloom.llm import jobs
from lakeloom.llm.bit_packing import bits_for, pack, unpack
from lakeloom.llm.token_store import read_span, read_tokens, write_tokens
from lakeloom.llm.vocabulary import id_array, read_tokenizer
from lakeloom.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    make_documents,
    read_column_by_id,
)
from tests.support import to_multiset

TOKENIZER = "byte_bpe_50k.json"


def reference_token_store(spark, texts, eos_ids):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(spark, TOKENIZER))
    ids = [
        tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + eos_ids
        for doc_id in sorted(texts)
    ]
    return list(
        zip(sorted(texts), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_round_trips_in_little_endian_order(bits):
    for count in (0, 1, 7, 8, 9, 100):
        values = np.random.default_rng(count).integers(
            1 << bits, size=count, dtype=np.uint32
        )
        packed_int = sum(int(value) << bits * i for i, value in enumerate(values))
        assert pack(values, bits) == packed_int.to_bytes(
            (count * bits + 7) // 8, "little"
        )
        assert unpack(pack(values, bits), count, bits).tolist() == values.tolist()


def test_uses_minimum_bit_width_and_rejects_overflow_and_truncation():
    assert list(map(bits_for, (1, 2, 32_000, 32_768, 32_769, 50_257))) == [
        1,
        1,
        15,
        15,
        16,
        16,
    ]
    with pytest.raises(ValueError, match="fit"):
        pack(np.array([8]), 3)
    with pytest.raises(EOFError):
        unpack(b"ab", 2, 9)


@pytest.mark.parametrize(("ending", "bits"), [([], 16), ([100_000], 17)])
def test_documents_and_spans_round_trip_across_shards(spark, tmp_path, ending, bits):
    texts = dict(enumerate(EDGE_CASE_TEXTS + generate_edge_case_texts(), -5))
    store_dir = str(tmp_path / "the tokens")
    docs_df = make_documents(spark, [*texts.items(), (3, texts[3]), (None, "no id")])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(docs_df, store_dir, TOKENIZER, *ending)
    index = spark.read.parquet(f"{store_dir}/index").collect()
    assert len({block.shard for block in index}) == 8 and {
        block.bits for block in index
    } == {bits}

    expected = reference_token_store(spark, texts, ending)
    assert to_multiset(
        read_tokens(spark, store_dir).withColumn("ids", id_array("ids"))
    ) == to_multiset(expected)
    assert to_multiset(
        read_tokens(spark, store_dir, range(90, 170)).drop("ids")
    ) == to_multiset([r[:3] for r in expected[95:175]])
    all_ids = list(chain.from_iterable(row[3] for row in expected))
    for start, stop in (
        (0, 3),
        (1003, 7001),
        (9, 9),
        (len(all_ids) - 5, len(all_ids) + 5),
    ):
        assert read_span(spark, store_dir, start, stop).tolist() == all_ids[start:stop]
    with pytest.raises(UnsafeLocation):
        write_tokens(docs_df, store_dir, TOKENIZER)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(make_documents(spark, []), str(tmp_path), TOKENIZER)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_token_ids(spark, sample_dir):
    rows = reference_token_store(spark, read_column_by_id(sample_dir), [0])
    expected = [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in rows]
    assert to_multiset(jobs.packed_tokens(spark, sample_dir)) == to_multiset(expected)
