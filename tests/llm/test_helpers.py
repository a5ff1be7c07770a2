"""Tests for helpers shared by several operators."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom import session
from lakeloom.llm import corpus, storage
from lakeloom.llm.batches import WordCache, Words, split_batches
from lakeloom.llm.components import connected_components
from lakeloom.operators.frames import create_small_dataframe
from tests.llm.support import make_documents, reference_components, words_of
from tests.support import to_multiset, get_physical_plan


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x1c ", max_size=8)))
def test_word_splitting_matches_reference_across_batch_slices(texts):
    actual = []
    for batch in split_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], size=10
    ):
        words = Words.of(batch["text"])
        actual += pa.LargeListArray.from_arrays(
            words.text_bounds, words.array().cast(pa.string())
        ).to_pylist()
    assert actual == list(map(words_of, texts))


def test_full_cache_still_returns_results_for_every_word():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.utf8_upper(words),
        capacity=5,
    )
    for _ in range(2):
        assert cache(
            pa.array(["ab", "cd", "ab", "ef"], pa.large_binary())
        ).to_pylist() == ["AB", "CD", "AB", "EF"]
    assert cache_misses == ["ab", "cd", "ef", "ef"]


def test_failed_write_removes_temp_file_and_preserves_published_file(tmp_path):
    with storage.publish(f"file:{tmp_path}", "shard") as stream:
        stream.write(b"whole")
    with pytest.raises(ZeroDivisionError), storage.publish(
        f"file:{tmp_path}", "shard"
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "shard": b"whole"
    }


def test_deduplicate_by_id_keeps_one_row_per_id_and_preserves_columns(spark):
    docs_df = make_documents(
        spark, [(1, "a"), (1, "a"), (2, None), (2, "longer"), (None, "b"), (3, None)]
    )
    result_df = corpus.deduplicate_by_id(docs_df)
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(1, "a"), (2, "longer"), (3, None)]
    )


def test_excluded_ids_are_broadcast_only_within_row_limit(spark, monkeypatch):
    docs_df = make_documents(spark, enumerate("abcde"))
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 2)
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for num_excluded, is_broadcast in ((2, True), (3, False)):
            remaining_df = corpus.exclude_documents(
                docs_df, spark.range(num_excluded).toDF("doc_id")
            )
            assert len(remaining_df.collect()) == 5 - num_excluded
            assert ("Broadcast" in get_physical_plan(remaining_df)) == is_broadcast


def test_connected_components_handles_long_chain_and_hub_across_partitions(spark):
    ids = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *zip(ids[:200], ids[1:201]),
        *((ids[-1], node) for node in ids[250:]),
        (ids[220], ids[220]),
    ]
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        )
    assert to_multiset(result_df) == to_multiset(
        [
            pair
            for pair in reference_components(ids, edges).items()
            if pair[0] != pair[1]
        ]
    )
