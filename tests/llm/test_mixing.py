"""Tests for source mixing: per-source targets, exponentially tilted sampling rates, and rounding."""

import math
import random

import pytest

from lakeloom.llm import jobs
from lakeloom.llm.mixing import mix_sources, repeat_documents, source_targets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_column_by_id,
    words_of,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, source string"


def make_corpus():
    rng = random.Random(1)
    texts = [
        ("w " * rng.randrange(1, 200), rng.choice(["hot", "hot", "Z", "é", "", None]))
        for _ in range(400)
    ]
    texts += [(text, "hot") for text in EDGE_CASE_TEXTS] + [
        ("w " * 90_000, "hot"),
        ("a b", "tiny"),
        (None, "void"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def group_by_source(rows):
    return {
        source: [row for row in rows if row.source == source]
        for source in {row.source for row in rows}
    }


def assert_near_targets(rows, max_copies):
    for group in group_by_source(rows).values():
        assert group[0].source_size == sum(row.size for row in group)
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= max_copies
            for row in group
        )


def test_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 100, "c": 400, "d": 490, "e": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 1, "e": 5}
    assert source_targets(sizes, weights, 1.0, 2) == {
        "a": 20,
        "b": 200,
        "c": 390,
        "d": 390,
        "e": 0,
    }
    assert source_targets(sizes, {"a": 1}, 1.0, 2) == dict.fromkeys(sizes, 0) | {
        "a": 20
    }


@pytest.mark.parametrize("tilt", [0, 1])
def test_sampling_rates_are_exponentially_tilted_and_meet_targets(spark, tilt):
    docs_df = make_documents(
        spark, [*make_corpus(), *make_corpus()[:5], (None, "no id", "hot")], SCHEMA
    )
    weights = {"hot": 8, "Z": 2.5, "é": 0.3, None: 1, "tiny": 1, "void": 1, "absent": 9}
    rows = mix_sources(docs_df, weights, scale=0.6, max_copies=3, tilt=tilt).collect()
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [(i, source, len(words_of(t))) for i, t, source in make_corpus()]
    )
    assert_near_targets(rows, 3)
    assert all(row.copies == 1 for row in rows if not row.size)
    for group in group_by_source(rows).values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target, rel=1e-5, abs=1e-5
        )
        slopes = [
            math.log(row.rate) / row.size**tilt
            for row in group
            if row.size and 1e-99 < row.rate < 3
        ]
        assert slopes == pytest.approx(slopes[:1] * len(slopes))


def test_mix_is_independent_of_partitioning_and_repeats_whole_rows(spark):
    docs_df = make_documents(spark, make_corpus(), SCHEMA)
    mix_df = jobs.build_standard_mix(docs_df)
    repartitioned_mix_df = jobs.build_standard_mix(docs_df.repartition(7, "text"))
    assert to_multiset(mix_df.select("doc_id", "copies")) == to_multiset(
        repartitioned_mix_df.select("doc_id", "copies")
    )
    copies = dict(mix_df.select("doc_id", "copies").collect())
    repeated_df = repeat_documents(docs_df, mix_df)
    assert repeated_df.columns == docs_df.columns
    assert to_multiset(repeated_df) == to_multiset(
        [row for row in docs_df.collect() for _ in range(copies[row.doc_id])]
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "￿", "😀", None]
    docs_df = make_documents(
        spark,
        [(doc_id, "w " * 100, source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )
    targets = [row.target for row in sorted(mix_sources(docs_df, (5, 2, 1)).collect())]
    assert targets == [187.5, 75, 37.5] * 2
    with pytest.raises(ValueError, match="sources"):
        mix_sources(docs_df, (1,), max_sources=5)


def test_empty_input_returns_no_rows(spark):
    assert jobs.build_standard_mix(make_documents(spark, [], SCHEMA)).collect() == []


def test_job_samples_one_and_a_half_times_corpus_size(spark, larger_sample_dir):
    rows = jobs.source_mix(spark, larger_sample_dir).collect()
    sizes = {
        doc_id: len(words_of(text))
        for doc_id, text in read_column_by_id(larger_sample_dir).items()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum(
        group[0].target for group in group_by_source(rows).values()
    ) == pytest.approx(1.5 * sum(sizes.values()))
    assert_near_targets(rows, 2)
