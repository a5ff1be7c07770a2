"""Tests for the Jaccard similarity join, using brute-force all-pairs comparison as the reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakeloom.llm import jaccard_join, jobs
from lakeloom.llm.expected import NEAR_DUPLICATES_SQL
from lakeloom.llm.jaccard_join import near_duplicate_groups, shingle_sets
from lakeloom.llm.jaccard_tiles import SetTile
from lakeloom.llm.tasks import map_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    random_text,
    reference_components,
)
from tests.support import to_multiset


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_dedup(texts, width, threshold_percent):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = combinations(sets.items(), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_components(sets, edges)
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root, degrees[doc_id])
        for doc_id, root in roots.items()
    ]


def make_near_duplicates(rng, words, num_copies, edit_limit):
    """Return the text plus edited, truncated copies, each derived from an earlier one so similarities vary widely."""
    copies = [words]
    for _ in range(num_copies):
        copy = rng.choice(copies)[rng.randrange(4) :]
        for _ in range(rng.randrange(edit_limit)):
            copy[rng.randrange(len(copy))] = rng.choice("uvwxyz")
        copies.append(copy)
    return list(map(" ".join, copies))


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of shingle sets in each tile that the join compares."""
    sizes = []

    def map_groups_spy(tiles_df, keys, *args):
        sizes.extend(row["count"] for row in tiles_df.groupBy(*keys).count().collect())
        return map_groups(tiles_df, keys, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    return sizes


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(4, 85, 1_000_000), (5, 80, 2_000), (1, 100, 600)]
)
def test_duplicate_groups_match_brute_force(spark, width, percent, block):
    rng = random.Random(width)
    texts = (
        EDGE_CASE_TEXTS * 2
        + ["Two Words", "two\twords", "É", "é"]
        + make_near_duplicates(rng, random_text(0, 80), 150, 4)
    )
    for seed in range(1, 20):
        texts += make_near_duplicates(rng, random_text(seed, 20 + 7 * seed), 5, 3)
        texts += [" ".join(random_text("footer", 60) + random_text(-seed, seed))]
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    docs_df = make_documents(
        spark, [*texts.items(), *list(texts.items())[20:30], (None, "one")]
    )
    result_df = near_duplicate_groups(
        docs_df, width, percent / 100, block, count_links=True
    )
    assert to_multiset(result_df) == to_multiset(reference_dedup(texts, width, percent))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short_text = random_text(1, 20)
    long_text = random_text(2, 60_000)
    texts = [
        short_text,
        short_text[:17],
        short_text[4:],
        long_text,
        long_text[:-9],
        long_text[:40_000] + random_text(3, 20_000),
    ]
    groups_df = near_duplicate_groups(
        make_documents(spark, enumerate(map(" ".join, texts))), 1, 0.85
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


def test_skewed_group_of_short_texts_is_split_across_tiles_without_all_pairs_comparison(
    spark, tile_sizes
):
    texts = [
        " ".join([*random_text(1, 40), f"ending{doc_id}"]) for doc_id in range(1600)
    ]
    groups_df = near_duplicate_groups(make_documents(spark, enumerate(texts)))
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        [(doc_id, 0) for doc_id in range(len(texts))]
    )
    assert max(tile_sizes) < len(texts) / 3
    assert sum(tile_sizes) < 3 * len(texts)


def test_oversized_sets_are_not_replicated_for_empty_blocks(spark, tile_sizes):
    long_text = random_text(1, 5000)
    docs_df = make_documents(
        spark, enumerate(map(" ".join, [long_text, long_text[:-1] + ["other"]]))
    )
    assert [
        row.component_id
        for row in near_duplicate_groups(docs_df, block_shingles=300).collect()
    ] == [0, 0]
    assert sum(tile_sizes) <= 8


def test_signatures_give_overlap_upper_bounds_and_prune_unrelated_texts():
    texts = make_near_duplicates(random.Random(1), random_text(1, 300), 30, 9) + [
        " ".join(random_text(2, 300))
    ]
    tile = SetTile(shingle_sets(pa.array(texts), 4), Fraction(4, 5))
    candidates = np.arange(len(texts))
    exact_overlaps = [len(shingles(texts[0], 4) & shingles(text, 4)) for text in texts]
    assert tile.overlaps(0, candidates).tolist() == exact_overlaps
    assert (tile.overlap_bounds(0, candidates) >= exact_overlaps).all()
    assert tile.overlap_bounds(0, candidates)[-1] < 150


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, larger_sample_dir):
    assert_matches_sql(
        jobs.near_duplicates(spark, larger_sample_dir),
        larger_sample_dir,
        NEAR_DUPLICATES_SQL,
    )
