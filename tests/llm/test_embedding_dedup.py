"""Tests for the embedding range join, using brute-force all-pairs comparison as the reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lakeloom.llm import jobs
from lakeloom.llm.embedding_dedup import near_duplicate_vectors
from lakeloom.llm.expected import EMBEDDING_DUPLICATES_SQL
from tests.llm.support import assert_matches_sql, make_documents, reference_components
from tests.support import to_multiset

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0, -0.0],
    [1.0, None, 1.0],
    [1.0, float("nan"), 1.0],
    [float("inf"), 1.0, 1.0],
]


def reference_dedup(vectors, threshold):
    normalized = {
        vec_id: np.array(v) / np.linalg.norm(v)
        for vec_id, v in vectors.items()
        if v not in INVALID_EMBEDDINGS
    }
    pairs = combinations(normalized.items(), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if len(a) == len(b) and a @ b >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in reference_components(vectors, edges).items()
    ]


@pytest.mark.parametrize(
    ("size", "threshold", "block"), [(3, 0.99, 10), (6, 0.9, 25), (3, -0.2, 4096)]
)
def test_degrees_and_components_match_brute_force(spark, size, threshold, block):
    rng = np.random.default_rng(size)
    scattered = rng.normal(size=(300, size))
    clustered = 1 + rng.normal(scale=0.1, size=(150, size))
    vectors = [
        *scattered.tolist(),
        *clustered.tolist(),
        *scattered[:9].tolist() * 3,
        *INVALID_EMBEDDINGS * 2,
        [1.0] * 9,
        [2.0] * 8 + [2.1],
    ]
    vectors = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    vectors_df = make_documents(
        spark, [*vectors.items(), (7, vectors[7]), (None, [1.0] * size)], SCHEMA
    )
    assert to_multiset(
        near_duplicate_vectors(vectors_df, threshold, block)
    ) == to_multiset(reference_dedup(vectors, threshold))


def test_threshold_is_inclusive_at_any_magnitude(spark):
    vectors = [
        [2.0**-1000, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [0.0, 0.0, 1e300, 1e300],
        [0.0, 0.0, 1.0, 1.0],
    ]
    result_df = near_duplicate_vectors(
        make_documents(spark, enumerate(vectors), SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 0, True), (1, 1, 0, False), (2, 1, 2, True), (3, 1, 2, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_documents(spark, [], SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.embedding_duplicates(spark, sample_dir),
        sample_dir,
        EMBEDDING_DUPLICATES_SQL,
    )
