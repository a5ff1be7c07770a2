"""Test substring deduplication against a brute-force reference implementation."""

import random

import pytest

from lakeloom.llm import jobs, repeats
from lakeloom.llm.expected import REPEATED_PASSAGES_SQL
from lakeloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    random_text,
    words_of,
)
from tests.support import to_multiset


def reference_dedup(texts, window):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        stops = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        rows.append(
            (
                doc_id,
                deduped_text,
                len(words),
                len(removed_positions),
                list(zip(starts, stops)),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("window", "fan_out"), [(1, repeats.FAN_OUT), (6, repeats.FAN_OUT), (7, 2), (5, 3)]
)
def test_dedup_matches_brute_force(spark, monkeypatch, window, fan_out):
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    rng = random.Random(window)
    texts = dict(
        enumerate(
            EDGE_CASE_TEXTS
            + ["\n".join(rng.choices("abA", k=rng.randrange(40))) for _ in range(60)],
            -9,
        )
    )
    texts |= {
        2**63 - 1: "x " * 50,
        -(2**63): " ".join(random_text(1, 60_000)),
        100: " ".join(random_text(1, 500)[400:]),
    }
    docs_df = make_documents(
        spark, [*texts.items(), (100, texts[100]), (None, "x " * 50)]
    )
    assert to_multiset(remove_repeated_passages(docs_df, window)) == to_multiset(
        reference_dedup(texts, window)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, larger_sample_dir):
    assert_matches_sql(
        jobs.repeated_passages(spark, larger_sample_dir),
        larger_sample_dir,
        REPEATED_PASSAGES_SQL,
    )
