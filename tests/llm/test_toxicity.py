"""Test the string kernel against its definition and the toxicity classifier on unseen texts."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakeloom.llm import jobs, toxicity
from lakeloom.llm.string_kernel import DECAY, MAX_SKIPPED, LandmarkKernel
from lakeloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from lakeloom.llm.toxicity_model import Sentences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_column_by_id,
)
from tests.support import to_multiset

# The test sentences are synthetic: random words with or without these insults.
INSULTS = ["blockhead", "dimwit", "numbskull", "scumbag"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_sentence(seed, *insults):
    words = random_text(seed, 8)
    return " ".join([*words[:4], *insults, *words[4:]]) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    texts = [
        (doc_id, make_sentence(doc_id, *rng.sample(INSULTS, doc_id % 3)))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    edge_case_labels = [
        (1, 1),
        (1, 0),
        (300, None),
        (301, 7),
        (302, 0),
        (303, 1),
        (None, 1),
        (999, 1),
    ]
    return make_documents(
        spark, [*texts, *enumerate(EDGE_CASE_TEXTS, 300)]
    ), make_documents(spark, labels + edge_case_labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_kernel_matches_reference_definition():
    def trigram_features(word):
        weights = Counter()
        for (first, a), (_, b), (last, c) in combinations(enumerate(f"^{word}$"), 3):
            if last - first - 2 <= MAX_SKIPPED:
                weights[a, b, c] += DECAY ** (last - first - 2)
        return Counter(
            {
                trigram: weight / math.hypot(*weights.values())
                for trigram, weight in weights.items()
            }
        )

    words = ["", "a", "aaaaaa", "banana", "bandana", "ñandú", *random_text(1, 20)]
    trigram_features = list(map(trigram_features, words))
    expected = [
        [sum(left[key] * right[key] for key in left) ** 2 for right in trigram_features]
        for left in trigram_features
    ]
    assert LandmarkKernel(words).matrix(pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


@pytest.mark.parametrize(
    "insult",
    [
        "Dimwit!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "dim-wit",
        "blockxhead",
        "numbbskull",
        "scuumbag",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    scores = model.scorer()(
        pa.array(
            [
                make_sentence("new", insult),
                make_sentence("new"),
                make_sentence("new", "blanket"),
            ]
        )
    )
    assert (scores >= 0.5).tolist() == [True, False, False]


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    long_text = make_sentence("long") * 30_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "dimwit"),
        (7, "dimwit"),
        (7, "dimwit"),
        (8, long_text),
    ]
    docs_df = make_documents(
        spark,
        [
            *rows,
            (9, f"{long_text} {make_sentence(1, *INSULTS)}"),
            (10, f"{make_sentence(1, *INSULTS)} {long_text}"),
        ],
    )
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(rows) + 2 and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert scores[0] == scores[1] == scores[2] == 0 and scores[None] == scores[7] > 0.5
    assert scores[9] == pytest.approx(scores[10]) and scores[9] > scores[8]
    non_toxic_df = drop_toxic(make_documents(spark, rows), model)
    assert non_toxic_df.columns == docs_df.columns
    assert to_multiset(non_toxic_df.select("doc_id")) == to_multiset(
        [(doc_id,) for doc_id in (*range(7), 8)]
    )


def test_splits_oversized_word_into_chunks():
    words, sentence_offsets, text_offsets = Sentences.of(
        pa.array(["", "x" + "漢" * 100_000 + ". Next"])
    )
    assert (
        "".join(words.cast(pa.string()).to_pylist()) == "x" + "漢" * 100_000 + ".Next"
    )
    assert max(map(len, words.to_pylist())) < 70
    assert (sentence_offsets.tolist(), text_offsets.tolist()) == (
        [0, len(words) - 1, len(words)],
        [0, 0, 2],
    )


def test_training_respects_max_texts_and_max_bytes(labelled, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, toxic, *_: (texts.to_pylist(), toxic)
    )
    assert Counter(train_toxicity(*labelled, max_texts=20)[1].tolist()) == {
        True: 20,
        False: 20,
    }
    assert (
        800
        < sum(
            len(text.encode()) for text in train_toxicity(*labelled, max_bytes=500)[0]
        )
        <= 1000
    )


def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labelled):
    docs_df, labels_df = labelled
    for untrained_model in (
        train_toxicity(docs_df.limit(0), labels_df),
        train_toxicity(docs_df, labels_df.filter("toxic = 1")),
    ):
        assert untrained_model.scorer()(pa.array(["dimwit", ""])).max() < 0.5
    assert score_toxicity(docs_df.limit(0), untrained_model).collect() == []


def test_job_predicts_held_out_labels(spark, larger_sample_dir):
    input_dir = larger_sample_dir.replace("sf0.01", "sf0.1")
    labels = read_column_by_id(input_dir, "labels", "toxic")
    rows = [
        row
        for row in jobs.toxicity_scores(spark, input_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    confusion_matrix = Counter((labels[row.doc_id], row.predicted) for row in rows)
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] > 0.99 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
