"""A sentence-level support vector machine (SVM) with a subsequence kernel and Nyström approximation.

A sentence's toxicity is the maximum over its words, which are compared using `string_kernel`. Projecting
onto landmark words (Williams and Seeger, 2001) gives low-dimensional word vectors and a linear SVM.

There are no word-level labels, so training uses multiple-instance learning (Andrews et al., 2003). All
words in a clean sentence are negative examples, and a toxic sentence is represented by its highest-scoring
word, reselected on each iteration. A text may have many sentences; a toxic label means at least one is toxic.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakeloom.llm.batches import (
    WordCache,
    Words,
    binary_array,
    lengths_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from lakeloom.llm.string_kernel import LandmarkKernel, normalise_words

# Limits for splitting text that lacks punctuation or spaces: words per sentence and bytes per word.
_MAX_SENTENCE_LENGTH = 32
_MAX_WORD_LENGTH = 64
_RELABEL_ITERATIONS = 3
# Only the words most similar to a landmark can be support vectors, so the SVM is fitted on this many.
_MAX_TRAINING_WORDS = 30_000
# Total sample weight of a toxic word's single-insertion variants, relative to the word itself.
_OBFUSCATION_WEIGHT = 0.1
# A word contributes to its text's score by the amount its margin exceeds this threshold.
_SUSPICIOUS_MARGIN = -0.5
# Texts with many more words than this contain some false positive words by chance.
_USUAL_WORDS = 300


class Sentences(NamedTuple):
    """A flat array of words, with sentence offsets into the words and text offsets into the sentences."""

    words: pa.Array
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts after `.`, `!`, `?` and line breaks, merging runs of three or more single letters into a word."""
        words = Words.of(texts)
        data, offsets = flatten(words.array())
        starts_sentence = np.zeros(len(offsets), bool)
        starts_sentence[1:] = np.isin(
            words.data.take(words.stops, mode="clip"), list(b"\r\n")
        )
        starts_sentence[words.text_bounds] = True

        is_letter = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0xC0)
        is_single_letter = np.add.reduceat(is_letter, offsets[:-1], dtype=np.int32) == 1
        is_mergeable = np.zeros(len(offsets), bool)
        is_mergeable[1:-1] = (
            is_single_letter[1:] & is_single_letter[:-1] & ~starts_sentence[1:-1]
        )
        is_boundary = ~(
            is_mergeable & (np.roll(is_mergeable, 1) | np.roll(is_mergeable, -1))
        )

        starts_sentence[1:] |= np.isin(data[offsets[1:] - 1], list(b".!?"))
        lengths = np.diff(np.flatnonzero(starts_sentence[is_boundary]))
        starts = np.append(
            np.flatnonzero(concat_ranges(0, lengths) % _MAX_SENTENCE_LENGTH == 0),
            lengths.sum(),
        )
        text_offsets = np.searchsorted(
            starts, lengths_to_offsets(is_boundary)[words.text_bounds]
        )
        offsets, piece_offsets = _split_long_words(data, offsets[is_boundary])
        return cls(binary_array(data, offsets), piece_offsets[starts], text_offsets)


def _split_long_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split long words at UTF-8 character boundaries; return the new offsets and each word's first piece index."""
    n_pieces = (np.diff(offsets) - 1) // _MAX_WORD_LENGTH + 1
    split_points = np.repeat(offsets[:-1], n_pieces) + _MAX_WORD_LENGTH * concat_ranges(
        0, n_pieces
    )
    while (is_continuation_byte := data[split_points] >> 6 == 0b10).any():
        split_points -= is_continuation_byte
    return np.append(split_points, offsets[-1]), lengths_to_offsets(n_pieces)


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words and their weights, the SVM bias, and the coefficients that calibrate the score."""

    landmarks: list[str]
    weights: list[float]
    bias: float
    calibration: list[float]

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that scores texts, caching per-word results between calls."""
        extract_features = self.examiner()

        def score(texts: pa.Array) -> np.ndarray:
            features = extract_features(texts)
            return _sigmoid(features @ self.calibration) * features[:, 0]

        return score

    def examiner(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a per-text feature extractor: has words, distinct toxic words, toxic sentence density, length."""
        kernel = LandmarkKernel(self.landmarks)
        weights = np.array(self.weights, np.float32)

        def score_words(words: pa.Array) -> pa.Array:
            sums = [
                np.einsum("wl,l->w", block, weights)
                for block in kernel.blocks(normalise_words(words))
            ]
            return pa.array(
                np.clip(np.concatenate(sums) + (self.bias - _SUSPICIOUS_MARGIN), 0, 1)
            )

        score_cache = WordCache(score_words)

        def extract_features(texts: pa.Array) -> np.ndarray:
            words, offsets, text_offsets = Sentences.of(texts)
            scores = score_cache(words).to_numpy()
            n_words = np.diff(offsets[text_offsets])
            totals = np.bincount(
                parent_indices(text_offsets),
                np.maximum.reduceat(scores, offsets[:-1]),
                len(texts),
            )
            hits = np.flatnonzero(scores)
            hit_text_ids = (
                np.searchsorted(offsets[text_offsets], hits, side="right") - 1
            )
            hit_word_ids = (
                normalise_words(words.take(hits)).dictionary_encode().indices.to_numpy()
            )
            _, first_indices = np.unique(
                hit_text_ids << 32 | hit_word_ids, return_index=True
            )
            distinct_totals = np.bincount(
                hit_text_ids[first_indices], scores[hits[first_indices]], len(texts)
            )
            density = np.sqrt(_MAX_SENTENCE_LENGTH * totals / np.maximum(n_words, 1))
            return np.column_stack(
                [
                    n_words > 0,
                    np.log1p(distinct_totals),
                    density,
                    np.log1p(n_words / _USUAL_WORDS),
                ]
            )

        return extract_features


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    n_landmarks: int,
    cost: float,
    toxic_prior: float,
) -> ToxicityModel:
    """Train on labelled texts. Unless both classes contain words, the model classifies nothing as toxic."""
    # Calibrate against held-out clean texts, since the SVM only makes errors on texts it was not trained on.
    is_holdout = ~is_toxic & (np.cumsum(~is_toxic) % 3 == 0)
    model = _fit_word_classifier(
        Sentences.of(texts.filter(~is_holdout)),
        is_toxic[~is_holdout],
        n_landmarks,
        cost,
    )
    if not model.landmarks:
        return model
    calibration_mask = is_toxic | is_holdout | (not is_holdout.any())
    calibration = _fit_logistic(
        model.examiner()(texts.filter(calibration_mask)), is_toxic[calibration_mask]
    )
    calibration[0] += np.log(
        toxic_prior
        / (1 - toxic_prior)
        * (~is_toxic[calibration_mask]).sum()
        / is_toxic.sum()
    )
    return replace(model, calibration=calibration.tolist())


def _fit_word_classifier(
    sentences: Sentences, is_toxic: np.ndarray, n_landmarks: int, cost: float
) -> ToxicityModel:
    """Fit the word-level SVM and return it with a default calibration that classifies nothing as toxic."""
    text_ids = parent_indices(sentences.text_bounds)
    default_calibration = [-10.0, 0.0, 0.0, 0.0]
    if len(np.unique(is_toxic[text_ids])) < 2:
        return ToxicityModel([], [], -1.0, default_calibration)
    raw_words = sentences.words.dictionary_encode()
    normalised = normalise_words(raw_words.dictionary).dictionary_encode()
    vocabulary = normalised.dictionary
    word_ids = normalised.indices.to_numpy()[raw_words.indices.to_numpy()]
    sentence_ids = parent_indices(sentences.bounds)
    doc_freqs = _DocumentFrequencies(word_ids, text_ids[sentence_ids], is_toxic)
    seed_ids = doc_freqs.typical_words(n_landmarks * 5 // 8)
    confusion = _max_landmark_similarity(vocabulary, seed_ids) ** 2 * np.sqrt(
        doc_freqs.in_clean
    )
    confusion[seed_ids] = 0
    hard_negatives = np.argsort(-confusion, kind="stable")[
        : min(n_landmarks - len(seed_ids), np.count_nonzero(confusion))
    ]
    landmark_ids = np.concatenate([seed_ids, hard_negatives])

    kernel = LandmarkKernel(vocabulary.take(landmark_ids).to_pylist())
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(vocabulary.take(landmark_ids)).astype(np.float64)
    )
    whitening = (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)

    def project(words: pa.Array) -> np.ndarray:
        """Return Nyström features, with a trailing column of ones for the bias."""
        blocks = (block @ whitening for block in kernel.blocks(words))
        return np.concatenate(
            [np.pad(block, ((0, 0), (0, 1)), constant_values=1) for block in blocks]
        )

    train_ids = np.argsort(
        -_max_landmark_similarity(vocabulary, landmark_ids), kind="stable"
    )[:_MAX_TRAINING_WORDS]
    features = project(vocabulary.take(train_ids))
    coef = np.zeros(whitening.shape[1] + 1, np.float32)
    margins = np.full(len(vocabulary), -np.inf)
    margins[seed_ids] = doc_freqs.purity[seed_ids] - 0.9
    for _ in range(_RELABEL_ITERATIONS):
        positive_counts = doc_freqs.blame(margins, sentence_ids)
        toxic_ids = np.flatnonzero(positive_counts > 1)
        variants, variant_weights = _generate_obfuscations(
            vocabulary.take(toxic_ids).to_pylist(), positive_counts[toxic_ids]
        )
        examples = [
            (
                features[positive_counts[train_ids] > 0],
                1,
                positive_counts[train_ids][positive_counts[train_ids] > 0],
            ),
            (project(variants), 1, _OBFUSCATION_WEIGHT * variant_weights),
            (features, -1, doc_freqs.in_clean[train_ids]),
        ]
        coef = _fit_svm(examples, cost, coef)
        margins[train_ids] = features @ coef
    return ToxicityModel(
        kernel.landmarks,
        (whitening @ coef[:-1]).tolist(),
        float(coef[-1]),
        default_calibration,
    )


class _DocumentFrequencies:
    """Each word's document frequency in toxic and clean texts, built from the word and text id of each occurrence."""

    def __init__(
        self, words: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
    ) -> None:
        self._words = words
        self._texts = text_ids
        self._toxic = is_toxic
        self._size = words.max() + 1
        in_toxic, self.in_clean = (
            self._texts_with(is_toxic[text_ids] == label) for label in (True, False)
        )
        self.purity = in_toxic / (
            in_toxic + (self.in_clean + 1) * in_toxic.sum() / self.in_clean.sum()
        )

    def typical_words(self, count: int) -> np.ndarray:
        """Greedily select the words that best discriminate toxic texts from clean ones.

        Each selection down-weights the texts containing that word, so that many duplicates of one
        toxic text cannot fill the list with their harmless words.
        """
        is_discriminative = self.purity >= min(0.7, self.purity.max())
        text_ids, word_ids = self._pairs(
            self._toxic[self._texts] & is_discriminative[self._words]
        )
        text_weights = np.ones(len(self._toxic))
        word_weights = self.purity**8
        selected = []
        for _ in range(min(count, is_discriminative.sum())):
            selected.append(
                best := np.argmax(
                    np.bincount(word_ids, text_weights[text_ids], self._size)
                    * word_weights
                )
            )
            word_weights[best] = 0
            text_weights[text_ids[word_ids == best]] *= 0.7
        return np.array(selected, np.int64)

    def blame(self, margins: np.ndarray, sentence_ids: np.ndarray) -> np.ndarray:
        """Count the toxic texts where each word has the highest margin, overall or in a sentence predicted toxic."""
        word_margins = margins[self._words]

        def is_group_max(group_ids: np.ndarray) -> np.ndarray:
            offsets = run_offsets(group_ids)
            return word_margins == np.repeat(
                np.maximum.reduceat(word_margins, offsets[:-1]), np.diff(offsets)
            )

        is_positive = is_group_max(self._texts) | (
            is_group_max(sentence_ids) & (word_margins > 0)
        )
        return self._texts_with(
            self._toxic[self._texts] & is_positive & np.isfinite(word_margins)
        )

    def _pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(self._texts[mask] * self._size + self._words[mask])
        return np.divmod(pairs[run_offsets(pairs)[:-1]], self._size)

    def _texts_with(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self._pairs(mask)[1], minlength=self._size)


def _max_landmark_similarity(
    vocabulary: pa.Array, landmark_ids: np.ndarray
) -> np.ndarray:
    """Return each word's maximum kernel value over all landmarks."""
    kernel = LandmarkKernel(vocabulary.take(landmark_ids).to_pylist())
    return np.concatenate(
        [block.max(axis=1, initial=0) for block in kernel.blocks(vocabulary)]
    )


def _generate_obfuscations(
    toxic_words: list[str], weights: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Insert `*` at each interior position of each word, splitting the word's weight evenly among its variants."""
    variants = [
        f"{word[:i]}*{word[i:]}" for word in toxic_words for i in range(1, len(word))
    ]
    counts = np.array([max(len(word) - 1, 0) for word in toxic_words], np.int64)
    return pa.array(variants, pa.string()), np.repeat(
        weights / np.maximum(counts, 1), counts
    )


def _fit_svm(examples: list[tuple], cost: float, coef: np.ndarray) -> np.ndarray:
    """Minimise the squared hinge loss over (features, sign, weights) by Newton's method, starting from `coef`."""

    def slack(features: np.ndarray, sign: int, candidate: np.ndarray) -> np.ndarray:
        return np.maximum(1 - sign * (features @ candidate), 0)

    def loss(candidate: np.ndarray) -> float:
        hinge_loss = sum(
            weights @ slack(features, sign, candidate) ** 2
            for features, sign, weights in examples
        )
        return candidate @ candidate + cost * hinge_loss

    while True:
        hessian = np.eye(len(coef)) / cost
        rhs = np.zeros(len(coef))
        for features, sign, weights in examples:
            support = np.flatnonzero(slack(features, sign, coef) * weights)
            for rows in np.array_split(support, len(support) // 4096 + 1):
                scaled = features[rows] * np.sqrt(weights[rows, None])
                hessian += scaled.T @ scaled
                rhs += sign * np.sqrt(weights[rows]) @ scaled
        step = np.linalg.solve(hessian, rhs).astype(np.float32) - coef
        target_loss, candidates = loss(coef) * (1 - 1e-3), (
            coef + step / 2**n_halvings for n_halvings in range(8)
        )
        next_coef = next(
            (candidate for candidate in candidates if loss(candidate) < target_loss),
            None,
        )
        if next_coef is None:
            return coef
        coef = next_coef


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling. Label smoothing keeps the weights finite when the classes are separable."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    weights = np.zeros(features.shape[1])
    ridge = 0.01 * np.eye(features.shape[1])
    for _ in range(30):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (targets - scores) - ridge @ weights
        )
    return weights
