"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Each word is padded with start and end markers and represented by its three-character subsequences.
Every skipped character multiplies a subsequence's weight by `DECAY`, so a word with inserted letters
stays similar to the original. The kernel is the squared cosine similarity of two such feature vectors.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeloom.llm.batches import (
    lengths_to_offsets,
    code_points,
    parent_indices,
    concat_ranges,
    run_offsets,
)

DECAY = 0.7
MAX_SKIPPED = 2

# Each 64-bit key packs a subsequence's hash, its word index and the number of skipped characters.
_WORD_BITS, _SKIP_BITS = 10, 2
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase the words and remove all non-letter characters."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.large_string())), r"\PL+", ""
    )


class LandmarkKernel:
    """Computes the kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: list[str]) -> None:
        if len(landmarks) > 1 << _WORD_BITS:
            raise ValueError(f"There can be at most {1 << _WORD_BITS} landmarks")
        self.landmarks = landmarks
        self._features, self._owners, self._weights = _extract_subsequence_features(
            landmarks
        )

    def blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in blocks of rows, multiplying weights only for shared subsequences."""
        word_array = words.to_numpy(zero_copy_only=False)
        n_landmarks = len(self.landmarks)
        for start in range(0, max(len(word_array), 1), 1 << _WORD_BITS):
            block = word_array[start : start + (1 << _WORD_BITS)]
            features, word_indices, weights = _extract_subsequence_features(block)
            match_starts = np.searchsorted(features, self._features)
            counts = (
                np.searchsorted(features, self._features, side="right") - match_starts
            )
            matches = concat_ranges(match_starts, counts)
            cells = (word_indices * n_landmarks)[matches] + np.repeat(
                self._owners, counts
            )
            cosines = np.bincount(
                cells,
                weights[matches] * np.repeat(self._weights, counts),
                len(block) * n_landmarks,
            )
            yield np.square(cosines, dtype=np.float32).reshape(len(block), n_landmarks)

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate(list(self.blocks(words)))


def _extract_subsequence_features(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (subsequence hash, word index, weight) arrays sorted by hash, L2-normalised per word."""
    chars = code_points("".join(f"^{word}$" for word in words)).astype(np.uint64)
    word_indices = parent_indices(
        lengths_to_offsets([len(word) + 2 for word in words])
    ).astype(np.uint64)
    first, second, third = _HASH_MULTIPLIERS[:, None] * chars
    low_bits, key_arrays = _WORD_BITS + _SKIP_BITS, []
    for middle, last in combinations(range(1, MAX_SKIPPED + 3), 2):
        positions = np.flatnonzero(word_indices[:-last] == word_indices[last:])
        hashes = (
            (first[positions] + second[positions + middle] + third[positions + last])
            >> low_bits
            << low_bits
        )
        key_arrays.append(hashes | word_indices[positions] << _SKIP_BITS | last - 2)
    keys = np.sort(np.concatenate(key_arrays))
    starts = run_offsets(keys >> _SKIP_BITS)[:-1]
    decays = DECAY ** np.arange(MAX_SKIPPED + 1)
    weights = np.add.reduceat(
        decays[(keys & (1 << _SKIP_BITS) - 1).astype(np.int64)], starts
    )
    word_indices = (keys[starts] >> _SKIP_BITS & (1 << _WORD_BITS) - 1).astype(np.int64)
    return (
        keys[starts] >> low_bits,
        word_indices,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )
