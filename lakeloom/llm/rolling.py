"""Rabin-Karp rolling hashes over sliding windows of words, modulo 2^64."""

import numpy as np
import xxhash

from lakeloom.llm.batches import Words, lengths_to_offsets, concat_ranges

# The bases are odd, so they are invertible modulo 2^64. Each defines a separate hash function.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


class SlidingWindows:
    """Sliding windows of `width` consecutive words over each text; `bounds` holds the per-text window offsets.

    With `keep_short`, a text with at least one word but fewer than `width` gets one window of all its words.
    """

    def __init__(self, words: Words, width: int, keep_short: bool = False) -> None:
        word_counts = np.diff(words.text_bounds)
        self.counts = np.maximum(
            word_counts - width + 1, (word_counts > 0) & keep_short
        )
        self.bounds = lengths_to_offsets(self.counts)
        self._starts = concat_ranges(words.text_bounds[:-1], self.counts)
        self._stops = self._starts + np.repeat(
            np.minimum(word_counts, width), self.counts
        )
        encoded = words.array().dictionary_encode()
        word_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        self._symbols = np.fromiter(word_hashes, np.uint64)[encoded.indices.to_numpy()]

    def hashes(self, base: int = HASH_BASES[0]) -> np.ndarray:
        """Return each window's polynomial hash in `base`, computed from two prefix sums regardless of width."""
        prefix_sums = np.zeros(len(self._symbols) + 1, np.uint64)
        np.cumsum(self._symbols * self._powers(base), out=prefix_sums[1:])
        inverse_powers = self._powers(pow(base, -1, 1 << 64))[self._starts]
        return (prefix_sums[self._stops] - prefix_sums[self._starts]) * inverse_powers

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self._symbols), base, np.uint64))
