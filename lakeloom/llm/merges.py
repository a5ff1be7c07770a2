"""Vectorised byte-pair encoding (BPE) merges over a batch of words."""

from collections.abc import Mapping, Sequence

import numpy as np

from lakeloom.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)


class MergeTable:
    """Lookup table of BPE merge rules, stored as sorted pair keys with each rule's rank and merged token."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, self._results = np.array(ids, np.int64).reshape(-1, 3).T
        self._unmergeable = len(merges)
        ranks = np.arange(len(merges))
        creation_rank = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_rank, self._results, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError("A merge uses a token that a later merge makes")
        # Append a sentinel key so that binary search always returns a valid index.
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._longest_token = max(map(len, vocabulary))

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to a flat array of word symbols, returning the tokens and their per-word offsets.

        Each pass merges the lowest-ranked pair of each word and drops finished words from the working set.
        """
        tokens = np.full(len(symbols), -1)
        symbols, word_ids, positions = (
            symbols.astype(np.int64),
            parent_indices(offsets),
            np.arange(len(symbols)),
        )
        ranks = self._ranks_at(positions, symbols, word_ids)
        while len(symbols):
            word_offsets = run_offsets(word_ids)
            lengths = np.diff(word_offsets)
            is_active = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]) < self._unmergeable,
                lengths,
            )
            tokens[positions[~is_active]] = symbols[~is_active]

            to_merge = self._due(ranks, lengths)
            symbols[to_merge], ranks[to_merge], is_active[to_merge + 1] = (
                self._results[ranks[to_merge]],
                -1,
                False,
            )
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks = ranks[active]
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[changed] = self._ranks_at(changed, symbols, word_ids)
        return tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[offsets]

    def _ranks_at(
        self, indices: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index, using binary search."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        keys = symbols[indices] << 32 | symbols[next_indices]
        slots = np.searchsorted(self._keys, keys)
        is_pair = (
            (self._keys[slots] == keys)
            & (word_ids[indices] == word_ids[next_indices])
            & (next_indices > indices)
        )
        return np.where(is_pair, self._ranks[slots], self._unmergeable)

    def _due(self, ranks: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs to merge in this pass.

        Only a lower-ranked merge within one maximum token length can consume a pair's symbols. Distant parts
        of a very long word therefore merge in the same pass, so it needs few more passes than a short word.
        """
        index_in_word = concat_ranges(0, word_lengths)
        span_starts = np.flatnonzero(index_in_word % self._longest_token == 0)
        span_min = np.minimum.reduceat(ranks, span_starts)
        local_min = span_min.copy()
        continuations = np.flatnonzero(index_in_word[span_starts])
        local_min[continuations] = np.minimum(
            local_min[continuations], span_min[continuations - 1]
        )
        local_min[continuations - 1] = np.minimum(
            local_min[continuations - 1], span_min[continuations]
        )
        is_local_min = ranks == np.repeat(
            local_min, np.diff(span_starts, append=len(ranks))
        )

        # Consecutive identical pairs overlap, as in "aaaa", so merge every other one from the left.
        runs = run_offsets(ranks)
        is_ready = np.logical_and.reduceat(
            is_local_min & (ranks < self._unmergeable), runs[:-1]
        )
        counts = (np.diff(runs)[is_ready] + 1) // 2
        return np.repeat(runs[:-1][is_ready], counts) + 2 * concat_ranges(0, counts)
