"""Pairwise set comparison within a single tile of the Jaccard join."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from lakeloom.llm.batches import lengths_to_offsets, parent_indices, concat_ranges

# Signature bits per set element, chosen so that differing elements rarely collide and cancel out.
_BITS_PER_ELEMENT = 4


class SetTile:
    """Sorted, non-empty hash sets of similar size, each with a bitmap signature."""

    def __init__(self, sets: pa.ListArray, threshold: Fraction) -> None:
        self._threshold = threshold
        self._elements = sets.flatten().to_numpy()
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._bounds = lengths_to_offsets(self._sizes)
        width = int(self._sizes.max()) * _BITS_PER_ELEMENT // 64 + 1
        hashes = self._elements.view(np.uint64)
        slots = parent_indices(self._bounds) * width + ((hashes >> 24) % width).astype(
            np.int64
        )
        signatures = np.zeros(len(sets) * width, np.uint64)
        np.bitwise_xor.at(signatures, slots, np.uint64(1) << (hashes >> 58))
        self._signatures = signatures.reshape(len(sets), width)

    def overlap_bounds(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the size of the probe's intersection with each candidate.

        Every element flips one bit, so each bit that differs between two signatures implies an element
        in the symmetric difference of the sets (Sandes et al., 2020).
        """
        diff_bits = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[probe]
        )
        return (
            self._sizes[probe]
            + self._sizes[candidates]
            - diff_bits.sum(axis=1, dtype=np.int64)
        ) // 2

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact size of the probe's intersection with each candidate."""
        probe_hashes = self._elements[self._bounds[probe] : self._bounds[probe + 1]]
        candidate_hashes = self._elements[
            concat_ranges(self._bounds[candidates], self._sizes[candidates])
        ]
        is_shared = (
            probe_hashes.take(
                np.searchsorted(probe_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )

    def partners(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity with the probe meets the threshold."""
        candidates = self._candidates(probe, candidates)
        return candidates[
            self._suffices(probe, candidates, self.overlaps(probe, candidates))
        ]

    def connect(self, labels: np.ndarray, probe: int, candidates: np.ndarray) -> None:
        """Merge the components of the probe and its matching candidates, updating `labels` in place.

        Sets that already have the probe's label are skipped, so a group of near-duplicates costs about
        one intersection per member. The likeliest matches go first, as each match saves later comparisons.
        """
        candidates = self._candidates(
            probe, candidates[labels[candidates] != labels[probe]]
        )
        chunk_size = 4
        while len(candidates):
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            chunk_size = 4 * chunk_size
            matches = chunk[self._suffices(probe, chunk, self.overlaps(probe, chunk))]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                candidates = candidates[labels[candidates] != labels[probe]]

    def _candidates(self, probe: int, indices: np.ndarray) -> np.ndarray:
        """Return the sets that pass the size and signature filters, by descending overlap bound."""
        indices = indices[
            self._suffices(
                probe, indices, np.minimum(self._sizes[probe], self._sizes[indices])
            )
        ]
        upper_bounds = self.overlap_bounds(probe, indices)
        may_match = self._suffices(probe, indices, upper_bounds)
        return indices[may_match][np.argsort(-upper_bounds[may_match])]

    def _suffices(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[probe] + self._sizes[candidates] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )


def connect_tile(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple]:
    """Yield (old label, new label) edges for the components merged by matches in the tile."""
    rows = pa.concat_batches(list(batches))
    tile = SetTile(rows["shingles"], threshold)
    initial_labels = rows["label"].to_numpy()
    labels = initial_labels.copy()
    for probe, candidates in _iter_candidate_pairs(rows):
        tile.connect(labels, probe, candidates)
    changed_labels, first_indices = np.unique(
        initial_labels[labels != initial_labels], return_index=True
    )
    yield changed_labels, labels[labels != initial_labels][first_indices]


def count_tile(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple]:
    """Yield each set's doc_id and how many documents it matches in the tile, counting their duplicates."""
    rows = pa.concat_batches(list(batches))
    tile = SetTile(rows["shingles"], threshold)
    copy_counts = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    for probe, candidates in _iter_candidate_pairs(rows):
        matches = tile.partners(probe, candidates)
        link_counts[probe] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[probe]
    yield rows["doc_id"], link_counts


def _iter_candidate_pairs(rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (probe, candidates), covering each pair across a tile's two blocks, or within its only block, once.

    Pairs in which neither row has `is_host` set are skipped, because they are compared in their own band.
    """
    blocks = rows["block"].to_numpy()
    is_host = rows["is_host"].to_numpy(zero_copy_only=False)
    first, second = (rows[side][0].as_py() for side in ("first", "second"))
    second_indices = np.flatnonzero(blocks == second)
    for probe in np.flatnonzero(blocks == first):
        candidates = (
            second_indices[second_indices > probe]
            if first == second
            else second_indices
        )
        yield probe, candidates if is_host[probe] else candidates[is_host[candidates]]
