"""Arrow and numpy steps that the operators share inside a task.

Many variable-length items are held as one flat array and its `bounds`: item `i` is
`flat[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20
_WORDS_PER_CALL = 8192


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches with about `size` bytes of the column. A longer value stays whole."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        for start, stop in pairwise(run_offsets(ends // size)):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The rows in batches that are joined up until they have `size` bytes."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield pa.concat_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths) -> np.ndarray:
    """The bounds of consecutive items with these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each place in a flat array, the item that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for each start and length, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def flatten(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binary values as a flat array of `dtype` with its bounds, without copying."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each item, as the inverse of `flatten`."""
    offsets = bounds.astype(np.int64) * flat.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    """The text's characters as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """The stretches between ASCII white space in some texts, as places in their UTF-8 `data`."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Find the words; `text_bounds` says which of them each text has."""
        data, bounds = flatten(texts)
        solid = ~is_space(data)
        breaks = np.ones(len(data) + 1, bool)
        breaks[1:-1] = solid[1:] != solid[:-1]
        breaks[bounds] = True
        starts = np.flatnonzero(solid & breaks[:-1])
        stops = np.flatnonzero(solid & breaks[1:]) + 1
        return cls(data, starts, stops, np.searchsorted(starts, bounds))

    def array(self) -> pa.Array:
        """The words themselves."""
        return binary_array(
            self.data[~is_space(self.data)],
            lengths_to_offsets(self.stops - self.starts),
        )


class WordCache:
    """A costly function of words that is computed once for each distinct word.

    The words seen first, among them all frequent ones, are remembered up to `capacity` bytes.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 4 << 20
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.large_binary())
        self._results = compute(self._words.cast(pa.large_string()))

    def __call__(self, words: pa.Array) -> pa.Array:
        known = len(self._words)
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        fresh = coded.dictionary[known:].cast(pa.large_string())
        groups = (
            fresh[start : start + _WORDS_PER_CALL]
            for start in range(0, len(fresh), _WORDS_PER_CALL)
        )
        results = pa.concat_arrays([self._results, *map(self._compute, groups)])
        kept = np.searchsorted(flatten(coded.dictionary)[1][1:], self._capacity)
        self._words, self._results = coded.dictionary[:kept], results[:kept]
        return results.take(coded.indices[known:])
