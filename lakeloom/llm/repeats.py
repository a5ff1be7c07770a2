"""Find the positions of repeated hashes across a corpus.

There is about one hash per word, too many to shuffle as individual rows. Each task deduplicates its
hashes map-side and sends only the earliest position of each, packed into one block per bucket; Spark then
groups the blocks by bucket. A passage that appears in every document thus costs one entry per batch of text.

With millions of buckets, a batch would have less than one hash per bucket. Blocks are then shuffled in several
stages, each narrowing the `span` of buckets that a block covers, so that blocks stay large at any scale.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from lakeloom.llm.batches import coalesce_batches, run_offsets, split_batches
from lakeloom.llm.tasks import map_batches, map_groups, get_shuffle_partitions

# Target amount of input text per bucket, equivalent to about one million hashes.
_TEXT_BYTES_PER_BUCKET = 6 << 20
_COUNT_BATCH_BYTES = 16 << 20
# Maximum number of blocks that one shuffle stage splits a batch of hashes into.
FAN_OUT = 8192

_BLOCK_SCHEMA = "bucket long, hashes binary, places binary"


class Occurrences(NamedTuple):
    """Parallel arrays holding the hash, document id and position of each occurrence."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "Occurrences":
        """Select occurrences by index array, boolean mask or slice."""
        return Occurrences(*(column[selector] for column in self))

    @classmethod
    def joined(cls, parts: Iterable["Occurrences"]) -> "Occurrences":
        """Concatenate the occurrences of all parts."""
        return cls(*map(np.concatenate, zip(*parts)))


def find_repeated_positions(
    docs: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], tuple[Occurrences, np.ndarray]],
    with_earliest: bool = False,
) -> DataFrame:
    """Return (doc_id, position) for each occurrence whose hash also occurs at a smaller (doc_id, position).

    `extract_occurrences` returns the occurrences in a batch of (doc_id, text), along with a 64-bit routing
    key for each that determines its bucket. With `with_earliest`, the first occurrence of each repeated
    hash is also returned, possibly more than once.
    """
    [text_bytes] = docs.agg(F.sum(octet_length("text"))).first()
    n_buckets = max(
        (text_bytes or 0) // _TEXT_BYTES_PER_BUCKET,
        get_shuffle_partitions(docs.sparkSession),
    )
    n_stages = max(math.ceil(math.log(n_buckets, FAN_OUT)), 1)
    spans = [
        math.ceil(n_buckets ** (1 / n_stages)) ** stages_left
        for stages_left in reversed(range(n_stages))
    ]

    def partition_hashes(batches):
        for batch in split_batches(batches):
            occurrences, keys = extract_occurrences(batch)
            targets = (keys >> 32).astype(np.int64) % n_buckets
            salt = zlib.crc32(batch["doc_id"].to_numpy()) % n_buckets
            is_earliest, is_repeated = _compute_occurrence_masks(
                occurrences, with_earliest, keys
            )
            # Known repeats pass through a bucket unchanged, so their hashes can be dropped.
            known_repeats = occurrences.take(is_repeated)._replace(
                hashes=np.zeros(0, np.uint8)
            )
            blocks = list(
                _blocks(
                    occurrences.take(is_earliest), targets[is_earliest], spans[0], salt
                )
            )
            if len(known_repeats.doc_ids):
                blocks.append((salt, *_pack(known_repeats)))
            if blocks:
                yield map(list, zip(*blocks))

    def find_bucket_repeats(batches):
        seen: list[Occurrences] = []
        for batch in coalesce_batches(batches, _COUNT_BATCH_BYTES):
            for block in _unpack_all(batch):
                if len(block.hashes):
                    seen.append(block)
                else:
                    yield block.doc_ids, block.positions
            if seen:
                occurrences = Occurrences.joined(seen)
                seen.clear()
                is_earliest, is_repeated = _compute_occurrence_masks(
                    occurrences, with_earliest, occurrences.hashes
                )
                yield occurrences.doc_ids[is_repeated], occurrences.positions[
                    is_repeated
                ]
                seen.append(occurrences.take(is_earliest))

    # Sort so that a task retried after executor loss produces exactly the same batches.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    blocks = map_batches(sorted_docs, partition_hashes, _BLOCK_SCHEMA)
    for span, narrower in pairwise(spans):
        blocks = map_groups(
            blocks,
            ["bucket"],
            partial(_split_blocks, span=span, narrower=narrower),
            _BLOCK_SCHEMA,
        )
    return map_groups(
        blocks, ["bucket"], find_bucket_repeats, "doc_id long, position int"
    )


def _compute_occurrence_masks(
    entries: Occurrences, with_earliest: bool, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the earliest occurrence of each key and for the repeats to report."""
    order = np.argsort(keys)
    counts = np.diff(run_offsets(keys[order]))
    duplicates = order[np.repeat(counts > 1, counts)]
    duplicates = duplicates[
        np.lexsort(
            (
                entries.positions[duplicates],
                entries.doc_ids[duplicates],
                keys[duplicates],
            )
        )
    ]
    first_indices = duplicates[run_offsets(keys[duplicates])[:-1]]
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[duplicates] = True
    is_earliest = ~is_repeated
    is_earliest[first_indices], is_repeated[first_indices] = True, with_earliest
    return is_earliest, is_repeated


def _blocks(
    entries: Occurrences, targets: np.ndarray, span: int, lot: int
) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield one block per span of target buckets, using `lot` as a salt to pick the receiving bucket in the span.

    Each occurrence's bucket offset within its span is stored in the upper 32 bits of its position.
    """
    groups, bucket_offsets = np.divmod(targets, span)
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    entries = entries._replace(positions=bucket_offsets << 32 | entries.positions).take(
        order
    )
    groups = groups[order]
    for start, stop in pairwise(run_offsets(groups)):
        yield int(groups[start]) * span + lot % span, *_pack(
            entries.take(slice(start, stop))
        )


def _split_blocks(
    batches: Iterator[pa.RecordBatch], span: int, narrower: int
) -> Iterator[Iterable]:
    """Repartition one bucket's blocks into blocks that each cover a span of `narrower` buckets."""
    for batch in coalesce_batches(batches, _COUNT_BATCH_BYTES):
        has_hashes = pc.binary_length(batch["hashes"]).to_numpy() > 0
        bucket = batch["bucket"][0].as_py()
        yield batch.filter(~has_hashes).columns
        if has_hashes.any():
            occurrences = Occurrences.joined(_unpack_all(batch.filter(has_hashes)))
            bucket_offsets, positions = np.divmod(occurrences.positions, 1 << 32)
            targets = bucket - bucket % span + bucket_offsets
            yield map(
                list,
                zip(
                    *_blocks(
                        occurrences._replace(positions=positions),
                        targets,
                        narrower,
                        bucket,
                    )
                ),
            )


def _pack(entries: Occurrences) -> tuple[bytes, bytes]:
    """Serialise the hashes and (doc_id, position) pairs. Byte-shuffled, the pairs compress to about two bytes each."""
    places = np.stack(
        [np.diff(entries.doc_ids, prepend=0), entries.positions], axis=1, dtype="<i8"
    )
    return entries.hashes.tobytes(), zstandard.compress(
        places.view(np.uint8).T.tobytes(), 1
    )


def _unpack_all(batch: pa.RecordBatch) -> Iterator[Occurrences]:
    return map(_unpack, batch["hashes"].to_pylist(), batch["places"].to_pylist())


def _unpack(hashes: bytes, places: bytes) -> Occurrences:
    byte_planes = np.frombuffer(zstandard.decompress(places), np.uint8).reshape(16, -1)
    doc_id_deltas, positions = byte_planes.T.copy().view("<i8").T
    hash_width = len(hashes) // len(doc_id_deltas) or 1
    return Occurrences(
        np.frombuffer(hashes, f"u{hash_width}"), np.cumsum(doc_id_deltas), positions
    )
