"""Per-document token counts, computed without materialising the tokens.

Texts are split into fixed-size chunks, and a counting transducer (`transducer`) runs over all chunks
in parallel. Each chunk produces a map from entry state to exit state and token count. These maps compose
associatively, so a parallel prefix scan combines a text's maps in a logarithmic number of steps.
"""

import zlib
from functools import lru_cache

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from lakeloom.llm.batches import (
    lengths_to_offsets,
    code_points,
    concat_ranges,
    split_batches,
)
from lakeloom.llm.corpus import select_texts
from lakeloom.llm.tasks import map_batches
from lakeloom.llm.transducer import END_SYMBOL, START_STATE, CountingTransducer
from lakeloom.llm.vocabulary import read_tokenizer

# To bound memory use, a worker clears its cache after compiling this many transitions.
_MOST_TRANSITIONS = 450_000


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, over_limit) for every row, using a SentencePiece BPE model.

    Counts match SentencePiece's, excluding BOS and EOS tokens. No shuffle is required. Null and empty
    texts have zero tokens, and exactly `limit` tokens is not over the limit. Null ids and duplicate rows
    are counted like any other row, other columns are ignored, and empty input gives empty output.
    """
    definition = read_tokenizer(docs.sparkSession, model_path)

    def count_partition(batches):
        for batch in split_batches(batches):
            counts = load_counter(definition).count(batch["text"].to_pylist())
            yield batch["doc_id"], pc.binary_length(batch["text"]), counts

    counts_df = map_batches(
        select_texts(docs), count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


class TokenCounter:
    """Counts tokens in chunks of `chunk_size` characters. Neither `chunk_size` nor `lookback` affects the result."""

    def __init__(
        self, definition: bytes, chunk_size: int = 192, lookback: int = 24
    ) -> None:
        if chunk_size < 7 or lookback < 1:
            raise ValueError(
                "Shorter chunks would be too alike to keep their maps small"
            )
        self._processor = SentencePieceProcessor(model_proto=definition)
        self._machine = CountingTransducer(self._processor)
        self._chunk = chunk_size
        self._lookback = lookback
        sample_text = "".join(
            map(
                self._processor.id_to_piece,
                range(0, self._processor.get_piece_size(), 97),
            )
        )
        if self.count([sample_text])[0] != len(self._processor.encode(sample_text)):
            raise ValueError(
                "Only BPE models without user-defined pieces are supported"
            )

    def count(self, batch: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._machine.transitions > _MOST_TRANSITIONS:
            self._machine.forget()
        normalised = [self._processor.normalize(text) for text in batch]
        chunk_offsets = lengths_to_offsets(
            [len(text) // self._chunk + 1 for text in normalised]
        )
        symbols = np.full(chunk_offsets[-1] * self._chunk, END_SYMBOL, np.int32)
        for start, text in zip(chunk_offsets * self._chunk, normalised):
            symbols[start : start + len(text)] = code_points(text)
        entry_keys, successors, counts = self._state_maps(
            symbols.reshape(-1, self._chunk)
        )
        return _scan(successors, counts)[
            np.searchsorted(entry_keys, chunk_offsets[:-1] << 32 | START_STATE)
        ]

    def _run(
        self, steps: np.ndarray, chunk_ids: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(chunk_ids), np.int64)
        for symbols in steps:
            states, emitted = self._machine.step(states, symbols[chunk_ids])
            counts += emitted
        return states.astype(np.int64), counts

    def _state_maps(
        self, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build all state maps as one table of sorted (chunk, entry state) keys, successor rows and counts.

        A map covers only its chunk's candidate entry states. The first candidate is guessed from the
        preceding characters. Whenever a chunk exits in a state missing from the next chunk's map, that
        state is added, until every row has a successor or ends its text. Identical chunks share their
        entry states; otherwise a long run of one character would converge one chunk per iteration.
        """
        chunk_ids = np.arange(len(chunks))
        steps = np.ascontiguousarray(chunks.T)
        guessed_states, _ = self._run(
            steps[-self._lookback :],
            chunk_ids - 1,
            np.full(len(chunk_ids), START_STATE),
        )
        checksums = np.fromiter(map(zlib.crc32, chunks), np.int64) >> 1
        sort_order = np.argsort(checksums)
        entry_keys, exit_keys, counts = np.zeros((3, 0), np.int64)
        pending = chunk_ids << 32 | guessed_states
        while len(pending):
            states, emitted = self._run(steps, pending >> 32, pending & 0xFFFFFFFF)
            next_keys = np.where(
                steps[-1, pending >> 32] == END_SYMBOL,
                -1,
                (pending >> 32) + 1 << 32 | states,
            )
            entry_keys, exit_keys, counts = np.hstack(
                [(entry_keys, exit_keys, counts), (pending, next_keys, emitted)]
            )
            missing = next_keys[(next_keys >= 0) & ~np.isin(next_keys, entry_keys)]
            checksum, state = np.divmod(
                np.unique(checksums[missing >> 32] << 32 | missing & 0xFFFFFFFF),
                1 << 32,
            )
            starts, stops = (
                np.searchsorted(checksums, checksum, side, sort_order)
                for side in ("left", "right")
            )
            candidates = sort_order[
                concat_ranges(starts, stops - starts)
            ] << 32 | np.repeat(state, stops - starts)
            pending = candidates[~np.isin(candidates, entry_keys)]
        entry_keys, exit_keys, counts = np.stack([entry_keys, exit_keys, counts])[
            :, np.argsort(entry_keys)
        ]
        return (
            entry_keys,
            np.where(
                exit_keys < 0, len(entry_keys), np.searchsorted(entry_keys, exit_keys)
            ),
            counts,
        )


def _scan(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts from each row to the end of its text by pointer jumping, doubling the span each step."""
    sentinel = len(counts)
    successors = np.append(successors, sentinel)
    counts = np.append(counts, 0)
    while (successors < sentinel).any():
        successors, counts = successors[successors], counts + counts[successors]
    return counts


@lru_cache(maxsize=1)
def load_counter(definition: bytes) -> TokenCounter:
    """Return the model's counter, cached per Python worker so compiled transitions are reused across tasks."""
    return TokenCounter(definition)
