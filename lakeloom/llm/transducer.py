"""A SentencePiece BPE model compiled into a deterministic transducer that counts tokens.

A state is the suffix of the input so far whose tokenisation could still change. A transition consumes
one character and emits the number of tokens that become final. The full automaton has many millions
of states, so transitions are compiled lazily on first use and cached in a hash table.
"""

import math
import sys
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from sentencepiece import SentencePieceProcessor

# End-of-text sentinel: flushes the pending tokens and returns to the start state.
END_SYMBOL = 0x110000
START_STATE = 0

_SYMBOL_BITS = 21
_EMPTY_SLOT = -1
_HASH_MULTIPLIER = 0x61C8864680B583EB


class CountingTransducer:
    """Caches compiled transitions in an open-addressing hash table with vectorised numpy lookups."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        piece_ids = range(processor.get_piece_size())
        if sum(map(processor.is_byte, piece_ids)) != 256:
            raise ValueError("Only models with byte fallback are supported")
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        ]
        self._scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_ids
        }
        self._beginnings = {
            piece[:length] for piece in self._scores for length in range(len(piece))
        }
        self.forget()

    def forget(self) -> None:
        """Clear all cached states and transitions to free memory."""
        self.transitions = 0
        self._pending, self._states, self._tokenised = [""], {"": START_STATE}, {}
        self._new_table(20)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the number of tokens emitted for each (state, symbol) pair."""
        while 2 * (self._filled + len(states)) > len(self._keys):
            self._new_table(self._bits + 1)
        keys = states.astype(np.int64) << _SYMBOL_BITS | symbols
        slots = keys * _HASH_MULTIPLIER >> 64 - self._bits & len(self._keys) - 1
        misses = np.flatnonzero(self._keys[slots] != keys)
        while len(misses):
            to_insert = misses[self._keys[slots[misses]] == _EMPTY_SLOT]
            self._keys[slots[to_insert]] = keys[to_insert]
            for slot in set(slots[to_insert].tolist()):
                self._moves[slot] = self._compile(
                    *divmod(int(self._keys[slot]), 1 << _SYMBOL_BITS)
                )
                self._filled += 1
            misses = misses[self._keys[slots[misses]] != keys[misses]]
            slots[misses] = (slots[misses] + 1) % len(self._keys)
        return tuple(self._moves.take(slots, axis=0).T)

    def _new_table(self, bits: int) -> None:
        self._bits, self._filled = bits, 0
        self._keys, self._moves = np.full(1 << bits, _EMPTY_SLOT), np.zeros(
            (1 << bits, 2), np.int32
        )

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Compute the next state and the emitted token count for one transition.

        Regardless of later input, a token will start at one of the split points whose suffix is a prefix
        of a vocabulary piece, and BPE tokenises the text before a token boundary independently of the
        rest. The leading tokens common to all those split points are therefore final.
        """
        text = self._pending[state]
        if symbol == END_SYMBOL:
            final_tokens = self._tokens(text)
        else:
            text += chr(symbol)
            split_points = [
                i for i in range(len(text) + 1) if text[i:] in self._beginnings
            ]
            final_tokens = commonprefix([self._tokens(text[:i]) for i in split_points])
        suffix = text[sum(map(len, final_tokens)) :]
        if self._states.setdefault(suffix, len(self._pending)) == len(self._pending):
            self._pending.append(suffix)
        self.transitions += 1
        emitted = sum(
            1 if token in self._scores else len(token.encode())
            for token in final_tokens
        )
        return self._states[suffix], emitted

    def _tokens(self, text: str) -> tuple[str, ...]:
        """Tokenise a short string with BPE, merging the highest-scoring pair first and the leftmost on ties."""
        if text not in self._tokenised:
            parts = list(text)
            while len(parts) > 1:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in pairwise(parts)
                ]
                best_index = scores.index(max(scores))
                if scores[best_index] == -math.inf:
                    break
                parts[best_index : best_index + 2] = [
                    parts[best_index] + parts[best_index + 1]
                ]
            self._tokenised[text] = tuple(map(sys.intern, parts))
        return self._tokenised[text]
