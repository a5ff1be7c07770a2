"""Tokenizer loading, and encoding of texts in parts that can be tokenized independently.

Token ids are stored as one binary value per document: little-endian unsigned 32-bit integers, which
`np.frombuffer` reads without copying. `id_array` converts such a column to an array.
"""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakeloom.llm.batches import (
    WordCache,
    binary_array,
    lengths_to_offsets,
    flatten,
    is_space,
)
from lakeloom.sources import files

TOKEN_ID = np.dtype("<u4")

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_PARTS_PER_TEXT = 128


def read_tokenizer(spark: SparkSession, file: str) -> bytes:
    """Read a tokenizer file given by URI, by path, or by file name under `$TOKENIZER_DIR`.

    The bytes are sent to the tasks, so executors do not need a copy of the file.
    """
    if urlsplit(file).scheme:
        return files.read_bytes(spark, file)
    return Path(os.environ.get("TOKENIZER_DIR", ""), file).read_bytes()


def id_array(ids: Column | str) -> Column:
    """Convert a binary column of token ids to array<int>."""

    def unpack(values: pa.Array) -> pa.Array:
        rows = (
            None if value is None else np.frombuffer(value, "<i4")
            for value in values.to_pylist()
        )
        return pa.array(rows, pa.list_(pa.int32()))

    return arrow_udf(unpack, "array<int>")(ids)


@lru_cache(maxsize=1)
def library_tokenizer(definition: bytes) -> Tokenizer:
    """Load a `tokenizers.Tokenizer`, single-threaded by default and with truncation and padding disabled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PartwiseEncoder:
    """Encodes texts by splitting them before the space preceding each word and encoding the distinct parts.

    `encode_parts` defaults to the tokenizers library. Raises ValueError if the tokenizer depends on
    context across these splits.
    """

    def __init__(
        self, definition: bytes, encode_parts: WordCache | None = None
    ) -> None:
        self._tokenizer = library_tokenizer(definition)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = np.arange(256) > 0x20
        self._begins_word[
            _MULTIBYTE_SPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens]
        ] = False
        self._token_bytes = None if encode_parts else _token_bytes(self._tokenizer)
        default_encoder = (
            self._encode_with_library
            if self._token_bytes is None
            else self._encode_joined
        )
        self._memo = encode_parts or WordCache(default_encoder)
        sample_texts = pa.array(
            ["It's  one\ntest,\tof 12 \n\n parts " + "  ".join(added_tokens)]
        )
        if self(sample_texts) != self._encode_with_library(sample_texts):
            raise ValueError(
                "This tokenizer does not encode the words of a text independently"
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten(texts)
        is_split = self._before_words(data, offsets)
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        ids, id_offsets = flatten(
            self._memo(binary_array(data, split_offsets)), TOKEN_ID
        )
        return binary_array(ids, id_offsets[np.searchsorted(split_offsets, offsets)])

    def _before_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where a space precedes a word in the same text."""
        mask = np.zeros(len(data) + 1, bool)
        mask[:-2] = is_space(data[:-1]) & self._begins_word[data[1:]]
        mask[offsets - 1] = False
        return mask

    def _encode_joined(self, parts: pa.Array) -> pa.Array:
        """Encode concatenated parts and split the ids by byte offset, as the library is slow on tiny texts."""
        data, offsets = flatten(parts)
        is_chunk_start = ~self._before_words(data, offsets)[offsets]
        is_chunk_start[::_PARTS_PER_TEXT] = True
        chunks = binary_array(data, offsets[is_chunk_start]).cast(pa.large_string())
        ids, _ = flatten(self._encode_with_library(chunks), TOKEN_ID)
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_with_library(self, parts: pa.Array) -> pa.Array:
        ids = [
            enc.ids
            for enc in self._tokenizer.encode_batch_fast(
                parts.to_pylist(), add_special_tokens=False
            )
        ]
        return binary_array(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID),
            lengths_to_offsets(list(map(len, ids))),
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id, or None unless tokens reproduce the text byte for byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    modifies_text = [
        tokenizer.normalizer is not None,
        not isinstance(pre_tokenizer, ByteLevel) or pre_tokenizer.add_prefix_space,
        not vocabulary.keys() >= set(ByteLevel.alphabet()),
        *(
            getattr(tokenizer.model, attr, True)
            for attr in ("continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(token.lstrip or token.rstrip for token in added_tokens.values()),
    ]
    if any(modifies_text):
        return None
    byte_lengths = np.zeros(max(chain(vocabulary.values(), added_tokens)) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    byte_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return byte_lengths
