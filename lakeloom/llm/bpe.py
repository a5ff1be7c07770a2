"""BPE encoding and decoding of documents, with the same results as the tokenizers library.

Normalisation and pre-tokenization are delegated to the library, since they depend on its Unicode tables.
Merging (see `merges`) and decoding are implemented here on flat arrays. No shuffle is required.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lakeloom.llm.batches import (
    WordCache,
    binary_array,
    lengths_to_offsets,
    code_points,
    flatten,
    split_batches,
)
from lakeloom.llm.corpus import select_texts
from lakeloom.llm.merges import MergeTable
from lakeloom.llm.tasks import map_batches
from lakeloom.llm.vocabulary import (
    TOKEN_ID,
    PartwiseEncoder,
    library_tokenizer,
    read_tokenizer,
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
_CODE_POINT_TO_BYTE = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 0x100)
)

# Added tokens are never merged. Each is a single-symbol word, with code points starting at this value.
_FIRST_ADDED = 0x200

# Encoding and decoding use many times their input size in memory, so input is processed in slices.
_SLICE_BYTES = 1 << 20
_CACHE_BYTES = 2 << 20


def encode(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each row to (doc_id, n_tokens, ids) with a byte-level BPE tokenizer, adding no special tokens.

    `with_decoded` adds a `decoded` column with the round-tripped text. Null and empty texts produce no
    tokens, and merge rank ties go to the leftmost pair. Rows with a null `doc_id` and duplicate rows are
    encoded as usual, extra columns are ignored, and empty input returns an empty DataFrame.
    """
    definition = read_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_batches(batches):
        codec = load_codec(definition)
        encoder = PartwiseEncoder(definition, WordCache(codec.encode, _CACHE_BYTES))
        encoded = (
            batch.append_column("ids", encoder(batch["text"]))
            for batch in split_batches(batches, size=_SLICE_BYTES)
        )
        for batch in split_batches(encoded, "ids", _SLICE_BYTES):
            columns = [
                batch["doc_id"],
                np.diff(flatten(batch["ids"], TOKEN_ID)[1]),
                batch["ids"],
            ]
            yield [*columns, codec.decode(batch["ids"])] if with_decoded else columns

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(select_texts(docs), encode_batches, schema)


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, text), including special tokens.

    Null `ids` decode to an empty string, unknown token ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    definition = read_tokenizer(encoded_df.sparkSession, tokenizer_file)

    def decode_batches(batches):
        for batch in split_batches(batches, "ids", _SLICE_BYTES):
            yield batch["doc_id"], load_codec(definition).decode(batch["ids"])

    input_df = encoded_df.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_batches(input_df, decode_batches, "doc_id long, text string")


class BpeCodec:
    """Encoder and decoder for a byte-level BPE vocabulary with an optional end-of-word suffix."""

    def __init__(self, definition: bytes) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        decoder = spec["decoder"] and spec["decoder"]["type"]
        unsupported = [
            model["type"] != "BPE" or decoder not in (None, "ByteLevel"),
            *(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            ),
            *(
                token[option]
                for token in spec["added_tokens"]
                for option in ("lstrip", "rstrip", "single_word")
            ),
        ]
        if any(unsupported) or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        vocabulary = model["vocab"]
        tokenizer = library_tokenizer(definition)
        self._normalise = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._table = MergeTable(vocabulary, merge_pairs)

        self._added = {
            token: chr(code) for code, token in enumerate(added_tokens, _FIRST_ADDED)
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})").split
        self._inner, self._final = np.zeros(
            (2, _FIRST_ADDED + len(added_tokens)), np.int64
        )
        self._final[_FIRST_ADDED:] = list(added_tokens.values())
        for symbols, suffix in (
            (self._inner, ""),
            (self._final, model["end_of_word_suffix"] or ""),
        ):
            symbols[list(_CODE_POINT_TO_BYTE)] = [
                vocabulary[chr(code) + suffix] for code in _CODE_POINT_TO_BYTE
            ]

        id_to_bytes = {
            token_id: (
                token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocabulary.items()
            if token not in added_tokens
        } | {token_id: token.encode() for token, token_id in added_tokens.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )
        self._separator = pa.scalar(b"" if decoder else b" ", pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids."""
        words, text_offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for segment in self._around_added(text):
                if segment in self._added:
                    words.append(self._added[segment])
                else:
                    words += [word for word, _ in self._split(self._normalise(segment))]
            text_offsets.append(len(words))
        codes = code_points("".join(words))
        word_offsets = lengths_to_offsets(list(map(len, words)))
        symbols = self._inner[codes]
        symbols[word_offsets[1:] - 1] = self._final[codes[word_offsets[1:] - 1]]
        tokens, token_offsets = self._table.merge(symbols, word_offsets)
        return binary_array(tokens.astype(TOKEN_ID), token_offsets[text_offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to text."""
        flat_ids, offsets = flatten(ids, TOKEN_ID)
        tokens = self._spellings.take(np.minimum(flat_ids, len(self._spellings) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), self._separator
        )
        try:
            return joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [content.decode(errors="replace") for content in joined.to_pylist()]
            )


@lru_cache(maxsize=1)
def load_codec(definition: bytes) -> BpeCodec:
    """Return the codec for a tokenizer definition, cached per Python worker."""
    return BpeCodec(definition)
