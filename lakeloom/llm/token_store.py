"""Storage for a tokenised corpus as bit-packed shards, sorted by ascending document id.

`shards/<number>.tokens` is a sequence of blocks of whole documents. All numbers are little-endian:

    "LLTK", bit width (uint32), document count (uint64), token count (uint64)
    each document's id (int64), then each document's token count (int64)
    the token ids, packed at that bit width (`bit_packing`)

`index/` is a Parquet table with one row per block: its `shard`, its byte `offset` in that shard, its
`start` token position in the corpus, its `n_tokens`, and its `first_doc_id` and `last_doc_id`. The index
is written last, and only the blocks it lists are part of the store.
"""

import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lakeloom.llm import storage
from lakeloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten,
    split_batches,
)
from lakeloom.llm.bit_packing import GROUP_SIZE, bits_for, pack, packed_size, unpack
from lakeloom.llm.corpus import deduplicate_by_id, select_texts
from lakeloom.llm.tasks import map_batches, repartition_work
from lakeloom.llm.vocabulary import (
    TOKEN_ID,
    PartwiseEncoder,
    library_tokenizer,
    read_tokenizer,
)
from lakeloom.operators.ordered import with_running_aggregates
from lakeloom.sources import files
from lakeloom.sources.scratch import materialise, scratch_scope

_MAGIC = b"LLTK"
_HEADER = struct.Struct("<4sIQQ")
_BLOCK_SCHEMA = (
    "shard string, offset long, n_tokens long, first_doc_id long, last_doc_id long"
)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None
) -> None:
    """Encode the documents with the tokenizers library and write them to a new or empty directory.

    If given, `end_id` is appended to each document, so a null or empty text is stored as that id alone.
    Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty
    input gives an empty store.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(spark, tokenizer_path)
    bits = bits_for(
        max(end_id or 0, *library_tokenizer(definition).get_vocab().values()) + 1
    )
    shards_dir = storage.require_empty_folder(
        spark, files.join(storage.require_empty_folder(spark, path), "shards")
    )

    def write_shard(batches):
        batch_iter = split_batches(batches)
        if (first_batch := next(batch_iter, None)) is None:
            return
        encoder = _load_encoder(definition)
        shard_name = f"{TaskContext.get().partitionId():06}.tokens"
        with storage.publish(shards_dir, shard_name) as stream:
            for batch in chain([first_batch], batch_iter):
                doc_ids = batch["doc_id"].to_numpy()
                token_ids, offsets = flatten(encoder(batch["text"]), TOKEN_ID)
                if end_id is not None:
                    token_ids, offsets = np.insert(
                        token_ids, offsets[1:], end_id
                    ), offsets + np.arange(len(offsets))
                yield [shard_name], [stream.tell()], [len(token_ids)], doc_ids[
                    :1
                ], doc_ids[-1:]
                _write_block(stream, doc_ids, np.diff(offsets), token_ids, bits)

    with scratch_scope(spark):
        sorted_df = (
            deduplicate_by_id(select_texts(docs))
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        blocks_df = materialise(
            map_batches(sorted_df, write_shard, _BLOCK_SCHEMA)
        ).withColumn("bits", lit(bits))
        index_df = with_running_aggregates(
            blocks_df, "bits", ["first_doc_id"], sums={"start": col("n_tokens")}
        )
        index_df.write.parquet(files.join(path, "index"))


def read_tokens(
    spark: SparkSession, path: str, doc_ids: range | None = None
) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for all documents, or for an id range, skipping blocks outside it."""
    shards_dir = files.qualify_path(spark, files.join(path, "shards"))

    def read_blocks(batches):
        for block in (block for batch in batches for block in batch.to_pylist()):
            with storage.open_seekable(
                files.join(shards_dir, block["shard"])
            ) as stream:
                bits, n_docs = _read_block_header(stream, block["offset"])
                block_doc_ids, lengths = np.frombuffer(
                    stream.read(16 * n_docs), "<i8"
                ).reshape(2, n_docs)
                token_ids, offsets = _read_ids(
                    stream, 0, block["n_tokens"], bits
                ), lengths_to_offsets(lengths)
            yield block_doc_ids, block["start"] + offsets[:-1], lengths, binary_array(
                token_ids, offsets
            )

    def overlaps_range(min_col: str, max_col: str) -> Column:
        if doc_ids is None:
            return lit(True)
        return (col(max_col) >= doc_ids.start) & (col(min_col) < doc_ids.stop)

    blocks_df = repartition_work(
        _read_index(spark, path).filter(overlaps_range("first_doc_id", "last_doc_id"))
    )
    tokens_df = map_batches(
        blocks_df, read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )
    return tokens_df.filter(overlaps_range("doc_id", "doc_id"))


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Return the token ids at positions [start, stop), such as one training sample, reading only those bytes."""
    blocks_df = _read_index(spark, path).filter(
        (col("start") < stop) & (expr("start + n_tokens") > start)
    )
    shards_dir = files.qualify_path(spark, files.join(path, "shards"))
    chunks = [np.zeros(0, TOKEN_ID)]
    for block in blocks_df.orderBy("start").collect() if start < stop else []:
        with storage.open_seekable(files.join(shards_dir, block.shard)) as stream:
            bits, n_docs = _read_block_header(stream, block.offset)
            stream.seek(stream.tell() + 16 * n_docs)
            local_start, local_stop = max(start - block.start, 0), min(
                stop - block.start, block.n_tokens
            )
            chunks.append(_read_ids(stream, local_start, local_stop, bits))
    return np.concatenate(chunks)


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes) -> PartwiseEncoder:
    """Return the encoder, cached per Python worker so its word cache is reused across tasks."""
    return PartwiseEncoder(definition)


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, start long").parquet(
        files.join(path, "index")
    )


def _write_block(
    stream, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray, bits: int
) -> None:
    stream.write(_HEADER.pack(_MAGIC, bits, len(doc_ids), len(token_ids)))
    stream.write(np.concatenate([doc_ids, lengths], dtype="<i8").tobytes())
    stream.write(pack(token_ids, bits))


def _read_block_header(stream: pa.NativeFile, offset: int) -> tuple[int, int]:
    """Read the block header at `offset` and return the token id bit width and the document count."""
    stream.seek(offset)
    magic, bits, n_docs, _ = _HEADER.unpack(stream.read(_HEADER.size))
    if magic != _MAGIC:
        raise ValueError(f"No block of tokens begins at offset {offset}")
    return bits, n_docs


def _read_ids(stream: pa.NativeFile, start: int, stop: int, bits: int) -> np.ndarray:
    """Read token ids [start, stop) from the packed data that begins at the current stream position."""
    group_index, offset_in_group = divmod(start, GROUP_SIZE)
    stream.seek(stream.tell() + group_index * bits)
    count = stop - group_index * GROUP_SIZE
    return unpack(stream.read(packed_size(count, bits)), count, bits)[offset_in_group:]
