"""Exact substring deduplication: removes passages that already occur elsewhere in the corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    sort_array,
    when,
)

from lakeloom.functions.common import coalesce_array
from lakeloom.llm.batches import Words, lengths_to_offsets, concat_ranges, split_batches
from lakeloom.llm.corpus import deduplicate_by_id, select_texts
from lakeloom.llm.repeats import Occurrences, find_repeated_positions
from lakeloom.llm.rolling import HASH_BASES, SlidingWindows
from lakeloom.llm.tasks import map_batches
from lakeloom.sources.scratch import materialise

_RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: int, stop: int>>"""


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller id, or at a smaller position in the same
    document. Words are split on ASCII whitespace and compared without normalisation. For each document,
    returns the remaining words joined by spaces as `text`, `n_words`, `n_removed`, and the maximal
    `removed` intervals of word positions (zero-based, with `stop` exclusive).

    Nothing is removed from texts that are null, empty or shorter than the window. Rows with a null id
    are dropped, rows are deduplicated by id, other columns are ignored, and empty input gives empty output.

    Windows are compared by two Rabin-Karp hashes: one selects a bucket of about a million windows and
    the other has 64 bits. The collision rate is therefore about 1 in 10^13 windows at any corpus size.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    docs = deduplicate_by_id(select_texts(docs))

    def hash_windows(batch):
        windows = SlidingWindows(Words.of(batch["text"]), window)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), windows.counts)
        hashes, bucket_hashes = map(windows.hashes, HASH_BASES)
        return (
            Occurrences(
                hashes, doc_ids, concat_ranges(0, windows.counts).astype(np.int32)
            ),
            bucket_hashes,
        )

    intervals_df = materialise(
        _merge_intervals(find_repeated_positions(docs, hash_windows), window)
    )
    joined_df = docs.join(intervals_df, "doc_id", "left").withColumn(
        "removed", coalesce_array("removed")
    )
    return map_batches(joined_df, _remove_intervals, _RESULT_SCHEMA)


def _merge_intervals(repeats_df: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into intervals."""
    window_spec = Window.partitionBy("doc_id").orderBy("position")
    position = col("position")
    is_start = coalesce(position - lag(position).over(window_spec) > window, lit(True))
    is_end = coalesce(lead(position).over(window_spec) - position > window, lit(True))
    return (
        repeats_df.withColumns(
            {"start": when(is_start, position), "stop": when(is_end, position + window)}
        )
        .dropna("all", subset=["start", "stop"])
        .groupBy("doc_id")
        .agg(
            *(sort_array(collect_list(name)).alias(name) for name in ("start", "stop"))
        )
        .select("doc_id", arrays_zip("start", "stop").alias("removed"))
    )


def _remove_intervals(batches):
    for batch in split_batches(batches):
        words, intervals = Words.of(batch["text"]), batch["removed"].flatten()
        starts, stops = (intervals.field(name).to_numpy() for name in ("start", "stop"))
        doc_offsets = np.repeat(
            words.text_bounds[:-1], pc.list_value_length(batch["removed"])
        )
        keep_mask = np.ones(len(words.starts), bool)
        keep_mask[concat_ranges(doc_offsets + starts, stops - starts)] = False
        kept_offsets = lengths_to_offsets(keep_mask)[words.text_bounds]
        n_words = np.diff(words.text_bounds)
        kept_words = pa.LargeListArray.from_arrays(
            kept_offsets, words.array().filter(keep_mask)
        )
        text = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
        yield batch["doc_id"], text, n_words, n_words - np.diff(kept_offsets), batch[
            "removed"
        ]
