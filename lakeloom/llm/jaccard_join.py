"""Exact Jaccard similarity self-join on word shingles, returning groups of near-duplicate documents.

Similar sets have similar sizes, so only sets in the same or adjacent size bands are compared. Bands are
partitioned into tiles of bounded size. Within a tile, bitmap signatures give an upper bound on each
overlap, and sorted arrays are intersected only when that bound meets the threshold (`jaccard_tiles`).

With banding alone, band size would grow linearly with the corpus and the tile count quadratically.
Three pruning steps prevent this without missing any matches:

1. Documents with too many shingles unique to them cannot match and are filtered out before tiling.
2. Prefix filtering: similar sets share one of their rarest shingles, which splits a band into neighbourhoods.
3. Members of a large group that are already in the same component are not compared with each other.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from lakeloom.functions.common import coalesce_zero
from lakeloom.llm.batches import Words, lengths_to_offsets, split_batches
from lakeloom.llm.components import connected_components, with_component
from lakeloom.llm.corpus import deduplicate_by_id, broadcast_if_small, select_texts
from lakeloom.llm.jaccard_tiles import connect_tile, count_tile
from lakeloom.llm.repeats import Occurrences, find_repeated_positions
from lakeloom.llm.rolling import SlidingWindows
from lakeloom.llm.tasks import map_batches, map_groups, get_shuffle_partitions
from lakeloom.operators.joins import splittable_join
from lakeloom.sources.scratch import (
    keeps_only_result,
    materialise,
    materialise_and_count,
)

# A cell is the unit of comparison: the sets of one band and the next band within one neighbourhood.
_CELL_KEYS = ["neighbourhood", "band"]
_TILE_KEYS = [*_CELL_KEYS, "first", "second"]

# Minimum weight of a set within a block, which also caps the number of sets per block.
_MIN_WEIGHT = 256
# Minimum number of sets per task; smaller workloads are not worth splitting.
_MIN_SHARE = 64


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1_000_000,
    count_links: bool = False,
) -> DataFrame:
    """Group near-duplicates and return (doc_id, n_shingles, component_id, kept) for every document.

    Each document is represented by the 64-bit hashes of its distinct shingles of `words` words, with A-Z
    lowercased; a shorter text forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least `threshold`. `component_id` is the smallest id in the connected component,
    and that document is marked `kept`. A tile holds two blocks, each limited to about `block_shingles`
    shingles and one task's share of all sets; neither limit affects the result.

    `count_links` adds `n_links`, the number of directly linked documents. This does not materialise the
    pairs, but it does require comparing every pair of distinct texts in a group.

    Null and blank texts have no shingles and are never linked. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input returns an empty DataFrame.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles have at least one word, and the threshold is above 0 and at most 1"
        )
    docs = deduplicate_by_id(select_texts(docs))
    ratio = Fraction(threshold).limit_denominator(1_000_000)

    def count_shingles(batches):
        for batch in split_batches(batches):
            yield batch["doc_id"], shingle_sets(batch["text"], words).value_lengths()

    sizes = materialise(
        map_batches(docs, count_shingles, "doc_id long, n_shingles long")
    )
    sets, duplicates = _deduplicate_sets(
        _filter_candidates(docs, sizes, words, ratio), words
    )
    cells = _assign_cells(sets, ratio).withColumn(
        "weight", _block_weight(sets, block_shingles)
    )
    groups = with_component(
        sizes,
        "doc_id",
        _find_components(cells, duplicates, ratio, block_shingles),
        "component_id",
    )
    groups = groups.withColumn("kept", col("doc_id") == col("component_id"))
    if not count_links:
        return groups
    return groups.join(
        _count_links(cells, duplicates, ratio, block_shingles), "doc_id", "left"
    ).fillna(0)


def shingle_sets(texts: pa.Array, words: int) -> pa.ListArray:
    """Return the sorted, distinct shingle hashes of each text."""
    windows = SlidingWindows(Words.of(pc.ascii_lower(texts)), words, keep_short=True)
    hashes = windows.hashes().view(np.int64)
    for doc_hashes in np.split(hashes, windows.bounds[1:-1]):
        doc_hashes.sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[windows.bounds] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_distinct)[windows.bounds], hashes[is_distinct[:-1]]
    )


def _min_overlap(ratio: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to meet the threshold."""
    return expr(
        f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )


def _with_bands(df: DataFrame, ratio: Fraction) -> DataFrame:
    """Emit each row twice: in its own size band (`is_host` true) and in the band below (`is_host` false)."""
    # Widen the bands slightly so that rounding error cannot put similar sizes two bands apart.
    band = floor(log("n_shingles") / (1e-6 - math.log(ratio)))
    banded = df.select("*", posexplode(array(band - 1, band)).alias("is_host", "band"))
    return banded.withColumn("is_host", col("is_host") == 1)


def _filter_candidates(
    docs: DataFrame, sizes: DataFrame, words: int, ratio: Fraction
) -> DataFrame:
    """Keep documents that share enough shingles with the rest of the corpus. May include false positives."""

    def extract_occurrences(batch):
        sets = shingle_sets(batch["text"], words)
        hashes = sets.flatten().to_numpy().view(np.uint64)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.value_lengths())
        # Truncating hashes to 32 bits is safe because a collision can only cause a false positive.
        return (
            Occurrences(
                hashes.astype(np.uint32), doc_ids, np.zeros(len(hashes), np.int32)
            ),
            hashes,
        )

    shared_counts = (
        find_repeated_positions(docs, extract_occurrences, with_earliest=True)
        .groupBy("doc_id")
        .count()
    )
    candidates = sizes.join(shared_counts, "doc_id").filter(
        col("count") >= _min_overlap(ratio)
    )
    return docs.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )


def _deduplicate_sets(docs: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """Return one representative document per distinct shingle set, and edges to it from its duplicates."""

    def compute_sets_and_digests(batches):
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], words)
            digests = [
                hashlib.sha256(shingles.values.to_numpy()).digest() for shingles in sets
            ]
            yield batch["doc_id"], sets.value_lengths(), sets, digests

    schema = "doc_id long, n_shingles long, shingles array<long>, digest binary"
    sets = materialise(map_batches(docs, compute_sets_and_digests, schema))
    duplicates = materialise(_link_by_keys(sets.select("doc_id", "digest"), ["digest"]))
    return (
        materialise(sets.drop("digest").join(duplicates, "doc_id", "left_anti")),
        duplicates,
    )


def _link_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return an edge from each document to the smallest doc_id with the same keys, excluding self-loops."""
    groups = df.groupBy(*keys).agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    with_leader = splittable_join(df, groups.filter("members > 1"), keys)
    return with_leader.filter("doc_id <> leader").select("doc_id", "leader")


def _assign_cells(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Assign each set to its two cells using prefix filtering.

    With shingles ordered rarest first, two matching sets share a shingle within their prefixes of length
    `size - min_overlap + 1`. Neighbourhoods are the connected components formed by shared prefix shingles.
    """
    elements = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    shared_counts = elements.groupBy("shingle").count().filter("count > 1")
    # Rank by descending frequency so that dropping unshared shingles does not change the other ranks.
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    prefixes = (
        splittable_join(elements, shared_counts, ["shingle"])
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= _min_overlap(ratio))
        .select("doc_id", "n_shingles", "shingle")
    )
    edges = _link_by_keys(
        _with_bands(materialise(prefixes), ratio), ["shingle", "band"]
    )
    with_neighbourhood = with_component(
        sets, "doc_id", connected_components(edges), "neighbourhood"
    )
    return _with_bands(materialise(with_neighbourhood), ratio)


def _find_components(
    cells: DataFrame, known_edges: DataFrame, ratio: Fraction, block_shingles: int
) -> DataFrame:
    """Compute connected components over the known edges and all matches within each cell.

    The first pass compares block 0 of each cell with all of its blocks, which completes small cells and
    connects most of any large group. The second pass only has to probe with sets outside their cell's
    largest group.
    """

    def find_edges(blocks: DataFrame) -> DataFrame:
        compare = partial(connect_tile, threshold=ratio)
        return map_groups(
            _build_tiles(blocks, "label"),
            _TILE_KEYS,
            compare,
            "label long, joined long",
        )

    assigned = _assign_blocks(cells, block_shingles, lit(False))
    first_pass_edges = find_edges(
        assigned.withColumns({"probing": lit(1), "label": col("doc_id")})
    )
    components = connected_components(first_pass_edges.union(known_edges))

    remaining = assigned.filter("block > 0").select(*cells.columns)
    remaining, count = materialise_and_count(
        with_component(remaining, "doc_id", components, "label")
    )
    if not count:
        return components
    group_sizes = remaining.groupBy(*_CELL_KEYS, "label").count()
    largest = group_sizes.groupBy(*_CELL_KEYS).agg(
        max_by("label", struct("count", "label")).alias("largest")
    )
    with_largest = splittable_join(remaining, materialise(largest), _CELL_KEYS)
    second_pass_edges = find_edges(
        _assign_blocks(with_largest, block_shingles, col("label") == col("largest"))
    )
    second_pass_edges, count = materialise_and_count(second_pass_edges)
    return (
        connected_components(second_pass_edges.union(components))
        if count
        else components
    )


def _count_links(
    cells: DataFrame, duplicates: DataFrame, ratio: Fraction, block_shingles: int
) -> DataFrame:
    """Return (doc_id, n_links) for the sets in the cells and for their exact duplicates."""
    duplicate_counts = duplicates.groupBy(col("leader").alias("doc_id")).count()
    weighted = cells.join(duplicate_counts, "doc_id", "left").withColumn(
        "copies", coalesce_zero("count") + 1
    )
    tiles = _build_tiles(
        _assign_blocks(weighted, block_shingles, lit(False)), "doc_id", "copies"
    )
    tile_counts = map_groups(
        tiles,
        _TILE_KEYS,
        partial(count_tile, threshold=ratio),
        "doc_id long, count long",
    )
    totals = materialise(
        tile_counts.union(duplicate_counts)
        .groupBy("doc_id")
        .agg(F.sum("count").alias("n_links"))
    )
    return totals.union(
        splittable_join(duplicates, totals.toDF("leader", "n_links"), ["leader"]).drop(
            "leader"
        )
    )


def _block_weight(sets: DataFrame, block_shingles: int) -> Column:
    """Return how much of a block's capacity each set uses.

    The lower bound makes one task's share of the sets fill a block however small they are, which spreads
    a skewed group across the cluster. The upper bound of one block avoids replicating a set to pair it
    with empty blocks.
    """
    sets_per_task = max(
        _MIN_SHARE, sets.count() // get_shuffle_partitions(sets.sparkSession)
    )
    min_weight = max(_MIN_WEIGHT, block_shingles // sets_per_task)
    return least(greatest("n_shingles", lit(min_weight)), lit(block_shingles))


def _assign_blocks(
    cells: DataFrame, block_shingles: int, is_passive: Column
) -> DataFrame:
    """Hash-partition each cell's sets into `blocks` blocks, with non-passive sets in the first `probing`."""
    weight = col("weight")
    n_probe, n_passive = (
        ceil(F.sum(weight * m.cast("int")) / block_shingles)
        for m in (~is_passive, is_passive)
    )
    cell_stats = cells.groupBy(*_CELL_KEYS).agg(
        n_probe.alias("probing"),
        (n_probe + n_passive).alias("blocks"),
        (bool_or("is_host") & (F.count("*") > 1)).alias("has_pairs"),
    )
    hashed = xxhash64("doc_id", "probing", "blocks")
    n_probe = col("probing")
    block = when(is_passive, n_probe + pmod(hashed, col("blocks") - n_probe)).otherwise(
        pmod(hashed, n_probe)
    )
    with_stats = splittable_join(
        cells,
        cell_stats.filter("has_pairs AND probing > 0").drop("has_pairs"),
        _CELL_KEYS,
    )
    return with_stats.withColumn("block", block)


def _build_tiles(assigned: DataFrame, *extra_cols: str) -> DataFrame:
    """Replicate sets into tiles, pairing each probing block with itself and with every later block."""
    block, n_probe = col("block"), col("probing")
    n_partners = when(block < n_probe, col("blocks")).otherwise(n_probe)
    return assigned.withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    ).select(
        *_CELL_KEYS,
        least("block", "partner").alias("first"),
        greatest("block", "partner").alias("second"),
        *("block", "is_host", "shingles", *extra_cols),
    )
