"""Exact cosine range join of embeddings, reported as groups of near-duplicates.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum Euclidean distance, `reach`.
Each vector is assigned to the Voronoi cell of its nearest pivot (its home cell), and is replicated to
another cell only if the triangle inequality allows a match there. Cells are then joined independently,
in tiles of bounded size. The `host` side of a cell's join holds its own vectors; the `guest` side holds
the replicas and its own non-core vectors.

Vectors within `reach / 2` of a pivot form its core and all match each other. They are counted rather
than compared, so a huge group of near-duplicates costs no more than the same number of other vectors.
Further pruning depends on the data: if it is uniform across many dimensions, all cells are neighbours.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    sha2,
    xxhash64,
)

from lakeloom.functions.common import coalesce_zero
from lakeloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten,
    parent_indices,
)
from lakeloom.llm.components import connected_components, union_sets, with_component
from lakeloom.llm.corpus import deduplicate_by_id
from lakeloom.llm.tasks import map_batches, map_groups
from lakeloom.operators.joins import splittable_join
from lakeloom.sources.scratch import (
    keeps_only_result,
    materialise,
    materialise_and_count,
)

# Safety margin for distance bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-6
_MATMUL_BATCH_ROWS = 512

_CELL_ASSIGNMENT_SCHEMA = """
    vec_id long, copies long, point binary, home int, distance double,
    visits array<struct<cell: int, distance: double>>"""


@keeps_only_result
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 4096,
    max_pivots: int = 4096,
) -> DataFrame:
    """Group near-duplicate (vec_id, embedding) rows, returning (vec_id, n_links, component_id, kept).

    Two vectors match if their double-precision cosine similarity is at least `threshold` (inclusive).
    `component_id` is the smallest id in the connected component, and that vector is marked `kept`. One
    pivot is sampled per `block_rows` vectors, up to `max_pivots`; neither parameter affects the result.

    Vectors that are null, empty or zero or contain a null or non-finite value match nothing, and vectors
    of different dimensions never match. Rows with a null id are dropped, duplicate ids count once,
    extra columns are ignored, and empty input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    input_df = vectors.selectExpr(
        "CAST(vec_id AS long) vec_id", "CAST(embedding AS array<double>) embedding"
    )
    points = materialise(
        map_batches(
            deduplicate_by_id(input_df, "vec_id"),
            _serialize_vectors,
            "vec_id long, point binary",
        )
    )
    distinct_points, count = materialise_and_count(
        points.dropna()
        .groupBy("point")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    reach = math.sqrt(2 - 2 * threshold)
    pivots = _choose_pivots(
        distinct_points, min(max_pivots, max(8, count // block_rows)), reach
    )
    assignments = materialise(
        map_batches(
            distinct_points,
            partial(_assign_cells, pivots=pivots, reach=reach),
            _CELL_ASSIGNMENT_SCHEMA,
        )
    )
    assignments = assignments.withColumn(
        "in_core", col("distance") <= reach / 2 - _TOLERANCE
    )

    matches = materialise(
        _join_cells(assignments, threshold, reach, block_rows).union(
            _join_cores(assignments)
        )
    )
    match_counts = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(matches.select("vec_id", "root"))
    labelled = with_component(
        distinct_points.join(match_counts, "vec_id", "left"),
        "vec_id",
        components,
        "component_id",
    )
    digest = sha2("point", 256).alias("digest")
    labelled = labelled.select(
        digest,
        (coalesce_zero("links") + col("copies") - 1).alias("n_links"),
        "component_id",
    )
    valid_df = splittable_join(
        points.dropna().select("vec_id", digest), labelled, ["digest"]
    ).drop("digest")
    invalid_df = points.filter(isnull("point")).selectExpr(
        "vec_id", "0L n_links", "vec_id component_id"
    )
    return valid_df.unionByName(invalid_df).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def _serialize_vectors(batches):
    """Serialise valid vectors to bytes, scaled by a power of two so that squaring cannot overflow."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
        )
        values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        row_indices = parent_indices(offsets)
        max_abs = np.zeros(len(batch))
        np.maximum.at(
            max_abs, row_indices, np.where(np.isnan(values), np.inf, np.abs(values))
        )
        scaled = binary_array(
            np.ldexp(values, -np.frexp(max_abs)[1][row_indices]), offsets
        )
        yield batch["vec_id"], pc.if_else(
            np.isfinite(max_abs) & (max_abs > 0), scaled, None
        )


def _to_matrix(points: pa.Array) -> np.ndarray:
    return flatten(points, np.float64)[0].reshape(len(points), -1)


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = pc.binary_length(batch["point"]).to_numpy()
    return (batch.filter(lengths == length) for length in np.unique(lengths))


def _choose_pivots(
    distinct_points: DataFrame, sample_size: int, reach: float
) -> dict[int, np.ndarray]:
    """Return pivots by dimension, from a sample (which favours dense regions) pruned to be over `reach` apart."""
    sample = (
        distinct_points.orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .select("point")
        .toArrow()
    )
    pivots = {}
    for batch in sample.combine_chunks().to_batches():
        for rows in _split_by_dimension(batch):
            unit_vectors = _l2_normalise(_to_matrix(rows["point"]))
            is_separated = [
                (
                    _pairwise_distances(unit_vectors[:i], vector) > reach + _TOLERANCE
                ).all()
                for i, vector in enumerate(unit_vectors)
            ]
            pivots[unit_vectors.shape[1]] = unit_vectors[is_separated]
    return pivots


def _assign_cells(batches, pivots: dict[int, np.ndarray], reach: float):
    """Assign each vector a home cell and the cells to replicate it to, whose boundaries are within `reach`."""
    pivot_distances = {
        dim: _pairwise_distances(matrix, matrix).astype(np.float32) + _TOLERANCE
        for dim, matrix in pivots.items()
    }
    for dim_batch in (rows for batch in batches for rows in _split_by_dimension(batch)):
        for start in range(0, len(dim_batch), _MATMUL_BATCH_ROWS):
            rows = dim_batch.slice(start, _MATMUL_BATCH_ROWS)
            unit_vectors = _l2_normalise(_to_matrix(rows["point"]))
            dim = unit_vectors.shape[1]
            distances = _pairwise_distances(
                unit_vectors, pivots.get(dim, np.eye(1, dim))
            )
            home_cell = distances.argmin(axis=1, keepdims=True)
            min_distance = distances.min(axis=1, keepdims=True)
            # Any vector in another cell lies beyond the hyperplane that bisects the two pivots.
            home_pivot_distances = pivot_distances.get(dim, np.ones((1, 1)))[
                home_cell[:, 0]
            ]
            reachable = distances**2 - min_distance**2 <= 2 * home_pivot_distances * (
                reach + _TOLERANCE
            )
            # Replicate in one direction per cell pair, using parity so each cell receives from half its neighbours.
            cells = np.arange(distances.shape[1])
            replica_mask = (
                reachable
                & (cells != home_cell)
                & ((cells > home_cell) == ((cells + home_cell) % 2 == 0))
            )
            replicas = pa.StructArray.from_arrays(
                [replica_mask.nonzero()[1], distances[replica_mask]],
                ["cell", "distance"],
            )
            replica_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(replica_mask.sum(axis=1)), replicas
            )
            yield rows["vec_id"], rows["copies"], rows["point"], home_cell[
                :, 0
            ], min_distance[:, 0], replica_lists


def _join_cores(assignments: DataFrame) -> DataFrame:
    """Return (vec_id, links, root) for the matches within each core."""
    members = assignments.filter("in_core").select(
        "vec_id", "copies", "home", F.length("point").alias("size")
    )
    cores = members.groupBy("size", "home").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("root")
    )
    return splittable_join(members, cores, ["size", "home"]).selectExpr(
        "vec_id", "total - copies", "root"
    )


def _join_cells(
    assignments: DataFrame, threshold: float, reach: float, block_rows: int
) -> DataFrame:
    """Return (vec_id, links, root) from a block join of each cell, with one tile per (host, guest) block pair."""
    cell_keys = ["size", "cell"]
    payload_cols = ["vec_id", "copies", "point", "home", "in_core"]
    assignments = assignments.withColumn("size", F.length("point"))
    hosts = assignments.select(
        *payload_cols, "size", col("home").alias("cell"), "distance"
    )
    guests = assignments.select(*payload_cols, "size", inline("visits")).union(
        hosts.filter("NOT in_core")
    )
    num_blocks = ceil(F.count("*") / block_rows)
    cell_stats = materialise(
        hosts.groupBy(*cell_keys)
        .agg(num_blocks.alias("host_blocks"), F.max("distance").alias("radius"))
        .join(
            guests.groupBy(*cell_keys).agg(num_blocks.alias("guest_blocks")), cell_keys
        )
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # By the triangle inequality, vectors farther than this from the pivot cannot match any host vector.
        candidates = splittable_join(df, cell_stats, cell_keys).filter(
            col("distance") <= col("radius") + reach + _TOLERANCE
        )
        return candidates.select(
            *payload_cols,
            *cell_keys,
            lit(side == "host").alias("is_host"),
            pmod(xxhash64("vec_id"), col(f"{side}_blocks")).alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    tiles = assign_tiles(hosts, "host", "guest").unionByName(
        assign_tiles(guests, "guest", "host")
    )
    join_tile = partial(_join_tile, threshold=threshold)
    return map_groups(
        tiles,
        [*cell_keys, "host_block", "guest_block"],
        join_tile,
        "vec_id long, links long, root long",
    )


def _join_tile(batches, threshold: float):
    """Yield each matched vector's id, match count and component root within the tile."""
    rows = pa.concat_batches(list(batches))
    ids, copies, in_core, is_host, home_cell, cell = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("vec_id", "copies", "in_core", "is_host", "home", "cell")
    )
    match_counts = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for guests, hosts in _find_similar_pairs(
        _to_matrix(rows["point"]), is_host, threshold
    ):
        # This cell's non-core vectors are on both sides of the join, so deduplicate their mirrored pairs.
        is_canonical = (
            (home_cell[guests] != cell[0]) | in_core[hosts] | (ids[guests] < ids[hosts])
        )
        guests = guests[is_canonical]
        hosts = hosts[is_canonical]
        np.add.at(match_counts, guests, copies[hosts])
        np.add.at(match_counts, hosts, copies[guests])
        labels = union_sets(labels, guests, hosts)
    yield ids[match_counts > 0], match_counts[match_counts > 0], ids[labels][
        match_counts > 0
    ]


def _find_similar_pairs(
    matrix: np.ndarray, is_host: np.ndarray, threshold: float
) -> Iterator[tuple]:
    """Yield row indices of matching (guest, host) pairs, prefiltered in float32 and verified in float64."""
    norms = np.linalg.norm(matrix, axis=1)
    unit_f32 = _l2_normalise(matrix).astype(np.float32)
    error_bound = (matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)
    all_guests = np.flatnonzero(~is_host)
    all_hosts = np.flatnonzero(is_host)
    hosts_f32 = unit_f32[is_host]
    for start in range(0, len(all_guests), _MATMUL_BATCH_ROWS):
        guests = all_guests[start : start + _MATMUL_BATCH_ROWS]
        is_candidate = unit_f32[guests] @ hosts_f32.T >= threshold - error_bound
        guests = guests[is_candidate.any(axis=1)]
        hosts = all_hosts[is_candidate.any(axis=0)]
        cosines = (
            matrix[guests] @ matrix[hosts].T / np.outer(norms[guests], norms[hosts])
        )
        left, right = np.nonzero(cosines >= threshold)
        yield guests[left], hosts[right]
