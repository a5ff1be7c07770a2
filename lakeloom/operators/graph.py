"""Traversal algorithms for a directed graph, given as distinct (src, dst) edges.

Every loop runs to convergence, with no depth limit, and materialises each iteration to shared
storage. Long chains are traversed by path doubling rather than with one Spark job per edge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    nullif,
    struct,
    when,
)

from lakeloom.operators.joins import splittable_join
from lakeloom.sources.scratch import (
    AppendOnlyScratchTable,
    keeps_only_result,
    materialise,
    materialise_and_count,
)

# Default limit on the walks a search may store for path doubling, raised to four per edge if that is
# larger. It trades storage against the number of Spark jobs and never changes a result.
MAX_PATH_ROWS = 10_000_000


class _PathIndex:
    """Index of all (src, dst, hops) walks of up to `length` edges, so one join can advance several hops."""

    def __init__(self, edges: DataFrame, budget: int) -> None:
        self.length = 1
        self.walks, edge_count = materialise_and_count(edges.withColumn("hops", lit(1)))
        self._budget = max(budget, 4 * edge_count)

    def take(self, frontier: DataFrame, label_cols: Sequence[str] = ()) -> GroupedData:
        """Return the walks from each frontier `node`, grouped by `label_cols` and destination node."""
        frontier_walks = frontier.select(*label_cols, col("node").alias("src")).join(
            self.walks, "src"
        )
        return frontier_walks.groupBy(*label_cols, col("dst").alias("node"))

    def adapt(self, depth: int) -> None:
        """Double `length` once the search is deep enough, unless the new walks would exceed the budget."""
        if depth < 8 * self.length or not self._budget:
            return
        prefixes = self.walks.filter(col("hops") == self.length).select(
            "src", col("dst").alias("via")
        )
        suffixes = self.walks.select(
            col("src").alias("via"), "dst", col("hops") + self.length
        )
        in_degrees, out_degrees = (
            df.groupBy("via").count() for df in (prefixes, suffixes)
        )
        degrees = in_degrees.toDF("via", "into").join(
            out_degrees.toDF("via", "out_of"), "via"
        )
        [join_size] = degrees.agg(
            F.sum(col("into").cast("double") * col("out_of"))
        ).first()
        if (join_size or 0) > self._budget:
            self._budget = 0
            return
        self.walks = materialise(
            self.walks.union(prefixes.join(suffixes, "via").drop("via").distinct())
        )
        self.length *= 2


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the `src` and `dst` of each edge."""
    return edges.select(col("dst").alias("src"), col("src").alias("dst"))


def all_pairs_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest-path distance (src, dst, hops) from each node to every other node it reaches."""
    paths = AppendOnlyScratchTable(edges.sparkSession)
    not_self_loop = col("src") != col("dst")
    direct_paths, edge_count = paths.add(
        edges.filter(not_self_loop).withColumn("hops", lit(1))
    )
    new_paths = direct_paths
    frontier_size = edge_count
    depth = 1
    while frontier_size:
        known_paths = paths.rows()
        # Extend a small frontier by all known paths, which doubles the depth and traverses long chains
        # in few iterations. A large one would produce many duplicate pairs, so extend it by one hop.
        extensions, next_depth = (
            (known_paths, 2 * depth)
            if frontier_size <= edge_count
            else (direct_paths, depth + 1)
        )
        frontier = new_paths.filter(col("hops") == depth).select(
            "src", col("dst").alias("via")
        )
        extended_paths = (
            frontier.join(extensions.withColumnRenamed("src", "via"), "via")
            .filter(not_self_loop)
            .groupBy("src", "dst")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(known_paths, ["src", "dst"], "left_anti")
        )
        new_paths, frontier_size = paths.add(
            extended_paths, counted=col("hops") == next_depth
        )
        depth = next_depth
    return paths.rows()


def multi_source_distances(
    seeds: DataFrame, edges: DataFrame, walk_budget: int = MAX_PATH_ROWS
) -> DataFrame:
    """Return each `node` reachable from the seeds over one or more edges, with its minimum `hops`.

    This is a multi-source breadth-first search. Any other columns of `seeds` are preserved and group
    the seeds into independent searches. A seed appears only if an edge leads back to it.
    """
    label_cols = [name for name in seeds.columns if name != "node"]
    path_index = _PathIndex(edges, walk_budget)
    visited = AppendOnlyScratchTable(seeds.sparkSession)
    frontier, frontier_size, depth = seeds, None, 0
    while frontier_size != 0:
        path_index.adapt(depth)
        candidates = path_index.take(frontier, label_cols).agg(
            (F.min("hops") + depth).alias("hops")
        )
        if depth:
            candidates = candidates.join(
                visited.rows(), [*label_cols, "node"], "left_anti"
            )
        depth += path_index.length
        new_nodes, frontier_size = visited.add(candidates, counted=col("hops") == depth)
        frontier = new_nodes.filter(col("hops") == depth)
    return visited.rows()


@keeps_only_result
def longest_walks(edges: DataFrame, walk_budget: int = MAX_PATH_ROWS) -> DataFrame:
    """Return (node, length) of the longest walk from each `src`; the length is null if it can reach a cycle.

    The frontier holds the nodes that start a walk as long as the current depth. It shrinks on every
    iteration until it is empty or contains only nodes that can reach a cycle.
    """
    path_index = _PathIndex(reverse_edges(edges), walk_budget)
    lengths = AppendOnlyScratchTable(edges.sparkSession)
    frontier = path_index.walks.select(col("src").alias("node")).distinct()
    previous_size, depth = None, 0
    while True:
        path_index.adapt(depth)
        extended_walks = path_index.take(frontier).agg(
            (F.max("hops") + depth).alias("length")
        )
        depth += path_index.length
        new_lengths, frontier_size = lengths.add(
            extended_walks, counted=col("length") == depth
        )
        if frontier_size in (0, previous_size):
            break
        frontier = new_lengths.filter(col("length") == depth)
        previous_size = frontier_size
    return (
        lengths.rows()
        .groupBy("node")
        .agg(nullif(F.max("length"), lit(depth)).alias("length"))
    )


@keeps_only_result
def cyclic_groups(edges: DataFrame) -> DataFrame:
    """Return (node, group, size) for strongly connected components of two or more nodes.

    Each component is identified by its smallest node. Nodes are coloured by the smallest node they
    reach and the smallest node that reaches them. Where the two match, a component is found; an edge
    between different colours cannot be on a cycle and is dropped.
    """
    components = AppendOnlyScratchTable(edges.sparkSession)
    remaining_edges, edge_count = _trim_acyclic_edges(
        edges.filter(col("src") != col("dst"))
    )
    while True:
        colours = _color_nodes(remaining_edges)
        is_assigned = col("colour.ahead") == col("colour.behind")
        components.add(
            colours.filter(is_assigned).select(
                "node", col("colour.ahead").alias("group")
            )
        )
        unassigned_nodes = colours.filter(~is_assigned)
        coloured_edges = splittable_join(
            remaining_edges, unassigned_nodes.toDF("src", "colour"), ["src"]
        )
        same_colour_edges = splittable_join(
            coloured_edges, unassigned_nodes.toDF("dst", "colour"), ["dst", "colour"]
        )
        remaining_edges, edge_count = _trim_acyclic_edges(
            same_colour_edges.select("src", "dst")
        )
        if not edge_count:
            break
    members = components.rows()
    sizes = (
        members.groupBy("group").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return splittable_join(members, sizes, ["group"]).select("node", "group", "size")


def _filter_edges_by_endpoint(
    edges: DataFrame, endpoint_col: str, nodes: DataFrame
) -> DataFrame:
    matched_edges = splittable_join(
        edges, nodes.toDF(endpoint_col).distinct(), [endpoint_col], "left_semi"
    )
    return matched_edges.select(*edges.columns)


def _trim_acyclic_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges with no predecessor or no successor, repeating while a pass removes more than 10% of the edges."""
    edges, edge_count = materialise_and_count(edges)
    should_continue = True
    while edge_count and should_continue:
        with_successor = _filter_edges_by_endpoint(edges, "dst", edges.select("src"))
        edges, new_count = materialise_and_count(
            _filter_edges_by_endpoint(with_successor, "src", edges.select("dst"))
        )
        should_continue = new_count < 0.9 * edge_count
        edge_count = new_count
    return edges, edge_count


def _color_nodes(edges: DataFrame) -> DataFrame:
    """Return (node, colour): each node's smallest descendant (`ahead`) and ancestor (`behind`), including itself."""
    bidirectional_edges = edges.withColumn("forward", lit(True)).unionByName(
        reverse_edges(edges).withColumn("forward", lit(False))
    )
    endpoints = bidirectional_edges.select(
        "forward", explode(array("src", "dst")).alias("node"), "dst"
    )
    labels, changed_count = materialise_and_count(
        endpoints.groupBy("forward", "node").agg(
            F.min(least("node", "dst")).alias("label")
        )
    )
    while changed_count:
        # Pointer jumping: a node's label is reachable from it, so use it as a shortcut along long chains.
        shortcuts = labels.select(
            "forward", col("node").alias("src"), col("label").alias("dst")
        )
        augmented_edges = shortcuts.withColumn("before", col("dst")).unionByName(
            bidirectional_edges, True
        )
        candidate_labels = augmented_edges.join(
            labels.withColumnRenamed("node", "dst"), ["forward", "dst"]
        )
        updated_labels = candidate_labels.groupBy(
            "forward", col("src").alias("node")
        ).agg(F.min("label").alias("label"), F.min("before").alias("before"))
        labels, changed_count = materialise_and_count(
            updated_labels, col("label") < col("before")
        )
        labels = labels.drop("before")
    forward_label, backward_label = (
        F.min(when(col("forward") == flag, col("label"))) for flag in (True, False)
    )
    colour = struct(forward_label.alias("ahead"), backward_label.alias("behind"))
    return labels.groupBy("node").agg(colour.alias("colour"))
