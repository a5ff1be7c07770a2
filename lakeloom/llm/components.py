"""Connected components of a document graph.

Large-star and small-star steps (Kiveris et al., 2014) alternate with local edge contraction in each task.
They use only aggregations and joins that Spark can split across tasks, so component size is not limited.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from lakeloom.llm.batches import coalesce_batches
from lakeloom.llm.tasks import map_batches
from lakeloom.operators.joins import splittable_join
from lakeloom.sources.scratch import materialise

_CONTRACTION_BATCH_BYTES = 16 << 20


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, parent), where `parent` is the smallest id in the node's component.

    `edge_list` has two id columns. Edges are undirected and may include duplicates and self-loops.
    The smallest node of each component is omitted from the result.
    """
    endpoints = edge_list.toDF("a", "b").filter("a <> b")
    edges = endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    while True:
        edges = materialise(
            map_batches(edges.distinct(), _contract_edges, "node long, parent long")
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def with_component(
    df: DataFrame, key: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component id of each row's key, defaulting to the key itself if it has no parent."""
    joined = splittable_join(df, components.toDF(key, output_col), [key], "left")
    return joined.withColumn(output_col, coalesce(output_col, key))


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs and return each item's label, the smallest index in its set."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _contract_edges(batches):
    for batch in coalesce_batches(batches, _CONTRACTION_BATCH_BYTES):
        ids, endpoints = np.unique(
            np.stack([batch["node"], batch["parent"]]), return_inverse=True
        )
        roots = ids[union_sets(np.arange(len(ids)), *endpoints.reshape(2, -1))]
        yield ids[roots < ids], roots[roots < ids]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("as_parent", "id")
    )
    role_count = count_if(col("as_parent") == 0) + F.max("as_parent")
    return (
        endpoints.groupBy("id")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = with_component(edges, "parent", _get_min_parents(edges), "least")
    return joined.select("node", col("least").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = splittable_join(edges, _get_min_parents(edges), ["node"])
    new_node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(new_node.alias("node"), col("least").alias("parent"))
