"""Test graph traversals against brute-force reference implementations."""

import random
from functools import cache
from itertools import pairwise

import pytest

from lakeloom.operators import graph
from lakeloom.operators.frames import create_small_dataframe
from tests.support import to_multiset


def make_chain_edges(nodes):
    return set(pairwise(nodes))


def make_cycle_edges(nodes):
    return make_chain_edges([*nodes, nodes[0]])


def make_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return {
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    }


GRAPHS = {
    "empty": set(),
    "chain with a shortcut": make_chain_edges("qwertyuiop") | {("q", "p")},
    "rings in a row": make_cycle_edges("ay")
    | make_cycle_edges("mn")
    | make_cycle_edges("bzé")
    | make_cycle_edges("Zc")
    | make_chain_edges("ymnxbzéc"),
    "random": make_random_edges(3, 30, 60),
}


def compute_distances(edges, start):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances |= dict.fromkeys(frontier, hops)
    return distances


def compute_all_pairs_distances(edges):
    return {node: compute_distances(edges, node) for edge in edges for node in edge}


def create_edges_df(spark, edges):
    return create_small_dataframe(spark, edges, "src string, dst string")


@pytest.fixture(params=GRAPHS.values(), ids=GRAPHS)
def edges(request):
    return request.param


def test_all_pairs_distances(spark, edges):
    expected = [
        (a, b, hops)
        for a, distances in compute_all_pairs_distances(edges).items()
        for b, hops in distances.items()
        if a != b
    ]
    assert to_multiset(
        graph.all_pairs_distances(create_edges_df(spark, edges))
    ) == to_multiset(expected)


def assert_searches_are_exact(spark, edges, max_path_rows=graph.MAX_PATH_ROWS):
    distances = compute_all_pairs_distances(edges)

    @cache
    def longest_walk_length(node):
        if any(descendant in distances[descendant] for descendant in distances[node]):
            return None
        return max(
            (1 + longest_walk_length(dst) for src, dst in edges if src == node),
            default=0,
        )

    edges_df = create_edges_df(spark, edges)
    origins = sorted(distances)[::3]
    seeds_df = create_small_dataframe(
        spark, zip(origins, origins), "origin string, node string"
    )
    expected_distances = [
        (a, b, hops) for a in origins for b, hops in distances[a].items()
    ]
    assert to_multiset(
        graph.multi_source_distances(seeds_df, edges_df, max_path_rows)
    ) == to_multiset(expected_distances)
    assert to_multiset(graph.longest_walks(edges_df, max_path_rows)) == to_multiset(
        {(src, longest_walk_length(src)) for src, _ in edges}
    )


def test_shortest_and_longest_walks(spark, edges):
    assert_searches_are_exact(spark, edges)


def test_cyclic_groups(spark, edges):
    edges_df = create_edges_df(spark, edges)
    distances = compute_all_pairs_distances(edges)
    components = {a: [b for b in distances[a] if a in distances[b]] for a in distances}
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert to_multiset(graph.cyclic_groups(edges_df)) == to_multiset(expected)


def test_long_cycle_is_fully_traversed(spark):
    nodes = [f"n{i:03d}" for i in random.Random(5).sample(range(150), 150)]
    edges_df = create_edges_df(spark, make_cycle_edges(nodes))
    assert to_multiset(
        graph.all_pairs_distances(edges_df).groupBy("hops").count()
    ) == to_multiset((hops, 150) for hops in range(1, 150))
    assert to_multiset(graph.cyclic_groups(edges_df)) == to_multiset(
        (node, "n000", 150) for node in nodes
    )


@pytest.mark.parametrize(("walk_budget", "length"), [(10_000, 70), (0, 11)])
def test_deep_searches_are_exact_with_or_without_multi_hop_steps(
    spark, walk_budget, length
):
    nodes = [f"n{i}" for i in range(length)]
    hub_edges = {
        edge for n in range(30) for edge in ((f"in{n}", "hub"), ("hub", f"out{n}"))
    }
    edges = (
        make_chain_edges(nodes)
        | hub_edges
        | make_cycle_edges("abc")
        | {("c", "n3"), ("n0", "n2"), (nodes[-4], nodes[-1])}
    )
    assert_searches_are_exact(spark, edges, walk_budget)
