"""Compare the graph algorithms with breadth-first search on worst-case graph topologies."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import islice, pairwise

import pyarrow as pa
import pytest

from packhouse.operators import graph
from packhouse.sources.scratch import passes
from tests.row_by_row import shortest_distances
from tests.support import bag


def make_edges_df(spark, edges):
    sources, targets = zip(*set(edges))
    return spark.createDataFrame(pa.table({"src": sources, "dst": targets}))


def expected_distances(edges):
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    return {
        node: shortest_distances(successors, node) for edge in edges for node in edge
    }


def random_edges(nodes, count, seed=0):
    rng = random.Random(seed)
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(count)]


def cycle_edges(nodes):
    return list(pairwise([*nodes, nodes[0]]))


def test_all_pairs_distances_on_long_chain_ending_in_cycle(spark):
    edges = [*pairwise(range(150)), (149, 140), (3, 3)]
    expected = [
        (a, b, hops)
        for a, distances in expected_distances(edges).items()
        for b, hops in distances.items()
    ]
    assert bag(graph.all_pairs_distances(make_edges_df(spark, edges))) == bag(expected)


def test_all_pairs_distances_returns_smallest_predecessor_in_dense_graph(spark):
    layers = [range(start, start + 100) for start in range(0, 700, 100)]
    rng = random.Random(0)
    edges = [
        (a, b)
        for layer, next_layer in pairwise(layers)
        for a in layer
        for b in rng.sample(next_layer, 8)
    ]
    predecessors = defaultdict(list)
    for source, target in edges:
        predecessors[target].append(source)
    expected = [
        (
            a,
            b,
            hops,
            min(via for via in predecessors[b] if via == a or via in distances),
        )
        for a, distances in expected_distances(edges).items()
        for b, hops in distances.items()
    ]
    assert bag(
        graph.all_pairs_distances(make_edges_df(spark, edges), with_via=True)
    ) == bag(expected)


def test_shortest_distances_are_independent_per_search(spark):
    edges = [*pairwise(range(30)), *random_edges(range(25, 60), 50)]
    start_nodes_df = spark.createDataFrame(
        [(n, n) for n in (0, 27, 999)], "search bigint, node bigint"
    )
    expected = [
        (start, node, hops)
        for start in (0, 27, 999)
        for node, hops in (
            expected_distances(edges).get(start, {}) | {start: 0}
        ).items()
    ]
    assert bag(
        graph.compute_shortest_distances(start_nodes_df, make_edges_df(spark, edges))
    ) == bag(expected)


def test_shortest_distances_on_long_chain_converge_in_few_iterations(
    spark, monkeypatch
):
    # Without increasing the hops per iteration, this would take 500 iterations.
    monkeypatch.setattr(graph, "passes", lambda: islice(passes(), 20))
    edges = [*pairwise(range(2000)), *((node, -1) for node in range(2000))]
    distances_df = graph.compute_shortest_distances(
        spark.range(1).toDF("node"), make_edges_df(spark, edges)
    )
    assert bag(distances_df) == bag([(-1, 1), *((node, node) for node in range(2000))])


def test_longest_path_ignores_direct_edges(spark):
    edges = [*pairwise(range(100)), *((node, 99) for node in range(99))]
    expected = [(node, 99 - node) for node in range(99)]
    assert bag(graph.longest_path_lengths(make_edges_df(spark, edges))) == bag(expected)


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(
            [*cycle_edges([1, 2, 3]), (3, 4), (4, 5), *cycle_edges([5, 6]), (7, 7)],
            id="sparse",
        ),
        pytest.param(
            [
                *random_edges(range(150), 500),
                (0, 200),
                *cycle_edges([200, 201]),
                (201, 7),
                *cycle_edges([-2, -1]),
            ],
            id="giant component",
        ),
    ],
)
def test_strongly_connected_components(spark, edges):
    reachable = expected_distances(edges)
    components = {
        node: [n for n in targets if node in reachable[n]]
        for node, targets in reachable.items()
    }
    expected = [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]
    assert bag(graph.strongly_connected_components(make_edges_df(spark, edges))) == bag(
        expected
    )


def test_connected_components_of_long_path_star_and_pair(spark):
    path = range(-5, 2000)
    star = range(3000, 3400)
    pair = [2**40, 2**41]
    edges = [*pairwise(path), *((star[-1], leaf) for leaf in star[:-1]), tuple(pair)]
    components_df = graph.connected_components(
        make_edges_df(spark, edges + [edge[::-1] for edge in edges])
    )
    expected = [
        (node, min(members), len(members))
        for members in (path, star, pair)
        for node in members
    ]
    assert bag(components_df) == bag(expected)
