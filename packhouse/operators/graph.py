"""Iterative graph algorithms implemented with joins and aggregations.

``edges`` always has the columns ``src`` and ``dst``, with no duplicate rows. Traversals run to
convergence with no depth limit, and only scalar control values are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.skew import (
    get_group_limit,
    aggregate_for_skew_join,
    union_by_name,
)
from packhouse.sources.scratch import checkpoint, passes, scratch_table

# Number of edges traversed between checkpoints.
_HOPS_PER_PASS = 4

# A search that exceeds this many passes is on a long chain, and starts adding shortcut edges.
_PLAIN_PASSES = 6
_MAX_STRIDE = 2**20

# Maximum output rows per input row for a join whose only purpose is to save passes.
_SHORTCUT_ROWS = 16

# Number of searches assumed to pass through a node when deciding whether it is a hot key.
_SEARCHES_PER_HUB = 1000


def propagate_values(
    values: DataFrame,
    edges: DataFrame,
    merge: str,
    message_expr: str = "value",
    changed: str = "value != before",
) -> DataFrame:
    """Propagate each node's ``value`` along the edges until all values converge.

    ``values`` has the columns ``node`` and ``value``; any others identify independent searches.
    ``merge`` names the SQL aggregate that combines a node's incoming messages. ``message_expr``
    computes each message and may use ``hop``, the number of edges traversed (0 for the node's own
    value).
    """
    labels = [column for column in values.columns if column not in ("node", "value")]
    transitions = _build_transitions(edges)
    shortcuts = transitions.where("hop > 0")
    state = frontier = values
    for iteration, materialise in enumerate(passes()):
        if iteration >= _PLAIN_PASSES and not shortcuts.isEmpty():
            shortcuts = scratch_table(_double_shortcuts(shortcuts))
            transitions = scratch_table(transitions.unionByName(shortcuts))
        messages = _propagate_labels(frontier, transitions, labels, merge, message_expr)
        # Only values changed by the last hop stay active; the rest have already been propagated.
        merged = materialise(
            messages.unionByName(state.selectExpr("*", "0 AS hop"))
            .groupBy(*labels, "node")
            .agg(
                F.expr(f"{merge}(value) AS value"),
                F.expr(f"{merge}(value) FILTER (WHERE hop = 0) AS before"),
            )
            .selectExpr(
                *labels, "node", "value", f"before IS NULL OR {changed} AS active"
            )
        )
        state = merged.drop("active")
        frontier = merged.where("active").drop("active")
        if frontier.isEmpty():
            return state


def compute_shortest_distances(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` to each ``node`` reachable from ``starts``.

    Start nodes are included. Columns of ``starts`` besides ``node`` identify independent searches.
    """
    distances = propagate_values(
        starts.selectExpr("*", "0 AS value"), edges, "min", "value + hop"
    )
    return distances.withColumnRenamed("value", "distance")


def compute_hub_distances(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of ``node`` and ``distance``: one to the hub and one from the hub.

    The hub is the node with the highest out-degree among those that exceed the skew threshold and
    have an incoming edge. If there is none, both results are empty. Every upstream node reaches
    every downstream node, so callers use these two results instead of their Cartesian product.
    """
    destination_nodes = aggregate_for_skew_join(edges, ["dst"]).toDF("src")
    out_degrees = edges.groupBy("src").count().join(destination_nodes, "src")
    hub_candidates = out_degrees.where(
        f"count > {get_group_limit(edges) // _SEARCHES_PER_HUB}"
    )
    hub = hub_candidates.selectExpr("max(struct(count, src)).src").first()[0]
    if hub is None:
        empty_distances = edges.selectExpr("src AS node", "0 AS distance").where(
            "false"
        )
        return empty_distances, empty_distances
    start = edges.sparkSession.range(1).selectExpr(f"{hub}L AS node")
    return compute_shortest_distances(
        start, reverse_edges(edges)
    ), compute_shortest_distances(start, edges)


def shortest_distances_for_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from ``src`` to ``dst`` for each of the distinct ``pairs``.

    Unreachable pairs are omitted.
    """
    to_hub, from_hub = compute_hub_distances(edges)
    through_hub = (
        pairs.join(to_hub.toDF("src", "inward"), "src")
        .join(from_hub.toDF("dst", "outward"), "dst")
        .selectExpr("src", "dst", "inward + outward AS distance")
    )
    non_hub_edges = edges.join(
        to_hub.where("distance = 0").toDF("src", "_"), "src", "left_anti"
    )
    distances = compute_shortest_distances(
        pairs.selectExpr("src", "src AS node").distinct(), non_hub_edges
    )
    bypassing_hub = pairs.join(
        distances.withColumnRenamed("node", "dst"), ["src", "dst"]
    )
    return aggregate_for_skew_join(
        union_by_name([through_hub, bypassing_hub]),
        ["src", "dst"],
        "min(distance) AS distance",
    )


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the longest path ``length`` from each non-sink ``node``. The graph must be acyclic."""
    starts = edges.selectExpr("src AS node", "1 AS value").distinct()
    lengths = propagate_values(starts, reverse_edges(edges), "max", "value + hop")
    return lengths.withColumnRenamed("value", "length")


def all_pairs_distances(edges: DataFrame, with_via: bool = False) -> DataFrame:
    """Return the shortest ``distance`` for each ``src``, ``dst`` pair joined by a non-empty path.

    ``with_via`` adds ``via``, the smallest immediate predecessor of ``dst`` on a shortest path.
    """
    for paths, doubling_rows in _expand_shortest_paths(edges, with_via):
        if not doubling_rows:
            return paths


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a multi-node cycle with the smallest node id in its ``component``.

    When reachability is sparse, the transitive closure gives the result in a few passes. When it
    would be too large, as with one giant cycle, the graph is first decomposed in linear space.
    """
    edges = edges.where("src != dst")
    results = []
    while (paths := _all_distances_within_budget(edges)) is None:
        components, edges = _extract_strong_components(edges)
        results.append(components)
    mutually_reachable = paths.join(reverse_edges(paths), ["src", "dst"], "left_semi")
    results.append(
        mutually_reachable.groupBy(F.expr("src AS node")).agg(
            F.expr("min(dst) AS component")
        )
    )
    return checkpoint(union_by_name(results))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a symmetric graph with its ``component`` (smallest id) and ``size``.

    Each pass merges nodes that share the minimum hash in their neighbourhood. The graph shrinks by
    a constant factor regardless of its shape, so long chains need only O(log n) passes
    (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    levels = []
    for materialise in passes():
        transitions = _build_transitions(edges)
        if levels and transitions.isEmpty():
            break
        messages = _propagate_labels(
            _randomize_node_ids(transitions.where("hop = 0")),
            transitions,
            [],
            "min",
            "value",
        )
        node_mapping = materialise(
            messages.groupBy("node").agg(F.expr("min(value) AS merged"))
        )
        levels.append(node_mapping)
        edges = condense_graph(edges, node_mapping)

    # A component is identified by the pass that contracted it to one node, and by that node's id.
    assignments = levels.pop().selectExpr(
        "node", f"{len(levels)} AS level", "merged AS home"
    )
    while levels:
        assignments = (
            levels.pop()
            .join(assignments.withColumnRenamed("node", "merged"), "merged", "left")
            .selectExpr(
                "node",
                f"nvl(level, {len(levels)}) AS level",
                "nvl(home, merged) AS home",
            )
        )
    return _label_by_min_node(checkpoint(assignments), ["level", "home"])


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Dangling nodes distribute theirs uniformly.

    Each score is stored as a baseline common to all nodes (the floor) plus a per-node excess. The
    baseline is a virtual node that receives rank from teleportation and dangling nodes. Each
    iteration is then one join and one sum, with no total to collect to the driver.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.selectExpr("node", "0D AS score")
    out_degrees = aggregate_for_skew_join(edges, ["src"], "count(*) AS fan_out")
    edge_weights = edges.join(out_degrees, "src").selectExpr(
        "src", "false AS to_floor", "dst", f"{damping}D / fan_out AS share"
    )
    baseline_weights = (
        nodes.selectExpr("node AS src")
        .join(out_degrees, "src", "left")
        .selectExpr(
            "src",
            "true AS to_floor",
            "0L AS dst",
            f"IF(fan_out IS NULL, 1D, 1 - {damping}D) / {node_count} AS share",
        )
    )
    # A node's outgoing weights apply to both its excess and the shared baseline.
    transitions = scratch_table(
        edge_weights.unionByName(baseline_weights)
        .selectExpr("stack(2, false, src, true, 0L) AS (is_floor, node)", "*")
        .groupBy("is_floor", "node", "to_floor", "dst")
        .agg(F.expr("sum(share) AS share"))
    )
    ranks = nodes.sparkSession.sql(
        f"SELECT true AS is_floor, 0L AS node, 1D / {node_count} AS amount"
    )
    materialisers = passes()
    for iteration in range(1, iterations + 1):
        contributions = ranks.join(transitions, ["is_floor", "node"]).selectExpr(
            "to_floor AS is_floor", "dst AS node", "amount * share AS amount"
        )
        ranks = aggregate_for_skew_join(
            contributions, ["is_floor", "node"], "sum(amount) AS amount"
        )
        if iteration % _HOPS_PER_PASS == 0 or iteration == iterations:
            ranks = next(materialisers)(ranks)
    baseline = ranks.where("is_floor").selectExpr("sum(amount)").scalar()
    node_ranks = nodes.join(ranks.where("NOT is_floor"), "node", "left")
    return node_ranks.select(
        "node", (F.expr("nvl(amount, 0)") + baseline).alias("score")
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def condense_graph(edges: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Return the distinct edges between groups. Nodes not in ``node_groups`` keep their own ids."""
    return (
        edges.join(node_groups.toDF("src", "src_group"), "src", "left")
        .join(node_groups.toDF("dst", "dst_group"), "dst", "left")
        .selectExpr("nvl(src_group, src) AS src", "nvl(dst_group, dst) AS dst")
        .where("src != dst")
        .distinct()
    )


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build ``node`` to ``next`` transitions: edges (``hop`` 1) and self-loops (``hop`` 0)."""
    transition_expr = "stack(2, dst, 1, src, 0) AS (next, hop)"
    return scratch_table(edges.selectExpr("src AS node", transition_expr).distinct())


def _double_shortcuts(strides: DataFrame) -> DataFrame:
    """Combine pairs of consecutive shortcuts so that a chain is traversed in logarithmic time.

    Shortcuts only save passes, so they are joined only at nodes where the row count won't explode.
    """
    incoming = strides.where(f"hop < {_MAX_STRIDE}").withColumnRenamed("next", "middle")
    outgoing = strides.selectExpr("node AS middle", "next")
    degrees = aggregate_for_skew_join(
        union_by_name([incoming, outgoing]),
        ["middle"],
        "count(node) AS a",
        "count(next) AS b",
    )
    return (
        incoming.join(
            degrees.where("double(a) * b <= 2 * (a + b)"), "middle", "left_semi"
        )
        .join(outgoing, "middle")
        .selectExpr("node", "next", "2 * hop AS hop")
        .distinct()
    )


def _propagate_labels(
    values: DataFrame,
    transitions: DataFrame,
    labels: Sequence[str],
    merge: str,
    message_expr: str,
) -> DataFrame:
    """Return each node's messages after one pass, aggregating after every hop except the last."""
    for hop in range(_HOPS_PER_PASS):
        if hop:
            values = aggregate_for_skew_join(
                values, [*labels, "node"], f"{merge}(value) AS value"
            )
        values = (
            values.join(transitions, "node", "left")
            .selectExpr(
                *labels, "nvl(next, node) AS node", "value", "nvl(hop, 0) AS hop"
            )
            .selectExpr(*labels, "node", f"{message_expr} AS value", "hop")
        )
    return values


def _expand_shortest_paths(
    edges: DataFrame, with_via: bool
) -> Iterator[tuple[DataFrame, float]]:
    """Yield all shortest paths up to an increasing length, with the join size needed to double it.

    A shortest path longer than n edges has a prefix of exactly n, so only those are extended.
    Joining them to all known paths doubles the length. In a dense graph that would produce many
    duplicates, so they are extended by a single edge instead.

    Each checkpoint stores only the pairs found in that pass. All pairs are periodically
    consolidated into a scratch table to keep the query plan small.
    """
    paths = edges.selectExpr("*", "1 AS distance")
    via_cols = []
    agg_exprs = ["min(distance) AS distance"]
    if with_via:
        paths = paths.selectExpr("*", "src AS via")
        via_cols = ["via"]
        agg_exprs.append("min(struct(distance, via)).via AS via")
    single_edges = paths
    latest_paths = paths
    length = 1
    for materialise in passes():
        frontier = latest_paths.where(f"distance = {length}").selectExpr(
            "src", "dst AS middle"
        )
        path_count, doubling_rows = (
            union_by_name([frontier, paths.selectExpr("src AS middle", "dst")])
            .groupBy("middle")
            .agg(F.expr("count(src) AS arriving"), F.expr("count(dst) AS leaving"))
            .selectExpr("sum(leaving)", "nvl(sum(double(arriving) * leaving), 0)")
            .first()
        )
        yield paths, doubling_rows
        is_sparse = doubling_rows <= _SHORTCUT_ROWS * path_count
        suffixes = (paths if is_sparse else single_edges).withColumnRenamed(
            "src", "middle"
        )
        extended_paths = frontier.join(suffixes, "middle").selectExpr(
            "src", "dst", f"distance + {length} AS distance", *via_cols
        )
        merged = (
            paths.unionByName(extended_paths)
            .groupBy("src", "dst")
            .agg(*map(F.expr, agg_exprs))
        )
        if materialise is checkpoint:
            latest_paths = materialise(merged.where(f"distance > {length}"))
            paths = paths.unionByName(latest_paths)
        else:
            paths = latest_paths = materialise(merged)
        length += length if is_sparse else 1


def _all_distances_within_budget(edges: DataFrame) -> DataFrame | None:
    """Return ``all_pairs_distances``, or None once the next join would exceed the row budget."""
    row_budget = _SHORTCUT_ROWS * edges.count()
    for paths, doubling_rows in _expand_shortest_paths(edges, with_via=False):
        if not doubling_rows:
            return paths
        if doubling_rows > row_budget:
            return None


def _extract_strong_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a subset of the strongly connected components and the edges left to process.

    Each node is labelled with the minimum hashed id upstream and downstream of it. If the two
    match, it belongs to that node's component. Nodes that differ in either label cannot share a
    component, so the edges between them are dropped.
    """
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    hashed_ids = checkpoint(_randomize_node_ids(nodes))
    upstream = propagate_values(hashed_ids, edges, "min").toDF("node", "up")
    node_labels = upstream.join(
        propagate_values(hashed_ids, reverse_edges(edges), "min").toDF("node", "down"),
        "node",
    )
    components = _label_by_min_node(node_labels.where("up = down"), ["up"]).where(
        "size > 1"
    )
    unassigned = node_labels.where("up != down")
    remaining_edges = edges.join(
        unassigned.withColumnRenamed("node", "src"), "src"
    ).join(
        unassigned.withColumnRenamed("node", "dst"), ["dst", "up", "down"], "left_semi"
    )
    return components.drop("size"), scratch_table(remaining_edges.select("src", "dst"))


def _randomize_node_ids(nodes: DataFrame) -> DataFrame:
    """Assign each node a pseudorandom id. The hash is collision-free for 64-bit integers."""
    return nodes.selectExpr("node", "xxhash64(bigint(node)) AS value")


def _label_by_min_node(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    components = aggregate_for_skew_join(
        members, group_cols, "min(node) AS component", "count(*) AS size"
    )
    return members.join(components, list(group_cols)).select(
        "node", "component", "size"
    )
