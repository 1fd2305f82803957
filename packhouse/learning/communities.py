"""Community detection on the graph of package dependencies and co-installations.

Uses a parallel Louvain method (Lu, Halappanavar and Kalyanaraman, 2015). Each package repeatedly
moves to the community where its edge weight most exceeds the weight expected by chance. Whole
communities then move in the same way, until neither step improves modularity. Edges to very
popular packages are down-weighted, so base packages don't merge all communities into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.learning import recommendations
from packhouse.operators.closure import build_package_edges
from packhouse.operators.skew import aggregate_for_skew_join, aggregate_by_key
from packhouse.registry import Registry
from packhouse.sources.scratch import scratch_table

# Edge weights are scaled to integers so that sums don't depend on summation order.
_EDGE_WEIGHT_SCALE = 1_000_000
# Maximum number of neighbours per adjacency list row.
_ADJACENCY_LIST_SIZE = 4096


def package_communities(registry: Registry) -> DataFrame:
    """Assign every package to a community. Isolated packages form singleton communities.

    ``community_id`` is the community's smallest package id and ``community_name`` is the name of
    its best-connected package. ``cohesion`` is the fraction of a package's edge weight that is
    internal to its community.
    """
    edges = scratch_table(build_weighted_package_graph(registry))
    package_weights = (
        _with_endpoint_labels(edges, detect_communities(edges))
        .groupBy(F.expr("src AS package_id"), F.expr("src_label AS label"))
        .agg(
            F.expr("sum(IF(src_label = dst_label, weight, 0)) AS inside"),
            F.expr("sum(weight) AS total"),
        )
    )
    members = scratch_table(
        registry.packages.drop("description")
        .join(package_weights, "package_id", "left")
        .withColumn("label", F.expr("nvl(label, package_id)"))
    )
    communities = aggregate_for_skew_join(
        members,
        ["label"],
        "min(package_id) AS community_id",
        "max(struct(inside, package_name)).package_name AS community_name",
        "count(*) AS community_size",
    )
    return members.join(communities, "label").selectExpr(
        "package_id",
        "package_name",
        *communities.columns[1:],
        "inside / total AS cohesion",
    )


def build_weighted_package_graph(registry: Registry) -> DataFrame:
    """Build a symmetric edge list (``src``, ``dst``, ``weight``) over the known packages."""
    edges = scratch_table(build_package_edges(registry).where("src != dst"))
    dependency_edges = edges.join(
        aggregate_for_skew_join(edges, ["dst"], "count(*) AS dependents"), "dst"
    )
    coinstall_edges = recommendations.train(registry).affinities.toDF(
        "src", "dst", "weight"
    )
    package_ids = registry.packages.select("package_id")
    return (
        dependency_edges.selectExpr("src", "dst", "1 / sqrt(dependents) AS weight")
        .unionByName(coinstall_edges)
        .join(package_ids.toDF("src"), "src", "left_semi")
        .join(package_ids.toDF("dst"), "dst", "left_semi")
        .selectExpr("stack(2, src, dst, dst, src) AS (a, b)", "weight")
        .groupBy(F.expr("a AS src"), F.expr("b AS dst"))
        .agg(F.expr(f"sum(ceil(weight * {_EDGE_WEIGHT_SCALE})) AS weight"))
    )


def community_links(registry: Registry, communities: DataFrame) -> DataFrame:
    """Collapse the dependency graph to one node per community, counting package edges per pair."""
    memberships = communities.select("package_id", "community_id")
    return (
        build_package_edges(registry)
        .join(memberships.toDF("src", "community_id"), "src")
        .join(memberships.toDF("dst", "required_community_id"), "dst")
        .groupBy("community_id", "required_community_id")
        .agg(F.expr("count(*) AS dependencies"))
    )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Run Louvain passes until convergence and return each ``node`` with its ``label``."""
    labels = _init_singleton_labels(edges)
    while (refined_labels := refine_communities(edges, labels)) is not None:
        labels = refined_labels
    return labels


def refine_communities(
    edges: DataFrame, labels: DataFrame | None = None
) -> DataFrame | None:
    """Run one Louvain pass: move nodes, then recurse on the coarsened graph of communities.

    Returns None if modularity doesn't improve. ``labels`` defaults to one community per node.
    """
    moved_labels = _run_local_moves(
        edges, _init_singleton_labels(edges) if labels is None else labels
    )
    if (current_labels := labels if moved_labels is None else moved_labels) is None:
        return None
    community_edges = scratch_table(
        _with_endpoint_labels(edges, current_labels)
        .groupBy(F.expr("src_label AS src"), F.expr("dst_label AS dst"))
        .agg(F.expr("sum(weight) AS weight"))
    )
    if (parent_labels := refine_communities(community_edges)) is None:
        return moved_labels
    merged = current_labels.join(parent_labels.toDF("label", "family"), "label")
    return scratch_table(merged.selectExpr("node", "family AS label"))


def _run_local_moves(edges: DataFrame, labels: DataFrame) -> DataFrame | None:
    """Move all nodes in parallel while modularity improves. Return None if it never improves.

    Two rules prevent neighbours from swapping labels: a node's current label gets a bonus of half
    its maximum edge weight, and a singleton node may only move to a larger community.
    """
    total_weight = edges.selectExpr("nvl(sum(weight), 1)").first()[0]
    node_weights = edges.groupBy(F.expr("src AS node")).agg(
        F.expr("sum(weight) AS strength"),
        F.expr("max(IF(src = dst, 0, weight)) DIV 2 AS inertia"),
    )
    nodes = scratch_table(node_weights.join(labels, "node"))
    gain_sql = f"votes - double(strength) * (volume - IF(label = own, strength, 0)) / {total_weight}"
    adjacency_lists = scratch_table(_build_adjacency_lists(edges))
    best_labels = best_modularity = None
    while True:
        assignments = nodes.join(
            aggregate_for_skew_join(nodes, ["label"], "sum(strength) AS volume"),
            "label",
        )
        current_state = assignments.withColumnsRenamed(
            {"label": "own", "volume": "home"}
        )
        # Attach the community volume to each vote so that a single shuffle decides all moves.
        votes = (
            adjacency_lists.join(assignments, "node")
            .selectExpr(
                "inline(arrays_zip(sources, weights)) AS (node, weight)",
                "label",
                "volume",
            )
            .unionByName(
                assignments.selectExpr("node", "inertia AS weight", "label", "volume")
            )
            .repartition("node")
        )
        updated_nodes = scratch_table(
            aggregate_by_key(votes, ["node", "label", "volume"], "sum(weight) AS votes")
            .join(current_state.hint("shuffle_hash"), "node")
            .where(
                "home > strength OR volume > home OR (volume = home AND label <= own)"
            )
            .groupBy("node", "strength", "inertia")
            .agg(
                F.expr(f"max(struct({gain_sql}, label)).label AS label"),
                F.expr(f"max(IF(label = own, bigint({gain_sql}), NULL)) AS fit_before"),
            )
        )
        # Modularity before the move, up to an additive constant and a scale factor.
        modularity = updated_nodes.selectExpr("nvl(sum(fit_before), 0)").first()[0]
        if best_modularity is not None:
            if modularity <= best_modularity:
                return best_labels
            best_labels = nodes.select("node", "label")
        best_modularity = modularity
        nodes = updated_nodes.drop("fit_before")


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Collect each node's edges into ``sources`` and ``weights`` arrays to join far fewer rows."""
    chunk_sql = f"row_number() OVER (PARTITION BY dst ORDER BY src) DIV {_ADJACENCY_LIST_SIZE} AS part"
    return (
        edges.where("src != dst")
        .selectExpr("*", chunk_sql)
        .groupBy("dst", "part")
        .agg(F.expr("collect_list(struct(src, weight)) AS ties"))
        .selectExpr("dst AS node", "ties.src AS sources", "ties.weight AS weights")
    )


def _init_singleton_labels(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("src AS node", "src AS label").distinct()


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    with_src_label = edges.join(labels.toDF("src", "src_label"), "src")
    return with_src_label.join(labels.toDF("dst", "dst_label"), "dst")
