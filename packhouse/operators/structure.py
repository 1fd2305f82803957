"""Structural analysis of the package graph: cycles, build tiers, PageRank and dependent counts.

None of these need the full transitive closure, which can be quadratic in the number of packages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators import graph
from packhouse.operators.closure import build_package_edges
from packhouse.operators.skew import aggregate_for_skew_join
from packhouse.registry import Registry
from packhouse.sources.scratch import checkpoint

# 2^12 registers: a standard error of 1.6% in at most 4 kB, and exact counts for small sets.
_SKETCH_BITS = 12


def dependency_cycles(registry: Registry) -> DataFrame:
    """Return the packages in dependency cycles, labelling each cycle by its smallest package id."""
    components = graph.strongly_connected_components(
        checkpoint(build_package_edges(registry))
    )
    component_sizes = aggregate_for_skew_join(
        components, ["component"], "count(*) AS cycle_size"
    )
    cycle_members = components.join(component_sizes, "component")
    return cycle_members.selectExpr(
        "node AS package_id", "component AS cycle_id", "cycle_size"
    )


def package_tiers(registry: Registry) -> DataFrame:
    """Assign each build unit (a cycle or single package) the tier above its highest dependency."""
    edges = checkpoint(build_package_edges(registry))
    components = graph.strongly_connected_components(edges)
    heights = graph.longest_path_lengths(
        checkpoint(graph.condense_graph(edges, components))
    )
    return (
        registry.packages.join(
            components.toDF("package_id", "unit_id"), "package_id", "left"
        )
        .selectExpr("package_id", "nvl(unit_id, package_id) AS unit_id")
        .join(heights.toDF("unit_id", "height"), "unit_id", "left")
        .selectExpr("package_id", "unit_id", "1 + nvl(height, 0) AS tier")
    )


def package_influence(registry: Registry, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank along edges from registered packages to dependencies, without self-loops."""
    nodes = registry.packages.selectExpr("package_id AS node")
    edges = checkpoint(
        build_package_edges(registry)
        .where("src != dst")
        .join(nodes.toDF("src"), "src", "left_semi")
        .join(nodes.toDF("dst"), "dst", "left_semi")
    )
    return graph.page_rank(nodes, edges, iterations, damping).toDF(
        "package_id", "score"
    )


def approx_transitive_dependents(registry: Registry) -> DataFrame:
    """Count each package's direct dependents and estimate its transitive dependents.

    Each package holds a HyperLogLog sketch of itself and the packages that reach it, and
    propagates it to its dependencies (Boldi, Rosa and Vigna, HyperANF, 2011).
    """
    edges = checkpoint(build_package_edges(registry).where("src != dst"))
    members = edges.selectExpr("dst AS node", "explode(array(src, dst)) AS member")
    sketches = graph.propagate_values(
        aggregate_for_skew_join(
            members, ["node"], f"hll_sketch_agg(member, {_SKETCH_BITS}) AS value"
        ),
        edges,
        merge="hll_union_agg",
        changed="hll_sketch_estimate(value) > hll_sketch_estimate(before)",
    )
    direct_counts = edges.groupBy(F.expr("dst AS package_id")).count()
    return (
        registry.packages.join(direct_counts, "package_id", "left")
        .join(sketches.toDF("package_id", "sketch"), "package_id", "left")
        .selectExpr(
            "package_id",
            "nvl(count, 0) AS direct_dependents",
            "greatest(hll_sketch_estimate(sketch) - 1, count, 0) AS approx_dependents",
        )
    )
