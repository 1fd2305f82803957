"""Transitive closure of version dependencies.

A version depends on the packages it requires and, transitively, on whatever any version of those
packages requires. Cycles are allowed. After the first hop the traversal therefore runs on the
package graph, which is much smaller than the version graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.catalog import count_versions_per_package, get_version_packages
from packhouse.operators.dependencies import get_requirements
from packhouse.operators.environments import get_environment_packages
from packhouse.operators.graph import (
    all_pairs_distances,
    compute_hub_distances,
    condense_graph,
    shortest_distances_for_pairs,
    compute_shortest_distances,
    reverse_edges,
    strongly_connected_components,
)
from packhouse.operators.skew import (
    aggregate_for_skew_join,
    materialize_keys,
    splittable,
    union_by_name,
    aggregate_by_key,
)
from packhouse.registry import Registry
from packhouse.schema import DEPENDENCIES
from packhouse.sources.scratch import checkpoint, scratch_table

CLOSURE_KEY = DEPENDENCIES.key

# A search deeper than this indicates a long chain, where building the package graph pays off.
_DIRECT_LEVELS = 12


def build_package_edges(registry: Registry) -> DataFrame:
    """Build the package graph, with an edge wherever any version of ``src`` requires ``dst``."""
    requirements = get_requirements(registry).join(
        get_version_packages(registry), "version_id"
    )
    return requirements.selectExpr(
        "package_id AS src", "required_package_id AS dst"
    ).distinct()


def dependency_tree(registry: Registry, root_version_ids: Sequence[int]) -> DataFrame:
    """Return the transitive dependencies of ``root_version_ids`` without computing the full closure."""
    direct = registry.dependencies.where(
        F.col("dependent_version_id").isin(list(root_version_ids))
    )
    reachable = _breadth_first_search(
        registry, direct.select(*CLOSURE_KEY).toDF("dependent_version_id", "node")
    )
    return reachable.selectExpr("dependent_version_id", "node AS required_package_id")


def dependency_closure(registry: Registry) -> DataFrame:
    """Return one row per version and package that it depends on, directly or transitively."""
    direct = registry.dependencies.select(*CLOSURE_KEY)
    return direct.unionByName(
        _expand_requirements(direct, checkpoint(build_package_edges(registry)))
    ).distinct()


def dependency_paths(registry: Registry) -> DataFrame:
    """Return the closure with each row's shortest-path depth and smallest predecessor package id."""
    distances = all_pairs_distances(
        checkpoint(build_package_edges(registry)), with_via=True
    )
    direct = registry.dependencies.selectExpr(
        *CLOSURE_KEY, "1 AS depth", "bigint(NULL) AS via"
    )
    indirect = (
        registry.dependencies.withColumnRenamed("required_package_id", "src")
        .join(distances, "src")
        .selectExpr("dependent_version_id", "dst", "distance + 1", "via")
    )
    return (
        direct.union(indirect)
        .groupBy(*CLOSURE_KEY)
        .agg(F.expr("min(struct(depth, via)) AS best"))
        .selectExpr(*CLOSURE_KEY, "best.depth AS depth", "best.via AS via_package_id")
    )


def closure_gains(
    registry: Registry, closure: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return the rows to add to a stored ``closure`` once the pending ``releases`` are published.

    Every new path is an existing path, one new edge and then any path. Only the last part is
    searched, starting from the new edges, so the stored closure is never rebuilt.
    """
    edges = checkpoint(build_package_edges(registry))
    new_edges = checkpoint(
        get_pending_requirements(releases)
        .selectExpr("package_id AS src", "required_package_id AS dst")
        .distinct()
        .join(edges, ["src", "dst"], "left_anti")
    )
    reachable_via_new_edges = compute_shortest_distances(
        new_edges.toDF("required_package_id", "node"), edges.unionByName(new_edges)
    )
    return (
        closure.join(reachable_via_new_edges, "required_package_id")
        .selectExpr("dependent_version_id", "node AS required_package_id")
        .distinct()
        .join(closure, CLOSURE_KEY, "left_anti")
    )


def cycle_creating_releases(registry: Registry, releases: DataFrame) -> DataFrame:
    """Find pending requirements whose target already depends on the package being released."""
    pending = checkpoint(get_pending_requirements(releases).distinct())
    reverse_path_key = ["required_package_id", "package_id"]
    distances = shortest_distances_for_pairs(
        pending.select(*reverse_path_key).toDF("src", "dst").distinct(),
        checkpoint(build_package_edges(registry)),
    )
    cyclic_requirements = pending.join(
        distances.toDF(*reverse_path_key, "distance"), reverse_path_key
    )
    return cyclic_requirements.selectExpr(
        *pending.columns, "distance + 1 AS cycle_length"
    )


def transitive_missing_dependencies(registry: Registry) -> DataFrame:
    """Find the direct and transitive dependencies missing from each environment."""
    direct = get_requirements(registry)
    indirect = _expand_requirements(direct, checkpoint(build_package_edges(registry)))
    requirements = (
        direct.selectExpr("*", "true AS is_direct")
        .unionByName(indirect.selectExpr("*", "false AS is_direct"))
        .groupBy(*direct.columns)
        .agg(F.expr("bool_or(is_direct) AS is_direct"))
    )
    key = ["env_id", "required_package_id"]
    return (
        registry.installs.join(requirements, "version_id")
        .groupBy(*key)
        .agg(F.expr("count(*) AS needed_by"), F.expr("bool_or(is_direct) AS is_direct"))
        .join(get_environment_packages(registry).toDF(*key), key, "left_anti")
    )


def package_blast_radius(registry: Registry) -> DataFrame:
    """Count each package's dependent versions and the environments that install them or the package.

    Reaching one package of a strongly connected component reaches all of them, so each component
    is condensed to a single node. Likewise, dependents of a hub reach everything downstream of it.
    They are counted once and added to every downstream component, and the paths through the hub
    are excluded from the closure.
    """
    edges = checkpoint(build_package_edges(registry))
    components = strongly_connected_components(edges)
    edges = checkpoint(condense_graph(edges, components))

    def with_component(df: DataFrame) -> DataFrame:
        joined = df.join(components.toDF("package_id", "unit"), "package_id", "left")
        return joined.withColumn("unit", F.expr("nvl(unit, package_id)"))

    required = with_component(
        get_requirements(registry).toDF("version_id", "package_id")
    )
    direct = scratch_table(
        required.selectExpr("version_id", "unit AS required_package_id")
    )
    hub_ancestors, hub_descendants = (
        nodes.select("node") for nodes in compute_hub_distances(edges)
    )
    cross_hub_edges = edges.join(hub_ancestors.toDF("src"), "src").join(
        hub_descendants.toDF("dst"), "dst"
    )
    indirect = _expand_requirements(
        direct, edges.join(cross_hub_edges, ["src", "dst"], "left_anti")
    )
    closure = scratch_table(
        direct.unionByName(indirect).toDF("version_id", "unit").distinct()
    )
    ancestor_requirements = direct.join(
        splittable(hub_ancestors, "node"), F.expr("required_package_id = node")
    )
    hub_dependent_versions = aggregate_for_skew_join(
        ancestor_requirements, ["version_id"]
    )
    descendant_flags = hub_descendants.selectExpr("node AS unit", "true AS is_below")

    def count_affected(
        count_col: str, id_col: str, affected: DataFrame, hub_dependents: DataFrame
    ) -> DataFrame:
        """Count dependents per component, and per ``package_id`` those that only install it."""
        hub_dependents = aggregate_for_skew_join(hub_dependents, [id_col]).selectExpr(
            "*", "true AS is_above"
        )
        non_hub_rows = scratch_table(
            affected.join(hub_dependents, id_col, "left")
            .join(descendant_flags, "unit", "left")
            .where("is_above IS NULL OR is_below IS NULL")
            .transform(splittable, id_col)
            .select(id_col, "unit", "package_id")
            .distinct()
        )
        dependency_rows = non_hub_rows.where("package_id IS NULL")
        install_rows = non_hub_rows.where("package_id IS NOT NULL")
        install_only_rows = install_rows.join(
            dependency_rows, [id_col, "unit"], "left_anti"
        )
        counts = (
            dependency_rows.union(install_only_rows)
            .groupBy("unit", "package_id")
            .count()
        )
        hub_counts = descendant_flags.select(
            "unit", F.lit(None), hub_dependents.selectExpr("count(*)").scalar()
        )
        return counts.union(hub_counts).withColumnRenamed("count", count_col)

    installs = registry.installs
    closure = closure.selectExpr("*", "bigint(NULL) AS package_id")
    exposed = installs.join(
        closure.unionByName(with_component(get_version_packages(registry))),
        "version_id",
    )
    partial_counts = [
        count_affected(
            "dependent_versions", "version_id", closure, hub_dependent_versions
        ),
        count_affected(
            "environments",
            "env_id",
            exposed,
            installs.join(hub_dependent_versions, "version_id"),
        ),
    ]
    counts = scratch_table(union_by_name(partial_counts))
    packages = registry.packages.select("package_id")
    component_counts = with_component(packages).join(
        counts.where("package_id IS NULL").drop("package_id"), "unit"
    )
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("dependent_versions", "environments")
    )
    totals = aggregate_by_key(
        union_by_name([component_counts, counts]), ["package_id"], *sum_exprs
    )
    return packages.join(totals, "package_id", "left").fillna(0)


def exposed_installs(registry: Registry, package_id: int) -> DataFrame:
    """Return the installs that depend on a package, with their owners and shortest-path depth.

    The search runs backwards from the package, so no closure is built. The package's own versions
    have ``depth`` 0. The package needn't be in the catalog, as long as something requires it.
    """
    start_node = registry.versions.sparkSession.sql(f"SELECT {package_id:d}L AS node")
    ancestors = _breadth_first_search(registry, start_node, backwards=True)
    dependents = get_requirements(registry).join(
        ancestors, F.expr("required_package_id = node")
    )
    package_versions = registry.versions.where(F.col("package_id") == package_id)
    depths = dependents.selectExpr("version_id", "distance + 1 AS depth").unionByName(
        package_versions.selectExpr("version_id", "0 AS depth")
    )
    return (
        registry.installs.join(
            aggregate_for_skew_join(depths, ["version_id"], "min(depth) AS depth"),
            "version_id",
        )
        .join(registry.environments, "env_id", "left")
        .select("user_id", "env_id", "version_id", "depth")
    )


def unneeded_packages(registry: Registry) -> DataFrame:
    """Find packages that are neither installed anywhere nor reachable from an installed version."""
    installed_versions = checkpoint(registry.installs.select("version_id").distinct())
    required = get_requirements(registry).join(installed_versions, "version_id")
    start_nodes = required.selectExpr("required_package_id AS node").distinct()
    reachable = compute_shortest_distances(
        start_nodes, build_package_edges(registry)
    ).selectExpr("node AS package_id")
    installed_packages = (
        get_version_packages(registry)
        .join(installed_versions, "version_id")
        .select("package_id")
    )
    return (
        registry.packages.join(
            reachable.unionByName(installed_packages).distinct(),
            "package_id",
            "left_anti",
        )
        .join(count_versions_per_package(registry), "package_id", "left")
        .selectExpr("package_id", "package_name", "nvl(versions, 0) AS versions")
    )


def get_pending_requirements(releases: DataFrame) -> DataFrame:
    """Return the requirement rows of release transactions, each with its transaction's package.

    Self-dependencies and rows with a null id are dropped; no other validation is applied.
    """
    txn_headers = aggregate_for_skew_join(
        releases,
        ["txn_id"],
        "min(seq) AS first_seq",
        "min_by(package_id, seq) AS package_id",
    )
    return (
        releases.drop("package_id")
        .join(txn_headers, "txn_id")
        .where("seq > first_seq AND package_id != required_package_id")
        .select("seq", "txn_id", "package_id", "required_package_id")
    )


def _breadth_first_search(
    registry: Registry, starts: DataFrame, backwards: bool = False
) -> DataFrame:
    """Compute shortest distances from a few distinct packages, like ``compute_shortest_distances``.

    Each level joins its frontier to the two stored tables, so only reachable rows are ever moved.
    The package graph is built only if the search goes beyond ``_DIRECT_LEVELS`` levels.
    """
    key = starts.columns
    label_cols = [column for column in key if column != "node"]
    edge_tables = [
        get_version_packages(registry).select("package_id", "version_id"),
        get_requirements(registry),
    ]
    if backwards:
        edge_tables = [df.select(*df.columns[::-1]) for df in reversed(edge_tables)]
    visited = starts.selectExpr("*", "0 AS distance").limit(0)
    frontier = materialize_keys(starts)
    for distance in range(_DIRECT_LEVELS):
        if frontier is None:
            return visited
        visited = visited.unionByName(frontier.withColumn("distance", F.lit(distance)))
        versions = edge_tables[0].toDF("node", "version").join(frontier, "node")
        if (
            versions := materialize_keys(versions.select(*label_cols, "version"))
        ) is None:
            return visited
        neighbors = edge_tables[1].toDF("version", "node").join(versions, "version")
        frontier = materialize_keys(
            neighbors.join(visited, key, "left_anti").select(*key).distinct()
        )
    if frontier is None:
        return visited
    edges = (
        reverse_edges(build_package_edges(registry))
        if backwards
        else build_package_edges(registry)
    )
    remaining = compute_shortest_distances(frontier, edges).join(
        visited, key, "left_anti"
    )
    return visited.unionByName(
        remaining.withColumn("distance", F.col("distance") + _DIRECT_LEVELS)
    )


def _expand_requirements(direct: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each required package in ``direct`` with the packages reachable from it."""
    distances = all_pairs_distances(edges)
    expanded = direct.withColumnRenamed("required_package_id", "src").join(
        distances, "src"
    )
    return expanded.withColumnRenamed("dst", "required_package_id").select(
        *direct.columns
    )
