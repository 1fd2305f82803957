"""Jobs on the dependency graph: its edges, transitive closure and structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import catalog, closure, dependencies, structure
from packhouse.schema import CLOSURE, DEPENDENCIES, PACKAGES, RELEASE_REQUESTS, VERSIONS
from packhouse.sources.output import Output
from packhouse.sources.tables import Folders, open_registry, read_table

_GRAPH_TABLES = (VERSIONS, DEPENDENCIES)


def dependency_edges(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """List every dependency edge with its source and target names."""
    return dependencies.dependency_edges(open_registry(spark, registry_dir))


def package_popularity(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Count how many versions declare each package as a dependency."""
    return dependencies.package_popularity(open_registry(spark, registry_dir))


def graph_links(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """List the links from version nodes to package nodes, for graph visualisation."""
    return dependencies.build_graph_links(open_registry(spark, registry_dir))


def dependency_graph_export(
    spark: SparkSession, registry_dir: Folders, target_dir: str | None = None
) -> DataFrame:
    """Write the tables ``nodes`` and ``links`` for a graph viewer, and return the nodes."""
    registry = open_registry(spark, registry_dir)
    inputs = [(registry_dir, [PACKAGES, *_GRAPH_TABLES])]
    output = Output(spark, target_dir, "dependency_graph_export", inputs)
    nodes = dependencies.build_graph_nodes(registry)
    links = dependencies.build_graph_links(registry)
    return output.write_all({"nodes": nodes, "links": links})["nodes"]


def uninstallable_versions(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Find the dependencies that no version can satisfy."""
    return dependencies.uninstallable_versions(open_registry(spark, registry_dir))


def release_dependency_changes(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Diff each release's dependencies against those of the previous release."""
    return catalog.release_dependency_changes(open_registry(spark, registry_dir))


def dependency_closure(
    spark: SparkSession, registry_dir: Folders, target_dir: str | None = None
) -> DataFrame:
    """Write and return the table of every version's direct and transitive dependencies."""
    registry = open_registry(spark, registry_dir)
    output = Output(
        spark, target_dir, "dependency_closure", [(registry_dir, _GRAPH_TABLES)]
    )
    return output.write(CLOSURE, lambda: closure.dependency_closure(registry))


def closure_refresh(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    closure_dir: str | None = None,
) -> DataFrame:
    """Incrementally update a stored closure with pending releases, and return the new rows.

    ``closure_dir`` is the target directory of ``dependency_closure``. If it is omitted, the base
    closure is computed first.
    """
    registry = open_registry(spark, registry_dir)
    releases = read_table(spark, feed_dir or registry_dir, RELEASE_REQUESTS)
    base_closure = read_table(spark, closure_dir, CLOSURE) if closure_dir else None
    feed_input = (feed_dir or registry_dir, [RELEASE_REQUESTS])
    inputs = [(registry_dir, _GRAPH_TABLES), feed_input, (closure_dir or [], [CLOSURE])]
    output = Output(spark, target_dir, "closure_refresh", inputs)
    if base_closure is None:
        base_closure = output.write(
            "closure_before", lambda: closure.dependency_closure(registry)
        )
    new_rows = output.write(
        "closure_gains", lambda: closure.closure_gains(registry, base_closure, releases)
    )
    output.write(CLOSURE, base_closure.unionByName(new_rows))
    return new_rows


def dependency_paths(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """List every dependency of each version with its depth and the package that introduces it."""
    return closure.dependency_paths(open_registry(spark, registry_dir))


def cycle_creating_releases(
    spark: SparkSession, registry_dir: Folders, feed_dir: str | None = None
) -> DataFrame:
    """Find the dependencies of pending releases that would create a cycle."""
    releases = read_table(spark, feed_dir or registry_dir, RELEASE_REQUESTS)
    return closure.cycle_creating_releases(open_registry(spark, registry_dir), releases)


def package_blast_radius(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Count the versions and environments exposed to a vulnerability in each package."""
    return closure.package_blast_radius(open_registry(spark, registry_dir))


def exposed_installs(
    spark: SparkSession, registry_dir: Folders, package_id: int = 5
) -> DataFrame:
    """List the installs directly or transitively exposed to a vulnerability in one package."""
    return closure.exposed_installs(open_registry(spark, registry_dir), package_id)


def unneeded_packages(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Find the packages that could be removed without affecting any environment."""
    return closure.unneeded_packages(open_registry(spark, registry_dir))


def dependency_cycles(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Group mutually dependent packages into strongly connected components."""
    return structure.dependency_cycles(open_registry(spark, registry_dir))


def package_tiers(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Assign packages to topologically ordered build tiers."""
    return structure.package_tiers(open_registry(spark, registry_dir))


def package_influence(
    spark: SparkSession,
    registry_dir: Folders,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Rank packages by PageRank over the dependency graph."""
    return structure.package_influence(
        open_registry(spark, registry_dir), iterations, damping
    )


def approx_transitive_dependents(
    spark: SparkSession, registry_dir: Folders
) -> DataFrame:
    """Estimate each package's transitive dependent count without building the closure."""
    return structure.approx_transitive_dependents(open_registry(spark, registry_dir))
