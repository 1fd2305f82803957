"""Build dependency edges and the node and link tables used to visualise the dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.catalog import (
    get_named_versions,
    count_versions_per_package,
    get_version_packages,
)
from packhouse.operators.conflicts import rivals
from packhouse.operators.skew import splittable
from packhouse.registry import Registry

# Node sizes in the rendered graph. A package's size increases by one per dependent, up to the max.
VERSION_NODE_SIZE = 5
PACKAGE_NODE_MIN_SIZE = 10
PACKAGE_NODE_MAX_SIZE = 35

_VERSION_NODE = "concat('V_', version_id)"
_PACKAGE_NODE = "concat('P_', required_package_id)"


def get_requirements(registry: Registry) -> DataFrame:
    """Each ``version_id`` with each ``required_package_id`` that it declares."""
    dependencies = registry.dependencies
    return dependencies.selectExpr(
        "dependent_version_id AS version_id", "required_package_id"
    )


def dependency_edges(registry: Registry) -> DataFrame:
    """Return dependencies whose version and required package both exist, with their names."""
    return (
        registry.dependencies.withColumnRenamed("dependent_version_id", "version_id")
        .join(get_named_versions(registry), "version_id")
        .join(_get_required_package_names(registry), "required_package_id")
        .selectExpr(
            "version_id",
            "package_name AS dependent_pkg_name",
            "version_no AS dependent_version_no",
            "required_package_id",
            "required_pkg_name",
            "constraint_desc",
        )
    )


def package_popularity(registry: Registry) -> DataFrame:
    """Count the incoming dependency edges per package, omitting packages with none."""
    return (
        get_requirements(registry)
        .join(get_named_versions(registry), "version_id", "left_semi")
        .groupBy("required_package_id")
        .agg(F.expr("count(*) AS dependents"))
        .join(_get_required_package_names(registry), "required_package_id")
        .select("required_package_id", "required_pkg_name", "dependents")
    )


def build_graph_links(registry: Registry) -> DataFrame:
    """Return one version-to-package link for each row of ``dependency_edges``."""
    edges = dependency_edges(registry)
    return edges.selectExpr(f"{_VERSION_NODE} AS source", f"{_PACKAGE_NODE} AS target")


def build_graph_nodes(registry: Registry) -> DataFrame:
    """Return the nodes referenced by ``build_graph_links``, with their labels and sizes."""
    dependents = (
        get_requirements(registry)
        .join(_get_required_package_names(registry), "required_package_id", "left_semi")
        .select("version_id")
        .distinct()
    )
    version_nodes = (
        get_named_versions(registry)
        .join(dependents, "version_id", "left_semi")
        .selectExpr(
            f"{_VERSION_NODE} AS id",
            "'version' AS kind",
            "concat(package_name, chr(10), '(v', version_no, ')') AS label",
            f"{VERSION_NODE_SIZE} AS size",
        )
    )
    package_nodes = package_popularity(registry).selectExpr(
        f"{_PACKAGE_NODE} AS id",
        "'package' AS kind",
        "required_pkg_name AS label",
        f"int(least({PACKAGE_NODE_MIN_SIZE} + dependents, {PACKAGE_NODE_MAX_SIZE})) AS size",
    )
    return version_nodes.unionByName(package_nodes)


def uninstallable_versions(registry: Registry) -> DataFrame:
    """Return unsatisfiable requirements.

    ``reason`` is NO_VERSIONS if the required package has no versions, or ALL_CONFLICT if all of
    them conflict with the dependent version.
    """
    conflict_counts = (
        rivals(registry.conflicts)
        .join(
            get_version_packages(registry).toDF("rival_id", "required_package_id"),
            "rival_id",
        )
        .groupBy("version_id", "required_package_id")
        .agg(F.expr("count(*) AS ruled_out"))
    )
    version_counts = splittable(count_versions_per_package(registry), "package_id")
    candidate_counts = version_counts.toDF("required_package_id", "versions")
    return (
        get_requirements(registry)
        .join(registry.versions, "version_id", "left_semi")
        .join(candidate_counts, "required_package_id", "left")
        .join(conflict_counts, ["version_id", "required_package_id"], "left")
        .where("versions IS NULL OR ruled_out = versions")
        .selectExpr(
            "version_id AS dependent_version_id",
            "required_package_id",
            "nvl(versions, 0) AS candidates",
            "IF(versions IS NULL, 'NO_VERSIONS', 'ALL_CONFLICT') AS reason",
        )
    )


def _get_required_package_names(registry: Registry) -> DataFrame:
    return registry.packages.selectExpr(
        "package_id AS required_package_id", "package_name AS required_pkg_name"
    )
