"""The registry's fifteen standard reports, runnable individually or as a suite."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import catalog, closure, conflicts, environments, views
from packhouse.operators.skew import union_by_name
from packhouse.schema import STATE_TABLES
from packhouse.sources.output import Output
from packhouse.sources.tables import Folders, open_registry


def search_by_description(
    spark: SparkSession, registry_dir: Folders, keyword: str = "graphics"
) -> DataFrame:
    """Find packages whose description contains the keyword."""
    return catalog.search_by_description(open_registry(spark, registry_dir), keyword)


def versions_released_between(
    spark: SparkSession,
    registry_dir: Folders,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 12, 31),
) -> DataFrame:
    """List the versions released between ``start`` and ``end``, inclusive."""
    return catalog.versions_released_between(
        open_registry(spark, registry_dir), start, end
    )


def install_counts(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Count installs per environment."""
    return environments.install_counts(open_registry(spark, registry_dir))


def oversized_environments(
    spark: SparkSession, registry_dir: Folders, threshold: int = 50
) -> DataFrame:
    """Find environments with more than ``threshold`` installs."""
    return environments.oversized_environments(
        open_registry(spark, registry_dir), threshold
    )


def common_versions(
    spark: SparkSession, registry_dir: Folders, env_id: int = 1, other_env_id: int = 2
) -> DataFrame:
    """List the versions installed in both environments."""
    return environments.common_versions(
        open_registry(spark, registry_dir), env_id, other_env_id
    )


def versions_only_in(
    spark: SparkSession, registry_dir: Folders, env_id: int = 1, other_env_id: int = 2
) -> DataFrame:
    """List the versions installed in ``env_id`` but not in ``other_env_id``."""
    return environments.versions_only_in(
        open_registry(spark, registry_dir), env_id, other_env_id
    )


def standalone_versions(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """List the versions that declare no dependencies."""
    return catalog.standalone_versions(open_registry(spark, registry_dir))


def packages_with_most_versions(
    spark: SparkSession, registry_dir: Folders
) -> DataFrame:
    """Find the package with the most versions, including ties."""
    return catalog.packages_with_most_versions(open_registry(spark, registry_dir))


def installed_packages(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """List the environment, package and version of every install."""
    return environments.installed_packages(open_registry(spark, registry_dir))


def versions_in_every_environment(
    spark: SparkSession, registry_dir: Folders
) -> DataFrame:
    """Find the versions installed in every environment."""
    return environments.versions_in_every_environment(
        open_registry(spark, registry_dir)
    )


def environment_summary(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Count installs per environment name and register the ``environment_summary`` view."""
    return views.define_summary_view(open_registry(spark, registry_dir))


def active_conflicts(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """List conflicting versions that are active in the same environment."""
    return conflicts.active_conflicts(open_registry(spark, registry_dir))


def dependency_tree(
    spark: SparkSession, registry_dir: Folders, version_id: int = 42
) -> DataFrame:
    """List the direct and transitive dependencies of the given version."""
    return closure.dependency_tree(open_registry(spark, registry_dir), [version_id])


def outdated_installs(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """List each user's installs that have a newer release available."""
    return environments.outdated_installs(open_registry(spark, registry_dir))


def install_rollup(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Roll up install counts by environment name and version number, with a grand total."""
    return environments.install_rollup(open_registry(spark, registry_dir))


# Order matters: each report's number is its 1-based position in this tuple.
STANDARD_REPORTS = (
    search_by_description,
    versions_released_between,
    install_counts,
    oversized_environments,
    common_versions,
    versions_only_in,
    standalone_versions,
    packages_with_most_versions,
    installed_packages,
    versions_in_every_environment,
    environment_summary,
    active_conflicts,
    dependency_tree,
    outdated_installs,
    install_rollup,
)


def report_suite(
    spark: SparkSession, registry_dir: Folders, target_dir: str | None = None
) -> DataFrame:
    """Write each standard report to its own directory and return the row count per report."""
    output = Output(spark, target_dir, "report_suite", [(registry_dir, STATE_TABLES)])
    # A resumed run skips completed reports, but the view must still be registered in its session.
    environment_summary(spark, registry_dir)
    report_dfs = output.write_all(
        {
            report.__name__: partial(report, spark, registry_dir)
            for report in STANDARD_REPORTS
        }
    )
    return union_by_name(
        df.selectExpr(
            f"{report_no} AS report_no", f"'{name}' AS report", "count(*) AS row_count"
        )
        for report_no, (name, df) in enumerate(report_dfs.items(), start=1)
    )
