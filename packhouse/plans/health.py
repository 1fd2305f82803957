"""Jobs that detect environment health issues and suggest fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import closure, conflicts, health, locks, resolver
from packhouse.schema import INSTALL_REQUESTS, STATE_TABLES
from packhouse.sources.output import Output
from packhouse.sources.tables import Folders, open_registry, read_table


def environment_health(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Summarize outdated installs, conflicts and missing packages per environment."""
    return health.environment_health(open_registry(spark, registry_dir))


def missing_dependencies(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Find installs whose direct dependencies are not satisfied in their environment."""
    return health.missing_dependencies(open_registry(spark, registry_dir))


def transitive_missing_dependencies(
    spark: SparkSession, registry_dir: Folders
) -> DataFrame:
    """Find the direct and transitive dependencies missing from each environment."""
    return closure.transitive_missing_dependencies(open_registry(spark, registry_dir))


def missing_dependency_fixes(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Suggest the latest compatible version of each package missing from an environment."""
    return health.missing_dependency_fixes(open_registry(spark, registry_dir))


def upgrade_plan(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Report whether each outdated install can be upgraded to the latest release."""
    return health.upgrade_plan(open_registry(spark, registry_dir))


def conflict_clusters(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Group versions into connected components of the conflict graph."""
    return conflicts.conflict_clusters(open_registry(spark, registry_dir))


def conflicting_requests(
    spark: SparkSession, registry_dir: Folders, feed_dir: str | None = None
) -> DataFrame:
    """List the existing installs that conflict with each install request."""
    requests_df = read_table(spark, feed_dir or registry_dir, INSTALL_REQUESTS)
    return conflicts.conflicting_requests(
        open_registry(spark, registry_dir), requests_df
    )


def unmet_requests(
    spark: SparkSession, registry_dir: Folders, feed_dir: str | None = None
) -> DataFrame:
    """List the unmet dependencies of each install request."""
    requests_df = read_table(spark, feed_dir or registry_dir, INSTALL_REQUESTS)
    return health.unmet_requests(open_registry(spark, registry_dir), requests_df)


def removal_impact(
    spark: SparkSession, registry_dir: Folders, feed_dir: str | None = None
) -> DataFrame:
    """List the installs that each removal request would leave with a missing dependency."""
    requests_df = read_table(spark, feed_dir or registry_dir, INSTALL_REQUESTS)
    return health.removal_impact(open_registry(spark, registry_dir), requests_df)


def resolve_install_plan(
    spark: SparkSession, registry_dir: Folders, feed_dir: str | None = None
) -> DataFrame:
    """Resolve the additional versions needed to satisfy each install request's dependencies."""
    requests_df = read_table(spark, feed_dir or registry_dir, INSTALL_REQUESTS)
    return resolver.resolve_install_plan(
        open_registry(spark, registry_dir), requests_df
    )


def environment_lock_export(
    spark: SparkSession, registry_dir: Folders, target_dir: str | None = None
) -> DataFrame:
    """Write the ``locks`` table for rebuilding environments and return the install steps."""
    registry = open_registry(spark, registry_dir)
    output = Output(
        spark, target_dir, "environment_lock_export", [(registry_dir, STATE_TABLES)]
    )
    steps_df = output.write("install_steps", lambda: locks.install_steps(registry))
    output.write("locks", lambda: locks.lock_records(registry, steps_df))
    return steps_df
