"""Registry searches, listings and ad hoc SQL queries for front ends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import catalog, environments, views
from packhouse.schema import CLOSURE
from packhouse.sources.tables import Folders, open_registry, read_table

# Default query for ``run_sql``: recent environments whose name has a high total install count.
BUSY_ENVIRONMENTS_SQL = """
    SELECT env_id, env_name, username, total_packages
    FROM user_environment
    JOIN environment_summary USING (env_name)
    JOIN app_user USING (user_id)
    WHERE created_at >= :since AND total_packages >= :min_installs AND env_name != :except_name
"""
BUSY_ENVIRONMENTS_PARAMS = {
    "since": date(2025, 7, 1),
    "min_installs": 20,
    "except_name": "team's env",
}

# Environments that depend, directly or transitively, on a package with a matching description.
ENVIRONMENTS_REQUIRING_PACKAGE_SQL = """
    SELECT env_id, package_id, package_name, needed_by
    FROM (
        SELECT env_id, package_id, count(*) AS needed_by
        FROM software_package
        JOIN dependency_closure ON required_package_id = package_id
        JOIN environment_package ON version_id = dependent_version_id
        WHERE description LIKE :pattern
        GROUP BY env_id, package_id
    )
    JOIN software_package USING (package_id)
"""
ENVIRONMENTS_REQUIRING_PACKAGE_PARAMS = {"pattern": "%graphics%"}


def search_by_name(
    spark: SparkSession,
    registry_dir: Folders,
    keywords: Sequence[str] = ("graphics", "net_kit", "geo%core"),
) -> DataFrame:
    """Find packages whose name contains any of the keywords. Wildcards are supported."""
    return catalog.search_by_name(open_registry(spark, registry_dir), keywords)


def versions_numbered(
    spark: SparkSession, registry_dir: Folders, version_no: str = "99.9.9"
) -> DataFrame:
    """Find releases with the given version number across all packages."""
    return catalog.versions_numbered(open_registry(spark, registry_dir), version_no)


def list_versions(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Assign row numbers to all versions by package name and version string, for pagination."""
    return catalog.list_versions(open_registry(spark, registry_dir))


def environment_contents(
    spark: SparkSession, registry_dir: Folders, env_id: int = 1
) -> DataFrame:
    """List the packages installed in the given environment."""
    return environments.environment_contents(open_registry(spark, registry_dir), env_id)


def environments_named(
    spark: SparkSession, registry_dir: Folders, name: str = "Data_Science_Base"
) -> DataFrame:
    """Find environments with the given name."""
    return environments.environments_named(open_registry(spark, registry_dir), name)


def latest_environment_id(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Return the highest environment ID."""
    return environments.latest_environment_id(open_registry(spark, registry_dir))


def list_environments(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Assign row numbers to all environments by ID, for pagination."""
    return environments.list_environments(open_registry(spark, registry_dir))


def run_sql(
    spark: SparkSession,
    registry_dir: Folders,
    query: str | None = None,
    parameters: views.Parameters = (),
) -> DataFrame:
    """Run a parameterized SQL query against the registry tables and the summary view."""
    if query is None:
        query = BUSY_ENVIRONMENTS_SQL
        parameters = {**BUSY_ENVIRONMENTS_PARAMS, **dict(parameters)}
    return views.run_sql(open_registry(spark, registry_dir), query, parameters)


def sql_dependency_search(
    spark: SparkSession,
    registry_dir: Folders,
    query: str | None = None,
    parameters: views.Parameters = (),
    closure_dir: str | None = None,
) -> DataFrame:
    """Run a SQL query that looks up transitive dependencies in ``dependency_closure``.

    ``closure_dir`` is the output directory of the ``dependency_closure`` job. If omitted, the
    closure is computed from the registry.
    """
    if query is None:
        query = ENVIRONMENTS_REQUIRING_PACKAGE_SQL
        parameters = ENVIRONMENTS_REQUIRING_PACKAGE_PARAMS | dict(parameters)
    closure_df = read_table(spark, closure_dir, CLOSURE) if closure_dir else None
    return views.run_sql(
        open_registry(spark, registry_dir), query, parameters, closure_df
    )
