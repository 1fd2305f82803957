"""Queries over environments and their installs.

All queries include both active and inactive installs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.text import apply_collation
from packhouse.operators.catalog import (
    get_named_versions,
    flag_outdated_versions,
    get_version_packages,
)
from packhouse.operators.ordering import with_global_row_number
from packhouse.operators.skew import aggregate_for_skew_join, union_by_name
from packhouse.registry import Registry
from packhouse.sources.scratch import checkpoint


def environment_contents(registry: Registry, env_id: int) -> DataFrame:
    """Return the installs in the given environment."""
    return registry.installs.where(F.col("env_id") == env_id)


def environments_named(registry: Registry, name: str) -> DataFrame:
    """Return environments whose full name equals ``name``, ignoring case and accents."""
    return registry.environments.where(apply_collation("env_name") == name)


def latest_environment_id(registry: Registry) -> DataFrame:
    """Return one row with the highest environment id, which is null if there are none."""
    return registry.environments.selectExpr("max(env_id) AS env_id")


def list_environments(registry: Registry) -> DataFrame:
    """Return all environments with a global row number, ``row_no``, ordered by id."""
    return with_global_row_number(
        registry.environments.select("env_id", "env_name"), ["env_id"], "row_no"
    )


def install_counts(registry: Registry) -> DataFrame:
    """Count installs per environment, omitting empty environments."""
    return registry.installs.groupBy("env_id").agg(
        F.expr("count(*) AS installed_count")
    )


def oversized_environments(registry: Registry, threshold: int) -> DataFrame:
    """Return environments with more than ``threshold`` installs."""
    return install_counts(registry).where(F.col("installed_count") > threshold)


def common_versions(registry: Registry, env_id: int, other_env_id: int) -> DataFrame:
    """Return versions installed in both environments."""
    other_versions = _get_installed_version_ids(registry, other_env_id)
    return _get_installed_version_ids(registry, env_id).join(
        other_versions, "version_id", "left_semi"
    )


def versions_only_in(registry: Registry, env_id: int, other_env_id: int) -> DataFrame:
    """Return versions installed in ``env_id`` but not in ``other_env_id``."""
    other_versions = _get_installed_version_ids(registry, other_env_id)
    return _get_installed_version_ids(registry, env_id).join(
        other_versions, "version_id", "left_anti"
    )


def versions_in_every_environment(registry: Registry) -> DataFrame:
    """Return versions installed in every environment, or all versions if no environments exist."""
    env_counts = (
        registry.installs.join(registry.environments, "env_id", "left_semi")
        .groupBy("version_id")
        .count()
    )
    total_envs = registry.environments.selectExpr("count(*)").scalar()
    versions_with_counts = registry.versions.join(env_counts, "version_id", "left")
    return versions_with_counts.where(F.expr("nvl(count, 0)") == total_envs).select(
        "version_id"
    )


def installed_packages(registry: Registry) -> DataFrame:
    """Return the environment name, package name and version number of each install."""
    return (
        registry.installs.join(registry.environments, "env_id")
        .join(get_named_versions(registry), "version_id")
        .select("env_name", "package_name", "version_no")
    )


def outdated_installs(registry: Registry) -> DataFrame:
    """Return installs of versions older than the latest release, sorted by user and package."""
    outdated = (
        flag_outdated_versions(registry)
        .where("is_outdated")
        .join(registry.packages, "package_id")
    )
    envs_with_users = registry.environments.join(registry.users, "user_id")
    return (
        registry.installs.join(outdated, "version_id")
        .join(envs_with_users, "env_id")
        # Including the ids lets the sort split a skewed (user, package) key across partitions.
        .orderBy(
            apply_collation("username"),
            apply_collation("package_name"),
            "env_id",
            "version_id",
        )
        .selectExpr(
            "username",
            "env_name",
            "package_name",
            "version_no AS installed_version",
            "release_date AS installed_date",
        )
    )


def environment_summary(registry: Registry) -> DataFrame:
    """Count installs per collated environment name, labelling each group with its minimum name."""
    # Grouping by a collated key requires a sort, so pre-aggregate by the exact name.
    exact_name_counts = (
        install_counts(registry)
        .join(registry.environments, "env_id")
        .groupBy("env_name")
        .agg(F.expr("sum(installed_count) AS installs"))
    )
    return (
        exact_name_counts.groupBy(apply_collation("env_name").alias("name"))
        .agg(
            F.expr("min(env_name) AS env_name"),
            F.expr("sum(installs) AS total_packages"),
        )
        .drop("name")
    )


def install_rollup(registry: Registry) -> DataFrame:
    """Count installs by environment name and version number, with subtotals and a grand total.

    A null marks a total. Names that are equal under the collation are grouped together, and the
    minimum environment name labels all of that group's rows.
    """
    exact_name_counts = (
        registry.installs.join(registry.environments, "env_id")
        .join(registry.versions, "version_id")
        .groupBy("env_name", "version_no")
        .count()
    )
    agg_exprs = ["min(env_name) AS env_name", "sum(count) AS count"]
    details = checkpoint(
        exact_name_counts.groupBy(
            apply_collation("env_name").alias("name"), apply_collation("version_no")
        )
        .agg(F.expr("min(version_no) AS version_no"), *map(F.expr, agg_exprs))
        .select("name", "env_name", "version_no", "count")
    )
    subtotals = aggregate_for_skew_join(details, ["name"], *agg_exprs)
    canonical_details = details.drop("env_name").join(subtotals.drop("count"), "name")
    totals = subtotals.rollup("env_name").agg(F.expr("sum(count) AS count"))
    return union_by_name([canonical_details, totals]).select(
        "env_name", "version_no", "count"
    )


def environment_drift(registry: Registry) -> DataFrame:
    """Compare each environment's versions with those of its owner's earliest environment."""
    baselines = aggregate_for_skew_join(
        registry.environments,
        ["user_id"],
        "min(struct(created_at, env_id)).env_id AS baseline_env_id",
    )
    env_pairs = (
        registry.environments.join(baselines, "user_id")
        .where("env_id != baseline_env_id")
        .select("env_id", "user_id", "baseline_env_id")
    )
    baseline_installs = registry.installs.selectExpr(
        "env_id AS baseline_env_id", "version_id", "true AS in_baseline"
    )
    overlaps = (
        env_pairs.join(registry.installs, "env_id")
        .join(baseline_installs, ["baseline_env_id", "version_id"], "left")
        .groupBy("env_id")
        .agg(F.expr("count(*) AS here"), F.expr("count(in_baseline) AS shared"))
    )
    baseline_sizes = aggregate_for_skew_join(
        baseline_installs, ["baseline_env_id"], "count(*) AS there"
    )
    return (
        env_pairs.join(baseline_sizes, "baseline_env_id", "left")
        .join(overlaps, "env_id", "left")
        .fillna(0)
        .selectExpr(
            *env_pairs.columns,
            "shared",
            "here - shared AS only_here",
            "there - shared AS only_baseline",
        )
    )


def package_adoption(registry: Registry) -> DataFrame:
    """Return install, environment and user counts, top version and outdated share per package."""
    installs_with_envs = registry.installs.join(registry.environments, "env_id")
    version_stats = (
        installs_with_envs.groupBy("version_id")
        .count()
        .join(flag_outdated_versions(registry), "version_id")
        .groupBy("package_id")
        .agg(
            F.expr("sum(count) AS installs"),
            F.expr("max(struct(count, version_id)).version_id AS top_version_id"),
            F.expr("sum(IF(is_outdated, count, 0)) / sum(count) AS outdated_share"),
        )
    )
    user_stats = (
        installs_with_envs.join(get_version_packages(registry), "version_id")
        .groupBy("package_id", "user_id")
        .agg(F.expr("count(DISTINCT env_id) AS environments"))
        .groupBy("package_id")
        .agg(F.expr("sum(environments) AS environments"), F.expr("count(*) AS users"))
    )
    count_cols = ["installs", "environments", "users"]
    return (
        registry.packages.join(version_stats, "package_id", "left")
        .join(user_stats, "package_id", "left")
        .fillna(0, count_cols)
        .select("package_id", *count_cols, "top_version_id", "outdated_share")
    )


def get_environment_packages(registry: Registry) -> DataFrame:
    """Return the distinct ``env_id`` and ``package_id`` pairs that have an installed version."""
    installs_with_packages = registry.installs.join(
        get_version_packages(registry), "version_id"
    )
    return installs_with_packages.select("env_id", "package_id").distinct()


def _get_installed_version_ids(registry: Registry, env_id: int) -> DataFrame:
    return environment_contents(registry, env_id).select("version_id")
