"""Environment health checks and remediation plans.

The registry never rejects an install for a missing dependency, so these are detected afterwards.
Each proposed change is evaluated independently against the stored installs, active or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.catalog import (
    count_versions_per_package,
    flag_outdated_versions,
    get_version_packages,
    rank_versions_by_recency,
)
from packhouse.operators.conflicts import (
    find_active_pairs,
    find_blocking_installs,
    rivals,
)
from packhouse.operators.dependencies import get_requirements
from packhouse.operators.environments import get_environment_packages
from packhouse.operators.feeds import filter_requests_by_op
from packhouse.operators.skew import (
    join_linked_within_group,
    splittable,
    aggregate_by_key,
)
from packhouse.registry import Registry
from packhouse.schema import INSTALLS
from packhouse.sources.scratch import checkpoint, scratch_table

_REQUIREMENT_KEY = ["env_id", "required_package_id"]


def missing_dependencies(
    registry: Registry, installs: DataFrame | None = None
) -> DataFrame:
    """Return direct dependencies that have no version installed in the environment.

    Checks the ``env_id`` and ``version_id`` rows of ``installs``, or the stored installs by default.
    """
    if installs is None:
        installs = registry.installs.select(*INSTALLS.key)
    return (
        installs.join(get_requirements(registry), "version_id")
        .join(
            get_environment_packages(registry).toDF(*_REQUIREMENT_KEY),
            _REQUIREMENT_KEY,
            "left_anti",
        )
        .select(*installs.columns, "required_package_id")
    )


def unmet_requests(registry: Registry, requests: DataFrame) -> DataFrame:
    """Return each install request's direct dependencies currently missing from its environment."""
    install_requests = (
        filter_requests_by_op(requests, "INSTALL")
        .select("seq", *INSTALLS.key)
        .distinct()
    )
    self_deps = get_version_packages(registry).toDF("version_id", "required_package_id")
    unmet = missing_dependencies(registry, install_requests).join(
        self_deps, self_deps.columns, "left_anti"
    )
    return unmet.select(*install_requests.columns, "required_package_id")


def environment_health(registry: Registry) -> DataFrame:
    """Summarize each environment; it is healthy if it has no active conflicts or missing packages."""
    install_counts = (
        registry.installs.join(flag_outdated_versions(registry), "version_id", "left")
        .groupBy("env_id")
        .agg(
            F.expr("count(*) AS installs"),
            F.expr("count_if(is_active = 1) AS active_installs"),
            F.expr("count_if(is_outdated) AS outdated"),
        )
    )
    conflict_counts = (
        find_active_pairs(registry)
        .groupBy("env_id")
        .agg(F.expr("count(*) AS conflicts"))
    )
    missing_counts = (
        _missing_packages(registry)
        .groupBy("env_id")
        .agg(F.expr("count(*) AS missing_packages"))
    )
    return (
        registry.environments.select("env_id")
        .join(install_counts, "env_id", "left")
        .join(conflict_counts, "env_id", "left")
        .join(missing_counts, "env_id", "left")
        .fillna(0)
        .selectExpr("*", "conflicts = 0 AND missing_packages = 0 AS healthy")
    )


def upgrade_plan(registry: Registry) -> DataFrame:
    """Return the latest release and the upgrade status for each outdated install.

    The status is ALREADY_INSTALLED, CONFLICT (with anything but the install it replaces),
    NEEDS_PACKAGES or READY.
    """
    outdated = registry.installs.join(
        flag_outdated_versions(registry).where("is_outdated"), "version_id"
    )
    upgrades = scratch_table(
        outdated.select("env_id", "newest_version_id", "version_id").toDF(
            *INSTALLS.key, "replaced"
        )
    )
    targets = upgrades.select(*INSTALLS.key).distinct()
    missing_counts = aggregate_by_key(
        missing_dependencies(registry, targets), INSTALLS.key, "count(*) AS gaps"
    )
    status_expr = """CASE WHEN is_installed THEN 'ALREADY_INSTALLED'
                     WHEN blockers > 1 OR first_blocker_id != replaced THEN 'CONFLICT'
                     WHEN gaps > 0 THEN 'NEEDS_PACKAGES'
                     ELSE 'READY'
                END AS status"""
    installed = registry.installs.selectExpr(*INSTALLS.key, "true AS is_installed")
    target_checks = (
        targets.join(installed, INSTALLS.key, "left")
        .join(find_blocking_installs(registry, targets), INSTALLS.key, "left")
        .join(missing_counts, INSTALLS.key, "left")
    )
    return upgrades.join(
        splittable(target_checks, "version_id"), INSTALLS.key
    ).selectExpr(
        "env_id",
        "replaced AS version_id",
        "version_id AS target_version_id",
        status_expr,
        "nvl(gaps, 0) AS missing_packages",
    )


def missing_dependency_fixes(registry: Registry) -> DataFrame:
    """Return the latest non-conflicting version of each package missing from an environment.

    To avoid joining missing packages to all their versions, only blocked versions are listed.
    The fix is the version with the first unblocked rank in the package's preference order.
    """
    missing_packages = scratch_table(_missing_packages(registry))
    ranked_versions = checkpoint(
        rank_versions_by_recency(registry)
        .join(
            splittable(count_versions_per_package(registry), "package_id"), "package_id"
        )
        .withColumnRenamed("package_id", "required_package_id")
    )
    blocked_versions = join_linked_within_group(
        missing_packages.select(*_REQUIREMENT_KEY),
        registry.installs.selectExpr("env_id", "version_id AS rival_id"),
        ranked_versions.join(rivals(registry.conflicts), "version_id"),
        ["env_id"],
        ("required_package_id", "rival_id"),
    )
    # The first unblocked rank is either 1 or immediately after a blocked rank.
    candidate_ranks_expr = (
        "stack(3, preference, true, preference + 1, false, 1L, false) AS (place, taken)"
    )
    blocked_summary = (
        blocked_versions.selectExpr(*_REQUIREMENT_KEY, candidate_ranks_expr)
        .groupBy(*_REQUIREMENT_KEY, "place")
        .agg(F.expr("bool_or(taken) AS taken"))
        .groupBy(*_REQUIREMENT_KEY)
        .agg(
            F.expr("count_if(taken) AS blocked"),
            F.expr("min(IF(taken, NULL, place)) AS free"),
        )
    )
    return (
        missing_packages.join(blocked_summary, _REQUIREMENT_KEY, "left")
        .selectExpr("*", "nvl(free, 1) AS preference")
        .join(ranked_versions, ["required_package_id", "preference"], "left")
        .selectExpr(
            *_REQUIREMENT_KEY,
            "needed_by",
            "nvl(versions - nvl(blocked, 0), 0) AS candidates",
            "version_id AS fix_version_id",
        )
    )


def removal_impact(registry: Registry, requests: DataFrame) -> DataFrame:
    """Return the dependent installs for each removal of a package's only installed version."""
    removals = filter_requests_by_op(requests, "REMOVE").select("seq", *INSTALLS.key)
    single_version_installs = (
        registry.installs.join(get_version_packages(registry), "version_id")
        .groupBy("env_id", "package_id")
        .agg(F.expr("min(version_id) AS version_id"), F.expr("count(*) AS versions"))
        .where("versions = 1")
        .drop("versions")
    )
    removed_packages = checkpoint(
        single_version_installs.join(removals.drop("seq").distinct(), INSTALLS.key)
    )
    dependents = join_linked_within_group(
        removed_packages,
        registry.installs.selectExpr("env_id", "version_id AS dependent_version_id"),
        get_requirements(registry).toDF("dependent_version_id", "package_id"),
        ["env_id"],
        ("package_id", "dependent_version_id"),
    ).where("dependent_version_id != version_id")
    impacted = removals.distinct().join(dependents, INSTALLS.key)
    return impacted.select(
        "seq", "dependent_version_id", "env_id", "version_id", "package_id"
    )


def _missing_packages(registry: Registry) -> DataFrame:
    """Count the installs that require each missing package, per environment."""
    return (
        missing_dependencies(registry)
        .groupBy(*_REQUIREMENT_KEY)
        .agg(F.expr("count(*) AS needed_by"))
    )
