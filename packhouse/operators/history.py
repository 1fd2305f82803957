"""Historical queries over the audit log.

The log is ordered by ``audit_id``. Timestamps may tie, be null or arrive late. Cascading deletes
are not logged, so installs and removals for the same key do not necessarily alternate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.times import timestamp_literal, seconds_between
from packhouse.operators.catalog import get_version_packages
from packhouse.operators.integrity import with_parent_check
from packhouse.operators.ordering import with_preceding_values
from packhouse.operators.skew import union_by_name
from packhouse.registry import Registry
from packhouse.schema import INSTALLS
from packhouse.sources.scratch import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets use only the space they need.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def logged_actions(audit_log: DataFrame) -> DataFrame:
    """Return logged installs and removals, with an ``is_install`` flag and an ``at`` timestamp."""
    return audit_log.where("action IN ('INSTALLED', 'REMOVED')").selectExpr(
        "audit_id",
        *INSTALLS.key,
        "action = 'INSTALLED' AS is_install",
        "action_timestamp AS at",
    )


def latest_states(actions: DataFrame) -> DataFrame:
    """Return the latest action and action counts per install key. Supports batch and streaming."""
    return actions.groupBy(*INSTALLS.key).agg(
        F.expr("max(audit_id) AS last_audit_id"),
        F.expr("max_by(is_install, audit_id) AS is_installed"),
        F.expr("max_by(at, audit_id) AS changed_at"),
        F.expr("count_if(is_install) AS installs"),
        F.expr("count_if(NOT is_install) AS removals"),
    )


def installs_with_next_action(actions: DataFrame, **conditions: str) -> DataFrame:
    """Return logged installs with the next action for the same key that matches a SQL condition.

    Each keyword adds a struct of ``audit_id``, ``is_install`` and ``at``, null if no match follows.
    """
    action_structs = {
        name: F.expr(f"IF({condition}, struct(audit_id, is_install, at), NULL)")
        for name, condition in conditions.items()
    }
    return with_preceding_values(
        actions, INSTALLS.key, [F.desc("audit_id")], **action_structs
    ).where("is_install")


def installs_as_of(registry: Registry, as_of: datetime) -> DataFrame:
    """Build a point-in-time snapshot of installs from log rows timestamped at or before ``as_of``."""
    actions_as_of = logged_actions(registry.audit_log).where(
        F.col("at") <= timestamp_literal(as_of)
    )
    return (
        latest_states(actions_as_of)
        .where("is_installed")
        .selectExpr(
            *INSTALLS.key, "last_audit_id AS audit_id", "changed_at AS installed_at"
        )
    )


def install_intervals(registry: Registry) -> DataFrame:
    """Return the install intervals per environment and version; the last may still be open.

    Installs closed by the same removal are merged into one interval, starting at the first install.
    """
    end_columns = ["closed_audit_id", "removed_at"]
    return (
        installs_with_next_action(
            logged_actions(registry.audit_log), removal="NOT is_install"
        )
        .selectExpr(
            "*", "removal.audit_id AS closed_audit_id", "removal.at AS removed_at"
        )
        .groupBy(*INSTALLS.key, *end_columns)
        .agg(
            F.expr("min(audit_id) AS opened_audit_id"),
            F.expr("min_by(at, audit_id) AS installed_at"),
        )
        .select("opened_audit_id", *INSTALLS.key, "installed_at", *end_columns)
    )


def audit_reconciliation(registry: Registry) -> DataFrame:
    """Return mismatches between the audit log and the installs table.

    A stored install is reported as NEVER_LOGGED or LOGGED_REMOVED. A logged install missing from
    the table is PARENT_DELETED if a cascading delete explains it, otherwise NOT_STORED.
    """
    stored = registry.installs.selectExpr(*INSTALLS.key, "true AS is_stored")
    finding_expr = """CASE WHEN last_audit_id IS NULL THEN 'NEVER_LOGGED'
                      WHEN is_stored THEN 'LOGGED_REMOVED'
                      WHEN has_parents THEN 'NOT_STORED'
                      ELSE 'PARENT_DELETED'
                 END AS finding"""
    mismatches = (
        latest_states(logged_actions(registry.audit_log))
        .join(stored, INSTALLS.key, "full")
        .where("nvl(is_stored, false) != nvl(is_installed, false)")
    )
    return with_parent_check(registry, mismatches).selectExpr(
        *INSTALLS.key, finding_expr, "last_audit_id"
    )


def daily_package_activity(registry: Registry) -> DataFrame:
    """Count daily installs and removals per package, with rolling 7-day installs and a running net."""
    # After aggregation, each window partition has at most one row per calendar day.
    window_spec = "PARTITION BY package_id ORDER BY activity_date"
    return (
        _dated_actions(registry)
        .groupBy("package_id", F.expr("day AS activity_date"))
        .agg(
            F.expr("count_if(is_install) AS installs"),
            F.expr("count_if(NOT is_install) AS removals"),
        )
        .selectExpr(
            "*",
            f"sum(installs) OVER ({window_spec} RANGE 6 PRECEDING) AS installs_7d",
            f"sum(installs - removals) OVER ({window_spec}) AS net_total",
        )
    )


def outdated_when_installed(registry: Registry) -> DataFrame:
    """Return logged installs for which a newer release of the package was already available.

    A cumulative daily release count per package avoids joining installs to every release. The
    number of newer releases is the count on the install date minus that on the release date.
    """
    releases = registry.versions.where("release_date IS NOT NULL").drop("version_no")
    installs = (
        logged_actions(registry.audit_log)
        .where("is_install")
        .selectExpr("audit_id", *INSTALLS.key, "to_date(at) AS day")
        .join(releases, "version_id")
        .where("day > release_date")
    )
    window_spec = "PARTITION BY package_id ORDER BY day"
    event_dfs = [
        releases.withColumnRenamed("release_date", "day"),
        installs.select("package_id", "day"),
    ]
    timeline = checkpoint(
        union_by_name(event_dfs)
        .groupBy("package_id", "day")
        .agg(
            F.expr("count(version_id) AS that_day"),
            F.expr("max(version_id) AS last_id"),
        )
        .selectExpr(
            "package_id",
            "day",
            "that_day",
            f"sum(that_day) OVER ({window_spec}) AS released",
            f"last(last_id, true) OVER ({window_spec}) AS newest_version_id",
            f"max(IF(that_day > 0, day, NULL)) OVER ({window_spec}) AS newest_date",
        )
    )
    counts_at_release = timeline.where("that_day > 0").selectExpr(
        "package_id", "day AS release_date", "released AS not_newer"
    )
    return (
        installs.join(timeline, ["package_id", "day"])
        .where("newest_date > release_date")
        .join(counts_at_release, ["package_id", "release_date"])
        .selectExpr(
            "audit_id",
            *INSTALLS.key,
            "released - not_newer AS newer_releases",
            "newest_version_id",
            "datediff(newest_date, release_date) AS days_behind",
        )
    )


def approx_package_reach(registry: Registry) -> DataFrame:
    """Count installs and approximate distinct environments per package and month.

    The row with a null ``month_start`` is the all-time rollup, merged from the monthly sketches.
    """
    monthly = (
        _dated_actions(registry)
        .where("is_install")
        .groupBy("package_id", F.expr("trunc(day, 'month') AS month"))
        .agg(
            F.expr("count(*) AS installs"),
            F.expr(f"hll_sketch_agg(env_id, {_SKETCH_BITS}) AS sketch"),
        )
    )
    return (
        monthly.selectExpr("*", "explode(array(month, NULL)) AS month_start")
        .groupBy("package_id", "month_start")
        .agg(
            F.expr("sum(installs) AS installs"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_environments"),
        )
    )


def approx_install_lifetimes(registry: Registry) -> DataFrame:
    """Count each package's installs that ended in a removal and estimate their duration quantiles."""
    quantiles_expr = (
        f"approx_percentile(seconds, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q"
    )
    return (
        installs_with_next_action(logged_actions(registry.audit_log), next="true")
        .where("NOT next.is_install AND next.at >= at")
        .select("version_id", seconds_between("at", "next.at").alias("seconds"))
        .join(get_version_packages(registry), "version_id")
        .groupBy("package_id")
        .agg(F.expr("count(*) AS stays"), F.expr(quantiles_expr))
        .selectExpr(
            "*", "q[0] AS p50_seconds", "q[1] AS p90_seconds", "q[2] AS p99_seconds"
        )
        .drop("q")
    )


def _dated_actions(registry: Registry) -> DataFrame:
    """Return actions with a timestamp and a known version, adding ``day`` and ``package_id``."""
    timestamped = logged_actions(registry.audit_log).where("at IS NOT NULL")
    dated = timestamped.selectExpr("*", "to_date(at) AS day")
    return dated.join(get_version_packages(registry), "version_id")
