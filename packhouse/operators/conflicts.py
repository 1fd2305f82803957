"""Detect existing and potential version conflicts within environments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.text import apply_collation
from packhouse.operators.catalog import get_named_versions
from packhouse.operators.feeds import filter_requests_by_op
from packhouse.operators.graph import connected_components
from packhouse.operators.skew import (
    join_linked_within_group,
    aggregate_for_skew_join,
    splittable,
    aggregate_by_key,
)
from packhouse.registry import Registry
from packhouse.schema import CONFLICTS
from packhouse.sources.scratch import scratch_table

PAIR_KEY = CONFLICTS.key

_ORDERED_PAIR_EXPRS = (
    "least(version_id_1, version_id_2) AS version_id_1",
    "greatest(version_id_1, version_id_2) AS version_id_2",
)


def rivals(pairs: DataFrame) -> DataFrame:
    """Return distinct conflict pairs in both directions, as ``version_id`` and ``rival_id``."""
    symmetric_expr = "stack(2, version_id_1, version_id_2, version_id_2, version_id_1)"
    return pairs.selectExpr(f"{symmetric_expr} AS (version_id, rival_id)").distinct()


def find_group_conflicts(
    members: DataFrame, pairs: DataFrame, group_cols: Sequence[str], counted: str = "*"
) -> DataFrame:
    """Return one row per conflict pair and group of ``members`` that contains both versions.

    One member's columns keep their names, and the other's are prefixed with ``rival_``. This is a
    self-join variant of ``join_linked_within_group`` that needs half the shuffles: the join starts
    from the version that appears in fewer groups, and that member keeps its column names.

    ``members`` is read several times. If it is an aggregate rather than a table, set ``counted`` to
    its single, non-null value column so that all reads need the same columns and reuse one shuffle.
    """
    group_counts = aggregate_for_skew_join(
        members, ["version_id"], f"count({counted}) AS holders"
    )
    oriented_pairs = (
        pairs.join(group_counts.toDF("version_id_1", "holders_1"), "version_id_1")
        .join(group_counts.toDF("version_id_2", "holders_2"), "version_id_2")
        .selectExpr(
            "IF(holders_1 <= holders_2, version_id_1, version_id_2) AS version_id",
            "IF(holders_1 <= holders_2, version_id_2, version_id_1) AS rival_version_id",
        )
    )
    prefixed_members = members.toDF(
        *(name if name in group_cols else f"rival_{name}" for name in members.columns)
    )
    return members.join(oriented_pairs, "version_id").join(
        prefixed_members, [*group_cols, "rival_version_id"]
    )


def find_symmetric_group_conflicts(
    members: DataFrame, pairs: DataFrame, group_cols: Sequence[str], counted: str = "*"
) -> DataFrame:
    """Return each row of ``find_group_conflicts`` in both directions."""
    member_cols = [name for name in members.columns if name not in group_cols]
    prefixed_cols = [f"rival_{name}" for name in member_cols]
    original_order = ", ".join(member_cols + prefixed_cols)
    swapped_order = ", ".join(prefixed_cols + member_cols)
    symmetric_expr = (
        f"stack(2, {original_order}, {swapped_order}) AS ({original_order})"
    )
    return find_group_conflicts(members, pairs, group_cols, counted).selectExpr(
        *group_cols, symmetric_expr
    )


def find_installed_pairs(installs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per pair and ``env_id`` that has both versions installed.

    The smaller id comes first, and ``both_active`` flags whether both installs are active.
    """
    both_active_expr = "is_active <=> 1 AND rival_is_active <=> 1 AS both_active"
    return (
        find_group_conflicts(installs, pairs, ["env_id"])
        .withColumnsRenamed(
            {"version_id": "version_id_1", "rival_version_id": "version_id_2"}
        )
        .selectExpr(*_ORDERED_PAIR_EXPRS, "env_id", both_active_expr)
    )


def find_active_pairs(registry: Registry) -> DataFrame:
    """Return stored conflict pairs with both versions active in the same environment.

    The guard only validates new installs, so both versions may predate the conflict's declaration.
    """
    return find_installed_pairs(
        registry.installs.where("is_active = 1"), registry.conflicts
    )


def active_conflicts(registry: Registry) -> DataFrame:
    """Return ``find_active_pairs`` by name, deduplicated ignoring case and accents."""
    ordered_pairs = registry.conflicts.where("version_id_1 < version_id_2")
    named_versions = get_named_versions(registry)
    output_cols = [
        "env_name",
        "installed_pkg_1",
        "version_1",
        "conflicting_pkg_2",
        "version_2",
    ]
    return (
        find_active_pairs(registry.replace({CONFLICTS: ordered_pairs}))
        .join(registry.environments, "env_id")
        .join(
            named_versions.toDF("version_id_1", "installed_pkg_1", "version_1"),
            "version_id_1",
        )
        .join(
            named_versions.toDF("version_id_2", "conflicting_pkg_2", "version_2"),
            "version_id_2",
        )
        .groupBy(
            *(apply_collation(column).alias(f"{column}_key") for column in output_cols)
        )
        .agg(*(F.expr(f"min({column}) AS {column}") for column in output_cols))
        .select(*output_cols)
    )


def find_blocking_installs(registry: Registry, candidates: DataFrame) -> DataFrame:
    """Return the count and smallest version id of the installs that conflict with each candidate.

    ``candidates`` must contain distinct ``env_id`` and ``version_id`` rows. Candidates without
    conflicts are omitted.
    """
    installed = registry.installs.selectExpr("env_id", "version_id AS rival_id")
    blocked = join_linked_within_group(
        candidates,
        installed,
        rivals(registry.conflicts),
        ["env_id"],
        ("version_id", "rival_id"),
    )
    return aggregate_by_key(
        blocked,
        ["env_id", "version_id"],
        "count(*) AS blockers",
        "min(rival_id) AS first_blocker_id",
    )


def conflicting_requests(registry: Registry, requests: DataFrame) -> DataFrame:
    """Return install requests that conflict with an existing install.

    Requests are not checked against each other.
    """
    install_requests = filter_requests_by_op(requests, "INSTALL")
    blocked = find_blocking_installs(
        registry, install_requests.select("env_id", "version_id").distinct()
    )
    return (
        install_requests.join(
            splittable(blocked, "version_id"), ["env_id", "version_id"]
        )
        .selectExpr("seq", *blocked.columns, "'CONFLICT' AS reason")
        .distinct()
    )


def conflict_clusters(registry: Registry) -> DataFrame:
    """Return each version's connected component in the conflict graph and direct conflict count."""
    edges = rivals(normalise_pairs(registry.conflicts))
    clusters = connected_components(edges.toDF("src", "dst"))
    conflict_counts = edges.groupBy("version_id").agg(F.expr("count(*) AS rivals"))
    return clusters.toDF("version_id", "cluster_id", "cluster_size").join(
        conflict_counts, "version_id"
    )


def normalise_pairs(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Order each pair with the smaller id first, dropping pairs with null or equal ids."""
    return pairs.where("version_id_1 != version_id_2").selectExpr(
        *_ORDERED_PAIR_EXPRS, *passthrough_cols
    )


def get_reported_pairs(changes: DataFrame) -> DataFrame:
    """Return the normalised conflict reports in staged changes, with ``reason`` and ``seq``."""
    reports = changes.where(f"op = 'INSERT_IGNORE' AND table_name = '{CONFLICTS.name}'")
    return normalise_pairs(reports, "reason", "seq")


def new_conflict_pairs(registry: Registry, changes: DataFrame) -> DataFrame:
    """Return valid reported pairs that are not yet in the conflict table.

    Keeps the earliest report of each pair and records its ``seq`` as ``source_seq``. The reason is
    truncated to the column's maximum length.
    """
    reason_expr = (
        f"left(min_by(reason, seq), {CONFLICTS.fields[-1].max_length}) AS reason"
    )
    new_pairs = (
        _filter_undeclared_pairs(registry, get_reported_pairs(changes))
        .groupBy(*PAIR_KEY)
        .agg(F.expr(reason_expr), F.expr("min(seq) AS source_seq"))
    )
    for key_col in PAIR_KEY:
        new_pairs = new_pairs.join(
            registry.versions.selectExpr(f"version_id AS {key_col}"),
            key_col,
            "left_semi",
        )
    return new_pairs.select(*CONFLICTS.columns, "source_seq")


def conflict_alerts(registry: Registry, pairs: DataFrame) -> DataFrame:
    """Return environments, with their owners, that contain both versions of a newly reported pair.

    Each large table is scanned once and immediately filtered to the reported versions.
    """
    versions = aggregate_for_skew_join(
        pairs.selectExpr(f"explode(array({', '.join(PAIR_KEY)})) AS id"), ["id"]
    )
    installs = registry.installs.join(
        versions.toDF("version_id"), "version_id", "left_semi"
    )
    declared_pairs = normalise_pairs(registry.conflicts).join(
        pairs, PAIR_KEY, "left_semi"
    )
    new_pairs = scratch_table(pairs.join(declared_pairs, PAIR_KEY, "left_anti"))
    return (
        find_installed_pairs(scratch_table(installs), new_pairs)
        .join(registry.environments, "env_id")
        .select(*PAIR_KEY, "env_id", "user_id", "both_active")
    )


def _filter_undeclared_pairs(registry: Registry, pairs: DataFrame) -> DataFrame:
    return pairs.join(normalise_pairs(registry.conflicts), PAIR_KEY, "left_anti")
