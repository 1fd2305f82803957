"""Admission control for install and remove requests, and the resulting table updates.

Evaluation and application are separate functions. A job persists the outcomes first and derives
every table from the persisted outcomes, so the tables stay consistent even across a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.faults import (
    Fault,
    earliest_failure,
    fault_name_sql,
    highest_priority_fault,
    build_status_columns,
)
from packhouse.operators.catalog import get_version_packages
from packhouse.operators.changes import Change
from packhouse.operators.conflicts import (
    PAIR_KEY,
    find_symmetric_group_conflicts,
    normalise_pairs,
)
from packhouse.operators.feeds import HAS_IDS, HAS_KNOWN_OP, filter_requests_by_op
from packhouse.operators.integrity import self_dependency_pairs, parent_ids
from packhouse.operators.ordering import with_row_number_per_key
from packhouse.operators.replay import DependencyLookups, replay
from packhouse.operators.skew import aggregate_for_skew_join, union_by_name
from packhouse.registry import Registry, Tables
from packhouse.schema import CONFLICTS, DEPENDENCIES, INSTALLS, STATE_TABLES
from packhouse.sources.scratch import scratch_table

SUCCEEDED = "status IN ('INSTALLED', 'REMOVED')"

# Fault rules that rely on the columns added by ``with_earlier_installs``.
INTRA_GROUP_RULES = [
    (Fault.CONFLICT, "first_rival_seq < seq"),
    (Fault.DUPLICATE, "first_copy_seq < seq"),
]

_MISSING_ID_RULE = (Fault.NOT_NULL, f"NOT ({HAS_IDS})")
_UNKNOWN_PARENT_RULE = (Fault.FOREIGN_KEY, "NOT has_parents")

# Maximum number of unknown ids to broadcast.
_MAX_BROADCAST_IDS = 1_000_000


def decide_requests(
    registry: Registry, requests: DataFrame, require_dependencies: bool = False
) -> DataFrame:
    """Return the ``status`` of each request, evaluated sequentially in ``seq`` order.

    An install is CONFLICT, DUPLICATE, FOREIGN_KEY or INSTALLED; a removal is NOT_INSTALLED or
    REMOVED; anything else is INVALID. If ``require_dependencies`` is set, an install can also be
    MISSING_DEPENDENCY, in which case ``missing_package_id`` is the smallest missing package id.

    ``ts`` does not affect the outcome and is passed through only if ``requests`` has it.
    """
    passthrough_cols = [
        "seq",
        *(["ts"] if "ts" in requests.columns else []),
        *INSTALLS.key,
    ]
    request_rows = requests.select(*passthrough_cols, "op")
    is_valid = f"nvl({HAS_IDS} AND {HAS_KNOWN_OP}, false)"
    valid = request_rows.where(is_valid)
    steps = valid.selectExpr(*passthrough_cols, "op = 'REMOVE' AS is_removal")

    def validate_steps() -> DataFrame:
        fk_checked = _check_foreign_keys(registry, steps, among=steps)
        return fk_checked.select(
            *steps.columns, highest_priority_fault([_UNKNOWN_PARENT_RULE])
        )

    status_sql = f"""CASE WHEN is_removal THEN IF(fault IS NULL, 'REMOVED', 'NOT_INSTALLED')
                      ELSE nvl({fault_name_sql("fault")}, 'INSTALLED')
                 END AS status"""
    dependency_lookups = _build_requirements(registry) if require_dependencies else None
    dependency_cols = ["missing_package_id"] if require_dependencies else []
    outcomes = replay(
        steps, registry.installs, registry.conflicts, dependency_lookups, validate_steps
    ).selectExpr(
        *passthrough_cols,
        "IF(is_removal, 'REMOVE', 'INSTALL') AS op",
        status_sql,
        *dependency_cols,
    )
    invalid = request_rows.where(f"NOT {is_valid}").selectExpr(
        *passthrough_cols, "op", "'INVALID' AS status"
    )
    return union_by_name([outcomes, invalid.distinct()])


def evaluate_removals(registry: Registry, requests: DataFrame) -> DataFrame:
    """Return each removal's ``status``, ignoring install requests; only the first per key can succeed."""
    removals = filter_requests_by_op(requests, "REMOVE").select(
        "seq", "ts", *INSTALLS.key
    )
    successful = (
        removals.groupBy(*INSTALLS.key)
        .agg(F.expr("min(seq) AS seq"))
        .join(registry.installs, INSTALLS.key, "left_semi")
        .selectExpr("seq", "'REMOVED' AS status")
    )
    return (
        removals.distinct()
        .join(successful, "seq", "left")
        .fillna("NOT_INSTALLED", ["status"])
    )


def net_changes(outcomes: DataFrame) -> DataFrame:
    """Return ``last_seq`` and the final ``is_installed`` state of each install that changed."""
    last_install_seq, last_removal_seq = (
        f"max(IF(status = '{s}', seq, NULL))" for s in ("INSTALLED", "REMOVED")
    )
    last_seq = f"greatest({last_install_seq}, {last_removal_seq})"
    return (
        outcomes.where(f"{SUCCEEDED} AND {HAS_IDS}")
        .groupBy(*INSTALLS.key)
        .agg(
            F.expr(f"{last_seq} AS last_seq"),
            F.expr(f"{last_install_seq} <=> {last_seq} AS is_installed"),
        )
    )


def merge_install_changes(
    installs: DataFrame, changes: DataFrame, reread: bool = False
) -> DataFrame:
    """Merge ``net_changes`` output into ``installs``; new rows carry ``installed_seq``.

    Set ``reread`` if the result will be read more than once: the unchanged installs are then
    materialized so that the join runs only once.
    """
    # This filter is always true. It makes both branches need the same aggregates and reuse one shuffle.
    changes = changes.where("last_seq IS NOT NULL")
    added = changes.where("is_installed").selectExpr(
        *INSTALLS.key, "1 AS is_active", "last_seq AS installed_seq"
    )
    unchanged = installs.join(changes, INSTALLS.key, "left_anti")
    return union_by_name([scratch_table(unchanged) if reread else unchanged, added])


def get_successful_actions(outcomes: DataFrame) -> DataFrame:
    """Return the successful requests, with ``status`` renamed to the audit log's ``action``."""
    return outcomes.where(SUCCEEDED).withColumnRenamed("status", "action")


def apply_outcomes(registry: Registry, outcomes: DataFrame) -> Change:
    """Build the change that applies ``outcomes`` to the install table, logged in ``seq`` order."""
    installs = merge_install_changes(registry.installs, net_changes(outcomes)).drop(
        "installed_seq"
    )
    return Change(
        {INSTALLS: installs}, get_successful_actions(outcomes), log_order=["seq"]
    )


def group_install_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated install requests with ``turn`` set to their group's lowest ``seq``.

    Rows are grouped by ``env_id`` and ``txn_id``; a row with a null in either is its own group.
    """
    install_requests = requests.where("op = 'INSTALL'").drop("op")
    group_key = ["env_id", "txn_id"]
    has_null_key = "env_id IS NULL OR txn_id IS NULL"
    standalone_rows = (
        install_requests.where(has_null_key).distinct().selectExpr("*", "seq AS turn")
    )
    txn_rows = install_requests.where(f"NOT ({has_null_key})")
    group_order = aggregate_for_skew_join(txn_rows, group_key, "min(seq) AS turn")
    # The join co-locates duplicates, so deduplicating after it needs no extra shuffle.
    return scratch_table(
        union_by_name(
            [txn_rows.join(group_order, group_key).distinct(), standalone_rows]
        )
    )


def evaluate_groups(registry: Registry, grouped_requests: DataFrame) -> DataFrame:
    """Return the outcome of each ``group_install_requests`` group, applied atomically in order."""
    requests_with_env = grouped_requests.where("env_id IS NOT NULL").drop("ts")
    steps = requests_with_env.selectExpr(
        "*", "txn_id IS NOT NULL AS may_share_turn", "false AS is_removal"
    )
    # A row with a null version must still roll back its group, so replay it with a placeholder id.
    placeholder_ids = {"version_id": 0}

    def validate_steps() -> DataFrame:
        txn_steps = with_earlier_installs(
            steps.where("may_share_turn"), "turn", registry
        )
        all_steps = union_by_name([txn_steps, steps.where("NOT may_share_turn")])
        fk_checked = _check_foreign_keys(registry, all_steps, among=steps)
        fault = highest_priority_fault(
            [_MISSING_ID_RULE, *INTRA_GROUP_RULES, _UNKNOWN_PARENT_RULE]
        )
        return scratch_table(
            fk_checked.select(*steps.columns, fault).fillna(placeholder_ids)
        )

    replayed = replay(
        steps.fillna(placeholder_ids),
        registry.installs,
        registry.conflicts,
        checked=validate_steps,
    )
    return (
        union_by_name(
            [
                replayed,
                grouped_requests.where("env_id IS NULL").select(
                    "*", highest_priority_fault([_MISSING_ID_RULE])
                ),
            ]
        )
        .groupBy(F.expr("turn AS first_seq"), "env_id", "txn_id")
        .agg(F.expr("count(*) AS requests"), earliest_failure())
        .select(
            "first_seq",
            "env_id",
            "txn_id",
            "requests",
            *build_status_columns("INSTALLED"),
        )
    )


def apply_groups(
    registry: Registry, grouped_requests: DataFrame, outcomes: DataFrame
) -> Change:
    """Build the change that adds the successful groups to the install table."""
    accepted = grouped_requests.join(
        outcomes.where(SUCCEEDED).selectExpr("first_seq AS turn"), "turn"
    )
    installs = accepted.selectExpr("*", "1 AS is_active")
    return Change.adding(registry, {INSTALLS: installs}, log_order=["turn", "seq"])


def with_earlier_installs(
    df: DataFrame, group_col: str, registry: Registry
) -> DataFrame:
    """Add the first ``seq`` in each row's group of its own version and of any conflicting one."""
    join_key = [group_col, "version_id"]
    first_occurrences = scratch_table(
        df.groupBy(*join_key).agg(F.expr("min(seq) AS first_copy_seq"))
    )
    conflicts = find_symmetric_group_conflicts(
        first_occurrences, registry.conflicts, [group_col]
    )
    first_conflicts = aggregate_for_skew_join(
        conflicts, join_key, "min(rival_first_copy_seq) AS first_rival_seq"
    )
    return df.join(first_occurrences, join_key, "left").join(
        first_conflicts, join_key, "left"
    )


def filter_loadable_rows(export: Registry) -> Tables:
    """Return the export rows that pass the key and dependency rules, before the conflict guard."""
    loaded: Tables = {}
    for table in STATE_TABLES:
        df = export[table]
        if table is DEPENDENCIES:
            df = df.join(self_dependency_pairs(export), table.key, "left_anti")
        if table is CONFLICTS:
            normalised = normalise_pairs(df, "reason", "version_id_1 AS given_first")
            df = normalised.groupBy(*PAIR_KEY).agg(
                F.expr("min_by(reason, given_first) AS reason")
            )
        for field in table.foreign_keys:
            df = df.join(
                parent_ids(export.replace(loaded), field), field.name, "left_semi"
            )
        loaded[table] = df.select(*table.columns)
    return loaded


def apply_conflict_guard(installs: DataFrame, conflict_pairs: DataFrame) -> DataFrame:
    """Return the ``installs`` accepted when replayed into empty environments by ascending version id.

    Only the few installs that have a conflict in their environment need to be replayed.
    """
    installs = scratch_table(installs)
    conflicts = find_symmetric_group_conflicts(
        installs.select(*INSTALLS.key), conflict_pairs, ["env_id"]
    )
    ordered_installs = scratch_table(
        aggregate_for_skew_join(conflicts, INSTALLS.key).selectExpr(
            "*", "version_id AS turn"
        )
    )
    return installs.join(
        _find_rejected_installs(ordered_installs, conflict_pairs),
        INSTALLS.key,
        "left_anti",
    )


def find_superseded_installs(registry: Registry) -> DataFrame:
    """Find the installs to deactivate so that no active ones conflict, preferring newer releases.

    Each environment's active installs are replayed by descending release date (nulls last), then
    descending id. ``kept_version_id`` is the newest conflicting version that remains active.
    """
    conflict_pairs = registry.conflicts.where("version_id_1 != version_id_2")
    active = registry.installs.where("is_active = 1").select(*INSTALLS.key)
    conflicts = scratch_table(
        find_symmetric_group_conflicts(active, conflict_pairs, ["env_id"])
    )
    with_release_dates = aggregate_for_skew_join(conflicts, INSTALLS.key).join(
        registry.versions, "version_id", "left"
    )
    newest_first = [F.desc_nulls_last("release_date"), F.desc("version_id")]
    ranked = with_row_number_per_key(
        with_release_dates, ["env_id"], newest_first, "turn"
    )
    ordered_installs = scratch_table(ranked.select(*INSTALLS.key, "turn"))
    superseded = scratch_table(
        _find_rejected_installs(ordered_installs, conflict_pairs)
    )
    conflict_key = ["env_id", "rival_version_id"]
    retained = ordered_installs.join(superseded, INSTALLS.key, "left_anti").toDF(
        *conflict_key, "turn"
    )
    return (
        conflicts.join(superseded, INSTALLS.key)
        .join(retained, conflict_key)
        .groupBy(*INSTALLS.key)
        .agg(F.expr("min_by(rival_version_id, turn) AS kept_version_id"))
    )


def deactivate_installs(installs: DataFrame, superseded: DataFrame) -> DataFrame:
    """Return ``installs`` with ``is_active`` set to 0 for the ``superseded`` rows."""
    is_active_sql = "IF(kept_version_id IS NULL, is_active, 0) AS is_active"
    return installs.join(superseded, INSTALLS.key, "left").selectExpr(
        *INSTALLS.key, is_active_sql
    )


def _check_foreign_keys(
    registry: Registry, df: DataFrame, among: DataFrame
) -> DataFrame:
    """Add ``has_parents`` to ``df``. ``among`` must contain all of its ids and be cheap to read.

    Unknown ids are usually few enough to broadcast, so joining to them instead of the known ids
    avoids shuffling ``df``.
    """
    fk_checked = df.selectExpr("*", "true AS has_parents")
    for field in INSTALLS.foreign_keys:
        referenced_ids = among.select(field.name).distinct()
        unknown_ids = scratch_table(
            referenced_ids.join(parent_ids(registry, field), field.name, "left_anti")
        )
        flags = unknown_ids.selectExpr("*", "true AS is_unknown")
        flags = (
            F.broadcast(flags) if unknown_ids.count() <= _MAX_BROADCAST_IDS else flags
        )
        is_known = f"{field.name} IS NOT NULL AND is_unknown IS NULL"
        fk_checked = fk_checked.join(flags, field.name, "left").selectExpr(
            *df.columns, f"has_parents AND {is_known} AS has_parents"
        )
    return fk_checked


def _find_rejected_installs(
    ordered_installs: DataFrame, conflict_pairs: DataFrame
) -> DataFrame:
    """Find the installs that hit a conflict when replayed into empty environments by ``turn``."""
    steps = ordered_installs.selectExpr(
        "*", "turn AS seq", "false AS is_removal", "int(NULL) AS fault"
    )
    replayed = replay(steps, ordered_installs.where("false"), conflict_pairs)
    return replayed.where("fault IS NOT NULL").select(*INSTALLS.key)


def _build_requirements(registry: Registry) -> DependencyLookups:
    """Build the dependency lookups, treating a dependency on a version's own package as satisfied."""
    non_self_dependencies = registry.dependencies.join(
        self_dependency_pairs(registry), DEPENDENCIES.key, "left_anti"
    )
    required = non_self_dependencies.select(*DEPENDENCIES.key).toDF(
        "version_id", "package_id"
    )
    return DependencyLookups(required, get_version_packages(registry))
