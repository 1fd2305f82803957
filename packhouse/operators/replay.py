"""Replay installs and removals in order, enforcing the install guards.

Most requests need no sequential processing. If nothing else in the feed affects a version in its
environment, each request for it depends only on the stored installs and on the previous request,
which a window function finds.

The remaining requests are contested, meaning that order matters: if A conflicts with B and B with
C, requesting A, B, C accepts A and C, because the rejected B blocks nothing. A join cannot express
that, so ``operators.guard`` evaluates them sequentially. Spark selects the few facts relevant to
those requests and sorts them together with the requests.

An environment with more requests than ``get_group_limit`` is split into slices, which run in
parallel from an estimate of their initial installs. Their results give the next estimate, and
slices whose estimate changed are rerun. The first slice's estimate is exact and each iteration
extends the correct prefix, so the loop converges to exactly the sequential result. It usually takes
few iterations, because a removal cancels the effect of a wrong estimate.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.faults import Fault
from packhouse.operators import guard
from packhouse.operators.conflicts import find_symmetric_group_conflicts
from packhouse.operators.feeds import HAS_IDS
from packhouse.operators.guard import (
    BLOCKED,
    FACT_COLUMNS,
    HELD,
    REQUIRES,
    PRESENT,
    CONFLICTS_WITH,
    SLICE_KEY,
    PROVIDES,
    ROLLED_BACK,
)
from packhouse.operators.ordering import (
    split_hot_keys,
    last_preceding_value,
    with_preceding_values,
)
from packhouse.operators.sizing import task_count
from packhouse.operators.skew import (
    hot_keys,
    aggregate_for_skew_join,
    splittable,
    union_by_name,
    aggregate_by_key,
)
from packhouse.schema import INSTALLS
from packhouse.session import run_concurrently
from packhouse.sources.scratch import scratch_table

log = logging.getLogger(__name__)

# Pickle the guard module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(guard)

# Constraint kinds that are never passed to the guard.
_MISSING_DEPENDENCY = (
    -1
)  # No version of the required package ``other`` is ever in the environment.
_SHARED = (
    -2
)  # Several turns reference the version, and at least one of them has multiple steps.

# Bit flags describing a version in an environment.
_TOUCHED = 1  # Referenced by a step.
_STORED = 2  # Installed before the first step.
_IN_TURNS = 4  # Has a ``_SHARED`` constraint.

# Maximum number of hash buckets used to broadcast the environments that steps reference.
_ENVIRONMENT_BUCKETS = 1 << 18
# A task holds three copies of each step at once: for deduplication, the join and the window.
_MAX_DUPLICATES_IN_TASK = 3

_CONTENTION_FILTER = f"kind IN ({CONFLICTS_WITH}, {REQUIRES}, {PROVIDES}, {_SHARED})"
_TURN_KEY = ["env_id", "turn"]


class DependencyLookups(NamedTuple):
    """Dependency guard lookups from a ``version_id`` to its required and own ``package_id``."""

    required: DataFrame
    own: DataFrame


def replay(
    steps: DataFrame,
    installs: DataFrame,
    pairs: DataFrame,
    needs: DependencyLookups | None = None,
    checked: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Return ``steps`` with their final ``fault``, given ``installs`` and conflict ``pairs``.

    ``steps`` is read several times and has these columns; any others are passed through:

    - ``env_id``, ``version_id``: never null.
    - ``turn``: the order within the environment. Installs that share a turn are atomic: all are
      validated against the state before that turn, and applied only if none has a fault. A removal
      has its own turn. Without this column, every step has its own turn, in ``seq`` order.
    - ``may_share_turn``: required only if a turn has several steps, and must be true for those.
    - ``seq``: unique within the environment, except for duplicate rows, which are deduplicated.
    - ``is_removal``.
    - ``fault``: a previously detected fault, or null. This must already cover conflicts within a
      turn.

    Removing a version that isn't installed is a FOREIGN_KEY fault. With ``needs``, an install's
    required packages must be present; the added ``missing_package_id`` is the smallest missing id.

    If given, ``checked`` computes the final steps concurrently with building the constraints.
    ``steps`` then needs only its id and turn columns.
    """
    constraints, hot_envs, num_partitions, steps = run_concurrently(
        steps.sparkSession,
        lambda compute: compute(),
        [
            partial(_build_constraints, steps, installs, pairs, needs),
            partial(hot_keys, steps, ["env_id"]),
            partial(task_count, steps, str(_MAX_DUPLICATES_IN_TASK)),
            checked or partial(steps.select, "*"),
        ],
    )
    inputs, results = (steps.where(HAS_IDS), constraints.where(HAS_IDS)), []
    if hot_envs is not None:
        results.append(
            _evaluate_hot_environments(
                *(df.join(hot_envs, "env_id", "left_semi") for df in inputs)
            )
        )
        inputs = (df.join(hot_envs, "env_id", "left_anti") for df in inputs)
    missing_package_expr = (
        f"IF(fault = {Fault.MISSING_DEPENDENCY:d}, least(never_there, lacking), NULL)"
    )
    return (
        union_by_name(
            [*results, _evaluate_unsliced_environments(*inputs, num_partitions)]
        )
        .withColumn("fault", F.expr("least(fault, found)"))
        .selectExpr(*steps.columns, f"{missing_package_expr} AS missing_package_id")
    )


def _evaluate_unsliced_environments(
    steps: DataFrame, constraints: DataFrame, num_partitions: int
) -> DataFrame:
    """Evaluate the environments that each fit in a single slice.

    Deduplication, the constraint join and the window all reuse one shuffle of the steps.
    """
    deduplicated = (
        _with_follows_turn(steps, constraints)
        .repartition(num_partitions, *INSTALLS.key)
        .distinct()
    )
    by_version = constraints.repartition(num_partitions, *INSTALLS.key)
    prechecked = _with_precheck_results(
        deduplicated, _aggregate_constraints(by_version).hint("merge")
    )
    if "may_share_turn" not in steps.columns:
        # Only its own constraints make a version contested; the guard needs no facts on the rest.
        is_contested = f"any({_CONTENTION_FILTER}) OVER (PARTITION BY env_id, version_id) AS is_contested"
        constraints = _filter_contested(by_version.selectExpr("*", is_contested))
    facts = constraints.where(
        f"kind IN ({PRESENT}, {CONFLICTS_WITH}, {REQUIRES}, {PROVIDES})"
    )
    guard_inputs = _filter_contested(prechecked), facts.withColumnRenamed(
        "version_id", "subject"
    )
    replayed = _run_guard(*(df.selectExpr("*", "0L AS slice") for df in guard_inputs))
    return union_by_name(
        [
            _evaluate_uncontested(
                prechecked.where("NOT is_contested"), may_be_hot=False
            ),
            replayed,
        ]
    )


def _evaluate_hot_environments(steps: DataFrame, constraints: DataFrame) -> DataFrame:
    """Evaluate the environments that span several slices, where one version may be a hot key."""
    deduplicated = _with_follows_turn(steps, constraints).distinct()
    prechecked = scratch_table(
        _with_precheck_results(
            deduplicated, splittable(_aggregate_constraints(constraints), "version_id")
        )
    )
    initial_installs = (
        prechecked.where("is_contested AND is_stored").select(*INSTALLS.key).distinct()
    )
    facts = constraints.where(f"kind IN ({CONFLICTS_WITH}, {REQUIRES}, {PROVIDES})")
    replayed = _replay_sliced(_filter_contested(prechecked), facts, initial_installs)
    return union_by_name(
        [
            _evaluate_uncontested(
                prechecked.where("NOT is_contested"), may_be_hot=True
            ),
            replayed,
        ]
    )


def _build_constraints(
    steps: DataFrame,
    installs: DataFrame,
    pairs: DataFrame,
    needs: DependencyLookups | None,
) -> DataFrame:
    """Build the (``kind``, ``other``) constraints on each referenced version in its environment."""
    version_flags = _build_version_flags(steps, installs)
    own_kinds = f"IF({_has_flag(_STORED)}, {PRESENT}, 0), IF({_has_flag(_IN_TURNS)}, {_SHARED}, 0)"
    conflicts = find_symmetric_group_conflicts(
        version_flags, pairs, ["env_id"], counted="traits"
    )
    constraints = [
        version_flags.where(_has_flag(_TOUCHED))
        .selectExpr(*INSTALLS.key, f"explode(array({own_kinds})) AS kind")
        .where("kind != 0"),
        conflicts.where(_has_flag(_TOUCHED)).selectExpr(
            *INSTALLS.key,
            f"IF({_has_flag(_TOUCHED, 'rival_traits')}, {CONFLICTS_WITH}, {BLOCKED}) AS kind",
            "rival_version_id AS other",
        ),
    ]
    return scratch_table(
        union_by_name(
            [*constraints, _build_dependency_constraints(version_flags, needs)]
            if needs
            else constraints
        )
    )


def _build_version_flags(steps: DataFrame, installs: DataFrame) -> DataFrame:
    """Build the ``traits`` of each version referenced or installed in an environment with steps.

    The flags share one bitmask column, so consumers can't prune any and all reuse the same shuffle.
    Installs are prefiltered by a hash of their environment, which avoids shuffling them however
    many environments there are. No step references the false positives, so they get no constraints.
    """
    bucket_expr = f"pmod(xxhash64(bigint(env_id)), {_ENVIRONMENT_BUCKETS}) AS bucket"
    referenced_buckets = F.broadcast(steps.selectExpr(bucket_expr).distinct())
    relevant_installs = installs.selectExpr(*INSTALLS.key, bucket_expr).join(
        referenced_buckets, "bucket", "left_semi"
    )
    flagged = union_by_name(
        df.withColumn("trait", F.lit(flag))
        for df, flag in ((steps, _TOUCHED), (relevant_installs, _STORED))
    )
    flags_expr = "bit_or(trait)"
    if "may_share_turn" in steps.columns:
        flags_expr += (
            f" | IF(any(may_share_turn) AND min(turn) < max(turn), {_IN_TURNS}, 0)"
        )
    # fillna changes no rows. It makes the ids non-nullable, so consumers add no null filters.
    flagged = flagged.where(HAS_IDS).fillna(0, INSTALLS.key)
    return aggregate_by_key(flagged, INSTALLS.key, f"{flags_expr} AS traits")


def _has_flag(flag: int, flags_column: str = "traits") -> str:
    return f"({flags_column} & {flag}) != 0"


def _build_dependency_constraints(
    version_flags: DataFrame, needs: DependencyLookups
) -> DataFrame:
    """Return the requirements that no untouched install satisfies, and their possible providers."""
    package_roles = union_by_name(
        df.selectExpr("*", f"{is_provider} AS supplies")
        for df, is_provider in ((needs.own, "true"), (needs.required, "false"))
    )
    # Regardless of request count, a partition holds only one package's versions and dependents.
    package_window = "OVER (PARTITION BY env_id, package_id)"
    has_stable_provider = (
        f"max(IF(supplies, NOT is_touched, NULL)) {package_window} AS lasts"
    )
    kind_expr = f"CASE WHEN supplies THEN {PROVIDES} WHEN lasts IS NULL THEN {_MISSING_DEPENDENCY} ELSE {REQUIRES} END"
    return (
        version_flags.selectExpr(*INSTALLS.key, f"{_has_flag(_TOUCHED)} AS is_touched")
        .join(package_roles, "version_id")
        .where("supplies OR is_touched")
        .selectExpr(
            "*", has_stable_provider, f"max(NOT supplies) {package_window} AS is_wanted"
        )
        .where("is_wanted AND lasts IS NOT true")
        .selectExpr(*INSTALLS.key, f"{kind_expr} AS kind", "package_id AS other")
    )


def _with_follows_turn(steps: DataFrame, constraints: DataFrame) -> DataFrame:
    """Add ``follows_turn`` if turns are shared: a turn is atomic, so it is contested as a whole."""
    if "may_share_turn" not in steps.columns:
        return steps
    shared_turn_steps = steps.where("may_share_turn")
    contested_steps = shared_turn_steps.join(
        constraints.where(_CONTENTION_FILTER), INSTALLS.key, "left_semi"
    )
    contested_turns = scratch_table(
        contested_steps.selectExpr(*_TURN_KEY, "true AS follows_turn").distinct()
    )
    return union_by_name(
        [
            shared_turn_steps.join(contested_turns, _TURN_KEY, "left"),
            steps.where("NOT may_share_turn"),
        ]
    )


def _aggregate_constraints(constraints: DataFrame) -> DataFrame:
    """Aggregate the constraints to one row per environment and version."""
    return constraints.groupBy(*INSTALLS.key).agg(
        F.expr(f"any(kind = {PRESENT}) AS is_stored"),
        F.expr(f"any(kind = {BLOCKED}) AS is_blocked"),
        F.expr(f"min(IF(kind = {_MISSING_DEPENDENCY}, other, NULL)) AS never_there"),
        F.expr(f"any({_CONTENTION_FILTER}) AS is_contested"),
    )


def _with_precheck_results(
    steps: DataFrame, constraint_summary: DataFrame
) -> DataFrame:
    """Add the faults that don't depend on other steps, and flag the contested steps."""
    static_fault = f"""CASE WHEN is_blocked THEN {Fault.CONFLICT:d}
                             WHEN never_there IS NOT NULL THEN {Fault.MISSING_DEPENDENCY:d} END"""
    follows_turn = "follows_turn" if "follows_turn" in steps.columns else "false"
    return (
        steps.join(constraint_summary, INSTALLS.key, "left")
        .withColumn("is_contested", F.expr(f"is_contested OR {follows_turn}"))
        .fillna(False, ["is_stored", "is_contested"])
        .withColumn(
            "fault", F.expr(f"IF(is_removal, NULL, least(fault, {static_fault}))")
        )
        .drop("is_blocked", "follows_turn")
    )


def _filter_contested(df: DataFrame) -> DataFrame:
    return df.where("is_contested").drop("is_stored", "is_contested")


def _step_order_columns(steps: DataFrame) -> list[str]:
    """Return the sort columns for an environment's steps; the first identifies the turn."""
    return ["turn", "seq"] if "turn" in steps.columns else ["seq"]


def _with_turns(steps: DataFrame) -> DataFrame:
    """Add the ``turn`` column. Adding it late avoids shuffling or storing a copy of ``seq``."""
    return steps.withColumn("turn", F.col(_step_order_columns(steps)[0]))


def _evaluate_uncontested(steps: DataFrame, may_be_hot: bool) -> DataFrame:
    """Evaluate each uncontested step against the last preceding step that affected its version."""
    installed_after_step = F.expr(
        "CASE WHEN is_removal THEN false WHEN fault IS NULL THEN true END"
    )
    order_columns = _step_order_columns(steps)
    if may_be_hot:
        steps = with_preceding_values(
            steps, INSTALLS.key, order_columns, is_there=installed_after_step
        )
    else:
        steps = steps.withColumn(
            "is_there",
            last_preceding_value(installed_after_step, INSTALLS.key, order_columns),
        )
    fault_expr = f"""IF(nvl(is_there, is_stored),
                   IF(is_removal, NULL, {Fault.DUPLICATE:d}),
                   IF(is_removal, {Fault.FOREIGN_KEY:d}, NULL)) AS found"""
    return steps.selectExpr("*", fault_expr)


def _replay_sliced(
    steps: DataFrame, constraints: DataFrame, initial_installs: DataFrame
) -> DataFrame:
    """Replay hot environments in slices, iterating until every slice's initial state converges.

    An iteration writes only the slices it ran; the latest ``attempt`` of each slice is used.
    """
    sliced_steps = split_hot_keys(
        steps, ["env_id"], _step_order_columns(steps), "slice", "place"
    )
    steps = scratch_table(sliced_steps.drop("place"))
    candidate_facts = scratch_table(_build_candidate_facts(steps, constraints))
    is_static = f"kind IN ({CONFLICTS_WITH}, {REQUIRES}, {PROVIDES})"
    static_facts = candidate_facts.where(is_static)
    conditional_facts = candidate_facts.where(f"NOT {is_static}")
    initial_state = scratch_table(
        initial_installs.selectExpr("*", "-1L AS slice", "true AS there")
    )
    multi_step_turns = _find_multi_step_turns(steps)

    estimate = scratch_table(_get_initial_facts(conditional_facts, initial_state))
    stale_slices, attempts, slice_runs = (
        scratch_table(steps.select(*SLICE_KEY).distinct()),
        [],
        [],
    )
    while True:
        guard_inputs = steps, static_facts.unionByName(estimate)
        replayed = scratch_table(
            _run_guard(
                *(df.join(stale_slices, SLICE_KEY, "left_semi") for df in guard_inputs)
            )
        )
        slice_runs.append(stale_slices.withColumn("attempt", F.lit(len(attempts))))
        attempts.append(replayed.withColumn("attempt", F.lit(len(attempts))))
        latest_attempts = aggregate_for_skew_join(
            union_by_name(slice_runs), SLICE_KEY, "max(attempt) AS attempt"
        )
        results = union_by_name(attempts).join(
            latest_attempts, [*SLICE_KEY, "attempt"], "left_semi"
        )

        changes, rollback_facts = _compute_slice_effects(
            _with_turns(results), multi_step_turns
        )
        initial_facts = _get_initial_facts(
            conditional_facts, initial_state.unionByName(changes)
        )
        next_estimate = scratch_table(initial_facts.unionByName(rollback_facts))
        changed_facts = (
            estimate.unionByName(next_estimate)
            .groupBy(*FACT_COLUMNS)
            .count()
            .where("count = 1")
        )
        estimate, stale_slices = next_estimate, scratch_table(
            changed_facts.select(*SLICE_KEY).distinct()
        )
        if not (stale_count := stale_slices.count()):
            return results
        log.info("replaying %d slices from a better guess", stale_count)


def _find_multi_step_turns(steps: DataFrame) -> DataFrame:
    """Find the turns that have several steps, and the ``slices`` they span."""
    multi_step_turns = (
        _with_turns(steps)
        .groupBy(*_TURN_KEY)
        .agg(
            F.expr("count(*) AS steps"),
            F.expr("sequence(min(slice), max(slice)) AS slices"),
        )
        .where("steps > 1")
    )
    # Spark optimizes away joins to a relation that it knows is empty.
    return (
        scratch_table(multi_step_turns)
        if "may_share_turn" in steps.columns
        else multi_step_turns.where("false")
    )


def _build_candidate_facts(steps: DataFrame, constraints: DataFrame) -> DataFrame:
    """Build each slice's constraints, and facts that hold if version ``other`` starts installed."""
    touched = steps.select(*SLICE_KEY, "version_id").distinct()
    slice_versions = touched.selectExpr(
        *SLICE_KEY, "version_id AS other", "true AS is_inside"
    )
    slice_constraints = touched.join(constraints, INSTALLS.key).withColumnRenamed(
        "version_id", "subject"
    )
    conflict_facts = (
        slice_constraints.where(f"kind = {CONFLICTS_WITH}")
        .join(slice_versions, [*SLICE_KEY, "other"], "left")
        .withColumn("kind", F.expr(f"IF(is_inside, kind, {BLOCKED})"))
    )
    providers = constraints.where(f"kind = {PROVIDES}").select(
        "env_id", "other", "version_id"
    )
    held_facts = (
        slice_constraints.where(f"kind = {REQUIRES}")
        .selectExpr(*SLICE_KEY, f"{HELD} AS kind", "other AS subject")
        .distinct()
        .join(providers.toDF("env_id", "subject", "other"), ["env_id", "subject"])
        .join(slice_versions, [*SLICE_KEY, "other"], "left_anti")
    )
    present_facts = slice_versions.selectExpr(
        *SLICE_KEY, f"{PRESENT} AS kind", "other AS subject", "other"
    )
    return union_by_name(
        [
            conflict_facts,
            slice_constraints.where(f"kind != {CONFLICTS_WITH}"),
            held_facts,
            present_facts,
        ]
    ).select(*FACT_COLUMNS)


def _compute_slice_effects(
    results: DataFrame, multi_step_turns: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each slice's last change per version, and rollbacks for failed multi-slice turns."""
    turn_key = ["env_id", "turn"]
    is_success = "nvl(fault, found) IS NULL"
    failures = results.where(f"NOT {is_success}").join(
        multi_step_turns, turn_key, "left_semi"
    )
    failed_turns = aggregate_for_skew_join(splittable(failures, "turn"), turn_key)
    changes = (
        results.where(is_success)
        .join(failed_turns, turn_key, "left_anti")
        .groupBy(*INSTALLS.key, "slice")
        .agg(F.expr("max_by(NOT is_removal, turn) AS there"))
    )
    rollback_facts = (
        multi_step_turns.where("size(slices) > 1")
        .join(failed_turns, turn_key)
        .selectExpr("env_id", "explode(slices)", str(ROLLED_BACK), "turn", "0L")
        .toDF(*FACT_COLUMNS)
    )
    return changes, rollback_facts


def _get_initial_facts(conditional_facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the facts whose version ``other`` is installed at the start of their slice."""
    lookups = conditional_facts.select(*SLICE_KEY, "other").distinct()
    # At most two rows per slice. The lookup row has a null, so it sorts before the slice's change.
    window_spec = "PARTITION BY env_id, other ORDER BY slice, there NULLS FIRST"
    installed = (
        union_by_name([lookups, changes.withColumnRenamed("version_id", "other")])
        .selectExpr("*", f"last(there, true) OVER ({window_spec}) AS was_there")
        .where("there IS NULL AND was_there")
    )
    active_facts = conditional_facts.join(installed, [*SLICE_KEY, "other"], "left_semi")
    return active_facts.selectExpr(
        *SLICE_KEY, "kind", "subject", "0L AS other"
    ).distinct()


def _run_guard(steps: DataFrame, facts: DataFrame) -> DataFrame:
    """Stream each slice's facts, then its steps in order, through the guard."""
    combined = union_by_name([steps, facts])
    partitioned = _with_turns(combined.repartition(*SLICE_KEY))
    ordered = partitioned.sortWithinPartitions(*SLICE_KEY, F.asc_nulls_first("turn"))
    output_template = combined.selectExpr(
        *steps.columns, "int(NULL) AS found", "bigint(NULL) AS lacking"
    )
    return ordered.mapInArrow(
        partial(guard.judge, steps.columns), output_template.schema
    )
