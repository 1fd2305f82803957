"""The search for one install plan, run inside the tasks of ``packhouse.operators.resolver``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, filterfalse
from typing import NamedTuple

import pyarrow as pa

# Input row kinds, in arrival order.
OFFERS = 1  # Package ``a`` has version ``b``; sorted newest first.
REQUIRES = 2  # Version ``a`` requires package ``b``.
CONFLICTS_WITH = 3  # Version ``a`` conflicts with version ``b``.
INSTALLED = 4  # Version ``b`` of package ``a`` is installed in the environment.
BLOCKS = (
    5  # Version ``b`` of package ``a`` conflicts with an install in the environment.
)
REQUESTED = 6  # Version ``b`` of package ``a`` is requested for the environment.

INPUT_COLUMNS = ("root", "shard", "env_id", "kind", "a", "b")

# Maps row kind -> ``a`` -> list of ``b`` values.
Facts = dict[int, dict[int, list[int]]]

_OUTPUT_ROW_TYPE = pa.struct(
    {
        "env_id": pa.int64(),
        "version_id": pa.int64(),
        "status": pa.string(),
        "step": pa.int32(),
        "package_id": pa.int64(),
        "planned_version_id": pa.int64(),
        "unmet_package_id": pa.int64(),
    }
)


class InstallPlan(NamedTuple):
    """The result of resolving one install request."""

    status: str
    # The (package, version) pairs to add, in install order.
    additions: Sequence[tuple[int, int]] = ()
    # If no plan exists: a direct dependency of the requested version that cannot be satisfied.
    unmet_package: int | None = None


def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan each request, keeping one catalog subset and one environment in memory at a time."""
    current_root = current_shard = current_env = None
    for batch in batches:
        plan_rows = []
        columns = (
            batch[name].fill_null(0).to_numpy().tolist() for name in INPUT_COLUMNS
        )
        for root, shard, env, kind, a, b in zip(*columns):
            if root != current_root or shard != current_shard:
                current_root = root
                current_shard = shard
                current_env = None
                facts = {
                    kind: defaultdict(list)
                    for kind in (OFFERS, REQUIRES, CONFLICTS_WITH)
                }
            if kind >= INSTALLED and env != current_env:
                current_env, facts[INSTALLED], facts[BLOCKS] = (
                    env,
                    defaultdict(list),
                    defaultdict(list),
                )
            if kind != REQUESTED:
                facts[kind][a].append(b)
                continue
            status, additions, unmet_package = find_install_plan(facts, a, b)
            steps = [
                (step, *addition) for step, addition in enumerate(additions, start=1)
            ]
            plan_rows += [
                (env, b, status, *step, unmet_package)
                for step in steps or [(None, None, None)]
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(plan_rows, _OUTPUT_ROW_TYPE))


def find_install_plan(facts: Facts, root: int, wanted: int) -> InstallPlan:
    """Select a version for every transitive dependency of version ``wanted`` of package ``root``.

    Uses depth-first search with backjumping and nogood learning (Dechter, 1990): at a dead end it
    jumps to the latest decision in the conflict set, and never retries that combination.
    """
    available, requires, conflicts, installed, blocked = (
        facts[kind] for kind in range(OFFERS, REQUESTED)
    )
    if wanted in blocked[root] and wanted not in installed[root]:
        return InstallPlan("CONFLICT")
    selected = {root: wanted}
    decision_levels = {wanted: 0}
    requirements = [(package, wanted) for package in requires[wanted]]
    # Learned nogoods: for each version, the sets of other versions it cannot be combined with.
    nogoods = defaultdict(list)
    # Per decision: requirement index, requirement count, remaining candidates and conflict set.
    decision_stack = []
    index, candidates = 0, None
    while index < len(requirements):
        package, required_by = requirements[index]
        if package in selected:
            index += 1
            continue
        if candidates is None:
            compatible = filterfalse(blocked[package].__contains__, available[package])
            candidates = iter(installed[package] or compatible)
            conflict_set = {required_by}
        for version in candidates:
            direct_conflicts = (
                {other} for other in conflicts[version] if not installed[package]
            )
            exclusions = chain(nogoods[version], direct_conflicts)
            violation = next(
                (others for others in exclusions if others <= decision_levels.keys()),
                None,
            )
            if violation is None:
                decision_stack.append(
                    (index, len(requirements), candidates, conflict_set)
                )
                selected[package], decision_levels[version], candidates = (
                    version,
                    len(decision_stack),
                    None,
                )
                requirements += [
                    (dependency, version) for dependency in requires[version]
                ]
                break
            conflict_set |= violation
        else:
            backjump_target = max(conflict_set, key=decision_levels.get)
            if backjump_target == wanted:
                return InstallPlan("UNSATISFIABLE", unmet_package=package)
            nogoods[backjump_target].append(conflict_set - {backjump_target})
            while backjump_target in decision_levels:
                index, requirement_count, candidates, previous_conflict_set = (
                    decision_stack.pop()
                )
                del decision_levels[selected.pop(requirements[index][0])]
            del requirements[requirement_count:]
            conflict_set = previous_conflict_set | nogoods[backjump_target][-1]
    additions = [
        (package, selected[package])
        for package in _sort_topologically(requires, selected, root)
        if selected[package] not in installed[package]
    ]
    return InstallPlan("RESOLVED" if additions else "SATISFIED", additions)


def _sort_topologically(
    requires: dict[int, list[int]], selected: dict[int, int], root: int
) -> Iterator[int]:
    """Yield each selected package after its dependencies, except where they form a cycle."""
    visited = {root}
    stack = [(root, iter(requires[selected[root]]))]
    while stack:
        package = next(filterfalse(visited.__contains__, stack[-1][1]), None)
        if package is None:
            yield stack.pop()[0]
        else:
            visited.add(package)
            stack.append((package, iter(requires[selected[package]])))
