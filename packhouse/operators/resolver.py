"""Resolve install plans: the versions to add to satisfy a requested version's dependencies.

Requests for versions that are unknown, blocked or have no dependencies are resolved with joins. For
the rest, version selection under conflicts is NP-complete, so each runs a small search to
completion. Spark prunes the registry to what a search can reach: the versions of the packages
reachable from the requested one, the conflicts among them, and which of those versions are
installed or blocked in the environment. Requests for the same package share that subset, and are
split into several shards if there are many.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators import version_search
from packhouse.operators.catalog import get_version_packages, rank_versions_by_recency
from packhouse.operators.closure import build_package_edges
from packhouse.operators.conflicts import (
    find_blocking_installs,
    find_symmetric_group_conflicts,
    rivals,
)
from packhouse.operators.dependencies import get_requirements
from packhouse.operators.feeds import filter_requests_by_op
from packhouse.operators.graph import compute_shortest_distances
from packhouse.operators.sizing import task_count
from packhouse.operators.skew import (
    get_group_limit,
    join_linked_within_group,
    aggregate_for_skew_join,
    union_by_name,
)
from packhouse.operators.version_search import (
    BLOCKS,
    INSTALLED,
    OFFERS,
    REQUIRES,
    CONFLICTS_WITH,
    REQUESTED,
)
from packhouse.registry import Registry
from packhouse.schema import INSTALLS
from packhouse.sources.scratch import scratch_table

# Pickle the search module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(version_search)

# One search costs about as much as processing this many rows.
_ROWS_PER_SEARCH = 100

_SHARD_KEY = ["root", "shard"]
_ENV_PACKAGE_KEY = ["env_id", "package_id"]
_PLAN_SCHEMA = (
    "env_id bigint, version_id bigint, status string, "
    "step int, package_id bigint, planned_version_id bigint, unmet_package_id bigint"
)


def resolve_install_plan(registry: Registry, requests: DataFrame) -> DataFrame:
    """Return an independent plan for each environment and version in the install ``requests``.

    A RESOLVED plan has one row per version to add, numbered by ``step`` with dependencies first.
    It prefers newer releases, but keeps the current version of an installed package and also
    satisfies that version's requirements. No planned version conflicts with another or with an
    existing install. Any other plan is a single row without a step:

    - SATISFIED: the version is installed and all its requirements are met.
    - CONFLICT: the version itself conflicts with an existing install.
    - UNSATISFIABLE: no choice of versions can meet its requirement ``unmet_package_id``.
    - UNKNOWN_VERSION: the version is not in the catalog.
    """
    classified = scratch_table(_resolve_trivial_requests(registry, requests))
    search_results = (
        _build_search_input(
            registry, _assign_shards(classified.where("status IS NULL").drop("status"))
        )
        .sortWithinPartitions(
            *_SHARD_KEY, F.asc_nulls_first("env_id"), "kind", "preference", "b"
        )
        .select(*version_search.INPUT_COLUMNS)
        .mapInArrow(version_search.plan_batches, _PLAN_SCHEMA)
    )
    single_step_plans = classified.where("status = 'RESOLVED'").selectExpr(
        "*", "1 AS step", "root AS package_id", "version_id AS planned_version_id"
    )
    return union_by_name(
        [search_results, single_step_plans, classified.where("status != 'RESOLVED'")]
    ).drop("root")


def _resolve_trivial_requests(registry: Registry, requests: DataFrame) -> DataFrame:
    """Return each install request's ``root`` package, and its ``status`` if no search is needed."""
    requested = scratch_table(
        filter_requests_by_op(requests, "INSTALL").select(*INSTALLS.key).distinct()
    )
    requirement_counts = aggregate_for_skew_join(
        get_requirements(registry), ["version_id"], "count(*) AS requirements"
    )
    status_expr = """CASE WHEN root IS NULL THEN 'UNKNOWN_VERSION'
                     WHEN blockers > 0 AND is_held IS NULL THEN 'CONFLICT'
                     WHEN requirements IS NULL THEN IF(is_held, 'SATISFIED', 'RESOLVED')
                END AS status"""
    return (
        requested.join(
            find_blocking_installs(registry, requested), INSTALLS.key, "left"
        )
        .join(
            registry.installs.selectExpr(*INSTALLS.key, "true AS is_held"),
            INSTALLS.key,
            "left",
        )
        .join(
            get_version_packages(registry).toDF("version_id", "root"),
            "version_id",
            "left",
        )
        .join(requirement_counts, "version_id", "left")
        .selectExpr(*INSTALLS.key, "root", status_expr)
    )


def _assign_shards(requests: DataFrame) -> DataFrame:
    """Distribute the requests for a hot ``root`` package across several shards."""
    requests_per_shard = max(1, get_group_limit(requests) // _ROWS_PER_SEARCH)
    shard_counts = aggregate_for_skew_join(
        requests, ["root"], f"ceil(count(*) / {requests_per_shard}) AS shards"
    )
    shard_expr = "pmod(xxhash64(env_id, version_id), shards) AS shard"
    return scratch_table(
        requests.join(shard_counts, "root").selectExpr(*requests.columns, shard_expr)
    )


def _build_search_input(registry: Registry, requests: DataFrame) -> DataFrame:
    """Build each shard's catalog subset, environment state and requests, partitioned by shard."""
    requirements = aggregate_for_skew_join(requests, ["root", "version_id"]).join(
        get_requirements(registry), "version_id"
    )
    start_nodes = requirements.selectExpr(
        "root", "required_package_id AS node"
    ).distinct()
    transitive_deps = compute_shortest_distances(
        start_nodes, build_package_edges(registry)
    ).select("root", "node")
    roots = requests.select("root", "root")
    reachable = scratch_table(
        transitive_deps.union(roots).distinct().toDF("root", "package_id")
    )
    ranked = scratch_table(rank_versions_by_recency(registry))

    request_counts = aggregate_for_skew_join(requests, ["root"], "count(*) AS asks")
    num_partitions = task_count(reachable.join(request_counts, "root"), "asks")
    env_packages = (
        requests.select(*_SHARD_KEY, "env_id").distinct().join(reachable, "root")
    )
    blocked = join_linked_within_group(
        scratch_table(
            env_packages.select(*_ENV_PACKAGE_KEY)
            .repartition(num_partitions, *_ENV_PACKAGE_KEY)
            .distinct()
        ),
        registry.installs.selectExpr("env_id", "version_id AS rival_id"),
        scratch_table(ranked.join(rivals(registry.conflicts), "version_id")),
        ["env_id"],
        ("package_id", "rival_id"),
    )
    env_states = union_by_name(
        df.selectExpr(*_ENV_PACKAGE_KEY, "version_id", "preference", f"{kind} AS kind")
        for df, kind in (
            (registry.installs.join(ranked, "version_id"), INSTALLED),
            (blocked, BLOCKS),
        )
    )
    shard_states = env_packages.repartition(num_partitions, *_ENV_PACKAGE_KEY).join(
        env_states.repartition(num_partitions, *_ENV_PACKAGE_KEY).distinct(),
        _ENV_PACKAGE_KEY,
    )
    candidates = scratch_table(
        requests.select(*_SHARD_KEY)
        .distinct()
        .join(reachable, "root")
        .join(ranked, "package_id")
        .selectExpr("*", f"{OFFERS} AS kind")
    )
    requested = requests.selectExpr("*", "root AS package_id", f"{REQUESTED} AS kind")
    num_partitions += task_count(candidates)
    # The candidates already include the installed and requested versions.
    candidate_ids = candidates.select(*_SHARD_KEY, "version_id")
    candidate_ids = scratch_table(
        candidate_ids.repartition(num_partitions, *candidate_ids.columns).distinct()
    )
    package_rows = union_by_name([candidates, shard_states, requested])
    renamed = package_rows.withColumnsRenamed({"package_id": "a", "version_id": "b"})
    search_input = union_by_name(
        [renamed, _get_requirements_and_conflicts(registry, candidate_ids)]
    )
    return search_input.repartition(num_partitions, *_SHARD_KEY)


def _get_requirements_and_conflicts(
    registry: Registry, versions: DataFrame
) -> DataFrame:
    """Return the requirements of each shard's ``versions`` and the conflicts among them."""
    requirements = versions.join(get_requirements(registry), "version_id")
    conflicts = find_symmetric_group_conflicts(versions, registry.conflicts, _SHARD_KEY)
    return union_by_name(
        df.selectExpr(
            *_SHARD_KEY, f"{kind} AS kind", "version_id AS a", f"{target_column} AS b"
        )
        for df, kind, target_column in (
            (requirements, REQUIRES, "required_package_id"),
            (conflicts, CONFLICTS_WITH, "rival_version_id"),
        )
    )
