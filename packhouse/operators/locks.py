"""Lock records: an environment's pinned versions in topological order, dependencies first."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators import graph, install_order
from packhouse.operators.dependencies import get_requirements
from packhouse.operators.ordering import with_row_number_per_key
from packhouse.operators.skew import (
    get_group_limit,
    hot_keys,
    splittable,
    union_by_name,
    aggregate_by_key,
)
from packhouse.registry import Registry
from packhouse.schema import INSTALLS
from packhouse.sources.scratch import scratch_table

# Pickle the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(install_order)

_LOCK_ENTRY_COLUMNS = [
    "version_id",
    "package_name",
    "version_no",
    "is_active",
    "step_no",
    "in_cycle",
]


def install_steps(registry: Registry) -> DataFrame:
    """Assign a ``step_no`` to every install of a known version in a known environment.

    An install depends on the other installs of its required packages in the same environment.
    Mutually dependent installs are flagged ``in_cycle`` and share the step after their last
    dependency. Environments with more installs than ``get_group_limit`` need not fit in one task.
    """
    versions = registry.versions.join(registry.packages, "package_id").select(
        "version_id", "package_id", "package_name", "version_no"
    )
    installs = registry.installs.join(registry.environments, "env_id", "left_semi")
    step_dfs = []
    if (hot_envs := hot_keys(registry.installs, ["env_id"])) is not None:
        step_dfs.append(
            _compute_steps_with_joins(
                registry, installs.join(hot_envs, "env_id", "left_semi"), versions
            )
        )
        installs = installs.join(hot_envs, "env_id", "left_anti")
    return union_by_name(
        [*step_dfs, _compute_steps_per_partition(registry, installs, versions)]
    )


def _compute_steps_per_partition(
    registry: Registry, installs: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compute steps with one shuffle at any graph depth, as dependencies never cross environments."""
    requirements = aggregate_by_key(
        get_requirements(registry),
        ["version_id"],
        "collect_set(required_package_id) AS required",
    )
    catalog = splittable(
        versions.join(requirements, "version_id", "left"), "version_id"
    )
    enriched_installs = installs.join(catalog, "version_id")
    output_template = enriched_installs.drop("required").selectExpr(
        "*", "0 AS step_no", "false AS in_cycle"
    )
    return (
        enriched_installs.repartition("env_id")
        .sortWithinPartitions("env_id")
        .mapInArrow(install_order.with_steps, output_template.schema)
        .select("env_id", *_LOCK_ENTRY_COLUMNS)
    )


def _compute_steps_with_joins(
    registry: Registry, installs: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compute steps by treating the installs as one distributed dependency graph."""
    installs = scratch_table(
        installs.join(versions, "version_id").selectExpr(
            *INSTALLS.columns, "package_id", "monotonically_increasing_id() AS node"
        )
    )
    join_keys = ["env_id", "required_package_id"]
    edges = scratch_table(
        installs.join(get_requirements(registry), "version_id")
        .join(
            installs.select("env_id", "package_id", "node").toDF(*join_keys, "dst"),
            join_keys,
        )
        .selectExpr("node AS src", "dst")
        .where("src != dst")
    )
    components = graph.strongly_connected_components(edges)
    path_lengths = graph.longest_path_lengths(
        scratch_table(graph.condense_graph(edges, components))
    )
    return (
        installs.join(components, "node", "left")
        .selectExpr(
            "*", "nvl(component, node) AS unit", "component IS NOT NULL AS in_cycle"
        )
        .join(path_lengths.toDF("unit", "height"), "unit", "left")
        .withColumn("step_no", F.expr("1 + nvl(height, 0)"))
        .join(versions, "version_id")
        .select("env_id", *_LOCK_ENTRY_COLUMNS)
    )


def lock_records(registry: Registry, steps: DataFrame) -> DataFrame:
    """Build one record per environment, including empty ones, with ``installs`` in step order.

    An environment with more installs than ``get_group_limit`` is split into multiple parts.
    """
    numbered = with_row_number_per_key(
        steps, ["env_id"], ["step_no", "version_id"], "place"
    )
    entries_expr = f"sort_array(collect_list(struct(place, struct({', '.join(_LOCK_ENTRY_COLUMNS)}) AS entry))).entry"
    grouped = numbered.groupBy(
        "env_id", F.expr(f"1 + (place - 1) DIV {get_group_limit(steps)} AS part_no")
    )
    install_lists = grouped.agg(F.expr(f"{entries_expr} AS installs"))
    return registry.environments.join(install_lists, "env_id", "left").selectExpr(
        "env_id",
        "env_name",
        "nvl(part_no, 1) AS part_no",
        "nvl(installs, array()) AS installs",
    )
