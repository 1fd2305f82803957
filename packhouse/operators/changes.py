"""Shared steps for applying changes: defaults, id assignment, audit rows and cascading deletes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.functions.times import timestamp_literal, start_of_second
from packhouse.operators.feeds import get_staged_inserts
from packhouse.operators.integrity import row_key_exprs, stored_keys
from packhouse.operators.ordering import (
    with_row_number_by_range,
    with_global_row_number,
)
from packhouse.operators.skew import splittable, union_by_name
from packhouse.registry import Registry, Tables
from packhouse.schema import (
    AUDIT_LOG,
    ENTITY_TABLES,
    INSTALLS,
    STATE_TABLES,
    STORED_TABLES,
    Table,
)
from packhouse.sources.scratch import scratch_table

_OWN_ID_SQL = "CASE table_name {} END".format(
    " ".join(f"WHEN '{table.name}' THEN {table.own_id}" for table in ENTITY_TABLES)
)


@dataclass(frozen=True)
class Change:
    """The new contents of the affected state tables, and the installs and removals to log."""

    tables: Tables
    actions: DataFrame
    log_order: Sequence[str]

    @classmethod
    def adding(
        cls, registry: Registry, new_rows: Tables, log_order: Sequence[str]
    ) -> Change:
        """Build a change that appends ``new_rows``, which must include installs, to their tables."""
        return cls(
            registry.extended(new_rows),
            to_install_actions(new_rows[INSTALLS]),
            log_order,
        )


def with_defaults(df: DataFrame) -> DataFrame:
    """Default an omitted ``is_active`` to 1 in staged rows, preserving explicit nulls."""
    return df.withColumn("is_active", F.expr("IF(is_active_omitted, 1, is_active)"))


def apply_defaults(changes: DataFrame) -> DataFrame:
    """Return the deduplicated staged installs with defaults applied."""
    installs = with_defaults(get_staged_inserts(changes, INSTALLS))
    return installs.select("seq", *INSTALLS.columns).distinct()


def assign_ids(
    registry: Registry, changes: DataFrame, reserved_ids: DataFrame | None = None
) -> DataFrame:
    """Assign an id to every staged user, package, version and environment.

    Rows without an explicit id get consecutive ids in ``seq`` order, starting above every id of
    their table that is stored, staged or listed in ``reserved_ids`` (``table_name``, ``key_1``).
    """
    inserts = get_staged_inserts(changes, *ENTITY_TABLES).selectExpr(
        "seq",
        "table_name",
        f"{_OWN_ID_SQL} AS key_1",
        f"{_OWN_ID_SQL} IS NULL AS is_new",
    )
    numbered = with_global_row_number(
        inserts.distinct(), ["table_name", "is_new", "seq"], "place"
    )
    used_ids = [numbered, stored_keys(registry, ENTITY_TABLES)]
    if reserved_ids is not None:
        used_ids.append(reserved_ids.select("table_name", "key_1"))
    offset_expr = F.expr(
        "nvl(max(key_1), 0) - min(IF(is_new, place, NULL)) + 1 AS shift"
    )
    # Safe to broadcast: at most one row per table.
    offsets = F.broadcast(
        union_by_name(used_ids).groupBy("table_name").agg(offset_expr)
    )
    return numbered.join(offsets, "table_name").selectExpr(
        "seq", "table_name", "IF(is_new, place + shift, key_1) AS assigned_id", "is_new"
    )


def get_max_id(registry: Registry, table: Table) -> Column:
    """Return the table's largest stored or referenced id as a scalar subquery, or 0 if none exists.

    Allocating ids above it keeps new rows from inheriting a deleted row's orphans or history.
    """
    used_ids = (
        registry[stored_table].selectExpr(f"{field.name} AS id")
        for stored_table in STORED_TABLES
        for field in stored_table.fields
        if field.parent is table or field.name == table.own_id
    )
    return union_by_name(used_ids).selectExpr("nvl(max(id), 0)").scalar()


def audit_time(run_time: datetime) -> Column:
    """Return the audit timestamp: ``ts``, or ``run_time`` if it is null, truncated to seconds."""
    timestamp = F.coalesce(
        start_of_second("ts"), timestamp_literal(run_time.replace(microsecond=0))
    )
    return timestamp.alias("action_timestamp")


def audit_rows(
    registry: Registry, actions: DataFrame, order: Sequence[str], run_time: datetime
) -> DataFrame:
    """Build audit rows for ``actions`` (``env_id``, ``version_id``, ``action``, optional ``ts``).

    Audit ids are assigned in ``order``, continuing from the stored log.
    """
    if "ts" not in actions.columns:
        actions = actions.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS ts")
    entries = actions.select(*dict.fromkeys([*INSTALLS.key, "action", "ts", *order]))
    is_ordered_by_seq = list(order) == ["seq"]
    numbered = (
        with_row_number_by_range(entries, "seq", "place")
        if is_ordered_by_seq
        else with_global_row_number(entries, order, "place")
    )
    return numbered.select(
        (F.col("place") + get_max_id(registry, AUDIT_LOG)).alias("audit_id"),
        *INSTALLS.key,
        "action",
        audit_time(run_time),
    )


def log_after(
    registry: Registry, actions: DataFrame, order: Sequence[str], run_time: datetime
) -> DataFrame:
    """Return the audit log with the new ``audit_rows`` appended."""
    return registry.audit_log.unionByName(
        audit_rows(registry, actions, order, run_time)
    )


def to_install_actions(installs: DataFrame) -> DataFrame:
    """Convert new installs to audit log actions."""
    return installs.selectExpr("*", "'INSTALLED' AS action")


def resolve_cascading_deletes(registry: Registry, changes: DataFrame) -> DataFrame:
    """Return the table and key of every row removed by the staged DELETEs, including cascades.

    Deleting an id that isn't stored is a no-op, even if other rows reference it.
    """
    deletes = changes.where("op = 'DELETE'").selectExpr(
        "table_name", f"{_OWN_ID_SQL} AS id"
    )
    requested_ids = scratch_table(deletes.distinct())
    deleted_keys: Tables = {}
    for table in STATE_TABLES:
        deleted_ids_by_column = {
            field.name: deleted_keys[field.parent] for field in table.foreign_keys
        }
        if table.own_id:
            deleted_ids_by_column[table.own_id] = requested_ids.where(
                f"table_name = '{table.name}'"
            ).select("id")
        df = registry[table]
        for column, ids in deleted_ids_by_column.items():
            delete_flags = ids.toDF(column).selectExpr("*", f"true AS {column}_goes")
            df = df.join(splittable(delete_flags, column), column, "left")
        keys = df.where(
            " OR ".join(f"{column}_goes" for column in deleted_ids_by_column)
        ).select(*table.key)
        # Materialize deleted versions and environments: they require joins and feed later cascades.
        deleted_keys[table] = (
            scratch_table(keys) if table.own_id and table.foreign_keys else keys
        )
    return union_by_name(
        keys.selectExpr(*row_key_exprs(table)) for table, keys in deleted_keys.items()
    )


def apply_deletes(registry: Registry, deleted_keys: DataFrame) -> Tables:
    """Drop the ``resolve_cascading_deletes`` rows from the state tables. Cascades are not logged."""

    def drop_deleted_rows(table: Table) -> DataFrame:
        key_exprs = [
            f"key_{position} AS {column}"
            for position, column in enumerate(table.key, start=1)
        ]
        keys_to_delete = deleted_keys.where(f"table_name = '{table.name}'").selectExpr(
            *key_exprs
        )
        return (
            registry[table]
            .join(keys_to_delete, table.key, "left_anti")
            .select(*table.columns)
        )

    return {table: drop_deleted_rows(table) for table in STATE_TABLES}
