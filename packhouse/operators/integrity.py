"""Queries that return rows violating the registry's integrity constraints.

Checks on staged changes validate every INSERT row, regardless of whether other rows are accepted.
``packhouse.operators.statements`` decides which statements are actually applied.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.faults import PAIR_ORDER_RULE, Fault, build_field_rules
from packhouse.functions.text import apply_collation
from packhouse.operators.catalog import get_version_packages
from packhouse.operators.feeds import get_staged_inserts
from packhouse.operators.skew import aggregate_for_skew_join, union_by_name
from packhouse.registry import Registry
from packhouse.schema import (
    CONFLICTS,
    DEPENDENCIES,
    ENTITY_TABLES,
    STATE_TABLES,
    STORED_TABLES,
    Field,
    Table,
)

# Identifies a row in any table. ``key_2`` is 0 for single-column keys so it works as a join key.
ROW_KEY = ["table_name", "key_1", "key_2"]

_UNIQUE_TEXTS = [
    (table, field) for table in STATE_TABLES for field in table.fields if field.unique
]


def key_violations(registry: Registry, changes: DataFrame) -> DataFrame:
    """Return staged rows whose key or unique text duplicates a STORED or earlier BATCH row."""
    inserts = get_staged_inserts(changes)
    primary_keys = _with_first_occurrence(
        staged_keys(inserts, ["seq"]), stored_keys(registry), ROW_KEY
    )
    key_dfs = [
        primary_keys.selectExpr("*", "'PRIMARY' AS key_name"),
        staged_unique_values(registry, inserts, ["seq"]),
    ]
    return (
        union_by_name(key_dfs)
        .where("is_stored OR first_use < seq")
        .selectExpr(
            "seq",
            "key_name",
            "table_name",
            "IF(is_stored, 'STORED', 'BATCH') AS clash",
            _reason_expr(Fault.DUPLICATE),
        )
        .distinct()
    )


def column_violations(changes: DataFrame) -> DataFrame:
    """Return one row per staged value that is missing or too long."""
    cases = [
        (table, violation_expr, [f"'{field.name}'", "table_name", f"'{fault.name}'"])
        for table in STATE_TABLES
        for field in table.fields
        for fault, violation_expr in build_field_rules(table, field)
    ]
    output_cols = ["column_name", "table_name", "reason"]
    return _explode_cases(
        get_staged_inserts(changes), ["seq"], output_cols, cases
    ).distinct()


def orphan_rows(registry: Registry, changes: DataFrame) -> DataFrame:
    """Return one row per staged foreign key whose parent is neither stored nor staged earlier."""
    inserts = get_staged_inserts(changes)
    staged = aggregate_for_skew_join(
        staged_keys(inserts, ["seq"], ENTITY_TABLES), ROW_KEY, "min(seq) AS first_use"
    )
    return (
        staged_foreign_keys(inserts, ["seq", "table_name AS target"])
        .join(stored_keys(registry, ENTITY_TABLES), ROW_KEY, "left_anti")
        .join(staged, ROW_KEY, "left")
        .where("first_use IS NULL OR first_use >= seq")
        .selectExpr(
            "seq",
            "column_name",
            "target AS table_name",
            "key_1 AS missing_id",
            _reason_expr(Fault.FOREIGN_KEY),
        )
        .distinct()
    )


def pair_order_violations(changes: DataFrame) -> DataFrame:
    """Return staged conflict pairs whose first id is not less than the second."""
    fault, violation_expr = PAIR_ORDER_RULE
    misordered = get_staged_inserts(changes, CONFLICTS).where(violation_expr)
    return misordered.selectExpr("seq", *CONFLICTS.key, _reason_expr(fault)).distinct()


def self_dependencies(registry: Registry, changes: DataFrame) -> DataFrame:
    """Return staged dependencies in which a stored version requires its own package."""
    return (
        get_staged_inserts(changes, DEPENDENCIES)
        .join(self_dependency_pairs(registry), DEPENDENCIES.key, "left_semi")
        .selectExpr("seq", *DEPENDENCIES.key, _reason_expr(Fault.SELF_DEPENDENCY))
        .distinct()
    )


def stored_integrity_audit(registry: Registry) -> DataFrame:
    """Return one row per stored row, column and violated constraint; empty for a valid registry."""
    return union_by_name(
        violations.selectExpr(*row_key_exprs(table), "column_name", "reason")
        for table in STATE_TABLES
        for violations in _find_stored_violations(registry, table)
    )


def column_profile(registry: Registry) -> DataFrame:
    """Compute each stored column's row count, null count and max length, in one scan per table."""

    def build_stats_expr(field: Field) -> str:
        max_length_expr = (
            f"max(length({field.name}))" if field.type == "string" else "int(NULL)"
        )
        return (
            f"struct('{field.name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({field.name}) AS null_count, {max_length_expr} AS max_length)"
        )

    return union_by_name(
        registry[table]
        .selectExpr(
            f"array({', '.join(map(build_stats_expr, table.fields))}) AS columns"
        )
        .selectExpr(f"'{table.name}' AS table_name", "inline(columns)")
        for table in STORED_TABLES
    )


def with_parent_check(registry: Registry, installs: DataFrame) -> DataFrame:
    """Add ``has_parents``, true if a row's ``env_id`` and ``version_id`` are both stored."""
    environments = registry.environments.selectExpr("env_id", "true AS _has_env")
    versions = registry.versions.selectExpr("version_id", "true AS _has_version")
    return (
        installs.join(environments, "env_id", "left")
        .join(versions, "version_id", "left")
        .selectExpr(
            *installs.columns, "nvl(_has_env AND _has_version, false) AS has_parents"
        )
    )


def parent_ids(registry: Registry, field: Field) -> DataFrame:
    """Return the valid parent ids for the foreign key ``field``, aliased to the field's name."""
    return registry[field.parent].selectExpr(f"{field.parent.own_id} AS {field.name}")


def self_dependency_pairs(registry: Registry) -> DataFrame:
    """Return the disallowed self-dependencies: each version paired with its own package."""
    return get_version_packages(registry).toDF(*DEPENDENCIES.key)


def row_key_exprs(table: Table, padding_expr: str = "bigint(NULL)") -> list[str]:
    """Build SQL for a table's ``ROW_KEY`` columns, padding single-column keys with ``padding_expr``."""
    key_exprs = _build_key_exprs(table, table.key, padding_expr)
    return [f"{expr} AS {name}" for expr, name in zip(key_exprs, ROW_KEY, strict=True)]


def stored_keys(
    registry: Registry, tables: Iterable[Table] = STATE_TABLES
) -> DataFrame:
    """Return the ``ROW_KEY`` of every stored row."""
    return union_by_name(
        registry[table].selectExpr(*row_key_exprs(table, "0L")) for table in tables
    )


def stored_foreign_keys(registry: Registry) -> DataFrame:
    """Return the ``table_name`` and ``key_1`` referenced by each stored foreign key."""
    return union_by_name(
        registry[table].selectExpr(
            f"'{field.parent.name}' AS table_name", f"{field.name} AS key_1"
        )
        for table in STATE_TABLES
        for field in table.foreign_keys
    )


def staged_keys(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    tables: Iterable[Table] = STATE_TABLES,
) -> DataFrame:
    """Return the ``ROW_KEY`` of every staged row whose key columns are all non-null."""
    cases = [
        (table, _all_not_null_expr(*table.key), _build_key_exprs(table, table.key))
        for table in tables
    ]
    return _explode_cases(df, passthrough_cols, ROW_KEY, cases)


def staged_foreign_keys(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return the ``column_name`` and parent key of every non-null staged foreign key."""
    cases = [
        (
            table,
            _all_not_null_expr(field.name),
            [f"'{field.name}'", *_build_key_exprs(field.parent, [field.name])],
        )
        for table in STATE_TABLES
        for field in table.foreign_keys
    ]
    return _explode_cases(df, passthrough_cols, ["column_name", *ROW_KEY], cases)


def staged_unique_values(
    registry: Registry, df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per staged value of a unique text column (``key_name``).

    ``is_stored`` is true if the value exists in the registry, and ``first_use`` is the lowest staged
    ``seq`` with that value.
    """
    output_cols = ["key_name", "table_name", "text"]
    cases = [
        (
            table,
            _all_not_null_expr(field.name),
            [f"'{field.name}'", "table_name", field.name],
        )
        for table, field in _UNIQUE_TEXTS
    ]
    stored = union_by_name(
        registry[table].selectExpr(
            f"'{field.name}' AS key_name", f"{field.name} AS text"
        )
        for table, field in _UNIQUE_TEXTS
    )
    return _with_first_occurrence(
        _explode_cases(df, passthrough_cols, output_cols, cases).withColumn(
            "text", apply_collation("text")
        ),
        stored.withColumn("text", apply_collation("text")),
        ["key_name", "text"],
    ).drop("text")


def _explode_cases(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    output_cols: Sequence[str],
    cases: Iterable[tuple[Table, str, Sequence[str]]],
) -> DataFrame:
    """Return one row per input row and matching case, in a single scan.

    A case is a tuple of a target table, a SQL condition, and SQL expressions for ``output_cols``.
    """

    def build_case_expr(
        table: Table, condition: str, value_exprs: Sequence[str]
    ) -> str:
        fields = ", ".join(
            f"'{name}', {expr}"
            for name, expr in zip(output_cols, value_exprs, strict=True)
        )
        return f"IF(table_name = '{table.name}' AND {condition}, named_struct({fields}), NULL)"

    case_exprs = ", ".join(build_case_expr(*case) for case in cases)
    exploded = df.selectExpr(
        *passthrough_cols, f"explode(array({case_exprs})) AS entry"
    )
    return exploded.where("entry IS NOT NULL").select(*exploded.columns[:-1], "entry.*")


def _with_first_occurrence(
    staged: DataFrame, stored: DataFrame, join_keys: list[str]
) -> DataFrame:
    first_occurrences = staged.groupBy(*join_keys).agg(F.expr("min(seq) AS first_use"))
    existing_keys = stored.join(first_occurrences, join_keys).select(*join_keys)
    key_stats = aggregate_for_skew_join(
        union_by_name([first_occurrences, existing_keys]),
        join_keys,
        "min(first_use) AS first_use",
        "bool_or(first_use IS NULL) AS is_stored",
    )
    return staged.join(key_stats, join_keys)


def _find_stored_violations(registry: Registry, table: Table) -> Iterator[DataFrame]:
    """Yield DataFrames with the keys of a table's invalid rows, plus ``column_name`` and ``reason``."""
    df = registry[table]

    def label_violations(violations: DataFrame, column: str, fault: Fault) -> DataFrame:
        return violations.selectExpr(
            *table.key, f"'{column}' AS column_name", _reason_expr(fault)
        )

    rules = [
        (field.name, *rule)
        for field in table.fields
        for rule in build_field_rules(table, field)
    ]
    if table is CONFLICTS:
        rules.append(("version_id_1", *PAIR_ORDER_RULE))
    invalid_rows = df.where(
        " OR ".join(violation_expr for _, _, violation_expr in rules)
    )
    yield _explode_cases(
        invalid_rows.selectExpr("*", f"'{table.name}' AS table_name"),
        table.key,
        ["column_name", "reason"],
        [
            (table, violation_expr, [f"'{column}'", f"'{fault.name}'"])
            for column, fault, violation_expr in rules
        ],
    )
    for field in table.fields:
        if field.parent:
            orphans = df.join(parent_ids(registry, field), field.name, "left_anti")
            yield label_violations(orphans, field.name, Fault.FOREIGN_KEY)
        if field.unique:
            collated = df.select(
                table.own_id, apply_collation(field.name).alias("text")
            )
            counts = aggregate_for_skew_join(
                collated, ["text"], f"min({table.own_id}) AS owner", "count(*) AS uses"
            )
            duplicates = collated.join(counts.where("uses > 1"), "text").where(
                f"{table.own_id} > owner"
            )
            yield label_violations(duplicates, field.name, Fault.DUPLICATE)
    if table is DEPENDENCIES:
        self_deps = df.join(self_dependency_pairs(registry), table.key, "left_semi")
        yield label_violations(self_deps, "required_package_id", Fault.SELF_DEPENDENCY)


def _build_key_exprs(
    table: Table, key_cols: Sequence[str], padding_expr: str = "0L"
) -> list[str]:
    return [f"'{table.name}'", *key_cols, padding_expr][: len(ROW_KEY)]


def _all_not_null_expr(*columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def _reason_expr(fault: Fault) -> str:
    return f"'{fault.name}' AS reason"
