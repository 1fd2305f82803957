"""Diff two exported snapshots of a registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.integrity import row_key_exprs
from packhouse.operators.skew import union_by_name
from packhouse.registry import Registry, Tables
from packhouse.schema import Table


def registry_from_export(export_df: DataFrame) -> Registry:
    """Build a registry from an unvalidated ``later_export``.

    Rows with a null key column are dropped, and the rest are deduplicated by key, keeping the last.
    """

    def extract_table(table: Table) -> DataFrame:
        table_df = export_df.where(f"table_name = '{table.name}'").dropna(
            subset=table.key
        )
        latest_values = (
            F.max_by(name, "row_id").alias(name) for name in _value_columns(table)
        )
        return table_df.groupBy(*table.key).agg(*latest_values)

    return Registry(extract_table)


def diff_rows(table: Table, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the ADDED, REMOVED and CHANGED keys with their ``earlier`` and ``later`` values.

    The diff checks for exact copies, so string comparison ignores the collation.
    """
    before, after = (
        df.select(*table.key, F.struct(*_value_columns(table)).alias(side))
        for df, side in ((earlier, "earlier"), (later, "later"))
    )
    changed_column_exprs = ", ".join(
        f"IF(earlier.{name} <=> later.{name}, NULL, '{name}')"
        for name in _value_columns(table)
    )
    kind_expr = (
        "CASE WHEN earlier IS NULL THEN 'ADDED' WHEN later IS NULL THEN 'REMOVED' END"
    )
    return (
        before.join(after, table.key, "full")
        .selectExpr(
            *table.key,
            f"nvl({kind_expr}, 'CHANGED') AS change_kind",
            f"IF({kind_expr} IS NULL, concat_ws(',', {changed_column_exprs}), NULL) AS changed_columns",
            "earlier",
            "later",
        )
        .where("NOT changed_columns <=> ''")
    )


def union_diff_keys(differences: Tables) -> DataFrame:
    """Union the ``diff_rows`` results of all tables, without the row values."""
    return union_by_name(
        diff_df.selectExpr(*row_key_exprs(table), "change_kind", "changed_columns")
        for table, diff_df in differences.items()
    )


def count_differences(earlier: Registry, differences: Tables) -> DataFrame:
    """Count the ``added``, ``removed``, ``changed`` and ``unchanged`` rows per table."""
    change_kinds = ("added", "removed", "changed")
    count_exprs = [
        f"count_if(change_kind = '{kind.upper()}') AS {kind}" for kind in change_kinds
    ]
    return union_by_name(
        diff_df.selectExpr(f"'{table.name}' AS table_name", *count_exprs).withColumn(
            "unchanged",
            earlier[table].selectExpr("count(*)").scalar()
            - F.expr("removed + changed"),
        )
        for table, diff_df in differences.items()
    )


def _value_columns(table: Table) -> list[str]:
    return table.columns[table.key_width :]
