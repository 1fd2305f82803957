"""Integer fault codes for rows the registry rejects, and the SQL expressions that use them."""

from __future__ import annotations

from collections.abc import Iterable
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.schema import Field, Table


class Fault(IntEnum):
    """Reason for rejecting a row. If several apply, the lowest code takes precedence."""

    NOT_NULL = 1
    TOO_LONG = 2
    CONFLICT = 3
    MISSING_DEPENDENCY = 4
    SELF_DEPENDENCY = 5
    CHECK = 6
    DUPLICATE = 7
    FOREIGN_KEY = 8


# A fault code and the SQL predicate that matches violating rows.
Rule = tuple[Fault, str]

PAIR_ORDER_RULE: Rule = (Fault.CHECK, "version_id_1 >= version_id_2")


def build_field_rules(table: Table, field: Field) -> list[Rule]:
    """Build the validation rules for a field. A null in the table's own id requests a new id."""
    rules = []
    if field.required and field.name != table.own_id:
        rules.append((Fault.NOT_NULL, f"{field.name} IS NULL"))
    if field.max_length:
        rules.append((Fault.TOO_LONG, f"length({field.name}) > {field.max_length}"))
    return rules


def build_row_rules(table: Table, skip: str | None = None) -> list[Rule]:
    """Build the field-level validation rules for every column except ``skip``."""
    fields = (field for field in table.fields if field.name != skip)
    return [rule for field in fields for rule in build_field_rules(table, field)]


def highest_priority_fault(rules: Iterable[Rule]) -> Column:
    """Return a ``fault`` column with the lowest matching fault code, or null if none match."""
    cases = " ".join(
        f"WHEN {condition} THEN {fault:d}" for fault, condition in sorted(rules)
    )
    return F.expr(f"CASE {cases} END AS fault")


def earliest_failure() -> Column:
    """Aggregate a group to a ``failure`` struct: its first invalid row's ``seq`` and ``fault``."""
    return F.expr("min(struct(seq, fault)) FILTER (WHERE fault IS NOT NULL) AS failure")


def fault_name_sql(fault_expr: str) -> str:
    """Return SQL that maps the fault code in ``fault_expr`` to its name, preserving nulls."""
    names = ", ".join(f"'{member.name}'" for member in Fault)
    return f"elt({fault_expr}, {names})"


def build_status_columns(success_status: str) -> list[Column]:
    """Derive the ``status`` and ``failed_seq`` columns from the ``failure`` struct."""
    return [
        F.expr(f"nvl({fault_name_sql('failure.fault')}, '{success_status}') AS status"),
        F.expr("failure.seq AS failed_seq"),
    ]
