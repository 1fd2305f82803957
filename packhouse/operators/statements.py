"""Validate and apply scripts of bulk INSERT statements, where one invalid row fails its statement.

Statements run in order and see the rows inserted by earlier successful ones, across all tables.
To avoid sequential execution, every rule is expressed over *facts* such as "this key exists". A row
provides some facts and is checked against others. Most checks are resolved by the stored tables or
by the row's own statement. The rest depend on which earlier statements succeed. Only statements
with both upstream and downstream dependencies are evaluated in order, in parallel range partitions;
each drops out of that loop once it is resolved. A final join then produces all verdicts.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.faults import (
    PAIR_ORDER_RULE,
    Fault,
    earliest_failure,
    highest_priority_fault,
    build_row_rules,
    build_status_columns,
)
from packhouse.operators import statement_chains
from packhouse.operators.changes import Change, assign_ids, with_defaults
from packhouse.operators.conflicts import (
    find_symmetric_group_conflicts,
    normalise_pairs,
    rivals,
)
from packhouse.operators.feeds import get_staged_inserts
from packhouse.operators.integrity import (
    ROW_KEY,
    staged_keys,
    staged_unique_values,
    staged_foreign_keys,
    stored_keys,
    stored_foreign_keys,
)
from packhouse.operators.skew import aggregate_for_skew_join, union_by_name
from packhouse.registry import Registry, Tables
from packhouse.schema import CONFLICTS, DEPENDENCIES, INSTALLS, STATE_TABLES, VERSIONS
from packhouse.sources.scratch import checkpoint, scratch_table

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(statement_chains)

# A fact is a row key, or one of the key types below encoded in the same three columns.
_FACT_KEY = ROW_KEY
_OWNERSHIP_KEY_EXPRS = [
    "'ownership' AS table_name",
    "version_id AS key_1",
    "package_id AS key_2",
]
# Equivalent spellings of a unique value share one key: the first staged ``seq`` that uses it.
_UNIQUE_VALUE_KEY_EXPRS = [
    "key_name AS table_name",
    "first_use AS key_1",
    "0L AS key_2",
]

_STATEMENT_ROW_KEY = ["turn", "seq"]


def get_insert_rows(changes: DataFrame) -> DataFrame:
    """Return deduplicated staged INSERT rows, with their statement's lowest ``seq`` as ``turn``."""
    rows = get_staged_inserts(changes)
    statement_order = aggregate_for_skew_join(
        rows, ["statement_id"], "min(seq) AS turn"
    )
    return scratch_table(rows.distinct().join(statement_order, "statement_id"))


def validate_statements(registry: Registry, rows: DataFrame) -> DataFrame:
    """Return a verdict for each statement from ``get_insert_rows``: APPLIED, or its first fault."""
    unique_values = checkpoint(staged_unique_values(registry, rows, _STATEMENT_ROW_KEY))
    unique_keys = union_by_name(
        [
            staged_keys(rows, _STATEMENT_ROW_KEY),
            unique_values.selectExpr(*_STATEMENT_ROW_KEY, *_UNIQUE_VALUE_KEY_EXPRS),
        ]
    )
    ownership_facts = get_staged_inserts(rows, VERSIONS).selectExpr(
        *_STATEMENT_ROW_KEY, *_OWNERSHIP_KEY_EXPRS
    )
    staged_facts = scratch_table(unique_keys.unionByName(ownership_facts))
    stored_facts = union_by_name(
        [
            stored_keys(registry),
            registry.versions.selectExpr(*_OWNERSHIP_KEY_EXPRS),
            unique_values.where("is_stored AND seq = first_use").selectExpr(
                *_UNIQUE_VALUE_KEY_EXPRS
            ),
        ]
    )
    check_terms = scratch_table(_build_check_terms(registry, rows, unique_keys))
    # A small script's keys are broadcast, which avoids shuffling the stored keys.
    stored_facts = stored_facts.join(
        aggregate_for_skew_join(check_terms, _FACT_KEY), _FACT_KEY
    )
    pruned_terms = scratch_table(_prune_terms(check_terms, stored_facts, staged_facts))
    return (
        rows.groupBy("statement_id", "turn")
        .agg(F.expr("count(*) AS row_count"))
        .join(
            _resolve_failures(pruned_terms, staged_facts, _find_value_violations(rows)),
            "turn",
            "left",
        )
        .select("statement_id", "row_count", *build_status_columns("APPLIED"))
    )


def apply_statements(
    registry: Registry, rows: DataFrame, verdicts: DataFrame
) -> Change:
    """Append the rows of APPLIED statements to the state tables, filling in ids and defaults."""
    applied_rows = rows.join(
        verdicts.where("status = 'APPLIED'"), "statement_id", "left_semi"
    )
    # New ids must avoid any id a row supplies or references, or orphaned rows could match them.
    reserved_keys = union_by_name(
        [
            staged_keys(rows, []),
            staged_foreign_keys(rows, []),
            stored_foreign_keys(registry),
        ]
    )
    assigned_ids = assign_ids(registry, applied_rows, reserved_keys).select(
        "seq", "assigned_id"
    )
    applied_rows = scratch_table(
        with_defaults(applied_rows).join(assigned_ids, "seq", "left")
    )
    new_rows: Tables = {}
    for table in STATE_TABLES:
        new_rows[table] = get_staged_inserts(applied_rows, table)
        if table.own_id:
            new_rows[table] = new_rows[table].withColumn(
                table.own_id, F.col("assigned_id")
            )
    return Change.adding(registry, new_rows, log_order=_STATEMENT_ROW_KEY)


def rejected_rows(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of failed statements with their verdict, for correction and resubmission."""
    failed_statements = verdicts.where("status != 'APPLIED'").drop("row_count")
    return rows.drop("turn").join(failed_statements, "statement_id")


def _find_value_violations(rows: DataFrame) -> DataFrame:
    """Find the violations that depend only on a row's own values."""
    rules = [(table, rule) for table in STATE_TABLES for rule in build_row_rules(table)]
    fault_col = highest_priority_fault(
        (fault, f"table_name = '{table.name}' AND {condition}")
        for table, (fault, condition) in [*rules, (CONFLICTS, PAIR_ORDER_RULE)]
    )
    return rows.select(*_STATEMENT_ROW_KEY, fault_col).where("fault IS NOT NULL")


def _build_check_terms(
    registry: Registry, rows: DataFrame, unique_keys: DataFrame
) -> DataFrame:
    """Build the terms of every constraint check on every row.

    A check is identified by row, ``fault`` and ``test``. It reports its fault if each of its
    ``terms`` facts is visible to the row, or not visible where ``if_known`` is false.
    """
    self_dependency_facts = (
        get_staged_inserts(rows, DEPENDENCIES)
        .select(*_STATEMENT_ROW_KEY, *DEPENDENCIES.key)
        .toDF(*_STATEMENT_ROW_KEY, "version_id", "package_id")
        .selectExpr(*_STATEMENT_ROW_KEY, *_OWNERSHIP_KEY_EXPRS)
    )
    checks = [
        (_build_conflict_terms(registry, rows), Fault.CONFLICT, True),
        (self_dependency_facts, Fault.SELF_DEPENDENCY, True),
        (unique_keys, Fault.DUPLICATE, True),
        (
            staged_foreign_keys(rows, _STATEMENT_ROW_KEY).drop("column_name"),
            Fault.FOREIGN_KEY,
            False,
        ),
    ]
    return union_by_name(
        facts.selectExpr("*", f"{fault:d} AS fault", f"{if_known} AS if_known")
        for facts, fault, if_known in checks
    ).fillna({"terms": 1, "test": 0})


def _build_conflict_terms(registry: Registry, rows: DataFrame) -> DataFrame:
    """Build a check per staged install and conflicting version stored or staged in its environment.

    A conflict requires the other install to be visible, and the pair too unless it is stored.
    """
    staged_installs = get_staged_inserts(rows, INSTALLS).select(
        *_STATEMENT_ROW_KEY, *INSTALLS.key
    )
    stored_installs = registry.installs.join(
        aggregate_for_skew_join(staged_installs, ["env_id"]), "env_id", "left_semi"
    )
    all_installs = scratch_table(
        union_by_name([staged_installs, stored_installs])
        .select(*INSTALLS.key)
        .distinct()
    )
    conflict_pairs = union_by_name(
        [
            registry.conflicts,
            normalise_pairs(get_staged_inserts(rows, CONFLICTS)).distinct(),
        ]
    )
    stored_pairs = rivals(registry.conflicts).selectExpr("*", "true AS is_stored")
    checks = scratch_table(
        find_symmetric_group_conflicts(all_installs, conflict_pairs, ["env_id"])
        .toDF(*INSTALLS.key, "rival_id")
        .distinct()
        .join(stored_pairs, ["version_id", "rival_id"], "left")
        .selectExpr("*", "IF(is_stored, 1, 2) AS terms")
    )
    facts_expr = f"""stack(2,
        1, '{INSTALLS.name}', env_id, rival_id,
        2, '{CONFLICTS.name}', least(version_id, rival_id), greatest(version_id, rival_id)
    ) AS (term, table_name, key_1, key_2)"""
    terms = staged_installs.join(checks, INSTALLS.key).selectExpr(
        *_STATEMENT_ROW_KEY, facts_expr, "terms", "rival_id AS test"
    )
    return terms.where("term <= terms").drop("term")


def _prune_terms(
    terms: DataFrame, stored_facts: DataFrame, staged_facts: DataFrame
) -> DataFrame:
    """Set ``is_known`` where it is independent of other statements; drop unsatisfiable terms."""
    first_in_statement = aggregate_for_skew_join(
        staged_facts, [*_FACT_KEY, "turn"], "min(seq) AS own_seq"
    )
    first_in_script = aggregate_for_skew_join(
        staged_facts, _FACT_KEY, "min(turn) AS earliest_turn"
    )
    is_known_expr = """CASE WHEN is_stored OR own_seq < seq THEN true
                       WHEN earliest_turn < turn THEN NULL
                       ELSE false
                  END AS is_known"""
    return (
        terms.join(stored_facts.selectExpr("*", "true AS is_stored"), _FACT_KEY, "left")
        .join(first_in_script, _FACT_KEY, "left")
        .join(first_in_statement, [*_FACT_KEY, "turn"], "left")
        .selectExpr(*terms.columns, is_known_expr)
        .where("is_known IS NULL OR is_known = if_known")
    )


def _resolve_failures(
    terms: DataFrame, staged_facts: DataFrame, value_violations: DataFrame
) -> DataFrame:
    """Return the first ``failure`` of each failed statement, keyed by ``turn``."""
    definite_failures = checkpoint(
        terms.where("terms = 1 AND is_known IS NOT NULL")
        .select(*value_violations.columns)
        .unionByName(value_violations)
        .groupBy("turn")
        .agg(earliest_failure())
    )
    unresolved_facts = staged_facts.join(
        aggregate_for_skew_join(terms.where("is_known IS NULL"), _FACT_KEY), _FACT_KEY
    )
    unresolved_terms = terms.where("terms > 1 OR is_known IS NULL")
    first_providers = _find_first_providers(
        unresolved_terms,
        scratch_table(unresolved_facts.join(definite_failures, "turn", "left_anti")),
    )
    failed_checks = (
        unresolved_terms.join(first_providers, _FACT_KEY, "left")
        .where("coalesce(is_known, since < turn, false) = if_known")
        .groupBy(*_STATEMENT_ROW_KEY, "fault", "test", "terms")
        .count()
        .where("count >= terms")
    )
    faults = union_by_name(
        [failed_checks, definite_failures.select("turn", "failure.*")]
    )
    return faults.groupBy("turn").agg(earliest_failure())


def _find_first_providers(terms: DataFrame, pending_facts: DataFrame) -> DataFrame:
    """Return, as ``since``, the ``turn`` of the first successful statement to provide each fact."""
    committed_facts = [
        pending_facts.join(
            aggregate_for_skew_join(terms, ["turn"]), "turn", "left_anti"
        )
    ]
    pending_facts = pending_facts.join(
        aggregate_for_skew_join(terms, ["turn"]), "turn", "left_semi"
    )
    while not (pending_facts := scratch_table(pending_facts)).isEmpty():
        terms = scratch_table(
            terms.join(
                aggregate_for_skew_join(pending_facts, ["turn"]), "turn", "left_semi"
            )
            .join(
                aggregate_for_skew_join(
                    committed_facts[-1], _FACT_KEY, "min(turn) AS since"
                ),
                _FACT_KEY,
                "left",
            )
            .withColumn("is_known", F.expr("nvl(is_known OR since < turn, false)"))
            .drop("since")
        )
        pending_terms = terms.join(
            aggregate_for_skew_join(
                pending_facts, _FACT_KEY, "min(turn) AS open_since"
            ),
            _FACT_KEY,
            "left",
        )
        outcomes = scratch_table(
            union_by_name(
                [
                    pending_terms.withColumn(
                        "test", F.concat_ws(" ", "seq", "fault", "test")
                    ),
                    pending_facts,
                ]
            )
            .withColumn("fact", F.concat_ws(" ", *_FACT_KEY))
            .repartitionByRange("turn")
            .sortWithinPartitions("turn", F.asc_nulls_last("test"))
            .select(*statement_chains.INPUT_COLUMNS)
            .mapInArrow(statement_chains.fate_batches, statement_chains.OUTCOME_SCHEMA)
        )
        committed_facts.append(
            pending_facts.join(outcomes.where("NOT fails"), "turn", "left_semi")
        )
        pending_facts = pending_facts.join(outcomes, "turn", "left_anti")
    return aggregate_for_skew_join(
        union_by_name(committed_facts), _FACT_KEY, "min(turn) AS since"
    )
