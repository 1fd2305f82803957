"""Atomic transactions that create a parent row together with its child rows.

A transaction's header (lowest ``seq``) describes a new environment or version; each later row adds
an install or a dependency. Transactions are isolated from each other, so all are validated at once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.faults import (
    Fault,
    Rule,
    earliest_failure,
    highest_priority_fault,
    build_row_rules,
    build_status_columns,
)
from packhouse.operators.admission import INTRA_GROUP_RULES, with_earlier_installs
from packhouse.operators.changes import Change, get_max_id
from packhouse.operators.integrity import parent_ids
from packhouse.operators.ordering import with_global_row_number
from packhouse.operators.skew import aggregate_for_skew_join
from packhouse.registry import Registry, Tables
from packhouse.schema import DEPENDENCIES, ENVIRONMENTS, INSTALLS, VERSIONS, Table
from packhouse.sources.scratch import scratch_table


class Transactions(NamedTuple):
    """The header (first) rows and line (later) rows of transactions; ``seq`` is unique."""

    heads: DataFrame
    lines: DataFrame

    def kept(self, verdicts: DataFrame, id_column: str) -> Transactions:
        """Return the transactions that were assigned an id, adding ``id_column`` to every row."""
        assigned_ids = verdicts.where(f"{id_column} IS NOT NULL").select(
            "txn_id", id_column
        )
        return Transactions(
            self.heads.join(assigned_ids, "txn_id"),
            self.lines.join(assigned_ids, "txn_id"),
        )


def parse_environment_requests(requests: DataFrame) -> Transactions:
    """Parse an ``environment_request`` feed into transactions."""
    return _split_headers_and_lines(requests)


def parse_release_requests(requests: DataFrame) -> Transactions:
    """Parse a ``release_request`` feed into transactions."""
    return _split_headers_and_lines(
        requests, "min_by(package_id, seq) AS own_package_id"
    )


def validate_environments(registry: Registry, transactions: Transactions) -> DataFrame:
    """Return each transaction's verdict; CREATED ones get the next environment ids in order."""
    lines = with_earlier_installs(transactions.lines, "txn_id", registry)
    verdicts = _aggregate_verdicts(
        _find_row_violations(registry, transactions.heads, ENVIRONMENTS, "env_id"),
        _find_row_violations(registry, lines, INSTALLS, "env_id", *INTRA_GROUP_RULES),
        success="CREATED",
    )
    return _with_new_ids(registry, verdicts, ENVIRONMENTS, "installs")


def apply_environments(
    registry: Registry, transactions: Transactions, verdicts: DataFrame
) -> Change:
    """Apply the successful transactions to the environment and install tables."""
    headers, lines = transactions.kept(verdicts, "env_id")
    new_rows = {
        ENVIRONMENTS: headers,
        INSTALLS: lines.selectExpr("*", "1 AS is_active"),
    }
    return Change.adding(registry, new_rows, log_order=["env_id", "seq"])


def check_pending_releases(
    registry: Registry, transactions: Transactions, success: str
) -> DataFrame:
    """Return each release transaction's ``status`` and ``failed_seq``, based on its rows so far."""
    dependency_key = ["txn_id", "required_package_id"]
    first_occurrences = aggregate_for_skew_join(
        transactions.lines, dependency_key, "min(seq) AS first_copy_seq"
    )
    lines = transactions.lines.join(first_occurrences, dependency_key, "left")
    line_rules = [
        (Fault.SELF_DEPENDENCY, "required_package_id = own_package_id"),
        (Fault.DUPLICATE, "first_copy_seq < seq"),
    ]
    return _aggregate_verdicts(
        _find_row_violations(registry, transactions.heads, VERSIONS, "version_id"),
        _find_row_violations(
            registry, lines, DEPENDENCIES, "dependent_version_id", *line_rules
        ),
        success,
    )


def validate_releases(registry: Registry, transactions: Transactions) -> DataFrame:
    """Return each transaction's verdict; PUBLISHED ones get the next version ids in order."""
    verdicts = check_pending_releases(registry, transactions, "PUBLISHED")
    return _with_new_ids(registry, verdicts, VERSIONS, "dependencies")


def apply_releases(
    registry: Registry, transactions: Transactions, verdicts: DataFrame
) -> Tables:
    """Apply the successful transactions to the version and dependency tables."""
    headers, lines = transactions.kept(verdicts, "version_id")
    dependencies = lines.withColumnRenamed("version_id", "dependent_version_id")
    return registry.extended({VERSIONS: headers, DEPENDENCIES: dependencies})


def _split_headers_and_lines(requests: DataFrame, *header_aggs: str) -> Transactions:
    header_values = aggregate_for_skew_join(
        requests, ["txn_id"], "min(seq) AS first_seq", *header_aggs
    )
    rows = scratch_table(requests.distinct().join(header_values, "txn_id"))
    return Transactions(rows.where("seq = first_seq"), rows.where("seq > first_seq"))


def _find_row_violations(
    registry: Registry,
    rows: DataFrame,
    table: Table,
    id_column: str,
    *extra_rules: Rule,
) -> DataFrame:
    """Return each row's top-priority fault for ``table``, skipping the unassigned ``id_column``."""
    rules = [*build_row_rules(table, skip=id_column), *extra_rules]
    for field in table.foreign_keys:
        if field.name != id_column:
            parent_keys = parent_ids(registry, field).selectExpr(
                "*", f"true AS {field.name}_known"
            )
            rows = rows.join(parent_keys, field.name, "left")
            rules.append((Fault.FOREIGN_KEY, f"{field.name}_known IS NULL"))
    return rows.select("txn_id", "seq", highest_priority_fault(rules))


def _aggregate_verdicts(
    header_faults: DataFrame, line_faults: DataFrame, success: str
) -> DataFrame:
    return (
        header_faults.unionByName(line_faults)
        .groupBy("txn_id")
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("count(*) - 1 AS lines"),
            earliest_failure(),
        )
        .select("txn_id", *build_status_columns(success), "first_seq", "lines")
    )


def _with_new_ids(
    registry: Registry, verdicts: DataFrame, table: Table, count_column: str
) -> DataFrame:
    """Assign successful transactions ids above the current max; ``count_column`` counts lines."""
    is_successful = F.expr("failed_seq IS NULL")
    numbered = with_global_row_number(
        verdicts, [is_successful.desc(), "first_seq"], "place"
    )
    return numbered.select(
        "txn_id",
        "status",
        "failed_seq",
        F.when(is_successful, F.col("place") + get_max_id(registry, table)).alias(
            table.own_id
        ),
        F.expr(f"IF(failed_seq IS NULL, lines, 0) AS {count_column}"),
    )
