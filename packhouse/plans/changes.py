"""Jobs that apply a feed to the registry.

Each job writes its decisions and the modified tables to the target directory, leaving the registry
directory unchanged; ``open_registry(spark, [registry_dir, target_dir])`` opens the result.
Jobs are idempotent: an interrupted job can be rerun with the same arguments.

Audited jobs rewrite the full audit log. With ``new_log_rows_only`` they write only
``new_audit_rows``, which ``open_registry`` appends to the log from the earlier directories.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from packhouse import schema
from packhouse.operators import admission, changes, conflicts, statements, transactions
from packhouse.registry import Registry
from packhouse.schema import Table
from packhouse.sources.output import Input, Output, Rows
from packhouse.sources.tables import Folders, open_registry, read_table

# Audit timestamp for changes that have none. It is a parameter rather than wall-clock time so that
# reruns are deterministic; a scheduler should pass the run's logical time.
RUN_TIME = datetime(2026, 7, 1)


def admit_installs(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    new_log_rows_only: bool = False,
) -> DataFrame:
    """Apply install and removal requests in order, and return each request's outcome.

    Writes ``outcomes``, the invalid requests as ``quarantine``, the installs and the audit log.
    """
    registry = open_registry(spark, registry_dir)
    requests, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.INSTALL_REQUESTS
    )
    output = Output(
        spark, target_dir, "admit_installs", inputs, (run_time, new_log_rows_only)
    )
    outcomes = output.write(
        "outcomes", lambda: admission.decide_requests(registry, requests)
    )
    change = admission.apply_outcomes(registry, outcomes)
    tables = _with_audit_log(registry, change, run_time, new_log_rows_only)
    output.write_all({**tables, "quarantine": outcomes.where("status = 'INVALID'")})
    return outcomes.drop("ts")


def admit_with_dependency_guard(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    new_log_rows_only: bool = False,
) -> DataFrame:
    """Apply requests in order, also rejecting installs whose dependencies aren't installed yet.

    Rejected requests are not retried, and removals are applied regardless of dependents.
    """
    registry = open_registry(spark, registry_dir)
    requests, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.INSTALL_REQUESTS
    )
    settings = (run_time, new_log_rows_only)
    output = Output(spark, target_dir, "admit_with_dependency_guard", inputs, settings)
    compute_outcomes = partial(
        admission.decide_requests, registry, requests, require_dependencies=True
    )
    outcomes = output.write("outcomes", compute_outcomes)
    change = admission.apply_outcomes(registry, outcomes)
    output.write_all(_with_audit_log(registry, change, run_time, new_log_rows_only))
    return outcomes.drop("ts")


def installs_after_requests(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Merge requests into the install table, and return it with each new row's source request."""
    registry = open_registry(spark, registry_dir)
    requests, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.INSTALL_REQUESTS
    )
    output = Output(spark, target_dir, "installs_after_requests", inputs)
    compute_outcomes = partial(admission.decide_requests, registry, requests.drop("ts"))
    net_changes = output.write(
        "net_changes", lambda: admission.net_changes(compute_outcomes())
    )
    merged = admission.merge_install_changes(
        registry.installs, net_changes, reread=True
    )
    output.write(schema.INSTALLS, merged)
    return merged


def audit_log_append(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    new_log_rows_only: bool = False,
) -> DataFrame:
    """Append the successful requests to the audit log, and return the new rows."""
    registry = open_registry(spark, registry_dir)
    requests, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.INSTALL_REQUESTS
    )
    output = Output(
        spark, target_dir, "audit_log_append", inputs, (run_time, new_log_rows_only)
    )
    outcomes = output.write(
        "outcomes", lambda: admission.decide_requests(registry, requests)
    )
    actions = admission.get_successful_actions(outcomes)
    new_audit_rows = output.write(
        schema.NEW_AUDIT_ROWS,
        lambda: changes.audit_rows(registry, actions, ["seq"], run_time),
    )
    if not new_log_rows_only:
        output.write_all(registry.extended({schema.AUDIT_LOG: new_audit_rows}))
    return new_audit_rows


def remove_installs(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    new_log_rows_only: bool = False,
) -> DataFrame:
    """Apply and log only the feed's removals, regardless of the removed installs' dependents."""
    registry = open_registry(spark, registry_dir)
    requests, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.INSTALL_REQUESTS
    )
    output = Output(
        spark, target_dir, "remove_installs", inputs, (run_time, new_log_rows_only)
    )
    outcomes = output.write("outcomes", admission.evaluate_removals(registry, requests))
    change = admission.apply_outcomes(registry, outcomes)
    output.write_all(_with_audit_log(registry, change, run_time, new_log_rows_only))
    return outcomes.drop("ts")


def install_atomically(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    new_log_rows_only: bool = False,
) -> DataFrame:
    """Apply each group of install requests atomically, and return each group's verdict."""
    registry = open_registry(spark, registry_dir)
    requests, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.INSTALL_REQUESTS
    )
    output = Output(
        spark, target_dir, "install_atomically", inputs, (run_time, new_log_rows_only)
    )
    grouped_requests = admission.group_install_requests(requests)
    verdicts = output.write(
        "verdicts", lambda: admission.evaluate_groups(registry, grouped_requests)
    )
    change = admission.apply_groups(registry, grouped_requests, verdicts)
    output.write_all(_with_audit_log(registry, change, run_time, new_log_rows_only))
    return verdicts


def create_environments(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    new_log_rows_only: bool = False,
) -> DataFrame:
    """Create each environment and its initial installs atomically."""
    registry = open_registry(spark, registry_dir)
    requests, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.ENVIRONMENT_REQUESTS
    )
    output = Output(
        spark, target_dir, "create_environments", inputs, (run_time, new_log_rows_only)
    )
    environment_txns = transactions.parse_environment_requests(requests)
    verdicts = output.write(
        "verdicts",
        lambda: transactions.validate_environments(registry, environment_txns),
    )
    change = transactions.apply_environments(registry, environment_txns, verdicts)
    output.write_all(_with_audit_log(registry, change, run_time, new_log_rows_only))
    return verdicts


def publish_versions(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish each version and its dependency rows atomically."""
    registry = open_registry(spark, registry_dir)
    requests, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.RELEASE_REQUESTS
    )
    output = Output(spark, target_dir, "publish_versions", inputs)
    release_txns = transactions.parse_release_requests(requests)
    verdicts = output.write(
        "verdicts", lambda: transactions.validate_releases(registry, release_txns)
    )
    output.write_all(transactions.apply_releases(registry, release_txns, verdicts))
    return verdicts


def registry_bulk_append(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    new_log_rows_only: bool = False,
) -> DataFrame:
    """Run the staged INSERT statements in order; all rows of a failed one go to ``quarantine``."""
    registry = open_registry(spark, registry_dir)
    staged_changes, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.STAGED_CHANGES
    )
    settings = (run_time, new_log_rows_only)
    output = Output(spark, target_dir, "registry_bulk_append", inputs, settings)
    rows = statements.get_insert_rows(staged_changes)
    verdicts = output.write(
        "verdicts", lambda: statements.validate_statements(registry, rows)
    )
    change = statements.apply_statements(registry, rows, verdicts)
    tables = _with_audit_log(registry, change, run_time, new_log_rows_only)
    output.write_all({**tables, "quarantine": statements.rejected_rows(rows, verdicts)})
    return verdicts


def merge_conflict_pairs(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Append new, valid conflict pairs to the conflict table, and return the merged table."""
    registry = open_registry(spark, registry_dir)
    staged_changes, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.STAGED_CHANGES
    )
    output = Output(spark, target_dir, "merge_conflict_pairs", inputs)
    new_pairs = output.write(
        "new_pairs", conflicts.new_conflict_pairs(registry, staged_changes)
    )
    merged = registry.conflicts.unionByName(new_pairs, allowMissingColumns=True)
    output.write(schema.CONFLICTS, merged)
    return merged


def repair_active_conflicts(
    spark: SparkSession, registry_dir: Folders, target_dir: str | None = None
) -> DataFrame:
    """Deactivate the older side of every active conflict, and return the deactivated installs.

    Nothing is installed or removed, so no audit rows are written.
    """
    registry = open_registry(spark, registry_dir)
    input_tables = [schema.INSTALLS, schema.CONFLICTS, schema.VERSIONS]
    output = Output(
        spark, target_dir, "repair_active_conflicts", [(registry_dir, input_tables)]
    )
    superseded_installs = output.write(
        "deactivated", lambda: admission.find_superseded_installs(registry)
    )
    output.write(
        schema.INSTALLS,
        admission.deactivate_installs(registry.installs, superseded_installs),
    )
    return superseded_installs


def cascade_delete(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Apply the staged DELETE rows with their cascades, and return the keys of all deleted rows."""
    registry = open_registry(spark, registry_dir)
    staged_changes, inputs = _load_feed(
        spark, registry_dir, feed_dir, schema.STAGED_CHANGES
    )
    output = Output(spark, target_dir, "cascade_delete", inputs)
    deleted_keys = output.write(
        "deleted_rows",
        lambda: changes.resolve_cascading_deletes(registry, staged_changes),
    )
    output.write_all(changes.apply_deletes(registry, deleted_keys))
    return deleted_keys


def _load_feed(
    spark: SparkSession, registry_dir: Folders, feed_dir: str | None, feed: Table
) -> tuple[DataFrame, list[Input]]:
    """Return a feed's rows and the job's inputs: the stored tables and this feed only."""
    source_dirs = feed_dir or registry_dir
    inputs = [(registry_dir, schema.STORED_TABLES), (source_dirs, [feed])]
    return read_table(spark, source_dirs, feed), inputs


def _with_audit_log(
    registry: Registry, change: changes.Change, run_time: datetime, new_rows_only: bool
) -> dict[Table, Rows]:
    """Return a change's tables plus a deferred audit log, numbered while the tables are written."""
    audit_args = registry, change.actions, change.log_order, run_time
    if new_rows_only:
        return {
            schema.NEW_AUDIT_ROWS: partial(changes.audit_rows, *audit_args),
            **change.tables,
        }
    return {schema.AUDIT_LOG: partial(changes.log_after, *audit_args), **change.tables}
