"""Read-only data quality checks for stored tables and staged changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import catalog, changes, history, integrity
from packhouse.schema import STAGED_CHANGES
from packhouse.sources.tables import Folders, open_registry, read_table


def registry_scan(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Profile every column of the stored tables, failing on a schema mismatch."""
    return integrity.column_profile(open_registry(spark, registry_dir))


def stored_integrity_audit(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """List stored rows that violate integrity constraints, e.g. after an unvalidated load."""
    return integrity.stored_integrity_audit(open_registry(spark, registry_dir))


def audit_reconciliation(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """List installs that are inconsistent between the audit log and the install table."""
    return history.audit_reconciliation(open_registry(spark, registry_dir))


def lookalike_package_names(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Find pairs of package names at most one edit apart, a sign of typosquatting."""
    return catalog.lookalike_package_names(open_registry(spark, registry_dir))


def key_violations(
    spark: SparkSession, registry_dir: Folders, feed_dir: str | None = None
) -> DataFrame:
    """List staged rows that violate a primary key or unique constraint."""
    staged_df = read_table(spark, feed_dir or registry_dir, STAGED_CHANGES)
    return integrity.key_violations(open_registry(spark, registry_dir), staged_df)


def column_violations(spark: SparkSession, feed_dir: Folders) -> DataFrame:
    """List staged values that violate a not-null or maximum length constraint."""
    return integrity.column_violations(read_table(spark, feed_dir, STAGED_CHANGES))


def orphan_rows(
    spark: SparkSession, registry_dir: Folders, feed_dir: str | None = None
) -> DataFrame:
    """List staged foreign keys that have no matching parent row."""
    staged_df = read_table(spark, feed_dir or registry_dir, STAGED_CHANGES)
    return integrity.orphan_rows(open_registry(spark, registry_dir), staged_df)


def pair_order_violations(spark: SparkSession, feed_dir: Folders) -> DataFrame:
    """List staged conflict pairs that don't have the smaller ID first."""
    return integrity.pair_order_violations(read_table(spark, feed_dir, STAGED_CHANGES))


def self_dependencies(
    spark: SparkSession, registry_dir: Folders, feed_dir: str | None = None
) -> DataFrame:
    """List staged dependencies in which a version depends on its own package."""
    staged_df = read_table(spark, feed_dir or registry_dir, STAGED_CHANGES)
    return integrity.self_dependencies(open_registry(spark, registry_dir), staged_df)


def apply_defaults(spark: SparkSession, feed_dir: Folders) -> DataFrame:
    """Preview staged installs with the default applied where ``is_active`` was omitted."""
    return changes.apply_defaults(read_table(spark, feed_dir, STAGED_CHANGES))


def assign_ids(
    spark: SparkSession, registry_dir: Folders, feed_dir: str | None = None
) -> DataFrame:
    """Assign deterministic IDs to staged rows that don't have one."""
    staged_df = read_table(spark, feed_dir or registry_dir, STAGED_CHANGES)
    return changes.assign_ids(open_registry(spark, registry_dir), staged_df)
