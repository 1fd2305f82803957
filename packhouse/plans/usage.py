"""Jobs that analyze current and historical registry usage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import environments, feeds, history, similarity
from packhouse.schema import AUDIT_LOG, INSTALL_REQUESTS
from packhouse.sources.output import Output
from packhouse.sources.tables import Folders, open_registry, read_table


def package_adoption(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Compute each package's adoption and the fraction of its installs that are outdated."""
    return environments.package_adoption(open_registry(spark, registry_dir))


def environment_drift(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Measure each environment's drift from its owner's first environment."""
    return environments.environment_drift(open_registry(spark, registry_dir))


def identical_environments(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Group environments that are exact duplicates."""
    return similarity.identical_environments(open_registry(spark, registry_dir))


def similar_environments(
    spark: SparkSession, registry_dir: Folders, min_similarity: float = 0.8
) -> DataFrame:
    """Find pairs of near-duplicate environments."""
    return similarity.similar_environments(
        open_registry(spark, registry_dir), min_similarity
    )


def co_install_rules(
    spark: SparkSession,
    registry_dir: Folders,
    min_together: int = 5,
    min_confidence: float = 0.5,
    min_lift: float = 2.0,
) -> DataFrame:
    """Mine co-install association rules, which may reveal undeclared dependencies."""
    registry = open_registry(spark, registry_dir)
    return similarity.co_install_rules(registry, min_together, min_confidence, min_lift)


def frequent_requested_versions(
    spark: SparkSession, feed_dir: Folders, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequently requested versions, e.g. as candidates for edge caching."""
    requests_df = read_table(spark, feed_dir, INSTALL_REQUESTS)
    return feeds.frequent_requested_versions(requests_df, min_share)


def installs_as_of(
    spark: SparkSession, registry_dir: Folders, as_of: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of installs from the audit log."""
    return history.installs_as_of(open_registry(spark, registry_dir), as_of)


def install_intervals(
    spark: SparkSession, registry_dir: Folders, target_dir: str | None = None
) -> DataFrame:
    """Write and return a history table with the validity interval of each install."""
    registry = open_registry(spark, registry_dir)
    output = Output(
        spark, target_dir, "install_intervals", [(registry_dir, [AUDIT_LOG])]
    )
    return output.write(
        "install_intervals", lambda: history.install_intervals(registry)
    )


def daily_package_activity(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Count daily installs and removals per package."""
    return history.daily_package_activity(open_registry(spark, registry_dir))


def outdated_when_installed(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Find installs for which a newer release already existed at install time."""
    return history.outdated_when_installed(open_registry(spark, registry_dir))


def approx_package_reach(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Estimate the distinct environment count per package, by month and overall."""
    return history.approx_package_reach(open_registry(spark, registry_dir))


def approx_install_lifetimes(spark: SparkSession, registry_dir: Folders) -> DataFrame:
    """Estimate how long each package stays installed."""
    return history.approx_install_lifetimes(open_registry(spark, registry_dir))
