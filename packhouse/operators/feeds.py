"""Filters for the unvalidated input feeds.

Redelivered rows are exact duplicates. The filters keep them so that callers can deduplicate with
``distinct`` after filtering and projecting, or skip that when duplicates cannot affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from packhouse.schema import STATE_TABLES, Table

HAS_IDS = "env_id IS NOT NULL AND version_id IS NOT NULL"
HAS_KNOWN_OP = "op IN ('INSTALL', 'REMOVE')"


def filter_requests_by_op(requests: DataFrame, op: str) -> DataFrame:
    """Return requests that match ``op`` exactly and have non-null environment and version ids."""
    return requests.where(f"op = '{op}' AND {HAS_IDS}")


def get_staged_inserts(changes: DataFrame, *tables: Table) -> DataFrame:
    """Return staged INSERT rows for ``tables``, defaulting to all state tables."""
    table_names = ", ".join(f"'{table.name}'" for table in tables or STATE_TABLES)
    return changes.where(f"op = 'INSERT' AND table_name IN ({table_names})")


def frequent_requested_versions(requests: DataFrame, min_share: float) -> DataFrame:
    """Find versions with at least ``min_share`` of install requests, using a single top-k sketch.

    The count error is below ``0.25 * min_share`` of all requests, so a threshold of
    ``0.75 * min_share`` keeps every frequent version and none below ``0.5 * min_share``.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError("min_share must be between 0.0001 and 1")
    # A frequent-items sketch with n counters has a maximum error of 3.5 / n of the total.
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    install_requests = requests.where(
        "op = 'INSTALL' AND version_id IS NOT NULL"
    ).select("seq", "version_id")
    return (
        install_requests.distinct()
        .selectExpr(
            f"approx_top_k(version_id, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total",
        )
        .selectExpr(
            "inline(top) AS (version_id, approx_requests)", "total AS total_requests"
        )
        .where(f"approx_requests >= {0.75 * min_share}D * total_requests")
    )
