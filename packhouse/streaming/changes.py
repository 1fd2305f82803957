"""Streaming jobs for releases, conflict reports and the audit log.

Like the request streaming jobs, each processes the available files, resumes from the checkpoint
in ``target_dir`` and returns its cumulative result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.operators import conflicts, history, transactions
from packhouse.operators.skew import aggregate_for_skew_join
from packhouse.schema import AUDIT_LOG, INSTALLS, RELEASE_REQUESTS, STAGED_CHANGES
from packhouse.sources.scratch import scratch_table
from packhouse.sources.tables import Folders, open_registry
from packhouse.streaming.runner import Pace, read_file_stream, run, target_folder
from packhouse.streaming.sinks import AppendTable, UpsertTable

_VERDICT_SCHEMA = "txn_id bigint, status string, failed_seq bigint"
_ALERT_SCHEMA = "version_id_1 bigint, version_id_2 bigint, env_id bigint, user_id bigint, both_active boolean"

# Transaction IDs increase over time, so each file of steps spans few buckets of consecutive IDs.
_TRANSACTIONS_PER_BUCKET = 4096
_MAX_BUCKETS_IN_FILTER = 1000


def stream_publish_versions(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each release transaction's status (READY or its first error) as its rows arrive.

    Transactions have no end marker, so their rows are stored. Whenever a transaction receives a
    new row, it is revalidated with the same rules as the batch job.
    """
    registry = open_registry(spark, registry_dir)
    target = target_folder(spark, target_dir, "stream_publish_versions")
    steps_table = AppendTable(
        target, "release_steps", f"{RELEASE_REQUESTS.ddl}, bucket bigint"
    )
    verdicts_table = UpsertTable(
        target, "release_verdicts", _VERDICT_SCHEMA, ["txn_id"]
    )

    def revalidate_transactions(batch_df: DataFrame, batch_id: int) -> None:
        bucketed = batch_df.withColumn(
            "bucket", F.expr(f"txn_id DIV {_TRANSACTIONS_PER_BUCKET}")
        )
        steps_table.write(bucketed.sortWithinPartitions("txn_id"), batch_id)
        new_steps = steps_table.read_batch(batch_id)
        txn_steps = _prune_by_bucket(new_steps, steps_table.read()).join(
            aggregate_for_skew_join(new_steps, ["txn_id"]), "txn_id"
        )
        pending = transactions.parse_release_requests(txn_steps.drop("bucket"))
        verdicts_table.write(
            transactions.check_pending_releases(registry, pending, "READY"), batch_id
        )

    requests = read_file_stream(spark, feed_dir or registry_dir, RELEASE_REQUESTS, pace)
    run(requests.dropDuplicates(["seq"]), target, pace, revalidate_transactions)
    return verdicts_table.read()


def stream_conflict_alerts(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit one alert per environment that has both versions of a newly reported conflict."""
    registry = open_registry(spark, registry_dir)
    target = target_folder(spark, target_dir, "stream_conflict_alerts")
    alerts_table = AppendTable(target, "conflict_alerts", _ALERT_SCHEMA)

    def write_alerts(pairs: DataFrame, batch_id: int) -> None:
        alerts_table.write(
            conflicts.conflict_alerts(registry, scratch_table(pairs, spark)), batch_id
        )

    staged_changes = read_file_stream(
        spark, feed_dir or registry_dir, STAGED_CHANGES, pace
    )
    distinct_pairs = (
        conflicts.get_reported_pairs(staged_changes)
        .select(*conflicts.PAIR_KEY)
        .dropDuplicates()
    )
    run(distinct_pairs, target, pace, write_alerts)
    return alerts_table.read()


def stream_audit_state(
    spark: SparkSession,
    log_dir: Folders,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each install's latest state from the audit log, even if rows arrive out of order."""
    actions = history.logged_actions(read_file_stream(spark, log_dir, AUDIT_LOG, pace))
    states = history.latest_states(actions)
    target = target_folder(spark, target_dir, "stream_audit_state")
    table = UpsertTable(target, "install_states", states.schema, INSTALLS.key)
    run(states, target, pace, table.write, mode="update")
    return table.read()


def _prune_by_bucket(new_steps: DataFrame, steps: DataFrame) -> DataFrame:
    """Filter ``steps`` to the buckets in ``new_steps`` so that the scan can skip other files.

    Return ``steps`` unfiltered if there are more than ``_MAX_BUCKETS_IN_FILTER`` buckets.
    """
    buckets = new_steps.select("bucket").distinct().take(_MAX_BUCKETS_IN_FILTER + 1)
    if len(buckets) > _MAX_BUCKETS_IN_FILTER:
        return steps
    return steps.where(F.col("bucket").isin([bucket for (bucket,) in buckets]))
