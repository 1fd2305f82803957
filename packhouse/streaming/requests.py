"""Streaming jobs for install and removal requests.

Each job processes the available files, stores its tables and checkpoint in ``target_dir``, and
returns its cumulative result. When restarted on the same folder, it resumes with the new files.
There is no watermark: duplicates are dropped and late rows are counted however late they arrive.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.times import milliseconds_between, start_of_hour
from packhouse.operators import admission
from packhouse.operators.catalog import get_version_packages
from packhouse.operators.changes import audit_time
from packhouse.operators.feeds import HAS_IDS, HAS_KNOWN_OP, filter_requests_by_op
from packhouse.operators.integrity import with_parent_check
from packhouse.operators.skew import aggregate_for_skew_join
from packhouse.plans.changes import RUN_TIME
from packhouse.schema import INSTALL_REQUESTS, INSTALLS
from packhouse.sources.scratch import scratch_table
from packhouse.sources.tables import Folders, open_registry
from packhouse.streaming.runner import Pace, read_file_stream, run, target_folder
from packhouse.streaming.sinks import AppendTable, UpsertTable

_INSTALL_KEY_SCHEMA = "env_id bigint, version_id bigint"
_OUTCOME_SCHEMA = (
    f"seq bigint, ts timestamp_ntz, {_INSTALL_KEY_SCHEMA}, op string, status string"
)
_AUDIT_FEED_SCHEMA = (
    f"seq bigint, {_INSTALL_KEY_SCHEMA}, action string, action_timestamp timestamp_ntz"
)
_NET_CHANGE_SCHEMA = f"{_INSTALL_KEY_SCHEMA}, last_seq bigint, is_installed boolean"
_LANDING_SCHEMA = f"{INSTALL_REQUESTS.ddl}, request_date date, verdict string"

_VERDICT_EXPR = f"""CASE WHEN NOT ({HAS_IDS}) OR op IS NULL THEN 'NOT_NULL'
                    WHEN NOT {HAS_KNOWN_OP} THEN 'BAD_OP'
                    WHEN NOT has_parents THEN 'FOREIGN_KEY'
                    ELSE 'OK'
               END AS verdict"""


def admit_install_stream(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Accept or reject requests as they arrive, writing ``outcomes`` and ``audit_feed``.

    State is stored as a table of changed installs rather than one value per environment, so a hot
    environment is split as in the batch job. Outcomes match the batch job's as long as first
    deliveries arrive in ``seq`` order; an out-of-order request takes effect when it arrives.
    """
    registry = open_registry(spark, registry_dir)
    target = target_folder(spark, target_dir, "admit_install_stream")
    outcomes_table = AppendTable(target, "outcomes", _OUTCOME_SCHEMA)
    audit_table = AppendTable(target, "audit_feed", _AUDIT_FEED_SCHEMA)
    changes_table = UpsertTable(target, "net_changes", _NET_CHANGE_SCHEMA, INSTALLS.key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = scratch_table(batch_df, spark)
        affected_envs = scratch_table(aggregate_for_skew_join(requests, ["env_id"]))
        base_installs = registry.installs.join(affected_envs, "env_id", "left_semi")
        prior_changes = changes_table.read(before=batch_id, among=affected_envs)
        current_registry = registry.replace(
            {INSTALLS: admission.merge_install_changes(base_installs, prior_changes)}
        )
        outcomes_table.write(
            admission.decide_requests(current_registry, requests), batch_id
        )
        outcomes = outcomes_table.read_batch(batch_id)
        actions = admission.get_successful_actions(outcomes)
        audit_table.write(actions.select("*", audit_time(run_time)), batch_id)
        changes_table.write(admission.net_changes(outcomes), batch_id)

    requests = read_file_stream(spark, feed_dir or registry_dir, INSTALL_REQUESTS, pace)
    run(requests.dropDuplicates(["seq"]), target, pace, process_batch)
    return outcomes_table.read().drop("ts")


def stream_request_intake(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate, validate and ingest requests.

    Valid requests go to ``clean_requests``, partitioned by date. Invalid requests go to
    ``quarantine`` with the failure reason.
    """
    registry = open_registry(spark, registry_dir)
    target = target_folder(spark, target_dir, "stream_request_intake")
    clean_table = AppendTable(
        target, "clean_requests", _LANDING_SCHEMA, partition_by=["request_date"]
    )
    quarantine_table = AppendTable(target, "quarantine", _LANDING_SCHEMA)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = with_parent_check(registry, scratch_table(batch_df, spark))
        validated = requests.selectExpr(
            "*", "to_date(ts) AS request_date", _VERDICT_EXPR
        )
        # Rebalance so that small date partitions get one file and large ones are split as needed.
        clean_table.write(
            validated.where("verdict = 'OK'").hint("rebalance", "request_date"),
            batch_id,
        )
        quarantine_table.write(validated.where("verdict != 'OK'"), batch_id)

    requests = read_file_stream(spark, feed_dir or registry_dir, INSTALL_REQUESTS, pace)
    run(requests.dropDuplicates(["seq"]), target, pace, ingest_batch)
    return (
        clean_table.read()
        .unionByName(quarantine_table.read())
        .select("seq", "request_date", "verdict")
    )


def stream_hourly_demand(
    spark: SparkSession,
    registry_dir: Folders,
    feed_dir: str | None = None,
    target_dir: str | None = None,
    pace: Pace = Pace(),
    salts: int = 16,
) -> DataFrame:
    """Maintain hourly counts of install requests and distinct requesting environments per package.

    Spark cannot split a skewed join in a stateful stream, so the join key is salted: each
    version's requests are spread across ``salts`` copies of its catalog row.
    """
    key = ["package_id", "hour_start"]
    requests = read_file_stream(spark, feed_dir or registry_dir, INSTALL_REQUESTS, pace)
    catalog = get_version_packages(open_registry(spark, registry_dir))
    salted_catalog = catalog.selectExpr(
        "*", f"explode(sequence(0L, {salts - 1:d})) AS salt"
    )
    # Streaming doesn't support exact distinct counts. Unpivot each request into two rows, one for
    # its seq and one for its env_id, then deduplicate so that both metrics are plain counts.
    demand = (
        filter_requests_by_op(requests, "INSTALL")
        .where("ts IS NOT NULL")
        .withColumn("salt", F.expr(f"pmod(xxhash64(seq), {salts:d})"))
        .join(salted_catalog, ["version_id", "salt"])
        .withColumn("hour_start", start_of_hour("ts"))
        .selectExpr(*key, "stack(2, true, seq, false, env_id) AS (is_request, id)")
        .dropDuplicates()
        .groupBy(*key)
        .agg(
            F.expr("count_if(is_request) AS requests"),
            F.expr("count_if(NOT is_request) AS environments"),
        )
    )
    target = target_folder(spark, target_dir, "stream_hourly_demand")
    table = UpsertTable(target, "hourly_demand", demand.schema, key)
    run(demand, target, pace, table.write, mode="update")
    return table.read()


def stream_quick_removals(
    spark: SparkSession,
    feed_dir: Folders,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join each install request to the matching removal requests that follow within an hour."""
    requests = read_file_stream(spark, feed_dir, INSTALL_REQUESTS, pace).where(
        "ts IS NOT NULL"
    )

    def build_join_side(op: str, hour_expr: str) -> DataFrame:
        deduplicated = (
            filter_requests_by_op(requests, op)
            .dropDuplicates(["seq"])
            .withColumn("own", start_of_hour("ts"))
        )
        prefix = op.lower()
        return deduplicated.selectExpr(
            *INSTALLS.key, f"seq AS {prefix}_seq", f"ts AS {prefix}_ts", hour_expr
        )

    # The hour bucket is part of the join key, so a removal is compared only with installs from the
    # same or previous hour, however often its environment has installed that version.
    installs = build_join_side("INSTALL", "own AS hour")
    removals = build_join_side(
        "REMOVE", "explode(array(own, own - INTERVAL 1 HOUR)) AS hour"
    )
    gap_ms = milliseconds_between("install_ts", "remove_ts").alias("gap_ms")
    matches = (
        installs.join(removals, [*INSTALLS.key, "hour"])
        .where("remove_ts > install_ts AND remove_ts <= install_ts + INTERVAL 1 HOUR")
        .select("install_seq", "remove_seq", *INSTALLS.key, gap_ms)
    )
    target = target_folder(spark, target_dir, "stream_quick_removals")
    table = AppendTable(target, "quick_removals", matches.schema)
    run(matches, target, pace, table.write)
    return table.read()
