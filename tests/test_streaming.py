"""Test that streams match batch results regardless of file splits, duplicates or restarts."""

from __future__ import annotations

import os
import random
from itertools import batched

import pytest
from pyspark.sql import functions as F

from packhouse.cli import JOBS
from packhouse.sources.files import Location
from packhouse.streaming import sinks
from tests.support import bag

# Streaming job -> (input feed, last table written per micro-batch, requires ordered input).
STREAMS = {
    "admit_install_stream": ("install_request", "net_changes", True),
    "stream_publish_versions": ("release_request", "release_verdicts", False),
    "stream_request_intake": ("install_request", "quarantine", False),
    "stream_hourly_demand": ("install_request", "hourly_demand", False),
    "stream_quick_removals": ("install_request", "quick_removals", False),
    "stream_conflict_alerts": ("staged_change", "conflict_alerts", False),
    "stream_audit_state": ("install_audit_log", "install_states", False),
}


def split_into_three_batches(rows, ordered):
    """Split rows into three batches, one per input file.

    For feeds (rows with a ``seq``), the last batch also duplicates some rows from the first.
    """
    if ordered:
        rows = sorted(rows, key=lambda row: row["seq"])
    else:
        rows = random.Random(0).sample(rows, len(rows))
    first, second, third = batched(rows, len(rows) // 3 + 1)
    return [first, second, third + first[::3] if "seq" in rows[0] else third]


def test_clean_requests_are_partitioned_by_date(spark, tangled_dir, tmp_path):
    JOBS["stream_request_intake"](spark, tangled_dir, target_dir=str(tmp_path))
    partition_df = spark.read.parquet(
        f"{tmp_path}/clean_requests.parquet/*/request_date=2026-03-09"
    )
    assert set(bag(partition_df.selectExpr("day(ts)", "verdict"))) == {(9, "OK")}


def test_stream_without_files_has_no_rows(spark, tmp_path):
    (tmp_path / "install_request.parquet").mkdir()
    assert JOBS["stream_quick_removals"](spark, str(tmp_path)).isEmpty()


def test_upsert_table_keeps_latest_row_across_full_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "_FULL_COPY_EVERY", 3)
    table = sinks.UpsertTable(
        Location(spark, tmp_path), "latest", "id bigint, note int", ["id"]
    )
    expected = {}
    for batch_id, note in enumerate([0, None, 2, None, 4]):
        expected_before = dict(expected)
        batch_df = spark.range(batch_id, batch_id + 3).withColumn(
            "note", F.lit(note).cast("int")
        )
        table.write(batch_df, batch_id)
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), note)
        assert bag(table.read()) == bag(expected.items())
        assert bag(table.read(before=batch_id)) == bag(expected_before.items())
    current_df = sinks.read_upsert_table(spark, str(tmp_path), "latest", ["id"])
    assert bag(current_df) == bag(expected.items())
    assert all(
        "batch=3" in file or "batch=4" in file for file in current_df.inputFiles()
    )
