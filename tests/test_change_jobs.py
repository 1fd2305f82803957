"""Tests for change job output, including crash recovery and idempotent reruns."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from packhouse import open_registry
from packhouse.cli import JOBS
from packhouse.operators.integrity import stored_integrity_audit
from packhouse.plans.changes import RUN_TIME
from packhouse.schema import CONFLICTS, INSTALLS
from packhouse.sources.output import Output
from tests import samples
from tests.support import bag, read_rows, write_file, write_tables

DAY = date(2026, 4, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application failure."""


class CrashRecoveryRun:
    """Run a job on the science registry three times: crash, recover, then check idempotency."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark, self.monkeypatch = spark, monkeypatch
        self.source = f"{base_dir}/source"
        self.target = f"{base_dir}/target"

    def __call__(self, job, stop_at, **tables):
        write_tables(self.source, samples.make_science_registry() | tables)
        original_publish = Output.publish

        def publish_or_crash(output, table, staged):
            if getattr(table, "name", table) == stop_at:
                raise SimulatedCrash
            original_publish(output, table, staged)

        with self.monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Output, "publish", publish_or_crash)
            JOBS[job](self.spark, self.source, target_dir=self.target)
        JOBS[job](self.spark, self.source, target_dir=self.target)
        paths_after_recovery = set(Path(self.target).rglob("*"))
        result_df = JOBS[job](self.spark, self.source, target_dir=self.target)
        assert set(Path(self.target).rglob("*")) == paths_after_recovery
        return sorted(map(tuple, result_df.collect()), key=lambda row: row[:2])

    def difference(self, table):
        """Return the rows added to and removed from the table, as two sorted lists."""
        before, after = (
            bag(read_rows(path, table)) for path in (self.source, self.target)
        )
        return sorted((after - before).elements()), sorted((before - after).elements())

    def leaves_a_clean_registry(self):
        registry = open_registry(self.spark, [self.source, self.target])
        return stored_integrity_audit(registry).isEmpty()


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    return CrashRecoveryRun(spark, tmp_path, monkeypatch)


def test_admit_installs(run):
    ts = datetime(2026, 3, 8, 2, 30, 5, 900_000)
    requests = [
        (1, ts, 3, 9, "INSTALL"),
        (2, ts, 3, 10, "REMOVE"),
        (3, None, 3, 9, "INSTALL"),
    ]
    run(
        "admit_installs",
        stop_at="install_audit_log",
        install_request=[*requests, (4, ts, None, 9, "INSTALL")],
        install_audit_log=[(70, 3, 10, "INSTALLED", None)],
    )
    assert run.difference("environment_package") == ([(3, 9, 1)], [(3, 10, 1)])
    truncated_ts = ts.replace(microsecond=0)
    expected_log = [
        (71, 3, 10, "REMOVED", truncated_ts),
        (72, 3, 9, "INSTALLED", RUN_TIME),
    ]
    assert run.difference("install_audit_log") == (expected_log, [])
    assert [row["seq"] for row in read_rows(run.target, "quarantine")] == [4]


def test_dependency_guard_accepts_install_only_when_dependency_is_installed(run):
    operations = [
        (4, "INSTALL"),
        (1, "INSTALL"),
        (4, "INSTALL"),
        (1, "REMOVE"),
        (4, "INSTALL"),
    ]
    outcomes = run(
        "admit_with_dependency_guard",
        stop_at="install_audit_log",
        environment_package=[],
        install_request=[
            (seq, None, 1, *request) for seq, request in enumerate(operations)
        ],
    )
    rejected = ("MISSING_DEPENDENCY", 1)
    accepted = ("INSTALLED", None)
    statuses = [rejected, accepted, accepted, ("REMOVED", None), rejected]
    assert [outcome[4:] for outcome in outcomes] == statuses
    assert run.difference("environment_package") == ([(1, 4, 1)], [])
    audit_events = [row[2:4] for row in run.difference("install_audit_log")[0]]
    assert audit_events == [(1, "INSTALLED"), (4, "INSTALLED"), (1, "REMOVED")]


def test_repair_deactivates_only_versions_conflicting_with_newer_active_version(
    spark, run
):
    # Version 4 is newer than 2, which is newer than 10.
    pairs = [(2, 4), (10, 2), (4, 4)]
    deactivated = run(
        "repair_active_conflicts", "environment_package", conflict_pair=pairs
    )
    assert deactivated == [(1, 2, 4), (3, 10, 2)]
    added, removed = run.difference("environment_package")
    assert (added, removed) == ([(1, 2, 0), (3, 10, 0)], [(1, 2, 1), (3, 10, 1)])
    assert not Path(run.target, "install_audit_log.parquet").exists()
    assert JOBS["repair_active_conflicts"](spark, [run.source, run.target]).isEmpty()


def test_lock_export_uses_dependency_order_and_includes_empty_environments(run):
    installs = [(1, version, 1) for version in (42, 7, 4, 2, 6)] + [(2, 7, 0)]
    dependencies = [
        *samples.make_science_registry()["package_dependency"],
        (2, 2, None),
    ]
    tables = {"environment_package": installs, "package_dependency": dependencies}
    run("environment_lock_export", "locks", **tables)
    locks = {
        row["env_id"]: [
            (e["version_id"], e["step_no"], e["in_cycle"]) for e in row["installs"]
        ]
        for row in read_rows(run.target, "locks")
    }
    env_1_lock = [
        (2, 1, True),
        (4, 1, True),
        (6, 1, False),
        (7, 2, False),
        (42, 3, False),
    ]
    assert locks == {1: env_1_lock, 2: [(7, 1, False)], 3: []}


def test_incremental_audit_rows_append_to_earlier_layers(spark, tmp_path):
    audit_rows = [(70, 3, 10, "INSTALLED", None)]
    registry_dirs = [
        write_tables(
            tmp_path / "0",
            samples.make_science_registry() | {"install_audit_log": audit_rows},
        )
    ]
    for version in (2, 4):
        requests = {"install_request": [(1, None, 1, version, "REMOVE")]}
        feed_dir = write_tables(tmp_path / "feed", requests)
        target_dir = str(tmp_path / str(version))
        JOBS["remove_installs"](
            spark, registry_dirs, feed_dir, target_dir, new_log_rows_only=True
        )
        assert not Path(target_dir, "install_audit_log.parquet").exists()
        registry_dirs.append(target_dir)
        audit_rows.append((70 + len(audit_rows), 1, version, "REMOVED", RUN_TIME))
    assert bag(open_registry(spark, registry_dirs).audit_log) == bag(audit_rows)


def test_reprocesses_feed_file_overwritten_with_same_size(spark, science_dir, tmp_path):
    feed_file = tmp_path / "feed/install_request.parquet/part.parquet"
    sizes = set()
    for version in (2, 4):
        write_file(feed_file, "install_request", [(1, None, 1, version, "REMOVE")])
        sizes.add(feed_file.stat().st_size)
        result_df = JOBS["remove_installs"](
            spark, science_dir, f"{tmp_path}/feed", f"{tmp_path}/out"
        )
        assert result_df.collect() == [(1, 1, version, "REMOVED")]
    assert len(sizes) == 1


@pytest.mark.parametrize(
    ("job", "table"),
    [("installs_after_requests", INSTALLS), ("merge_conflict_pairs", CONFLICTS)],
)
def test_output_table_has_only_schema_columns(spark, science_dir, tmp_path, job, table):
    JOBS[job](spark, science_dir, target_dir=str(tmp_path))
    assert list(read_rows(tmp_path, table.name)[0]) == table.columns


def test_generated_ids_exceed_ids_in_orphan_rows_and_audit_log(spark, tmp_path):
    tables = samples.make_science_registry() | {
        "install_audit_log": [(1, 17, 1, "INSTALLED")],
        "conflict_pair": [(90, 1)],
        "environment_request": [(1, 1, 1, "fresh", DAY)],
        "release_request": [(1, 1, 1, "3.0")],
    }
    registry_dir = write_tables(tmp_path, tables)
    assert JOBS["create_environments"](spark, registry_dir).first().env_id == 18
    assert JOBS["publish_versions"](spark, registry_dir).first().version_id == 91


def test_audit_log_append(run):
    run(
        "audit_log_append",
        "install_audit_log",
        install_request=[(1, None, 1, 6, "INSTALL")] * 2,
    )
    assert run.difference("install_audit_log") == (
        [(1, 1, 6, "INSTALLED", RUN_TIME)],
        [],
    )


def test_remove_installs(run):
    requests = [
        (1, None, 1, 2, "REMOVE"),
        (2, None, 1, 2, "INSTALL"),
        (3, None, 1, 2, "REMOVE"),
    ]
    outcomes = run("remove_installs", "environment_package", install_request=requests)
    assert outcomes == [(1, 1, 2, "REMOVED"), (3, 1, 2, "NOT_INSTALLED")]
    assert run.difference("environment_package") == ([], [(1, 2, 1)])
    assert run.difference("install_audit_log") == ([(1, 1, 2, "REMOVED", RUN_TIME)], [])


def test_conflict_rolls_back_its_transaction(run):
    installs = [(1, 6, 7), (2, 6, 8), (1, 9, 7), (2, 5, 8)]
    requests = [
        (n, None, env, v, "INSTALL", txn) for n, (env, v, txn) in enumerate(installs)
    ]
    outcomes = run("install_atomically", "install_audit_log", install_request=requests)
    assert outcomes == [(0, 1, 7, 2, "CONFLICT", 2), (1, 2, 8, 2, "INSTALLED", None)]
    assert run.difference("environment_package") == ([(2, 5, 1), (2, 6, 1)], [])
    assert [row[:3] for row in run.difference("install_audit_log")[0]] == [
        (1, 2, 6),
        (2, 2, 5),
    ]


def test_failed_install_rolls_back_new_environment(run):
    invalid = [
        (1, 7, 1, "ghost", DAY),
        (2, 7, None, None, None, 1),
        (4, 7, None, None, None, 999),
    ]
    valid = [(3, 8, 3, "fresh", DAY), (5, 8, None, None, None, 6)]
    outcomes = run(
        "create_environments", "user_environment", environment_request=invalid + valid
    )
    assert outcomes == [(7, "FOREIGN_KEY", 4, None, 0), (8, "CREATED", None, 4, 1)]
    assert run.difference("user_environment") == ([(4, 3, "fresh", DAY)], [])
    assert run.difference("environment_package") == ([(4, 6, 1)], [])
    assert run.difference("install_audit_log") == (
        [(1, 4, 6, "INSTALLED", RUN_TIME)],
        [],
    )


def test_self_dependency_rolls_back_new_version(run):
    invalid = [(1, 7, 5, "99.9.9", DAY), (2, 7, None, None, None, 5)]
    valid = [(3, 8, 5, "2.0", None), (4, 8, None, None, None, 6, "closes a cycle")]
    outcomes = run(
        "publish_versions", "package_dependency", release_request=invalid + valid
    )
    assert outcomes == [
        (7, "SELF_DEPENDENCY", 2, None, 0),
        (8, "PUBLISHED", None, 43, 1),
    ]
    assert run.difference("package_version") == ([(43, 5, "2.0", None)], [])
    assert run.difference("package_dependency") == ([(43, 6, "closes a cycle")], [])


def test_bulk_append(run):
    inserts = [
        (1, "app_user", {"username": "dana", "email": "d@mail.example"}),
        (2, "app_user", {"user_id": 9, "username": "eli", "email": "e@mail.example"}),
        (2, "app_user", {"username": "DÁNA", "email": "other@mail.example"}),
        (
            3,
            "user_environment",
            {"user_id": 9, "env_name": "ownerless", "created_at": DAY},
        ),
        (4, "conflict_pair", {"version_id_1": 5, "version_id_2": 6}),
        (5, "environment_package", {"env_id": 3, "version_id": 6}),
        (
            6,
            "environment_package",
            {"env_id": 1, "version_id": 6, "is_active_omitted": True},
        ),
        (6, "environment_package", {"env_id": 2, "version_id": 6}),
    ]
    staged = [
        {
            "seq": seq,
            "statement_id": statement,
            "op": "INSERT",
            "table_name": table,
            **values,
        }
        for seq, (statement, table, values) in enumerate(inserts)
    ]
    outcomes = run("registry_bulk_append", "app_user", staged_change=staged)
    statuses = ["APPLIED", "DUPLICATE", "FOREIGN_KEY", "APPLIED", "CONFLICT", "APPLIED"]
    assert [outcome[2] for outcome in outcomes] == statuses
    assert run.difference("app_user") == ([(10, "dana", "d@mail.example")], [])
    assert run.difference("environment_package") == ([(1, 6, 1), (2, 6, None)], [])
    assert len(run.difference("install_audit_log")[0]) == 2
    assert sorted(row["seq"] for row in read_rows(run.target, "quarantine")) == [
        1,
        2,
        3,
        5,
    ]
    assert run.leaves_a_clean_registry()


@pytest.mark.parametrize("ranges", [1, 3])
def test_chained_duplicate_keys_resolve_in_statement_order(spark, tmp_path, ranges):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Each statement shares a package name with the next, so only every other one is applied.
    common = {"op": "INSERT", "table_name": "software_package"}
    staged = [
        {
            "seq": 2 * statement + n,
            "statement_id": statement,
            "package_name": f"p{statement + n}",
        }
        for statement in range(40)
        for n in (0, 1)
    ]
    registry_dir = write_tables(
        tmp_path, {"staged_change": [common | row for row in staged]}
    )
    outcomes = sorted(JOBS["registry_bulk_append"](spark, registry_dir).collect())
    assert [row.status for row in outcomes] == ["APPLIED", "DUPLICATE"] * 20


def test_cascade_delete(run):
    staged = [
        {"seq": 1, "op": "DELETE", "table_name": "software_package", "package_id": 1},
        {
            "seq": 2,
            "op": "DELETE",
            "table_name": "app_user",
            "user_id": 2,
            "package_id": 2,
        },
    ]
    deleted_keys = run("cascade_delete", "conflict_pair", staged_change=staged)
    deleted_counts = Counter(table for table, *_ in deleted_keys)
    assert deleted_counts == {
        "app_user": 1,
        "software_package": 1,
        "package_version": 2,
        "package_dependency": 6,
        "conflict_pair": 1,
        "user_environment": 1,
        "environment_package": 5,
    }
    assert {
        table: len(run.difference(table)[1]) for table in deleted_counts
    } == deleted_counts
    assert not Path(run.target, "install_audit_log.parquet").exists()
    assert run.leaves_a_clean_registry()


def test_merge_conflict_pairs_is_idempotent(spark, small_dir, tmp_path):
    merged_df = JOBS["merge_conflict_pairs"](spark, small_dir, target_dir=str(tmp_path))
    rerun_df = JOBS["merge_conflict_pairs"](spark, [small_dir, tmp_path])
    assert not merged_df.where("source_seq IS NOT NULL").isEmpty()
    assert bag(rerun_df) == bag(
        merged_df.drop("source_seq").selectExpr("*", "bigint(NULL)")
    )


def test_graph_export_edge_endpoints_match_nodes(spark, tangled_dir, tmp_path):
    JOBS["dependency_graph_export"](spark, tangled_dir, str(tmp_path))
    endpoints = {
        node_id for edge in read_rows(tmp_path, "links") for node_id in edge.values()
    }
    assert endpoints and sorted(endpoints) == sorted(
        node["id"] for node in read_rows(tmp_path, "nodes")
    )
