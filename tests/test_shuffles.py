"""Test the shuffles, broadcasts and partition counts in the jobs' physical plans."""

from __future__ import annotations

import re
from datetime import datetime
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from packhouse.cli import JOBS
from tests.support import bag, write_tables


class Shuffle(NamedTuple):
    columns: set[str]
    keys: list[str]
    partitions: int


_SHUFFLE_PATTERN = re.compile(
    r"\) Exchange\nInput.*?: (.*)\nArguments: hashpartitioning\((.*), (\d+)\)"
)
_COLUMN_PATTERN = re.compile(r"(\w+)#\d+")


@pytest.fixture
def traced(spark, tmp_path, monkeypatch, capsys):
    """Provide a job runner that returns rows and shuffles, with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def with_explain(action):
        def wrapper(df):
            df.explain("formatted")
            return action(df)

        return wrapper

    df_class = type(session.range(0))
    monkeypatch.setattr(df_class, "write", property(with_explain(DataFrameWriter)))
    monkeypatch.setattr(df_class, "checkpoint", with_explain(df_class.checkpoint))

    def run(job, tables, task_rows=None):
        if task_rows:
            session.conf.set("spark.packhouse.taskRows", task_rows)
        rows = with_explain(bag)(JOBS[job](session, write_tables(tmp_path, tables)))
        return rows, [
            Shuffle(
                set(_COLUMN_PATTERN.findall(columns)),
                _COLUMN_PATTERN.findall(keys),
                int(partitions),
            )
            for columns, keys, partitions in _SHUFFLE_PATTERN.findall(
                capsys.readouterr().out
            )
        ]

    return run


def test_name_variants_are_not_broadcast_despite_small_size_estimate(
    spark, tmp_path, capsys
):
    names = [(1, "numpy"), (2, "Númpy"), (3, "numby"), (4, "pandas")]
    folder = write_tables(tmp_path, {"software_package": names})
    pairs_df = JOBS["lookalike_package_names"](spark, folder).drop(
        "package_name_1", "package_name_2"
    )
    assert bag(pairs_df) == bag([(1, 2, 0), (1, 3, 1), (2, 3, 1)])
    pairs_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_removal_odds_are_added_to_installs_in_two_joins(traced):
    training_time = datetime(2025, 3, 1)
    scoring_time = datetime(2025, 11, 5)
    log = [(env, env, 1, "INSTALLED", training_time) for env in range(1, 9)]
    log += [(20, 1, 1, "REMOVED", training_time), (30, 1, 1, "INSTALLED", scoring_time)]
    rows, shuffles = traced("removal_risk", {"install_audit_log": log})
    assert [row[:4] for row in rows] == [(30, 1, 1, False)]
    assert {key for s in shuffles if "fold" in s.columns for key in s.keys} == {
        "env_id",
        "version_id",
    }


def test_install_plan_partitions_scale_with_reachable_packages(spark, traced):
    envs = range(spark.sparkContext.defaultParallelism + 1)
    tables = {
        "package_version": [(1, 1), (2, 2)],
        "package_dependency": [(1, 2)],
        "install_request": [(env, None, env, 1, "INSTALL") for env in envs],
    }
    rows, shuffles = traced("resolve_install_plan", tables, task_rows=2)
    assert rows == bag(
        (env, 1, "RESOLVED", 3 - v, v, v, None) for env in envs for v in (1, 2)
    )
    assert len(envs) in {
        s.partitions for s in shuffles if s.keys == ["env_id", "package_id"]
    }


def test_long_dependency_chain_is_ordered_without_iterative_shuffles(traced):
    # Each version depends on the previous one, and the first two depend on each other. Both
    # environments exceed one Arrow batch, and the second is missing version 0.
    size = 11_000
    tables = {
        "software_package": [(n, "p") for n in range(size)],
        "package_version": [(n, n, "1") for n in range(size)],
        "package_dependency": [(n, abs(n - 1)) for n in range(size)],
        "user_environment": [(0, 1, "whole"), (1, 1, "open")],
        "environment_package": [
            (env, n, 1) for env in (0, 1) for n in range(env, size)
        ],
    }
    rows, shuffles = traced("environment_lock_export", tables)
    assert rows == bag(
        (env, n, "p", "1", 1, max(n, 1), env == 0 and n < 2)
        for env, n, _ in tables["environment_package"]
    )
    assert len(shuffles) < 15


def build_conflicting_versions():
    """Build test tables with a conflict, a dependency and a duplicate request.

    Versions 1 and 2 conflict, version 3 requires version 2's package, and request 2 appears twice.
    """
    request_specs = [
        (1, 3, "INSTALL"),
        (2, 2, "INSTALL"),
        (2, 2, "INSTALL"),
        (3, 1, "REMOVE"),
    ]
    request_specs += [(4, 2, "INSTALL"), (5, 3, "INSTALL"), (6, 9, "INSTALL")]
    return {
        "package_version": [(1, 1), (2, 2), (3, 3)],
        "package_dependency": [(3, 2)],
        "conflict_pair": [(1, 2)],
        "user_environment": [(7, 1, "default")],
        "environment_package": [(7, 1, 1)],
        "install_request": [
            (seq, None, 7, version, op) for seq, version, op in request_specs
        ],
    }


def get_request_shuffle_keys(shuffles):
    """Return the partition keys of request shuffles that precede selecting contested requests."""
    return [
        s.keys
        for s in shuffles
        if "is_removal" in s.columns and "slice" not in s.columns
    ]


def test_dependency_guard_shuffles_requests_once(traced):
    rows, shuffles = traced("admit_with_dependency_guard", build_conflicting_versions())
    statuses = "MISSING_DEPENDENCY CONFLICT REMOVED INSTALLED INSTALLED FOREIGN_KEY"
    assert [row[4] for row in sorted(rows.elements())] == statuses.split()
    assert get_request_shuffle_keys(shuffles) == [["env_id", "version_id"]]
    assert [s.keys for s in shuffles].count(["env_id", "package_id"]) == 1


def test_micro_batch_shuffles_requests_once(traced):
    rows, shuffles = traced("admit_install_stream", build_conflicting_versions())
    statuses = "INSTALLED CONFLICT REMOVED INSTALLED DUPLICATE FOREIGN_KEY"
    assert [row[4] for row in sorted(rows.elements())] == statuses.split()
    assert get_request_shuffle_keys(shuffles) == [["env_id", "version_id"]]


def test_recommendation_partitions_scale_with_candidate_count(spark, traced):
    # Environment 0 already has the top 40 packages of every candidate list, more than one page.
    installs = [(env, n, 1) for env in range(300) for n in range(45 if env else 40)]
    installs += [(env, 99, 1) for env in range(300, 900)]
    tables = {
        "package_version": [(n, n) for n in range(100)],
        "environment_package": installs,
    }
    cores = spark.sparkContext.defaultParallelism
    rows, shuffles = traced(
        "package_recommendations", tables, task_rows=60_000 // cores
    )
    assert sorted(row[1:3] for row in rows if row[0] == 0) == list(
        enumerate(range(40, 45), 1)
    )
    assert (
        max(s.partitions for s in shuffles if {"env_id", "affinity"} <= s.columns)
        > cores
    )


def test_community_label_votes_are_shuffled_by_node_only(traced):
    tables = {
        "software_package": list(enumerate("abcd")),
        "package_version": [(n, n) for n in range(4)],
        "package_dependency": [(0, 1), (2, 3)],
    }
    rows, shuffles = traced("package_communities", tables)
    assert rows == bag((n, "abcd"[n], n - n % 2, "bbdd"[n], 2, 1.0) for n in range(4))
    vote_shuffles = [
        s for s in shuffles if "label" in s.columns and s.columns & {"weight", "votes"}
    ]
    assert {tuple(s.keys) for s in vote_shuffles} == {("node",)}


def test_admission_shuffles_requests_once(traced):
    rows, shuffles = traced("admit_installs", build_conflicting_versions())
    statuses = "INSTALLED CONFLICT REMOVED INSTALLED DUPLICATE FOREIGN_KEY"
    assert [row[4] for row in sorted(rows.elements())] == statuses.split()
    assert get_request_shuffle_keys(shuffles) == [["env_id", "version_id"]]


def test_transactions_are_not_shuffled_for_foreign_key_checks(traced):
    request_specs = [
        (1, 3, 50),
        (2, 9, 50),
        (3, 3, 51),
        (4, 2, 51),
        (5, 3, None),
        (5, 3, None),
    ]
    requests = [
        (seq, None, 7, version, "INSTALL", txn) for seq, version, txn in request_specs
    ]
    rows, shuffles = traced(
        "install_atomically",
        build_conflicting_versions() | {"install_request": requests},
    )
    assert sorted(rows.elements()) == [
        (1, 7, 50, 2, "FOREIGN_KEY", 2),
        (3, 7, 51, 2, "CONFLICT", 4),
        (5, 7, None, 1, "INSTALLED", None),
    ]
    assert sorted(get_request_shuffle_keys(shuffles)) == [
        ["env_id", "turn"],
        ["env_id", "version_id"],
    ]


def test_audit_log_append_shuffles_requests_once(traced):
    rows, shuffles = traced("audit_log_append", build_conflicting_versions())
    expected_log = [
        (1, 7, 3, "INSTALLED"),
        (2, 7, 1, "REMOVED"),
        (3, 7, 2, "INSTALLED"),
    ]
    assert [row[:4] for row in sorted(rows.elements())] == expected_log
    assert get_request_shuffle_keys(shuffles) == [["env_id", "version_id"]]


def test_merge_shuffles_requests_once(traced):
    rows, shuffles = traced("installs_after_requests", build_conflicting_versions())
    assert rows == bag([(7, 3, 1, 1), (7, 2, 1, 4)])
    assert get_request_shuffle_keys(shuffles) == [["env_id", "version_id"]]


def test_co_install_rules_partitions_scale_with_pair_count(spark, traced):
    num_envs = 10 * spark.sparkContext.defaultParallelism
    tables = {
        "package_version": [(n, n) for n in range(4)],
        "environment_package": [
            (env, env % 2 * 2 + n, 1) for env in range(num_envs) for n in (0, 1)
        ],
    }
    rows, shuffles = traced("co_install_rules", tables, task_rows=20)
    assert rows == bag((n, n ^ 1, num_envs // 2, 1.0, 2.0, False) for n in range(4))
    assert {s.partitions for s in shuffles if s.keys == ["env_id"]} == {
        2,
        4 * num_envs // 20,
    }


def test_admission_has_no_redundant_shuffles(traced):
    rows, shuffles = traced("admit_installs", build_conflicting_versions())
    statuses = "INSTALLED CONFLICT REMOVED INSTALLED DUPLICATE FOREIGN_KEY"
    assert [row[4] for row in sorted(rows.elements())] == statuses.split()
    assert not [s for s in shuffles if s.columns & {"turn", "follows_turn"}]
    keys = [s.keys for s in shuffles if s.columns & {"version_id", "rival_version_id"}]
    # One shuffle each for the relevant versions, their conflict edges, the requests, the net
    # changes and the stored installs.
    assert keys.count(["env_id", "version_id"]) == 5
    assert keys.count(["env_id", "rival_version_id"]) == 1
    assert ["env_id"] not in keys


def test_environments_in_same_hash_bucket_are_isolated(traced, monkeypatch):
    monkeypatch.setattr("packhouse.operators.replay._ENVIRONMENT_BUCKETS", 1)
    installs = [(7, 1, 1), (8, 1, 1), (8, 2, 1), (8, 3, 1)]
    rows, _ = traced(
        "admit_installs",
        build_conflicting_versions() | {"environment_package": installs},
    )
    statuses = "INSTALLED CONFLICT REMOVED INSTALLED DUPLICATE FOREIGN_KEY"
    assert [row[4] for row in sorted(rows.elements())] == statuses.split()


def test_admission_partitions_scale_with_row_count(spark, traced):
    num_requests = 10 * spark.sparkContext.defaultParallelism
    requests = [(seq, None, 7, 3, "INSTALL") for seq in range(num_requests)]
    tables = build_conflicting_versions() | {"install_request": requests}
    rows, shuffles = traced("admit_installs", tables, task_rows=10)
    statuses = ["INSTALLED"] + ["DUPLICATE"] * (num_requests - 1)
    assert [row[4] for row in sorted(rows.elements())] == statuses
    request_shuffles = [
        s for s in shuffles if "is_removal" in s.columns and "slice" not in s.columns
    ]
    assert [s.partitions for s in request_shuffles] == [3 * num_requests // 10]


def test_audit_log_rows_are_numbered_without_checkpointing(spark, traced, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "checkpoint", lambda _: pytest.fail("stored a copy")
    )
    # Cover negative values, gaps, and consecutive values that are equal at double precision.
    seqs = [-5, *range(0, 4000, 100), *range(2**62, 2**62 + 9)]
    tables = {
        "package_version": [(n, n) for n in range(len(seqs))],
        "user_environment": [(7, 1, "default")],
        "install_audit_log": [(2**40, 7, 0, "REMOVED")],
        "install_request": [(seq, None, 7, n, "INSTALL") for n, seq in enumerate(seqs)][
            ::-1
        ],
    }
    rows, _ = traced("audit_log_append", tables)
    run_time = datetime(2026, 7, 1)
    assert rows == bag(
        (2**40 + n + 1, 7, n, "INSTALLED", run_time) for n in range(len(seqs))
    )


def test_merge_joins_installs_once_without_shuffling_timestamps(traced):
    installs = [(7, 1, 1), (8, 1, None)]
    tables = build_conflicting_versions() | {"environment_package": installs}
    rows, shuffles = traced("installs_after_requests", tables)
    assert rows == bag([(7, 3, 1, 1), (7, 2, 1, 4), (8, 1, None, None)])
    assert len([s for s in shuffles if "is_active" in s.columns]) == 1
    assert not [s for s in shuffles if "ts" in s.columns]
