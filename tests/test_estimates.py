"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from packhouse.cli import JOBS
from tests.row_by_row import (
    shortest_distances,
    deduplicate_and_sort,
    owners,
    build_package_graph,
    install_durations,
)
from tests.support import bag, read_rows, read_tables, write_tables

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["medium_dir", "tangled_dir", "empty_dir"]
)


def assert_close(pairs, usual, share, worst):
    """Assert that the (estimate, exact) pairs are within tolerance.

    At least a fraction ``share`` must be within relative error ``usual`` or absolute error 2.
    All must be within relative error ``worst`` or absolute error 5.
    """
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert sum(
        error <= max(2, usual * exact) for error, exact in errors
    ) >= share * len(errors)
    assert all(error <= max(5, worst * exact) for error, exact in errors)


def check_dependents(spark, folder):
    tables = {
        name: read_rows(folder, name)
        for name in ("package_version", "package_dependency")
    }
    graph = build_package_graph(tables)
    direct_counts = Counter()
    exact_counts = Counter()
    for package in graph:
        direct_counts.update(graph[package] - {package})
        exact_counts.update(shortest_distances(graph, package).keys() - {package})
    rows = JOBS["approx_transitive_dependents"](spark, folder).collect()
    packages = [row["package_id"] for row in read_rows(folder, "software_package")]
    assert bag(row[:2] for row in rows) == bag(
        (package, direct_counts[package]) for package in packages
    )
    assert all(
        estimate >= direct and (direct or not estimate) for _, direct, estimate in rows
    )
    assert_close(
        [(row[2], exact_counts[row[0]]) for row in rows],
        usual=0.1,
        share=0.95,
        worst=0.3,
    )


@parametrize_datasets
def test_transitive_dependents(spark, request, folder):
    check_dependents(spark, request.getfixturevalue(folder))


def test_transitive_dependents_beyond_sketch_exact_range(spark, tmp_path):
    packages = range(1, 20_000)
    tables = {
        "software_package": [(package, str(package)) for package in packages],
        "package_version": [(package, package, "1") for package in packages],
        # A tree with a cycle through its root.
        "package_dependency": [(package, package // 3 or 100) for package in packages],
    }
    check_dependents(spark, write_tables(tmp_path, tables))


@parametrize_datasets
def test_package_reach(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = read_tables(folder)
    install_envs = defaultdict(list)
    package_by_version = owners(tables)
    for row in tables["install_audit_log"]:
        timestamp = row["action_timestamp"]
        if (
            row["action"] == "INSTALLED"
            and timestamp
            and row["version_id"] in package_by_version
        ):
            for month in (timestamp.date().replace(day=1), None):
                install_envs[package_by_version[row["version_id"]], month].append(
                    row["env_id"]
                )
    exact_counts = {
        (*key, len(envs)): len(set(envs)) for key, envs in install_envs.items()
    }
    rows = JOBS["approx_package_reach"](spark, folder).collect()
    assert bag(row[:3] for row in rows) == bag(exact_counts.keys())
    assert_close(
        [(row[3], exact_counts[row[:3]]) for row in rows],
        usual=0.05,
        share=0.99,
        worst=0.2,
    )


@parametrize_datasets
def test_install_lifetimes(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = read_tables(folder)
    lifetimes = defaultdict(list)
    package_by_version = owners(tables)
    for row, duration in install_durations(tables["install_audit_log"]):
        if (
            duration is not None
            and duration >= timedelta(0)
            and row["version_id"] in package_by_version
        ):
            insort(
                lifetimes[package_by_version[row["version_id"]]],
                duration // timedelta(seconds=1),
            )
    rows = JOBS["approx_install_lifetimes"](spark, folder).collect()
    assert bag(row[:2] for row in rows) == bag(
        (key, len(values)) for key, values in lifetimes.items()
    )
    for package, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            assert (
                estimate
                in lifetimes[package][
                    min_rank - 1 : math.ceil((quantile + 0.01) * count)
                ]
            )


@parametrize_datasets
def test_frequent_versions(spark, request, folder):
    folder = request.getfixturevalue(folder)
    requests = deduplicate_and_sort(read_rows(folder, "install_request"))
    exact_counts = Counter(
        row["version_id"] for row in requests if row["op"] == "INSTALL"
    )
    del exact_counts[None]
    total = sum(exact_counts.values())
    rows = JOBS["frequent_requested_versions"](spark, folder).collect()
    assert {row[0] for row in rows} >= {
        key for key in exact_counts if exact_counts[key] >= 0.002 * total
    }
    for version, estimate, reported_total in rows:
        assert reported_total == total
        assert (
            abs(estimate - exact_counts[version])
            <= 0.001 * total
            <= exact_counts[version]
        )
