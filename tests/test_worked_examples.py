"""Tests against hand-computed results for the sample science registry and small variations."""

from __future__ import annotations

from datetime import date

import pytest

from packhouse import open_registry, schema
from packhouse.cli import JOBS
from packhouse.operators import (
    admission,
    catalog,
    closure,
    conflicts,
    dependencies,
    environments,
)
from tests import samples
from tests.support import bag, sorted_column, write_tables


@pytest.fixture
def changed(spark, tmp_path):
    """Return a factory that opens the science registry with the given rows upserted by key."""

    def open_with_upserts(**upserts_by_table):
        tables = samples.make_science_registry()
        for table in schema.STATE_TABLES:
            rows = tables[table.name] + upserts_by_table.get(table.name, [])
            tables[table.name] = list(
                {row[: table.key_width]: row for row in rows}.values()
            )
        return open_registry(spark, write_tables(tmp_path, tables))

    return open_with_upserts


@pytest.mark.parametrize(
    ("job", "arguments", "column", "expected"),
    [
        ("search_by_description", [], "package_id", [3, 4]),
        ("search_by_name", ["graphics"], "package_id", []),
        ("search_by_name", ["PY"], "package_id", [1, 7, 8]),
        ("search_by_name", [["kit_l", "p%ń3.1", "\\"]], "package_id", [5, 8]),
        ("versions_released_between", [], "version_id", [1, 2, 3, 4, 5, 6, 8, 42]),
        ("environment_contents", [], "version_id", [2, 4, 10]),
        ("environments_named", ["BÖB_ENV"], "env_id", [3]),
        ("environments_named", ["bob_env "], "env_id", []),
        ("versions_numbered", ["2.0.0"], "version_id", [3]),
        ("standalone_versions", [], "version_id", [1, 2, 6, 9, 10]),
        ("oversized_environments", [3], "env_id", []),
        ("oversized_environments", [2], "env_id", [1, 2, 3]),
        ("packages_with_most_versions", [], "package_id", [1, 2, 6]),
        ("outdated_installs", [], "installed_version", ["1.24.0"]),
        ("install_rollup", [], "count", [1] * 9 + [3] * 3 + [9]),
        ("common_versions", [1, 3], "version_id", [2, 10]),
        ("versions_only_in", [1, 3], "version_id", [4]),
        ("dependency_tree", [], "required_package_id", [1, 2, 5]),
        ("package_popularity", [], "dependents", [1, 2, 6]),
        ("dependency_graph_export", [], "size", [5] * 6 + [11, 12, 16]),
        ("missing_dependencies", [], "required_package_id", [2]),
        ("exposed_installs", [2], "version_id", [4, 7]),
    ],
)
def test_job_returns_expected_values(
    spark, science_dir, job, arguments, column, expected
):
    assert sorted_column(JOBS[job](spark, science_dir, *arguments), column) == expected


@pytest.mark.parametrize(
    "keywords", ["", [], ["numpy", ""], "\N{COMBINING ACUTE ACCENT}"]
)
def test_search_rejects_empty_keywords(spark, science_dir, keywords):
    with pytest.raises(ValueError, match="keyword"):
        JOBS["search_by_name"](spark, science_dir, keywords)


def test_catalog_is_sorted_lexicographically(changed):
    registry = changed(package_version=[(50, 1, "10.0", None), (51, 1, "2.0", None)])
    versions = catalog.list_versions(registry).collect()
    assert [row.version_id for row in versions] == [
        5,
        1,
        2,
        50,
        51,
        3,
        4,
        6,
        10,
        9,
        7,
        8,
        42,
    ]
    assert [row.row_no for row in versions] == list(range(1, 14))


def test_outdated_installs_are_sorted_ignoring_case_and_accents(changed):
    registry = changed(
        app_user=[(1, "Zoe", "z@mail.example"), (2, "émile", "e@mail.example")],
        environment_package=[(3, 8, 1), (3, 3, 0)],
    )
    rows = (
        environments.outdated_installs(registry)
        .select("username", "package_name")
        .collect()
    )
    assert rows == [("émile", "pandas"), ("émile", "tensorflow"), ("Zoe", "numpy")]


@pytest.mark.parametrize("released", [None, date(2025, 6, 20)])
def test_version_with_null_or_tied_release_date_is_not_outdated(changed, released):
    registry = changed(package_version=[(1, 1, "1.24.0", released)])
    assert environments.outdated_installs(registry).isEmpty()


def test_dependency_tree_traverses_all_dependency_versions_but_not_root_siblings(
    changed,
):
    trees_df = closure.dependency_tree(
        changed(package_dependency=[(3, 4, None)]), [4, 7]
    )
    assert bag(trees_df) == bag([(4, 1), (7, 1), (7, 2), (7, 4)])


def test_dependency_tree_terminates_on_cycle_and_includes_root_package(changed):
    tree_df = closure.dependency_tree(changed(package_dependency=[(1, 6, None)]), [42])
    assert sorted_column(tree_df, "required_package_id") == [1, 2, 5, 6]


@pytest.mark.parametrize(("is_active", "findings"), [(1, 1), (2, 0), (None, 0)])
def test_only_active_installs_conflict(changed, is_active, findings):
    registry = changed(
        conflict_pair=[(2, 4, None)], environment_package=[(1, 4, is_active)]
    )
    expected_conflict = ("alice_env_1", "numpy", "1.25.0", "pandas", "2.1.0")
    assert (
        conflicts.active_conflicts(registry).collect() == [expected_conflict] * findings
    )


@pytest.mark.parametrize(
    ("extra", "expected"), [([], [6]), ([(4, 3, "new", date.min)], [])]
)
def test_no_version_is_in_every_environment_when_one_is_empty(changed, extra, expected):
    registry = changed(
        environment_package=[(e, 6, 1) for e in (1, 2, 3)], user_environment=extra
    )
    common_versions_df = environments.versions_in_every_environment(registry)
    assert sorted_column(common_versions_df, "version_id") == expected


def test_versions_in_every_environment_returns_all_when_no_environments_exist(changed):
    registry = changed()
    registry = registry.replace({schema.ENVIRONMENTS: registry.environments.limit(0)})
    assert environments.versions_in_every_environment(registry).count() == 11


def test_package_node_size_is_capped(changed):
    registry = changed(
        package_version=[
            (version_id, 2, "3.0", None) for version_id in range(100, 130)
        ],
        package_dependency=[(version_id, 1, None) for version_id in range(100, 130)],
    )
    assert (
        dependencies.build_graph_nodes(registry).where("id = 'P_1'").first()["size"]
        == 35
    )


def test_requests_are_processed_in_sequence_order(spark, changed):
    registry = changed(
        conflict_pair=[(3, 6, None), (6, 8, None)], environment_package=[(3, 10, 0)]
    )
    steps = [
        (3, 9, "INSTALL", "CONFLICT"),  # An inactive install still causes a conflict.
        (3, 10, "REMOVE", "REMOVED"),
        (3, 10, "REMOVE", "NOT_INSTALLED"),
        (3, 9, "INSTALL", "INSTALLED"),
        (3, 3, "INSTALL", "INSTALLED"),
        (3, 6, "INSTALL", "CONFLICT"),
        (
            3,
            8,
            "INSTALL",
            "INSTALLED",
        ),  # Not blocked by rejected version 6 or missing packages.
        (1, 3, "INSTALL", "INSTALLED"),  # Coexists with version 4 of the same package.
        (1, 3, "INSTALL", "DUPLICATE"),
        (99, 6, "INSTALL", "FOREIGN_KEY"),
        (1, 6, "install", "INVALID"),
    ]
    rows = [(seq, None, *step[:3], None) for seq, step in enumerate(steps)]
    requests_df = spark.createDataFrame(rows + rows[:4], schema.INSTALL_REQUESTS.ddl)
    outcomes = sorted(admission.decide_requests(registry, requests_df).collect())
    assert [row.status for row in outcomes] == [step[3] for step in steps]


def test_vulnerable_package_missing_from_catalog_still_exposes_installs(changed):
    exposed_df = closure.exposed_installs(
        changed(package_dependency=[(3, 77, None)]), 77
    )
    assert exposed_df.collect() == [(1, 2, 7, 2)]


def test_traversal_reaches_end_of_long_dependency_chain(changed, monkeypatch):
    monkeypatch.setattr(closure, "_DIRECT_LEVELS", 2)
    registry = changed(
        package_version=[(n, n, "1", None) for n in range(100, 108)],
        package_dependency=[(107, 100), *((n, n + 1) for n in range(100, 107))],
        environment_package=[(1, 100, 1)],
    )
    tree_df = closure.dependency_tree(registry, [100])
    assert sorted_column(tree_df, "required_package_id") == list(range(100, 108))
    assert closure.exposed_installs(registry, 107).collect() == [(1, 1, 100, 7)]
