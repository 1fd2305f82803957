"""Validate install plans against a brute-force search over version combinations."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from packhouse.cli import JOBS
from packhouse.operators import version_search
from tests import samples
from tests.row_by_row import build_conflict_map
from tests.support import read_tables, write_tables


class ReferenceCatalog:
    """In-memory catalog that validates install plans by brute force."""

    def __init__(self, package_by_version, dependencies, pairs):
        self.owner = package_by_version
        self.requires = defaultdict(list)
        self.versions = defaultdict(list)
        self.rivals = build_conflict_map(
            {"version_id_1": a, "version_id_2": b} for a, b in pairs
        )
        for version, package in dependencies:
            self.requires[version].append(package)
        for version, package in package_by_version.items():
            self.versions[package].append(version)

    def solutions(self, installed, selected):
        """Yield the set of new versions to install for each valid resolution of ``selected``."""
        required = {
            package for version in selected for package in self.requires[version]
        }
        missing = required - {self.owner[version] for version in selected}
        if not missing:
            yield selected - installed
            return
        candidates = self.versions[min(missing)]
        compatible = [
            version
            for version in candidates
            if not self.rivals[version] & (installed | selected)
        ]
        for version in installed.intersection(candidates) or compatible:
            yield from self.solutions(installed, selected | {version})

    def check(self, installed, requested, status, additions, unmet_package):
        additions = list(additions)
        assert unmet_package in (
            self.requires[requested] if status == "UNSATISFIABLE" else [None]
        )
        if requested not in self.owner:
            assert (status, additions) == ("UNKNOWN_VERSION", [])
        elif requested not in installed and self.rivals[requested] & installed:
            assert (status, additions) == ("CONFLICT", [])
        elif next(self.solutions(installed, {requested}), None) is None:
            assert (status, additions) == ("UNSATISFIABLE", [])
        else:
            assert status == ("RESOLVED" if additions else "SATISFIED")
            assert len(set(additions)) == len(additions)
            assert all(self.owner[version] == package for package, version in additions)
            assert {version for _, version in additions} in self.solutions(
                installed, {requested}
            )
            assert requested in installed or additions[-1][1] == requested


versions = st.integers(0, 17)


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    dependencies=st.sets(
        st.tuples(versions, st.integers(0, 5)), min_size=15, max_size=40
    ),
    pairs=st.sets(st.tuples(versions, versions), min_size=10, max_size=45),
    held=st.sets(versions, max_size=2),
    wanted=versions,
)
def test_search_is_sound_and_complete(dependencies, pairs, held, wanted):
    catalog = ReferenceCatalog(
        {version: version // 3 for version in range(18)}, dependencies, pairs
    )

    def filter_versions_per_package(predicate):
        return {
            package: list(filter(predicate, candidates))
            for package, candidates in catalog.versions.items()
        }

    facts = {
        version_search.OFFERS: catalog.versions,
        version_search.REQUIRES: catalog.requires,
        version_search.CONFLICTS_WITH: catalog.rivals,
        version_search.INSTALLED: filter_versions_per_package(held.__contains__),
        version_search.BLOCKS: filter_versions_per_package(
            lambda version: catalog.rivals[version] & held
        ),
    }
    result = version_search.find_install_plan(facts, wanted // 3, wanted)
    catalog.check(held, wanted, *result)


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_every_request_gets_valid_plan(request, tangled_dir, session):
    tables = {
        name: [tuple(row.values()) for row in table]
        for name, table in read_tables(tangled_dir).items()
    }
    catalog = ReferenceCatalog(
        dict(row[:2] for row in tables["package_version"]),
        [row[:2] for row in tables["package_dependency"]],
        [row[:2] for row in tables["conflict_pair"]],
    )
    plans = defaultdict(list)
    result_df = JOBS["resolve_install_plan"](
        request.getfixturevalue(session), tangled_dir
    )
    for row in result_df.orderBy("step").collect():
        plans[row.env_id, row.version_id].append(row)

    request_keys = {
        row[2:4] for row in tables["install_request"] if row[4] == "INSTALL"
    }
    assert plans.keys() == {key for key in request_keys if None not in key}
    assert len({steps[0].status for steps in plans.values()}) == 5
    for (env, requested), steps in plans.items():
        installed = {row[1] for row in tables["environment_package"] if row[0] == env}
        additions = [
            (row.package_id, row.planned_version_id) for row in steps if row.step
        ]
        catalog.check(
            installed, requested, steps[0].status, additions, steps[0].unmet_package_id
        )


def test_plan_selects_latest_compatible_version_and_orders_steps(spark, tmp_path):
    tables = samples.make_science_registry() | {
        "conflict_pair": [(4, 42, None)],
        "install_request": [(1, None, 50, 42, "INSTALL")],
    }
    folder = write_tables(tmp_path, tables)
    plan = JOBS["resolve_install_plan"](spark, folder).orderBy("step").collect()
    assert [row.planned_version_id for row in plan] == [2, 3, 7, 42]


def test_plan_keeps_latest_version_when_only_oldest_dependency_is_compatible(
    spark, tmp_path
):
    # Version 21 is newer than 20, but conflicts with all but the oldest of package 3's versions.
    dependency_versions = range(1000, 1129)
    tables = {
        "package_version": [
            (1, 1),
            (20, 2),
            (21, 2),
            *((version, 3) for version in dependency_versions),
        ],
        "package_dependency": [(1, 2), (21, 3)],
        "conflict_pair": [(21, version) for version in dependency_versions[1:]],
        "install_request": [(1, None, 50, 1, "INSTALL")],
    }
    plan_df = JOBS["resolve_install_plan"](
        spark, write_tables(tmp_path, tables)
    ).orderBy("step")
    assert [row.planned_version_id for row in plan_df.collect()] == [1000, 21, 1]
