"""Per-job edge case tests with small synthetic inputs and hand-computed expected rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from packhouse.cli import JOBS
from packhouse.schema import STORED_TABLES
from tests.support import TABLES, bag, write_tables

USER, PACKAGE, VERSION, DEPENDENCY, PAIR, ENV, INSTALL, LOG = (
    t.name for t in STORED_TABLES
)
REQUEST = "install_request"
STAGED = "staged_change"

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
NOON = datetime(2025, 2, 1, 12)


def make_staged_row(seq, table, *values, op="INSERT", **overrides):
    """Build a staged change row from values given in the target table's column order."""
    fields = dict(zip(TABLES[table].columns, values))
    return {
        "seq": seq,
        "statement_id": seq,
        "op": op,
        "table_name": table,
        **fields,
        **overrides,
    }


def noon_plus(**offset):
    return NOON + timedelta(**offset)


# Job name -> (input tables, expected rows).
CASES = {
    "key_violations": (
        {
            USER: [(1, "Zoë", "z@mail.example")],
            PAIR: [(1, 2)],
            STAGED: [
                *[make_staged_row(1, USER, 1, "ZOE", "new@mail.example")] * 2,
                make_staged_row(2, USER, None, "zoe ", "NEW@mail.example"),
                make_staged_row(3, USER, None, None, None),
                make_staged_row(4, PAIR, 2, 1),
                make_staged_row(5, PAIR, 2, 1),
                make_staged_row(6, PAIR, 1, 2, op="INSERT_IGNORE"),
                make_staged_row(7, INSTALL, 1, None),
                make_staged_row(8, INSTALL, 1, None),
                make_staged_row(9, PACKAGE, 1, "Zoë"),
            ],
        },
        [
            (1, "PRIMARY", USER, "STORED", "DUPLICATE"),
            (1, "username", USER, "STORED", "DUPLICATE"),
            (2, "email", USER, "BATCH", "DUPLICATE"),
            (5, "PRIMARY", PAIR, "BATCH", "DUPLICATE"),
        ],
    ),
    "column_violations": (
        {
            STAGED: [
                make_staged_row(
                    1, USER, None, "", "\N{ROCKET}" * 255, version_no="x" * 99
                ),
                *[make_staged_row(2, VERSION, None, None, "1" + " " * 50)] * 2,
                make_staged_row(3, PACKAGE, 1, "p", "d" * 9000),
                make_staged_row(4, INSTALL, None, 1, None),
                make_staged_row(5, USER, op="DELETE"),
            ]
        },
        [
            (2, "package_id", VERSION, "NOT_NULL"),
            (2, "version_no", VERSION, "TOO_LONG"),
            (4, "env_id", INSTALL, "NOT_NULL"),
        ],
    ),
    "orphan_rows": (
        {
            VERSION: [(1, 1, "1")],
            STAGED: [
                *[make_staged_row(1, INSTALL, 5, 2)] * 2,
                make_staged_row(2, ENV, 5, None),
                make_staged_row(3, INSTALL, 5, 1),
                make_staged_row(4, PAIR, None, 5),
            ],
        },
        [
            (1, "env_id", INSTALL, 5, "FOREIGN_KEY"),
            (1, "version_id", INSTALL, 2, "FOREIGN_KEY"),
            (4, "version_id_2", PAIR, 5, "FOREIGN_KEY"),
        ],
    ),
    "pair_order_violations": (
        {
            STAGED: [
                make_staged_row(1, PAIR, 1, 2),
                *[make_staged_row(2, PAIR, 2, 2)] * 2,
                make_staged_row(3, PAIR, 3, -2),
                make_staged_row(4, PAIR, 3, None),
                make_staged_row(5, PAIR, 3, 2, op="INSERT_IGNORE"),
            ]
        },
        [(2, 2, 2, "CHECK"), (3, 3, -2, "CHECK")],
    ),
    "self_dependencies": (
        {
            VERSION: [(1, 7, "1")],
            STAGED: [
                *[make_staged_row(1, DEPENDENCY, 1, 7)] * 2,
                make_staged_row(2, DEPENDENCY, 1, 1),
                make_staged_row(3, VERSION, 2, 8, "1"),
                make_staged_row(4, DEPENDENCY, 2, 8),
                make_staged_row(5, DEPENDENCY, 1, None),
            ],
        },
        [(1, 1, 7, "SELF_DEPENDENCY")],
    ),
    "apply_defaults": (
        {
            STAGED: [
                *[make_staged_row(1, INSTALL, 1, 1, 0, is_active_omitted=True)] * 2,
                make_staged_row(2, INSTALL, 1, None, None, is_active_omitted=False),
                make_staged_row(3, INSTALL, 1, 3, 2),
                make_staged_row(4, ENV, 1, is_active_omitted=True),
            ]
        },
        [(1, 1, 1, 1), (2, 1, None, None), (3, 1, 3, 2)],
    ),
    "assign_ids": (
        {
            USER: [(5, "a", "a")],
            ENV: [(40, 5, "e", JAN)],
            STAGED: [
                make_staged_row(9, USER),
                *[make_staged_row(1, USER)] * 2,
                make_staged_row(20, USER, 7),
                make_staged_row(3, ENV, 40, 99),
                make_staged_row(4, ENV),
                make_staged_row(5, PACKAGE),
                make_staged_row(6, INSTALL, 77, 1),
            ],
        },
        [
            (1, USER, 8, True),
            (9, USER, 9, True),
            (20, USER, 7, False),
            (3, ENV, 40, False),
            (4, ENV, 41, True),
            (5, PACKAGE, 1, True),
        ],
    ),
    "conflicting_requests": (
        {
            PAIR: [(1, 5), (5, 1), (5, 2), (6, 7)],
            INSTALL: [(1, 1, 0), (1, 2, None), (1, 5, 1)],
            REQUEST: [
                *[(1, None, 1, 5, "INSTALL")] * 2,
                (2, None, 2, 5, "INSTALL"),
                (3, None, 1, 6, "INSTALL"),
                (4, None, 1, 7, "INSTALL"),
                (5, None, 1, 5, "REMOVE"),
            ],
        },
        [(1, 1, 5, 2, 1, "CONFLICT")],
    ),
    "installed_packages": (
        {
            PACKAGE: [(1, "Kit")],
            VERSION: [(1, 1, "1.0"), (2, 1, "1.0"), (3, 9, "orphan")],
            ENV: [(1, 9, "Dev", JAN), (2, 9, "empty", JAN)],
            INSTALL: [(1, 1, 1), (1, 2, 0), (1, 3, 1), (1, 4, 1), (3, 1, 1)],
        },
        [("Dev", "Kit", "1.0")] * 2,
    ),
    "dependency_edges": (
        {
            PACKAGE: [(1, "a"), (2, "b")],
            VERSION: [(10, 1, "1.0"), (11, 9, "orphan")],
            DEPENDENCY: [(10, 1, None), (10, 2, ">=1"), (10, 9), (11, 1), (12, 1)],
        },
        [(10, "a", "1.0", 1, "a", None), (10, "a", "1.0", 2, "b", ">=1")],
    ),
    "latest_environment_id": (
        {ENV: [(2**40, 1, "old", JAN), (3, 1, "new", MAR)]},
        [(2**40,)],
    ),
    "list_environments": (
        {ENV: [(10, 1, "a", JAN), (-1, 1, "b", MAR), (9, 1, "a", FEB)]},
        [(-1, "b", 1), (9, "a", 2), (10, "a", 3)],
    ),
    "upgrade_plan": (
        {
            VERSION: [
                (1, 1, "9", JAN),
                (2, 1, "2", MAR),
                (3, 1, "1", MAR),
                (4, 1),
                (8, 2),
            ],
            DEPENDENCY: [(3, 2)],
            PAIR: [(1, 3), (9, 3)],
            INSTALL: [
                *[(env, 1, 0) for env in (1, 2, 3, 4)],
                *[(1, 3, 0), (2, 9, 0), (4, 8, 0), (5, 2, 1), (5, 4, 1)],
            ],
        },
        [
            (1, 1, 3, "ALREADY_INSTALLED", 1),
            (2, 1, 3, "CONFLICT", 1),
            (3, 1, 3, "NEEDS_PACKAGES", 1),
            (4, 1, 3, "READY", 0),
        ],
    ),
    "environment_health": (
        {
            ENV: [(env, 1, "e", JAN) for env in (1, 2, 3, 4)],
            VERSION: [(1, 1, "1", JAN), (2, 1, "2", MAR)],
            DEPENDENCY: [(7, 1), (8, 1)],
            PAIR: [(1, 2)],
            INSTALL: [
                (1, 1, 1),
                (1, 2, 1),
                (2, 1, 2),
                (2, 2, 1),
                (2, 7, 1),
                (3, 7, 0),
                (3, 8, 0),
            ],
        },
        [
            (1, 2, 2, 1, 1, 0, False),
            (2, 3, 2, 1, 0, 0, True),
            (3, 2, 0, 0, 0, 1, False),
            (4, 0, 0, 0, 0, 0, True),
        ],
    ),
    "missing_dependency_fixes": (
        {
            VERSION: [
                (1, 1, "1", JAN),
                (2, 1, "2", JAN),
                (3, 1, "3", MAR),
                (4, 1, "4"),
            ],
            DEPENDENCY: [(7, 1), (8, 1), (8, 2)],
            PAIR: [(8, 3)],
            INSTALL: [(1, 7, 1), (1, 8, 0), (2, 7, 1), (3, 7, 1), (3, 4, 0)],
        },
        [(1, 1, 2, 3, 2), (1, 2, 1, 0, None), (2, 1, 1, 4, 3)],
    ),
    "removal_impact": (
        {
            VERSION: [(1, 5, "1"), (2, 5, "2")],
            DEPENDENCY: [(1, 5), (7, 5), (8, 5)],
            INSTALL: [(1, 1, 1), (1, 7, 0), (2, 1, 1), (2, 2, 0), (2, 7, 1), (3, 7, 1)],
            REQUEST: [(env, None, env, 1, "REMOVE") for env in (1, 1, 2, 3)],
        },
        [(1, 7, 1, 1, 5)],
    ),
    "install_intervals": (
        {
            LOG: [
                (1, 1, 2, "REMOVED", NOON),
                (2, 1, 2, "INSTALLED", noon_plus(days=9)),
                (3, 1, 2, "INSTALLED", NOON),
                (4, 1, 2, "REMOVED", None),
                (5, 1, 2, "REMOVED", NOON),
                (6, 1, 2, "INSTALLED", NOON),
                (7, 1, 2, "removed", NOON),
            ]
        },
        [(2, 1, 2, noon_plus(days=9), 4, None), (6, 1, 2, NOON, None, None)],
    ),
    "audit_reconciliation": (
        {
            ENV: [(1, 1, "e", JAN)],
            VERSION: [(4, 1, "1")],
            INSTALL: [(1, 1, 0), (1, 2, 1), (1, 3, 1)],
            LOG: [
                (1, 1, 2, "INSTALLED", noon_plus(days=1)),
                (2, 1, 2, "REMOVED", NOON),
                *[(version, 1, version, "INSTALLED") for version in (3, 4, 5)],
                (6, 1, 6, "REMOVED"),
                (7, 1, 1, "installed"),
            ],
        },
        [
            (1, 1, "NEVER_LOGGED", None),
            (1, 2, "LOGGED_REMOVED", 2),
            (1, 4, "NOT_STORED", 4),
            (1, 5, "PARENT_DELETED", 5),
        ],
    ),
    "outdated_when_installed": (
        {
            VERSION: [
                (n, 1, "1", day) for n, day in enumerate([None, JAN, FEB, FEB, MAR])
            ],
            LOG: [
                (1, 9, 1, "INSTALLED", noon_plus(hours=-12)),
                (2, 9, 1, "INSTALLED", noon_plus(hours=-12, seconds=-1)),
                (3, 9, 2, "INSTALLED", NOON),
                (4, 9, 0, "INSTALLED", NOON),
                (5, 9, 1, "INSTALLED", None),
            ],
        },
        [(1, 9, 1, 2, 3, 31)],
    ),
    "similar_environments": (
        {
            INSTALL: [
                (env, version, 0)
                for env, size in {1: 5, 2: 5, 3: 4, 4: 3, 5: 7}.items()
                for version in range(size)
            ]
        },
        [(1, 3, 4, 0.8)],
    ),
    "registry_scan": (
        {PACKAGE: [(1, "\N{ROCKET}a ", None), (2, "", None)]},
        [
            (PACKAGE, "package_id", 2, 0, None),
            (PACKAGE, "package_name", 2, 0, 3),
            (PACKAGE, "description", 2, 2, None),
            *(
                (table.name, column, 0, 0, None)
                for table in STORED_TABLES
                for column in table.columns
                if table.name != PACKAGE
            ),
        ],
    ),
    "stream_request_intake": (
        {
            ENV: [(1, 1, "e", JAN)],
            VERSION: [(1, 1, "1")],
            REQUEST: [
                *[(1, None, 1, 1, "REMOVE")] * 2,
                (2, noon_plus(hours=-12), 9, 1, None),
                (3, NOON, 9, 1, "INSTALL "),
                (4, NOON, 1, 9, "INSTALL"),
            ],
        },
        [
            (1, None, "OK"),
            (2, FEB, "NOT_NULL"),
            (3, FEB, "BAD_OP"),
            (4, FEB, "FOREIGN_KEY"),
        ],
    ),
    "stream_hourly_demand": (
        {
            VERSION: [(1, 5, "1"), (2, 5, "2")],
            REQUEST: [
                *[(1, NOON, 1, 1, "INSTALL")] * 2,
                (2, noon_plus(minutes=59), 1, 2, "INSTALL"),
                (3, noon_plus(hours=1), 1, 2, "INSTALL"),
                (4, NOON, None, 1, "INSTALL"),
                (5, NOON, 2, 3, "INSTALL"),
                (6, NOON, 2, 1, "REMOVE"),
            ],
        },
        [(5, NOON, 2, 1), (5, noon_plus(hours=1), 1, 1)],
    ),
    "stream_quick_removals": (
        {
            REQUEST: [
                *[(9, NOON, 1, 2, "INSTALL")] * 2,
                (1, NOON, 1, 2, "REMOVE"),
                (2, noon_plus(microseconds=999), 1, 2, "REMOVE"),
                (3, noon_plus(hours=1), 1, 2, "REMOVE"),
                (4, noon_plus(hours=1, microseconds=1), 1, 2, "REMOVE"),
                (5, noon_plus(minutes=1), 2, 2, "REMOVE"),
            ]
        },
        [(9, 2, 1, 2, 0), (9, 3, 1, 2, 3_600_000)],
    ),
    "stream_audit_state": (
        {
            LOG: [
                (3, 1, 2, "REMOVED"),
                (1, 1, 2, "INSTALLED", NOON),
                (4, 1, 2, "other", NOON),
            ]
        },
        [(1, 2, 3, False, None, 1, 1)],
    ),
    "stream_conflict_alerts": (
        {
            ENV: [(1, 70, "e", JAN), (2, 80, "e", JAN)],
            PAIR: [(3, 1)],
            INSTALL: [
                (1, 1, 1),
                (1, 2, 1),
                (1, 3, 1),
                (2, 1, 1),
                (2, 2),
                (3, 1, 1),
                (3, 2, 1),
            ],
            STAGED: [
                make_staged_row(seq, PAIR, *pair, op="INSERT_IGNORE")
                for seq, pair in enumerate([(2, 1), (1, 2), (1, 3), (2, 2), (2, None)])
            ],
        },
        [(1, 2, 1, 70, True), (1, 2, 2, 80, False)],
    ),
    "stream_publish_versions": (
        {
            PACKAGE: [(1, "a"), (2, "b")],
            "release_request": [
                *[(txn, txn, 1, "1.0") for txn in (1, 2, 3)],
                (4, 4, 9, "9" * 51),
                *[(seq, 1, None, None, None, 2) for seq in (5, 5)],
                *[(seq, 2, None, None, None, 2) for seq in (6, 7)],
                (8, 3, None, None, None, 1),
            ],
        },
        [
            (1, "READY", None),
            (2, "DUPLICATE", 7),
            (3, "SELF_DEPENDENCY", 8),
            (4, "TOO_LONG", 4),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Yield a future per job, running cases concurrently since one small job leaves most cores idle."""

    def run_job(job, registry_dir):
        return JOBS[job](spark, write_tables(registry_dir, CASES[job][0])).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp(job))
            for job in CASES
        }


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(answers, job):
    assert bag(answers[job].result()) == bag(CASES[job][1])
