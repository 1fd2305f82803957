"""Small sample registries for tests.

``make_science_registry`` uses real Python package names, but its dates and conflicts are made up.
All accounts, addresses and invalid values are fictitious test input.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import TABLES

_SPELLINGS = ["dev", "DEV", "dév", "de\N{COMBINING ACUTE ACCENT}v"]
_STEMS = [*_SPELLINGS, "dev ", "net-kit", "Géo\ncore", "ΛΑΒ", "λαβ"]


def make_science_registry():
    """Build a valid registry small enough to compute expected results by hand."""
    names = "numpy pandas matplotlib pillow scikit-learn tensorflow python3.9 python3.10".split()
    descriptions = {
        "matplotlib": "Charts and other graphics",
        "pillow": "Raster GRAPHICS",
    }
    # Version ID, package ID, version number, release date and required package IDs.
    releases = [
        (1, 1, "1.24.0", date(2025, 1, 15), []),
        (2, 1, "1.25.0", date(2025, 6, 20), []),
        (3, 2, "2.0.0", date(2025, 2, 10), [1]),
        (4, 2, "2.1.0", date(2025, 8, 5), [1]),
        (5, 3, "3.7.0", date(2025, 3, 12), [1]),
        (6, 4, "10.0.0", date(2025, 4, 1), []),
        (7, 5, "1.3.0", date(2024, 11, 20), [1, 2]),
        (8, 6, "2.14.0", date(2025, 9, 10), [1, 5]),
        (9, 7, "3.9.16", date(2023, 12, 1), []),
        (10, 8, "3.10.12", date(2024, 5, 1), []),
        (42, 6, "2.15.0", date(2025, 10, 1), [1, 5]),
    ]
    # Environment ID, user ID, name and installed version IDs.
    environments = [
        (1, 1, "alice_env_1", [10, 2, 4]),
        (2, 1, "alice_env_2", [9, 1, 7]),
        (3, 2, "bob_env", [10, 2, 5]),
    ]
    users = enumerate(["alice", "bob", "charlie"], start=1)
    return {
        "app_user": [(user, name, f"{name}@mail.example") for user, name in users],
        "software_package": [
            (n, name, descriptions.get(name)) for n, name in enumerate(names, start=1)
        ],
        "package_version": [release[:4] for release in releases],
        "package_dependency": [
            (r[0], package, None) for r in releases for package in r[4]
        ],
        "conflict_pair": [(9, 10, "two interpreters"), (1, 2, "two array layouts")],
        "user_environment": [(*env[:3], date(2025, env[0], 1)) for env in environments],
        "environment_package": [
            (env[0], version, 1) for env in environments for version in env[3]
        ],
    }


def make_edge_case_registry(seed):
    """Generate a dense random registry covering the edge cases the schemas allow.

    Includes negative, zero and 64-bit IDs, orphaned foreign keys, reversed and self-referencing
    pairs, names differing only in case and accents, multi-table statements and duplicate rows.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(count):
        return [-7, *range(count), 42, 2**40]

    def maybe_null(value, null_rate=0.04):
        return None if rng.random() < null_rate else value

    def random_text(max_length, suffix_count):
        if rng.random() < 0.05:
            return choice("x\N{ROCKET}") * (max_length + choice([0, 1]))
        return choice(_STEMS) + choice(["", *map(str, range(suffix_count))])

    def random_date():
        return date(2024, 12, 31) + timedelta(
            days=choice([0, 1, 1, 68, 182, 300, 365, 366])
        )

    def random_timestamp(start, *offsets):
        return maybe_null(start + timedelta(seconds=choice(offsets)))

    users = make_ids(5)
    packages = make_ids(16)
    versions = make_ids(36)
    envs = make_ids(22)
    generators = {
        "user_id": lambda: choice(users),
        "package_id": lambda: choice(packages + [5] * 8),
        "required_package_id": lambda: choice(packages),
        "env_id": lambda: choice(envs + [3] * 12),
        "username": lambda: random_text(100, 40),
        "email": lambda: random_text(255, 40),
        "package_name": lambda: random_text(100, 12),
        "env_name": lambda: choice(
            [
                random_text(100, 0),
                random_text(100, 0),
                "DATA_science_basé",
                "Team's env",
            ]
        ),
        "version_no": lambda: choice(
            [random_text(50, 0), "2.0", "10.0", "1.0rc1", "1.0RC1", "99.9.9"]
        ),
        "description": lambda: choice(
            [None, "", "a\nGRÁPHICS kit", "infographics", "graph"]
        ),
        "constraint_desc": lambda: maybe_null(random_text(255, 0), 0.4),
        "reason": lambda: maybe_null(random_text(255, 0), 0.4),
        "release_date": lambda: maybe_null(random_date(), 0.1),
        "created_at": random_date,
        "is_active": lambda: choice([1, 1, 1, 1, 0, 2, None]),
        "is_active_omitted": lambda: choice([True, False, None]),
    }
    for name in ("version_id", "dependent_version_id", "version_id_1", "version_id_2"):
        generators[name] = lambda: choice(versions + [1, 2, 42] * 3)

    def make_row(name, null_rate=0.0, **overrides):
        columns = TABLES[name].columns
        return {
            c: (
                overrides[c]
                if c in overrides
                else maybe_null(generators[c](), null_rate)
            )
            for c in columns
        }

    def make_entities(name, ids):
        return [
            make_row(name, **{TABLES[name].own_id: key})
            for key in ids
            if key not in (4, 13)
        ]

    def deduplicate_by_key(name, rows):
        return list(
            {tuple(r[column] for column in TABLES[name].key): r for r in rows}.values()
        )

    def make_feed(name, count, make_overrides):
        rows = [
            make_row(name, 0.03, seq=3 * n - 20, **make_overrides(n))
            for n in range(count)
        ]
        rows += rng.sample(rows, count // 10)
        return rng.sample(rows, len(rows))

    def make_request_overrides(n):
        return {
            # Timestamps span a daylight saving time transition.
            "ts": random_timestamp(
                datetime(2026, 3, 8, 1, 30), 0, 0.0009, 1800, 3600, 3600.25, 7200, 90000
            ),
            "op": choice(
                ["INSTALL"] * 14 + ["REMOVE"] * 9 + ["install", "REMOVE ", None]
            ),
            "txn_id": maybe_null(n // 25, 0.4),
        }

    def make_change_overrides(n):
        statement_id = n // 2 + choice([0, 1])
        targets = [*list(TABLES)[:7], "conflict_pair", "environment_package", "nowhere"]
        target = choice([targets[statement_id % len(targets)]] * 4 + [choice(targets)])
        overrides = {"statement_id": statement_id, "table_name": target, "op": "INSERT"}
        if rng.random() < 0.15:
            is_conflict_report = target == "conflict_pair"
            overrides["op"] = (
                "INSERT_IGNORE" if is_conflict_report else choice(["DELETE", "x", ""])
            )
        id_columns = [
            column for column in TABLES["staged_change"].columns[4:] if "_id" in column
        ]
        return overrides | {
            column: choice(range(100, 108))
            for column in id_columns
            if rng.random() < 0.5
        }

    installs = [make_row("environment_package") for _ in range(70)]
    for env in envs[-9:]:
        env_versions = [*range(20, 30), *rng.sample(versions, choice([0, 0, 1, 2, 3]))]
        installs = [install for install in installs if install["env_id"] != env]
        installs += [
            make_row("environment_package", env_id=env, version_id=v)
            for v in env_versions
        ]
    day_seconds = 86400
    tables = {
        "app_user": make_entities("app_user", users),
        "software_package": make_entities("software_package", packages),
        "package_version": make_entities("package_version", versions),
        "user_environment": make_entities("user_environment", envs),
        "package_dependency": deduplicate_by_key(
            "package_dependency", [make_row("package_dependency") for _ in range(45)]
        ),
        "conflict_pair": deduplicate_by_key(
            "conflict_pair",
            [make_row("conflict_pair") for _ in range(24)]
            + [
                make_row("conflict_pair", version_id_1=first, version_id_2=second)
                for first, second in [(2, 2), (20, 21), (21, 20)]
            ],
        ),
        "environment_package": deduplicate_by_key("environment_package", installs),
        "install_audit_log": [
            make_row(
                "install_audit_log",
                audit_id=5 * n - 9,
                action=choice(["INSTALLED"] * 6 + ["REMOVED"] * 4 + ["installed"]),
                action_timestamp=random_timestamp(
                    datetime(2025, 3, 9),
                    9000,
                    12600.5,
                    6 * day_seconds,
                    7 * day_seconds,
                    206 * day_seconds,
                    260 * day_seconds,
                ),
            )
            for n in range(400)
        ],
        "install_request": make_feed("install_request", 400, make_request_overrides),
        "environment_request": make_feed(
            "environment_request", 240, lambda n: {"txn_id": n // 4 + choice([0, 1, 2])}
        ),
        "release_request": make_feed(
            "release_request", 180, lambda n: {"txn_id": n // 3 + choice([0, 1])}
        ),
        "staged_change": make_feed("staged_change", 600, make_change_overrides),
    }
    export_rows = [
        stored_row | {"table_name": choice([name] * 20 + [name.upper()])} | mutation
        for name in list(TABLES)[:8]
        for stored_row in tables[name]
        for column in rng.sample(list(stored_row), choice([0, 1, 1, 1, 2]))
        for mutation in [
            choice([{}, {}, {column: None}, {column: choice(tables[name])[column]}])
        ]
    ]
    row_ids = rng.sample(range(len(export_rows)), len(export_rows))
    return tables | {
        "later_export": [row | {"row_id": n} for row, n in zip(export_rows, row_ids)]
    }


def make_conflicting_feeds(seed):
    """Generate feeds of well-formed but conflicting rows, so most outcomes depend on earlier ones."""
    rng = random.Random(seed)
    created_at = date(2025, 1, 1)
    randrange = rng.randrange

    def make_staged_row(seq):
        parent_tables = ["package_version", "user_environment"] * (
            3 if seq < 150 else 0
        )
        table = rng.choice(
            ["environment_package"] * 4
            + ["conflict_pair", "package_dependency"]
            + parent_tables
        )
        is_install = table == "environment_package"
        first, second = sorted(rng.sample(range(28), 2))
        return {
            "seq": seq,
            "statement_id": seq // 2 + randrange(3),
            "op": "INSERT",
            "table_name": table,
            "env_id": randrange(0 if is_install else 28, 34),
            "version_id": randrange(0 if is_install else 22, 28),
            "version_id_1": first,
            "version_id_2": second,
            "dependent_version_id": randrange(28),
            "required_package_id": randrange(8),
            "package_id": randrange(8),
            **{
                "version_no": "1",
                "user_id": 1,
                "env_name": "new",
                "created_at": created_at,
            },
        }

    def make_request(seq):
        op = "REMOVE" if randrange(6) == 0 else "INSTALL"
        return (
            seq,
            None,
            randrange(4) // 3,
            randrange(100, 190),
            op,
            rng.choice([None, seq // 6]),
        )

    pairs = {(randrange(28), randrange(28)) for _ in range(8)}
    pairs |= {(randrange(100, 190), randrange(100, 190)) for _ in range(50)}
    return {
        "app_user": [(1, "user", "user@mail.example")],
        "software_package": [(package, str(package)) for package in range(8)],
        "package_version": [(v, v % 8, "1") for v in [*range(22), *range(100, 190)]],
        "user_environment": [(env, 1, "old", created_at) for env in range(28)],
        "conflict_pair": list(pairs),
        "environment_package": list(
            {(randrange(34), randrange(28), 1) for _ in range(20)}
        ),
        "staged_change": [make_staged_row(seq) for seq in range(900)],
        "install_request": [make_request(seq) for seq in range(200)],
    }
