"""Row-by-row reference implementations of the registry's rules and metrics, using lists of dicts."""

from __future__ import annotations

import unicodedata
from collections import ChainMap, defaultdict
from datetime import date, datetime
from functools import cache

from packhouse import schema


def fold(text):
    decomposed = unicodedata.normalize("NFD", text.casefold())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def deduplicate_and_sort(feed):
    return sorted(
        {row["seq"]: row for row in feed}.values(), key=lambda row: row["seq"]
    )


def distinct_values(tables, table_name, column):
    return {row[column] for row in tables[table_name]}


def build_conflict_map(pairs):
    conflicts = defaultdict(set)
    for pair in pairs:
        conflicts[pair["version_id_1"]].add(pair["version_id_2"])
        conflicts[pair["version_id_2"]].add(pair["version_id_1"])
    return conflicts


class InstallValidator:
    """Track installed versions per environment and validate new installs."""

    def __init__(self, tables):
        self.rivals = build_conflict_map(tables["conflict_pair"])
        self.environments = distinct_values(tables, "user_environment", "env_id")
        self.versions = distinct_values(tables, "package_version", "version_id")
        self.installed = defaultdict(dict)
        for row in tables["environment_package"]:
            self.installed[row["env_id"]][row["version_id"]] = (row["is_active"], None)

    def fault(self, env, version):
        if env is None or version is None:
            return "NOT_NULL"
        if any(
            conflicting_version in self.installed[env]
            for conflicting_version in self.rivals[version]
        ):
            return "CONFLICT"
        if version in self.installed[env]:
            return "DUPLICATE"
        if env not in self.environments or version not in self.versions:
            return "FOREIGN_KEY"
        return None


def _admit(tables):
    validator, results = InstallValidator(tables), []
    for row in deduplicate_and_sort(tables["install_request"]):
        env = row["env_id"]
        version = row["version_id"]
        op = row["op"]
        if env is None or version is None or op not in ("INSTALL", "REMOVE"):
            status = "INVALID"
        elif op == "REMOVE":
            status = (
                "REMOVED"
                if validator.installed[env].pop(version, None)
                else "NOT_INSTALLED"
            )
        else:
            status = validator.fault(env, version) or "INSTALLED"
            if status == "INSTALLED":
                validator.installed[env][version] = (1, row["seq"])
        results.append((row, status))
    return validator, results


def admit_installs(tables):
    return [
        (row["seq"], row["env_id"], row["version_id"], row["op"], status)
        for row, status in _admit(tables)[1]
    ]


def admit_with_dependency_guard(tables):
    validator = InstallValidator(tables)
    package_ids = owners(tables)
    requirements = build_requirements_map(tables)
    results = []
    for row in deduplicate_and_sort(tables["install_request"]):
        env = row["env_id"]
        version = row["version_id"]
        op = row["op"]
        missing_package_id = None
        if env is None or version is None or op not in ("INSTALL", "REMOVE"):
            status = "INVALID"
        elif op == "REMOVE":
            status = (
                "REMOVED"
                if validator.installed[env].pop(version, None)
                else "NOT_INSTALLED"
            )
        else:
            status = validator.fault(env, version) or "INSTALLED"
            missing = requirements[version] - set(
                map(package_ids.get, [version, *validator.installed[env]])
            )
            if missing and status != "CONFLICT":
                status = "MISSING_DEPENDENCY"
                missing_package_id = min(missing)
            if status == "INSTALLED":
                validator.installed[env][version] = (1, row["seq"])
        results.append((row["seq"], env, version, op, status, missing_package_id))
    return results


def repair_active_conflicts(tables):
    release_dates = {
        row["version_id"]: row["release_date"] for row in tables["package_version"]
    }
    conflicts = build_conflict_map(tables["conflict_pair"])
    retained = defaultdict(list)
    deactivated = []
    active_installs = [
        (
            release_dates.get(row["version_id"]) or date.min,
            row["version_id"],
            row["env_id"],
        )
        for row in tables["environment_package"]
        if row["is_active"] == 1
    ]
    for _, version, env in sorted(active_installs, reverse=True):
        if conflicting_versions := [
            other for other in retained[env] if other in conflicts[version]
        ]:
            deactivated.append((env, version, conflicting_versions[0]))
        else:
            retained[env].append(version)
    return deactivated


def _steps(dependencies):
    reachable = {
        version: shortest_distances(dependencies, version).keys()
        for version in dependencies
    }

    @cache
    def get_topological_level(version):
        levels = (
            get_topological_level(other)
            for other in reachable[version]
            if version not in reachable[other]
        )
        return 1 + max(levels, default=0)

    return {
        version: (get_topological_level(version), version in reachable[version])
        for version in dependencies
    }


def environment_lock_export(tables):
    package_names = {
        row["package_id"]: row["package_name"] for row in tables["software_package"]
    }
    version_numbers = {
        row["version_id"]: row["version_no"] for row in tables["package_version"]
    }
    validator = InstallValidator(tables)
    package_ids = owners(tables)
    requirements = build_requirements_map(tables)
    rows = []
    for env in validator.environments:
        installed = {
            v: state[0]
            for v, state in validator.installed[env].items()
            if package_ids.get(v) in package_names
        }
        levels = _steps(
            {
                v: {
                    w for w in installed if w != v and package_ids[w] in requirements[v]
                }
                for v in installed
            }
        )
        rows += [
            (
                env,
                v,
                package_names[package_ids[v]],
                version_numbers[v],
                installed[v],
                *levels[v],
            )
            for v in installed
        ]
    return rows


def registry_snapshot_diff(tables):
    export_rows = sorted(tables["later_export"], key=lambda row: row["row_id"])
    changes = []
    for table in schema.STORED_TABLES:
        old_rows, new_rows = (
            {tuple(row[column] for column in table.key): row for row in rows}
            for rows in (
                tables[table.name],
                [r for r in export_rows if r["table_name"] == table.name],
            )
        )
        for key in old_rows.keys() | {key for key in new_rows if None not in key}:
            record_key = (table.name, *key, None)[:3]
            if key not in old_rows or key not in new_rows:
                changes.append(
                    (*record_key, "REMOVED" if key in old_rows else "ADDED", None)
                )
            elif changed_columns := [
                c for c in table.columns if old_rows[key][c] != new_rows[key][c]
            ]:
                changes.append((*record_key, "CHANGED", ",".join(changed_columns)))
    return changes


def installs_after_requests(tables):
    installed = _admit(tables)[0].installed
    return [
        (env, v, *state)
        for env, versions in installed.items()
        for v, state in versions.items()
    ]


def audit_log_append(tables):
    start_id = (
        max(distinct_values(tables, "install_audit_log", "audit_id"), default=0) + 1
    )
    audit_rows = []
    for row, status in _admit(tables)[1]:
        if status in ("INSTALLED", "REMOVED"):
            timestamp = (row["ts"] or datetime(2026, 7, 1)).replace(microsecond=0)
            audit_rows.append(
                (
                    start_id + len(audit_rows),
                    row["env_id"],
                    row["version_id"],
                    status,
                    timestamp,
                )
            )
    return audit_rows


def install_atomically(tables):
    validator = InstallValidator(tables)
    transactions = defaultdict(list)
    results = []
    for row in deduplicate_and_sort(tables["install_request"]):
        if row["op"] == "INSTALL":
            key = (row["env_id"], row["txn_id"])
            transactions[row["seq"] if None in key else key].append(row)
    for rows in transactions.values():
        env = rows[0]["env_id"]
        added_versions = []
        result = ("INSTALLED", None)
        for row in rows:
            if violation := validator.fault(env, row["version_id"]):
                result = (violation, row["seq"])
                for version in added_versions:
                    del validator.installed[env][version]
                break
            validator.installed[env][row["version_id"]] = (1, row["seq"])
            added_versions.append(row["version_id"])
        results.append((rows[0]["seq"], env, rows[0]["txn_id"], len(rows), *result))
    return results


def registry_reload(tables):
    users = distinct_values(tables, "app_user", "user_id")
    packages = distinct_values(tables, "software_package", "package_id")
    package_by_version = {
        row["version_id"]: row["package_id"]
        for row in tables["package_version"]
        if row["package_id"] in packages
    }
    environments = {
        row["env_id"] for row in tables["user_environment"] if row["user_id"] in users
    }
    num_dependencies = sum(
        row["dependent_version_id"] in package_by_version
        and row["required_package_id"] in packages
        and package_by_version[row["dependent_version_id"]]
        != row["required_package_id"]
        for row in tables["package_dependency"]
    )
    conflicts = build_conflict_map(tables["conflict_pair"])
    installed = defaultdict(set)
    candidates = sorted(
        (row["env_id"], row["version_id"]) for row in tables["environment_package"]
    )
    for env, version in candidates:
        if (
            env in environments
            and version in package_by_version
            and not conflicts[version] & installed[env]
        ):
            installed[env].add(version)
    num_installed = sum(map(len, installed.values()))
    num_audit_rows = len(tables["install_audit_log"]) + num_installed
    return [
        (
            len(packages),
            len(package_by_version),
            num_dependencies,
            num_installed,
            len(candidates) - num_installed,
            num_audit_rows,
        )
    ]


def _get_unique_keys(table, row):
    primary_key = tuple(row[column] for column in table.key)
    unique_keys = [
        (field.name, fold(row[field.name])) for field in table.fields if field.unique
    ]
    return (
        unique_keys
        if None in primary_key
        else [(table.name, *primary_key), *unique_keys]
    )


def _find_insert_violation(table, row, rows_by_key, conflicts):
    if any(
        f.required and f.name != table.own_id and row[f.name] is None
        for f in table.fields
    ):
        return "NOT_NULL"
    if any(
        f.max_length and len(row[f.name] or "") > f.max_length for f in table.fields
    ):
        return "TOO_LONG"
    if table is schema.INSTALLS:
        version = row["version_id"]
        for conflicting_version in conflicts[version]:
            pairs = [
                ("conflict_pair", version, conflicting_version),
                ("conflict_pair", conflicting_version, version),
            ]
            if (table.name, row["env_id"], conflicting_version) in rows_by_key and any(
                p in rows_by_key for p in pairs
            ):
                return "CONFLICT"
    if table is schema.DEPENDENCIES:
        version = rows_by_key.get(("package_version", row["dependent_version_id"]))
        if version and version["package_id"] == row["required_package_id"]:
            return "SELF_DEPENDENCY"
    if table is schema.CONFLICTS and row["version_id_1"] >= row["version_id_2"]:
        return "CHECK"
    if any(unique_key in rows_by_key for unique_key in _get_unique_keys(table, row)):
        return "DUPLICATE"
    if any(
        (field.parent.name, row[field.name]) not in rows_by_key
        for field in table.foreign_keys
    ):
        return "FOREIGN_KEY"
    return None


def registry_bulk_append(tables):
    target_tables = {table.name: table for table in schema.STATE_TABLES}
    committed_rows = {
        unique_key: row
        for name, table in target_tables.items()
        for row in tables[name]
        for unique_key in _get_unique_keys(table, row)
    }
    conflicts = build_conflict_map(tables["conflict_pair"] + tables["staged_change"])
    statements, results = defaultdict(list), []
    for row in deduplicate_and_sort(tables["staged_change"]):
        if row["op"] == "INSERT" and row["table_name"] in target_tables:
            statements[row["statement_id"]].append(row)
    for statement_id, rows in statements.items():
        pending_rows = {}
        for row in rows:
            table = target_tables[row["table_name"]]
            if violation := _find_insert_violation(
                table, row, ChainMap(pending_rows, committed_rows), conflicts
            ):
                results.append((statement_id, len(rows), violation, row["seq"]))
                break
            pending_rows.update(dict.fromkeys(_get_unique_keys(table, row), row))
        else:
            committed_rows.update(pending_rows)
            results.append((statement_id, len(rows), "APPLIED", None))
    return results


def owners(tables):
    return {row["version_id"]: row["package_id"] for row in tables["package_version"]}


def build_requirements_map(tables):
    requirements = defaultdict(set)
    for row in tables["package_dependency"]:
        requirements[row["dependent_version_id"]].add(row["required_package_id"])
    return requirements


def install_durations(audit_log):
    """Yield each install event with the time elapsed until its removal.

    The duration is None unless the next install or removal for the same environment and version
    is a removal and both events have timestamps.
    """
    removal_times = {}
    for row in sorted(audit_log, key=lambda row: -row["audit_id"]):
        key = (row["env_id"], row["version_id"])
        timestamp = row["action_timestamp"]
        if row["action"] == "INSTALLED":
            removed_at = removal_times.pop(key, None)
            yield row, removed_at - timestamp if removed_at and timestamp else None
        elif row["action"] == "REMOVED":
            removal_times[key] = timestamp


def build_package_graph(tables):
    package_by_version = owners(tables)
    graph = defaultdict(set)
    for row in tables["package_dependency"]:
        if row["dependent_version_id"] in package_by_version:
            graph[package_by_version[row["dependent_version_id"]]].add(
                row["required_package_id"]
            )
    return graph


def shortest_distances(graph, start):
    """Return the BFS distance to each node reachable from ``start`` via at least one edge."""
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {
            target for node in frontier for target in graph.get(node, ())
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, distance))
    return distances


def package_influence(tables):
    nodes = distinct_values(tables, "software_package", "package_id")
    graph = build_package_graph(tables)
    successors = {node: (graph[node] & nodes) - {node} for node in nodes}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not successors[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for node in nodes:
            for target in successors[node]:
                contributions[target] += scores[node] / len(successors[node])
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return list(scores.items())
