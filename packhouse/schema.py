"""Schemas for the registry's tables and feeds: columns, keys, length limits and foreign keys.

Readers, integrity checks, cascading deletes and bulk inserts are all driven by these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` is the referenced table."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    unique: bool = False
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first ``key_width`` fields form the primary key.

    Files are sorted by ``sorted_by`` on write to enable data skipping on those columns.
    """

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    sorted_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def own_id(self) -> str | None:
        """The surrogate key column, or ``None`` for junction tables."""
        return self.key[0] if self.key_width == 1 else None

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _optional_fields(**column_types: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, data_type, required=False)
        for name, data_type in column_types.items()
    )


USERS = Table(
    "app_user",
    (
        Field("user_id", "bigint"),
        Field("username", "string", max_length=100, unique=True),
        Field("email", "string", max_length=255, unique=True),
    ),
)
PACKAGES = Table(
    "software_package",
    (
        Field("package_id", "bigint"),
        Field("package_name", "string", max_length=100, unique=True),
        Field("description", "string", required=False),
    ),
)
VERSIONS = Table(
    "package_version",
    (
        Field("version_id", "bigint"),
        Field("package_id", "bigint", parent=PACKAGES),
        Field("version_no", "string", max_length=50),
        Field("release_date", "date", required=False),
    ),
    sorted_by=("release_date",),
)
DEPENDENCIES = Table(
    "package_dependency",
    (
        Field("dependent_version_id", "bigint", parent=VERSIONS),
        Field("required_package_id", "bigint", parent=PACKAGES),
        Field("constraint_desc", "string", required=False, max_length=255),
    ),
    key_width=2,
)
CONFLICTS = Table(
    "conflict_pair",
    (
        Field("version_id_1", "bigint", parent=VERSIONS),
        Field("version_id_2", "bigint", parent=VERSIONS),
        Field("reason", "string", required=False, max_length=255),
    ),
    key_width=2,
)
ENVIRONMENTS = Table(
    "user_environment",
    (
        Field("env_id", "bigint"),
        Field("user_id", "bigint", parent=USERS),
        Field("env_name", "string", max_length=100),
        Field("created_at", "date"),
    ),
)
INSTALLS = Table(
    "environment_package",
    (
        Field("env_id", "bigint", parent=ENVIRONMENTS),
        Field("version_id", "bigint", parent=VERSIONS),
        Field("is_active", "int", required=False),
    ),
    key_width=2,
    sorted_by=("env_id",),
)
# The audit log has no foreign keys, so history is retained when environments or versions are deleted.
AUDIT_LOG = Table(
    "install_audit_log",
    (
        Field("audit_id", "bigint"),
        Field("env_id", "bigint"),
        Field("version_id", "bigint"),
        Field("action", "string", max_length=50),
        Field("action_timestamp", "timestamp_ntz", required=False),
    ),
)

# In topological order: parent tables precede the tables that reference them.
STATE_TABLES = (
    USERS,
    PACKAGES,
    VERSIONS,
    DEPENDENCIES,
    CONFLICTS,
    ENVIRONMENTS,
    INSTALLS,
)
STORED_TABLES = (*STATE_TABLES, AUDIT_LOG)
ENTITY_TABLES = tuple(table for table in STATE_TABLES if table.own_id)

# Feeds are unvalidated and delivered at least once: rows with the same ``seq`` are exact duplicates.
INSTALL_REQUESTS = Table(
    "install_request",
    (
        Field("seq", "bigint"),
        *_optional_fields(
            ts="timestamp_ntz",
            env_id="bigint",
            version_id="bigint",
            op="string",
            txn_id="bigint",
        ),
    ),
)
ENVIRONMENT_REQUESTS = Table(
    "environment_request",
    (
        Field("seq", "bigint"),
        Field("txn_id", "bigint"),
        *_optional_fields(
            user_id="bigint", env_name="string", created_at="date", version_id="bigint"
        ),
    ),
)
RELEASE_REQUESTS = Table(
    "release_request",
    (
        Field("seq", "bigint"),
        Field("txn_id", "bigint"),
        *_optional_fields(
            package_id="bigint", version_no="string", release_date="date"
        ),
        *_optional_fields(required_package_id="bigint", constraint_desc="string"),
    ),
)
# Staged rows have the columns of all state tables, but only those of ``table_name`` apply.
STAGED_CHANGES = Table(
    "staged_change",
    (
        Field("seq", "bigint"),
        Field("statement_id", "bigint"),
        Field("op", "string"),
        Field("table_name", "string"),
        *_optional_fields(
            **{
                field.name: field.type
                for table in STATE_TABLES
                for field in table.fields
            }
        ),
        *_optional_fields(is_active_omitted="boolean"),
    ),
)
FEEDS = (INSTALL_REQUESTS, ENVIRONMENT_REQUESTS, RELEASE_REQUESTS, STAGED_CHANGES)

# An unvalidated export of all stored tables as one wide table. Each row uses only the columns of
# its source table.
LATER_EXPORT = Table(
    "later_export",
    (
        Field("row_id", "bigint"),
        Field("table_name", "string"),
        *_optional_fields(
            **{
                field.name: field.type
                for table in STORED_TABLES
                for field in table.fields
            }
        ),
    ),
)

# Derived tables consumed by downstream jobs.
CLOSURE = Table("dependency_closure", DEPENDENCIES.fields[:2], key_width=2)
NEW_AUDIT_ROWS = Table("new_audit_rows", AUDIT_LOG.fields)
