"""Read stored tables and feeds using their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from packhouse.registry import Registry
from packhouse.schema import AUDIT_LOG, NEW_AUDIT_ROWS, Table
from packhouse.sources.files import Location

# One or more folders. Later folders override earlier ones on a per-table basis.
Folders = str | os.PathLike | Sequence[str | os.PathLike]

# Stored types that Spark can read losslessly as the declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a table is missing or doesn't match its declared schema."""


def open_registry(spark: SparkSession, folders: Folders) -> Registry:
    """Return a registry backed by the ``<table>.parquet`` files or directories in ``folders``.

    A change job writes only the tables it modifies, so pass ``[base, target]`` to read its result.
    """
    return Registry(partial(read_table, spark, folders))


def read_table(spark: SparkSession, folders: Folders, table: Table) -> DataFrame:
    """Read a table or feed. Raise ``SchemaError`` on a missing table or column, or a wrong type."""
    locations = [
        get_validated_location(spark, folders, table),
        *find_incremental_locations(spark, folders, table),
    ]
    dfs = (
        spark.read.schema(table.ddl).parquet(str(location)) for location in locations
    )
    return reduce(
        lambda a, b: a.union(b), (df.selectExpr(*table.columns) for df in dfs)
    )


def find_incremental_locations(
    spark: SparkSession, folders: Folders, table: Table
) -> list[Location]:
    """Return the ``new_audit_rows`` locations in the folders after the last full audit log.

    The result is empty for any table other than the audit log.
    """
    locations = []
    for folder in reversed(normalize_folders(folders)) if table is AUDIT_LOG else ():
        if find_table(spark, folder, AUDIT_LOG):
            break
        locations.append(find_table(spark, folder, NEW_AUDIT_ROWS))
    return [location for location in locations if location]


def get_validated_location(
    spark: SparkSession, folders: Folders, table: Table
) -> Location:
    """Return the table's location after checking that it exists and matches its declared schema."""
    location = find_table(spark, folders, table)
    if location is None:
        raise SchemaError(f"table {table.name} not found in {folders}")
    _validate_schema(spark, str(location), location.modified(), table)
    return location


def find_table(spark: SparkSession, folders: Folders, table: Table) -> Location | None:
    """Return the table's location in the last folder that contains it, or ``None``."""
    candidates = (
        Location(spark, table_path(folder, table.name))
        for folder in normalize_folders(folders)
    )
    return next(
        (location for location in reversed(list(candidates)) if location.exists()), None
    )


def table_path(folder: object, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def normalize_folders(folders: Folders) -> list[str]:
    """Return the given folder or folders as a list of strings."""
    if isinstance(folders, str | os.PathLike):
        return [str(folders)]
    return [str(folder) for folder in folders]


@lru_cache(maxsize=256)
def _validate_schema(
    spark: SparkSession, path: str, modified: int, table: Table
) -> None:
    """Validate the stored schema against the declared one, cached per modification time.

    Without this check, Spark would silently read a missing column as nulls.
    """
    stored_types = {
        name.lower(): dtype for name, dtype in spark.read.parquet(path).dtypes
    }
    errors = []
    for field in table.fields:
        dtype = stored_types.get(field.name)
        if dtype is None:
            errors.append(f"column {field.name} is missing")
        elif dtype != field.type and dtype not in _COMPATIBLE_TYPES.get(field.type, ()):
            errors.append(f"column {field.name} is {dtype}, not {field.type}")
    if errors:
        raise SchemaError(f"table {table.name} at {path}: {'; '.join(errors)}")
