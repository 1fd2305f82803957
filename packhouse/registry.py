"""Container for the registry DataFrames used by operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from packhouse import schema
from packhouse.schema import Table

Tables = dict[Table, DataFrame]


class Registry:
    """Immutable collection of a registry's eight stored tables, each loaded on first access."""

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame]) -> Registry:
        """Create a registry from any DataFrames that have the declared columns."""
        return cls(lambda table: tables[table].select(*table.columns))

    def replace(self, tables: Mapping[Table, DataFrame]) -> Registry:
        """Return a new registry with the given tables replaced, e.g. after applying a change."""
        return Registry(lambda table: tables[table] if table in tables else self[table])

    def extended(self, new_rows: Mapping[Table, DataFrame]) -> Tables:
        """Return the given tables with new rows appended, dropping columns not in their schemas."""
        return {
            table: self[table].unionByName(df.select(*table.columns))
            for table, df in new_rows.items()
        }

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @property
    def users(self) -> DataFrame:
        return self[schema.USERS]

    @property
    def packages(self) -> DataFrame:
        return self[schema.PACKAGES]

    @property
    def versions(self) -> DataFrame:
        return self[schema.VERSIONS]

    @property
    def dependencies(self) -> DataFrame:
        return self[schema.DEPENDENCIES]

    @property
    def conflicts(self) -> DataFrame:
        return self[schema.CONFLICTS]

    @property
    def environments(self) -> DataFrame:
        return self[schema.ENVIRONMENTS]

    @property
    def installs(self) -> DataFrame:
        return self[schema.INSTALLS]

    @property
    def audit_log(self) -> DataFrame:
        return self[schema.AUDIT_LOG]
