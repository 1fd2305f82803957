"""Idempotent table writes that let an interrupted job be safely restarted.

Each table is written to a staging directory and renamed into place, so readers never see partial
output. A marker file records the run that wrote it: rerunning a job with the same inputs and
settings skips completed tables. Nothing is deleted; a table from another run is archived under
``_replaced``.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from packhouse.schema import Table
from packhouse.session import run_concurrently
from packhouse.sources.files import Location
from packhouse.sources.scratch import new_scratch_path
from packhouse.sources.tables import (
    Folders,
    find_incremental_locations,
    find_table,
    normalize_folders,
    table_path,
)

log = logging.getLogger(__name__)

# A DataFrame to write, or a factory that is called only if the table still needs to be written.
Rows = DataFrame | Callable[[], DataFrame]

# Input directories and the tables that a job reads from them.
Input = tuple[Folders, Sequence[Table]]


def write_to_staging(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> Location:
    """Write ``df`` to a new hidden staging path under ``folder``, ready to be renamed into place."""
    staging_dir = folder / f"_staging/{uuid.uuid4().hex}"
    df.write.parquet(str(staging_dir), partitionBy=list(partition_by) or None)
    return staging_dir


class Output:
    """Manages the output directory of a single job run.

    ``inputs`` are the tables the job reads and ``settings`` are any other parameters that affect
    its result; together with ``job`` they determine the run ID. If no ``folder`` is given, a new
    scratch directory is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        job: str,
        inputs: Sequence[Input] = (),
        settings: object = None,
    ):
        self.spark = spark
        self.folder = Location(spark, folder or new_scratch_path(spark, job))
        run_id_parts = [job, repr(settings)]
        if folder:
            run_id_parts.append(self._stamp(inputs))
        self.run_id = hashlib.sha256("\n".join(run_id_parts).encode()).hexdigest()[:16]
        log.info("%s writes to %s", job, self.folder)

    def write(self, table: Table | str, data: Rows) -> DataFrame:
        """Write a table unless this run has already written it, then read it back.

        If ``table`` is a ``Table`` definition, only its declared columns are written.
        """
        location = self.location(table)
        if self.is_done(table):
            log.info("%s is already written", location)
            return self.spark.read.parquet(str(location))
        data = data() if callable(data) else data
        if isinstance(table, Table):
            data = data.select(*table.columns)
            data = (
                data.sortWithinPartitions(*table.sorted_by) if table.sorted_by else data
            )
        self.publish(table, write_to_staging(data, self.folder))
        return self.spark.read.schema(data.schema).parquet(str(location))

    def write_all(
        self, tables: Mapping[Table | str, Rows]
    ) -> dict[Table | str, DataFrame]:
        """Write independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, lambda table: self.write(table, tables[table]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))

    def publish(self, table: Table | str, staging_dir: Location) -> None:
        """Move a fully written staging directory into place, archiving any existing table."""
        location = self.location(table)
        (staging_dir / self._mark).touch()
        if location.exists():
            archive_dir = self._shelf(table)
            next_version = 1 + max(map(int, archive_dir.names()), default=0)
            location.move_to(archive_dir / f"{next_version:06d}")
        staging_dir.move_to(location)

    def previous(self, table: Table) -> DataFrame | None:
        """Return the previous version of a table that this run has not yet written, if any.

        Falls back to the latest archived version, in case a run was interrupted between the two
        renames in ``publish``.
        """
        location = self.location(table)
        archive_dir = self._shelf(table)
        if not location.exists():
            if not archive_dir.names():
                return None
            location = archive_dir / archive_dir.names()[-1]
        return (
            self.spark.read.schema(table.ddl)
            .parquet(str(location))
            .select(*table.columns)
        )

    def location(self, table: Table | str) -> Location:
        return Location(self.spark, table_path(self.folder, _get_table_name(table)))

    def is_done(self, table: Table | str) -> bool:
        return (self.location(table) / self._mark).exists()

    @property
    def _mark(self) -> str:
        return f"_RUN_{self.run_id}"

    def _shelf(self, table: Table | str) -> Location:
        return self.folder / f"_replaced/{_get_table_name(table)}"

    def _stamp(self, inputs: Sequence[Input]) -> str:
        """Fingerprint the input files by path, size and modification time, without opening them."""
        input_uris = {
            Location(self.spark, folder).uri
            for folders, _ in inputs
            for folder in normalize_folders(folders)
        }
        if self.folder.uri in input_uris:
            raise ValueError(f"the target folder {self.folder} is also an input")
        paths = set()
        for folders, tables in inputs:
            for table in tables:
                locations = [
                    find_table(self.spark, folders, table),
                    *find_incremental_locations(self.spark, folders, table),
                ]
                paths.update(location.uri for location in locations if location)
        if not paths:
            return ""
        files_df = self.spark.read.load(
            sorted(paths), "binaryFile", recursiveFileLookup=True
        )
        digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
        return repr(tuple(files_df.selectExpr("count(*)", digest_expr).first()))


def _get_table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name
