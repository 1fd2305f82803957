"""Parquet sinks that commit each micro-batch exactly once.

Each batch is written to a staging folder and then renamed to the ``batch=<id>`` partition, which
makes the write atomic and idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packhouse.sources.files import Location
from packhouse.sources.output import write_to_staging
from packhouse.sources.tables import table_path

log = logging.getLogger(__name__)

# Interval, in batches, between full snapshots of an upsert table. This bounds the cost of a read.
_FULL_COPY_EVERY = 16
_FULL_SNAPSHOT_MARKER = "_FULL_COPY"


class AppendTable:
    """An append-only table, partitioned by batch, that any Parquet reader can open."""

    def __init__(
        self,
        target: Location,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self._target = target
        self._folder = Location(target.spark, table_path(target, name))
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._commit(df, batch_id)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._scan([self._folder] if self._folder.exists() else [])

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan([self._location(batch_id)])

    def _commit(self, df: DataFrame, batch_id: int, marker: str | None = None) -> None:
        location = self._location(batch_id)
        if location.exists():
            # Upstream stateful operators commit their state only when their output is consumed.
            df.write.format("noop").mode("append").save()
            return
        staging_dir = write_to_staging(
            df.selectExpr(*self._schema.names), self._target, self._partition_by
        )
        if marker:
            (staging_dir / marker).touch()
        staging_dir.move_to(location)

    def _location(self, batch_id: int) -> Location:
        return self._folder / f"batch={batch_id}"

    def _scan(self, folders: Sequence[Location], *extra: str) -> DataFrame:
        spark = self._folder.spark
        if not folders:
            return spark.createDataFrame([], self._schema).limit(0)
        reader = spark.read.schema(self._schema).option("basePath", str(self._folder))
        return reader.parquet(*map(str, folders)).selectExpr(
            *self._schema.names, *extra
        )


class UpsertTable(AppendTable):
    """A merge-on-read table that upserts each batch's rows by key.

    Between snapshots, a batch writes only its own rows; ``read`` merges these deltas with the
    latest full snapshot.
    """

    def __init__(
        self, target: Location, name: str, schema: StructType | str, key: Sequence[str]
    ):
        super().__init__(target, name, schema)
        self._key = list(key)

    def write(self, df: DataFrame, batch_id: int) -> None:
        live_ids = self._live_batches(before=batch_id)
        if 0 < len(live_ids) < _FULL_COPY_EVERY:
            self._commit(df, batch_id)
            return
        if live_ids:
            existing_df = self._scan(
                [self._location(live_id) for live_id in live_ids], "batch"
            )
            df = self._latest(
                existing_df.union(df.selectExpr(*self._schema.names, str(batch_id)))
            )
        self._commit(df, batch_id, _FULL_SNAPSHOT_MARKER)
        if live_ids.start:
            log.info(
                "batches before %d of %s are superseded and may go",
                live_ids.start,
                self._folder,
            )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally using only batches with IDs below ``before``.

        ``among`` is an optional DataFrame with a subset of the key columns. If it is given, only
        matching rows are merged and returned.
        """

        def scan_filtered(folders: Sequence[Location], *extra: str) -> DataFrame:
            df = self._scan(folders, *extra)
            return df if among is None else df.join(among, among.columns, "left_semi")

        folders = [self._location(batch_id) for batch_id in self._live_batches(before)]
        if len(folders) <= 1:
            return scan_filtered(folders)
        updates_df = self._latest(scan_filtered(folders[1:], "batch"))
        return updates_df.unionByName(
            scan_filtered(folders[:1]).join(updates_df, self._key, "left_anti")
        )

    def _live_batches(self, before: int | None) -> range:
        """Return batch IDs from the latest full snapshot on. Older batches are never read again."""
        if before is None:
            suffixes = (name.removeprefix("batch=") for name in self._folder.names())
            before = 1 + max(
                (int(suffix) for suffix in suffixes if suffix.isdigit()), default=-1
            )
        snapshot_ids = (
            n
            for n in reversed(range(before))
            if (self._location(n) / _FULL_SNAPSHOT_MARKER).exists()
        )
        return range(next(snapshot_ids, 0), before)

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = (name for name in self._schema.names if name not in self._key)
        latest_df = df.groupBy(*self._key).agg(
            *(F.max_by(c, "batch").alias(c) for c in value_columns)
        )
        return latest_df.selectExpr(*self._schema.names)


def read_upsert_table(
    spark: SparkSession, target_dir: str, name: str, key: Sequence[str]
) -> DataFrame:
    """Read the current rows of an upsert table from outside its streaming job."""
    schema = spark.read.parquet(table_path(target_dir, name)).drop("batch").schema
    return UpsertTable(Location(spark, target_dir), name, schema, key).read()
