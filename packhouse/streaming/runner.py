"""Read file streams and run streaming queries that write to a target folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from packhouse.schema import Table
from packhouse.sources.files import Location
from packhouse.sources.scratch import new_scratch_path, short_lived_scratch
from packhouse.sources.tables import Folders, get_validated_location, find_table

# Late rows are never dropped, so state never expires and must be stored on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a file stream.

    Without an ``interval`` such as "1 minute", the query processes the available files and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_file_stream(
    spark: SparkSession, folders: Folders, table: Table, trigger_config: Pace
) -> DataFrame:
    """Read the table's files as a stream with its declared schema, oldest file first."""
    try:
        location = get_validated_location(spark, folders, table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # No files have arrived yet, so there is no schema to validate.
        location = find_table(spark, folders, table)
    # By default, Spark skips files that are more than a week older than the newest one.
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Use a glob pattern so that the path can be either a single file or a folder.
    parent, name = str(location).rsplit("/", 1)
    return reader.parquet(f"{parent}/{{{name}}}").selectExpr(*table.columns)


def target_folder(spark: SparkSession, folder: str | None, job_name: str) -> Location:
    """Return the location of a stream's tables and checkpoint; a new folder has no saved state."""
    return Location(spark, folder or new_scratch_path(spark, job_name))


def run(
    stream_df: DataFrame,
    target: Location,
    trigger_config: Pace,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and its ID, resuming from the checkpoint.

    An interrupted batch is replayed with the same rows and batch ID.
    """
    spark = stream_df.sparkSession

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", str(target / "_checkpoint"))
        .trigger(**trigger)
        .foreachBatch(process_batch_with_cleanup)
    )
    query = _start_query(spark, writer)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query, applying defaults for any state settings the session has not set.

    A query copies the session config on start, so the defaults can be unset right afterwards.
    """
    settings = dict(_STATE_STORE_SETTINGS)
    context = spark.sparkContext
    if context.master.startswith("local"):
        # Each partition opens its own state stores, and AQE cannot coalesce these partitions.
        settings["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
