"""Spark session configuration for registry jobs, and helpers for running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect only performance and disk usage, never results.
SETTINGS = {
    # Base packages and build machines are hot join keys, so split skewed partitions even if it
    # adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Graph jobs checkpoint every iteration; let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs repeat the same query plans, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session using ``SETTINGS``, with overrides from ``settings``."""
    conf = SparkConf().setAppName("packhouse")
    conf.setAll(list({**SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    The actions inherit the caller's job group and can be cancelled with it.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
