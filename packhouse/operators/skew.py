"""Aggregations and joins that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.sources.scratch import scratch_table

GROUP_LIMIT_SETTING = "spark.packhouse.maxGroupRows"
_DEFAULT_GROUP_LIMIT = 1_000_000
# Maximum number of keys inlined in the query plan; larger sets are written to a scratch table.
_LISTED_KEYS = 10_000
# Number of hash buckets in the first pass of hot key detection.
_BUCKETS = 4096


def get_group_limit(frame: DataFrame) -> int:
    """Return the maximum rows per key that an ordered operation may send to a single task."""
    return int(
        frame.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT))
    )


def hot_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with more rows than ``get_group_limit``, or None if there are none.

    Only keys in oversized hash buckets are counted individually, so the rest aren't shuffled.
    """
    exceeds_limit = f"count > {get_group_limit(frame)}"
    bucketed = frame.select(
        *keys, F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS)).alias("_bucket")
    )
    hot_buckets = [
        str(row[0])
        for row in bucketed.groupBy("_bucket").count().where(exceeds_limit).collect()
    ]
    if not hot_buckets:
        return None
    candidates = bucketed.where(f"_bucket IN ({', '.join(hot_buckets)})")
    return materialize_keys(
        candidates.groupBy(*keys).count().where(exceeds_limit).drop("count")
    )


def materialize_keys(keys: DataFrame) -> DataFrame | None:
    """Eagerly materialize ``keys``, or return None if there are none.

    Spark then knows their size, so joining to a small key set doesn't shuffle the other side.
    """
    collected = keys.limit(_LISTED_KEYS + 1).toArrow()
    if len(collected) > _LISTED_KEYS:
        return scratch_table(keys)
    return (
        keys.sparkSession.createDataFrame(collected, keys.schema)
        if len(collected)
        else None
    )


def splittable(frame: DataFrame, key: str) -> DataFrame:
    """Prepare ``frame`` for a join on a possibly skewed ``key``, without changing its rows.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
    side just grouped or joined on the key isn't reshuffled, so the hot key would stay in one task.
    Recomputing the key hides that partitioning from the planner, and costs nothing if the side is
    broadcast. Applied between a join and an aggregation on the join key, this likewise allows Spark
    to split the join.
    """
    return frame.withColumn(key, F.expr(f"greatest({key}, {key})"))


def aggregate_by_key(
    frame: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return one row per key with the SQL ``aggregates``, for joining to rows with unique keys.

    Such a join cannot be skewed, and reuses the aggregation's shuffle.
    """
    if not aggregates:
        return frame.select(*keys).distinct()
    return frame.groupBy(*keys).agg(*map(F.expr, aggregates))


def aggregate_for_skew_join(
    frame: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Apply ``aggregate_by_key`` and ``splittable``, for a join on a possibly skewed key."""
    return splittable(aggregate_by_key(frame, keys, *aggregates), keys[-1])


def join_linked_within_group(
    left: DataFrame,
    right: DataFrame,
    links: DataFrame,
    group_keys: Sequence[str],
    ends: tuple[str, str],
) -> DataFrame:
    """Join rows of ``left`` and ``right`` that share ``group_keys`` and are connected by a link.

    ``left`` has the column ``ends[0]``, ``right`` has ``ends[1]`` and ``links`` has both. Other
    columns are passed through.

    Joining on the group first would cross join all members of a large environment; joining on one
    endpoint first would multiply a popular version's installs by all its links. Instead, each link
    is joined first on the endpoint that appears in fewer groups, then on the other. This gives the
    standard bound for triangle listing (Chiba and Nishizeki, 1985). Both sides are read three
    times, so they should be scans or checkpoints.
    """
    left_key, right_key = ends
    links_with_counts = links.join(
        aggregate_for_skew_join(left, [left_key], "count(*) AS _left"), left_key
    ).join(aggregate_for_skew_join(right, [right_key], "count(*) AS _right"), right_key)
    from_left = left.join(
        splittable(links_with_counts.where("_left <= _right"), left_key), left_key
    )
    from_right = right.join(
        splittable(links_with_counts.where("_left > _right"), right_key), right_key
    )
    return (
        from_left.join(right, [*group_keys, right_key])
        .unionByName(from_right.join(left, [*group_keys, left_key]))
        .drop("_left", "_right")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
