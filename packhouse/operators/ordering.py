"""Row numbering and lag/lead operations that avoid processing a table or hot key in one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.operators.sizing import task_count
from packhouse.operators.skew import get_group_limit, hot_keys
from packhouse.sources.scratch import checkpoint, scratch_table

# Sort columns. They must break all ties, otherwise row numbering is nondeterministic.
SortOrder = Sequence[Column | str]

# Even a key just over the hot-key threshold is split into this many chunks.
_CHUNKS_PER_LIMIT = 4


def with_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Sort ``df`` and add consecutive row numbers starting at 1.

    Each partition of the distributed sort is numbered locally, then offset by the row counts
    of the preceding partitions. Only one row per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            "monotonically_increasing_id() AS _local",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_partition")
        .agg(F.min("_local"), F.count("_local"))
        .collect()
    )
    offsets, next_row_number = {}, 1
    for partition_id, min_local_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_local_id
        next_row_number += row_count
    offset_literals = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number = F.expr(f"_local + array({offset_literals})[_partition]")
    return sorted_df.withColumn(output_col, row_number).drop("_partition", "_local")


def with_row_number_by_range(
    df: DataFrame, sort_col: str, output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by a unique numeric ``sort_col``.

    Unlike ``with_global_row_number``, this materializes no sorted copy. Ranges are fixed and counted
    up front, so task retries are deterministic. ``df`` is read several times and should be a scan.
    """
    num_tasks = task_count(df)
    quantiles = df.approxQuantile(
        sort_col, [i / num_tasks for i in range(1, num_tasks)], 0.05 / num_tasks
    )
    splits = [-math.inf, *sorted(set(quantiles) or [0.0]), math.inf]
    values = df.selectExpr("*", f"nvl(double({sort_col}), double('-inf')) AS _value")
    bucketed = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_range"
    ).transform(values)
    bucketed = bucketed.selectExpr(*df.columns, "int(_range) AS _range")
    num_buckets = len(splits) - 1
    bucket_sizes = dict(bucketed.groupBy("_range").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(i, 0) for i in range(num_buckets)), initial=0
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    row_number_expr = f"{offset_expr} + row_number() OVER (PARTITION BY _range ORDER BY {sort_col}) AS {output_col}"
    return bucketed.repartitionById(num_buckets, "_range").selectExpr(
        *df.columns, row_number_expr
    )


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    chunk_col: str,
    row_number_col: str,
) -> DataFrame:
    """Split the rows of hot keys into consecutive chunks of bounded size.

    ``chunk_col`` and ``row_number_col`` increase with ``order`` within a key but don't reset per key.
    """
    chunk_size = max(1, get_group_limit(df) // _CHUNKS_PER_LIMIT)
    numbered = with_global_row_number(df, [*keys, *order], row_number_col)
    return numbered.withColumn(chunk_col, F.expr(f"{row_number_col} DIV {chunk_size}"))


def with_row_number_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add row numbers within each key, starting at 1."""

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        return regular_df.withColumn(
            output_col, F.row_number().over(window).cast("bigint")
        )

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        numbered = with_global_row_number(hot_df, [*keys, *order], "_place")
        key_offsets = scratch_table(
            numbered.groupBy(*keys).agg(F.expr("min(_place) AS _start"))
        )
        row_number_expr = f"_place - _start + 1 AS {output_col}"
        return numbered.join(key_offsets, list(keys)).selectExpr(
            *df.columns, row_number_expr
        )

    return _apply_with_skew_handling(df, keys, process_regular_keys, process_hot_keys)


def top_n_per_key(df: DataFrame, key: str, order: str, n: int) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL ``order``, with their ``rank_no``.

    Spark applies the limit in each task before the shuffle, so hot keys don't need splitting.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rank_no"
    return df.selectExpr("*", rank_expr).where(f"rank_no <= {n:d}")


def last_preceding_value(
    value: Column | str, keys: Sequence[str], order: SortOrder
) -> Column:
    """Return the last non-null ``value`` in the key's preceding rows. Assumes the key is not hot."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return F.last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1))


def with_preceding_values(
    df: DataFrame, keys: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """For each of ``values``, add its last non-null value from preceding rows with the same key.

    A descending ``order`` looks ahead instead of back. Hot keys are split into chunks, each
    seeded with the values carried forward from the preceding chunks.
    """

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        # Repartition first to avoid shuffling ``values`` alongside the columns they derive from.
        regular_df = regular_df.repartition(*keys)
        return regular_df.withColumns(
            {name: last_preceding_value(values[name], keys, order) for name in values}
        )

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        chunk_keys = [*keys, "_piece"]
        hot_df = split_hot_keys(hot_df, keys, order, "_piece", "_place").withColumns(
            values
        )
        last_value_exprs = (
            f"max_by({name}, IF({name} IS NULL, NULL, _place)) AS {name}"
            for name in values
        )
        seed_cols = (
            last_preceding_value(name, keys, ["_piece"]).alias(f"_{name}")
            for name in values
        )
        chunk_last_values = hot_df.groupBy(*chunk_keys).agg(
            *map(F.expr, last_value_exprs)
        )
        chunk_seeds = scratch_table(chunk_last_values.select(*chunk_keys, *seed_cols))
        lag_cols = {
            name: F.nvl(last_preceding_value(name, chunk_keys, ["_place"]), f"_{name}")
            for name in values
        }
        return (
            hot_df.join(chunk_seeds, chunk_keys)
            .withColumns(lag_cols)
            .select(*df.columns, *values)
        )

    return _apply_with_skew_handling(df, keys, process_regular_keys, process_hot_keys)


def _apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    process_regular_keys: Callable[[DataFrame], DataFrame],
    process_hot_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``process_hot_keys`` to hot-key rows and the cheaper ``process_regular_keys`` to the rest."""
    hot_keys_df = hot_keys(df, keys)
    if hot_keys_df is None:
        return process_regular_keys(df)
    regular_result = process_regular_keys(df.join(hot_keys_df, list(keys), "left_anti"))
    return regular_result.unionByName(
        process_hot_keys(df.join(hot_keys_df, list(keys), "left_semi"))
    )
