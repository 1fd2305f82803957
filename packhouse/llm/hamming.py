"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) as a join of size-bounded blocks.

A binary code is split into segments, each of which keys its own hash table. Codes within a small
Hamming distance are very close in at least one segment, so only a few neighbouring keys need to be
probed per segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.sources.scratch import scratch_table

BLOCK_SIZE = 512


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all masks that flip at most ``radius`` of ``width`` bits."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def find_candidate_block_pairs(
    items_df: DataFrame,
    probe_masks: Sequence[Sequence[int]],
    group_columns: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return pairs of item blocks whose keys in a ``segment`` differ by one of its probe masks.

    ``probe_masks`` holds one Hamming ball per segment. ``items_df`` is read twice. Each row has a
    unique ``member`` of any type, a ``keys`` array with one key per segment, and the
    ``group_columns``, which must be equal for items to be paired.

    The result has the member arrays ``left`` and ``right``; ``is_same`` marks a block paired with
    itself. Two items are paired in exactly one row for each segment in which they are neighbours.
    Items that share a key form one block. Hot keys are salted into several blocks of about
    ``block_size`` items, which spreads them across tasks without dropping any items.
    """
    blocks_df, hot_keys_df = _group_into_blocks(items_df, group_columns, block_size)
    if any(map(any, probe_masks)):
        return _probe_neighbouring_blocks(
            blocks_df, hot_keys_df, probe_masks, group_columns
        )

    # With exact key matching, a key's only block is paired just with itself, so skip the join.
    self_pairs_df = blocks_df.where("blocks IS NULL AND size(right) > 1").selectExpr(
        "segment", "true AS is_same", "right AS left", "right"
    )
    if hot_keys_df.isEmpty():
        return self_pairs_df
    return self_pairs_df.unionByName(
        _probe_neighbouring_blocks(
            blocks_df.where("blocks IS NOT NULL"),
            hot_keys_df,
            probe_masks,
            group_columns,
        )
    )


def _group_into_blocks(
    items_df: DataFrame, group_columns: Sequence[str], block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks (members in ``right``) and the hot keys (block count in ``blocks``)."""
    bucket_columns = [*group_columns, "segment", "key"]
    entries_df = items_df.selectExpr(
        *group_columns, "posexplode(keys) AS (segment, key)", "member"
    )
    block_counts_df = entries_df.groupBy(*bucket_columns).agg(
        F.expr(f"ceil(count(*) / {block_size:d}) AS blocks")
    )
    hot_keys_df = scratch_table(block_counts_df.where("blocks > 1"))
    blocks_df = (
        entries_df.join(hot_keys_df, bucket_columns, "left")
        .groupBy(
            *bucket_columns,
            "blocks",
            F.expr("nvl(pmod(xxhash64(member), blocks), 0) AS block"),
        )
        .agg(F.expr("collect_list(member) AS right"))
    )
    return blocks_df, hot_keys_df


def _probe_neighbouring_blocks(
    blocks_df: DataFrame,
    hot_keys_df: DataFrame,
    probe_masks: Sequence[Sequence[int]],
    group_columns: Sequence[str],
) -> DataFrame:
    """Join each block to itself, later blocks of its key and blocks of higher neighbouring keys."""
    bucket_columns = [*group_columns, "segment", "key"]
    blocks_df = blocks_df.drop("blocks")
    masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in probe_masks
    )
    probes_df = (
        blocks_df.selectExpr("*", f"explode(array({masks_sql})[segment]) AS mask")
        .where("(key ^ mask) >= key")
        .selectExpr(
            *group_columns,
            "segment",
            "key ^ mask AS key",
            "IF(mask = 0, block, NULL) AS own_block",
            "right AS left",
        )
        .join(hot_keys_df, bucket_columns, "left")
        .selectExpr(
            "*", "explode(sequence(nvl(own_block, 0), nvl(blocks, 1) - 1)) AS block"
        )
        .withColumn("is_same", F.expr("own_block <=> block"))
        .where("NOT is_same OR size(left) > 1")
    )
    return probes_df.join(blocks_df, [*bucket_columns, "block"]).select(
        "segment", "is_same", "left", "right"
    )
