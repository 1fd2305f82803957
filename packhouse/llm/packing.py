"""Pack document pieces into training sequences using best-fit decreasing (Ding et al., 2024).

Pieces of equal length are interchangeable, so the algorithm runs on the length histogram, whose
size is independent of the corpus. This produces a placement plan for runs of pieces in descending
length order. A distributed sort ranks the pieces in the same order, and they are joined to the plan
by rank. The result matches a single best-fit pass over the entire corpus, avoiding the efficiency
loss of packing each shard separately.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.llm.token_ids import tokenize_into_pieces
from packhouse.operators.ordering import with_global_row_number
from packhouse.sources.scratch import scratch_table

# Broadcast threshold. The plan has at most two rows of seven integers per placement.
_BROADCAST_PLACEMENTS = 150_000


class Placement(NamedTuple):
    """Assigns ``count`` pieces starting at ``first_rank`` to consecutive bins, ``per_bin`` each."""

    length: int
    first_rank: int
    count: int
    first_bin: int
    per_bin: int
    first_offset: int


def pack(
    pieces: DataFrame,
    max_tokens: int = 2048,
    tie_order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and ``offset`` in that sequence, without gaps.

    Ties on ``length`` are broken by ``tie_order``, so the result is independent of input
    partitioning. Duplicate rows are placed separately. Both columns are null if the length is null
    or outside 1 to ``max_tokens``. Existing columns with these names are replaced, and empty input
    returns an empty DataFrame.
    """
    length_expr = (
        f"IF(length BETWEEN 1 AND {max_tokens:d}, bigint(length), NULL) AS length"
    )
    rows = scratch_table(
        pieces.drop("sequence_id", "offset").selectExpr(length_expr, "struct(*) AS row")
    )
    histogram = dict(
        rows.where("length IS NOT NULL").groupBy("length").count().collect()
    )
    order = [F.desc_nulls_last("length"), *(F.col("row")[name] for name in tie_order)]
    ranked = with_global_row_number(rows, order, "rank").drop("length")
    return _with_placement(
        ranked, list(best_fit_decreasing(histogram, max_tokens))
    ).selectExpr(
        "row.*",
        "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
        "first_offset + (rank - first_rank) % per_bin * length AS offset",
    )


def build_manifest(
    documents: DataFrame, tokenizer_json: str | os.PathLike, max_tokens: int = 2048
) -> DataFrame:
    """Pack the output of ``tokenize_into_pieces``, replacing ``ids`` with ``ids_crc32``.

    Tokens are never shuffled or stored. A loader that tokenizes on read can verify the checksums.
    """
    pieces = tokenize_into_pieces(documents, tokenizer_json, max_tokens)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_tokens)


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its ordered ``ids``, ``length`` and piece ``spans``.

    The spans mark attention boundaries. Pieces with a null ``sequence_id`` are dropped.
    """
    piece = F.struct("offset", "length", id_column, "piece", "ids")
    assigned = packed.where("sequence_id IS NOT NULL")
    grouped = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    return grouped.select(
        "sequence_id",
        F.expr("aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids"),
        "length",
        F.transform("pieces", lambda span: span.dropFields("ids")).alias("spans"),
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign each piece, longest first, to the fullest bin it fits in, opening bins as needed.

    ``histogram`` maps each length to its piece count, and ranks start at 1. The chosen bin remains
    the best fit as long as the next piece fits, so bins and pieces are processed in runs.
    """
    bins, rank, num_bins = _OpenBins(capacity), 1, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if (run := bins.take_tightest(length)) is None:
                num_new_bins = -(-remaining // (capacity // length))
                run = capacity, range(num_bins, num_bins + num_new_bins)
                num_bins += num_new_bins
            free_space, bin_ids = run
            per_bin = min(free_space // length, remaining)
            num_used = min(len(bin_ids), remaining // per_bin)
            yield Placement(
                length,
                rank,
                num_used * per_bin,
                bin_ids[0],
                per_bin,
                capacity - free_space,
            )
            bins.put(free_space - per_bin * length, bin_ids[:num_used])
            bins.put(free_space, bin_ids[num_used:])
            rank = rank + num_used * per_bin
            remaining = remaining - num_used * per_bin


def _with_placement(ranked: DataFrame, placements: Sequence[Placement]) -> DataFrame:
    """Left join each row to the placement whose range contains its ``rank``.

    This is a binned range join: ranks are split into as many equal-width buckets as there are
    placements, and the bucket (``stretch``) is the join key. Each piece is compared with two
    placements on average, and common lengths do not become hot keys.
    """
    table = np.array(placements, np.int64).reshape(-1, len(Placement._fields))
    plan = ranked.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, table.T)))
    )
    bucket_size = (
        sum(placement.count for placement in placements) // max(len(placements), 1) + 1
    )
    buckets = f"sequence(first_rank DIV {bucket_size}L, (first_rank + count - 1) DIV {bucket_size}L)"
    plan = plan.selectExpr("*", f"explode({buckets}) AS stretch")
    if len(placements) <= _BROADCAST_PLACEMENTS:
        plan = F.broadcast(plan)
    join_expr = f"rank DIV {bucket_size}L = stretch AND rank - first_rank BETWEEN 0 AND count - 1"
    return ranked.join(plan, F.expr(join_expr), "left")


class _OpenBins:
    """Runs of open bins keyed by remaining capacity and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, bin_ids: range) -> None:
        if free_space and bin_ids:
            self._runs[free_space].append(bin_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a run of bins with the least free space that fits ``length``, or return None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bin_ids = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, bin_ids

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])
