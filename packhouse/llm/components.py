"""Connected components for near-duplicate graphs, whose clusters are densely linked.

A cluster of n near-duplicates has up to n * n links but needs only n to stay connected. Each task
therefore contracts the links it finds to star graphs, so the full set of pairs is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.skew import aggregate_for_skew_join
from packhouse.sources.scratch import scratch_table

# Links are directed edges that always satisfy parent < node.
LINK_SCHEMA = "node bigint, parent bigint"

_MAX_LINKS_IN_MEMORY = 1_000_000


class LinkBuffer:
    """Buffers the links found by a task and emits them as star graphs."""

    def __init__(self):
        self._ends: list[np.ndarray] = []
        self._size = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        if len(left):
            self._ends.append(np.stack([left, right]))
            self._size += len(left)

    @property
    def is_full(self) -> bool:
        return self._size >= _MAX_LINKS_IN_MEMORY

    def drain(self) -> pa.RecordBatch:
        """Flush the buffer, linking each node directly to the smallest in its local component."""
        edges = np.concatenate([np.empty((2, 0), np.int64), *self._ends], axis=1)
        self._ends, self._size = [], 0
        nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
        parents = nodes[_find_component_roots(len(nodes), node_indices.reshape(2, -1))]
        is_leaf = parents != nodes
        return pa.record_batch({"node": nodes[is_leaf], "parent": parents[is_leaf]})


def with_component_id(df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``id`` in the connected component of each row's ``node``.

    Star contraction depends on row order within a task. ``links_df`` must therefore be materialised
    as a table, as it is in each iteration, so that a task retry cannot mix two versions of it.
    """
    while True:
        links_df = scratch_table(
            links_df.hint("rebalance", "node").mapInArrow(
                _contract_to_stars, LINK_SCHEMA
            )
        )
        if _are_disjoint_stars(links_df):
            break
        links_df = _hook_and_shortcut(links_df)
    with_root_df = df.join(links_df, "node", "left").withColumn(
        "parent", F.expr("nvl(parent, node)")
    )
    component_ids_df = aggregate_for_skew_join(
        with_root_df, ["parent"], "min(id) AS component_id"
    )
    return with_root_df.join(component_ids_df, "parent").drop("parent")


def _find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    link_buffer = LinkBuffer()
    for batch in batches:
        link_buffer.add(batch["node"].to_numpy(), batch["parent"].to_numpy())
        if link_buffer.is_full:
            yield link_buffer.drain()
    yield link_buffer.drain()


def _are_disjoint_stars(links_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one link."""
    endpoints_df = links_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS is_open")
    )
    return node_status_df.agg(F.count_if("is_open")).first()[0] == 0


def _hook_and_shortcut(links_df: DataFrame) -> DataFrame:
    """Run one round of connect, shortcut and alter (Liu and Tarjan, 2019) to halve path lengths.

    Each node keeps only the link to its minimum parent, and its other links are reassigned to that
    parent. The target of every link is then replaced by the target's own minimum parent.
    """
    min_parents_df = aggregate_for_skew_join(
        links_df, ["node"], "min(parent) AS lowest"
    )
    return (
        links_df.join(min_parents_df, "node")
        .join(min_parents_df.toDF("parent", "grandparent"), "parent", "left")
        .selectExpr(
            "IF(parent = lowest, node, lowest) AS a", "nvl(grandparent, parent) AS b"
        )
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
