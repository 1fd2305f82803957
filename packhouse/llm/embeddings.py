"""Near-duplicate vector search: retrieve by binary code, then rerank by exact cosine similarity.

Identical vectors are deduplicated before the search. Each code segment keys its own hash table, and
codes become candidates when they match on a whole segment. In a join, adding tables is cheaper than
multi-probing. The search shuffles only keys and short sketches; full vectors are fetched only when
the Hamming distance between sketches indicates a likely match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from packhouse.llm.batches import flatten_list_array
from packhouse.llm.components import LINK_SCHEMA, LinkBuffer, with_component_id
from packhouse.llm.hamming import BLOCK_SIZE, hamming_ball, find_candidate_block_pairs
from packhouse.llm.quantisation import (
    SKETCH_WORDS,
    Quantiser,
    to_unit_vectors,
    fit_quantiser,
)
from packhouse.sources.scratch import scratch_table

_IS_COMPARABLE = """
    label IS NOT NULL
    AND forall(vector, x -> nvl(abs(x) < double('infinity'), false))
    AND exists(vector, x -> x != 0)
"""

# Two independent hashes make collisions between distinct vectors negligible.
_DIGEST = (
    "named_struct('high', xxhash64(label, vector), 'low', xxhash64(vector, label))"
)

# Most block pairs are tiny chance collisions. Up to this many comparisons, prefilter in the JVM.
_SMALL_BLOCK_PAIR_THRESHOLD = 64

# Key width grows logarithmically with the row count to limit chance collisions per key.
_VECTORS_PER_KEY = 64
_MIN_SEGMENT_BITS = 12

# ``nodes`` concatenates both blocks; ``first_right`` is 0 when a block is paired with itself.
_BLOCK_PAIR_SCHEMA = pa.schema(
    {"segment": pa.int32(), "first_right": pa.int32(), "nodes": pa.list_(pa.int64())}
)


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.998,
    sample_rows: int = 10_000,
    block_size: int = BLOCK_SIZE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for every row.

    Two rows are linked only if their cosine similarity is at least ``min_cosine`` and, when
    ``label_column`` is set, their labels match. The index is sized to achieve ``recall`` for pairs
    exactly at the threshold, and higher recall for closer pairs. Its rotation is fitted on at most
    ``sample_rows`` vectors, but every vector is indexed. ``component_id`` is the minimum id in the
    connected component, and the row with that id is marked ``kept``.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite element. Vectors of different dimensions are never linked. Duplicate rows are
    preserved and count as links of each other. A row with a null id is linked as usual but never
    marked ``kept``. Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    input_df = vectors_df.select(id_column, label_column or F.lit(0), vector_column)
    input_df = input_df.toDF("id", "label", "vector").selectExpr(
        "*", f"IF({_IS_COMPARABLE}, {_DIGEST}, NULL) AS digest"
    )
    nodes_df = scratch_table(
        input_df.where("digest IS NOT NULL")
        .groupBy("digest", "label", "vector")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    quantiser = _fit_quantiser_on_sample(nodes_df, min_cosine, recall, sample_rows)
    candidates_df = _with_vectors(
        _retrieve_candidates(nodes_df, quantiser, block_size), nodes_df
    )
    rerank = partial(_rerank_candidates, quantiser, min_cosine)
    matches_df = scratch_table(
        candidates_df.mapInArrow(rerank, f"{LINK_SCHEMA}, partners bigint")
    )

    match_counts_df = (
        matches_df.where("partners > 0")
        .groupBy("node")
        .agg(F.expr("sum(partners) AS partners"))
    )
    link_counts_df = nodes_df.join(match_counts_df, "node", "left").selectExpr(
        "digest", "node", "nvl(partners, 0) + copies - 1 AS n_links"
    )
    members_df = scratch_table(
        input_df.select("id", "digest").join(link_counts_df, "digest", "left")
    )
    components_df = with_component_id(
        members_df.where("node IS NOT NULL"), _extract_links(matches_df)
    )
    invalid_df = members_df.where("node IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return (
        components_df.select(*invalid_df.columns)
        .unionByName(invalid_df)
        .selectExpr(
            "id", "n_links", "component_id", "nvl(id = component_id, false) AS kept"
        )
        .withColumnRenamed("id", id_column)
    )


def _fit_quantiser_on_sample(
    nodes_df: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> Quantiser:
    sample = (
        nodes_df.orderBy("digest")
        .limit(sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    segment_bits = max(
        (nodes_df.count() // _VECTORS_PER_KEY).bit_length(), _MIN_SEGMENT_BITS
    )
    return fit_quantiser(sample.combine_chunks(), min_cosine, recall, segment_bits)


def _retrieve_candidates(
    nodes_df: DataFrame, quantiser: Quantiser, block_size: int
) -> DataFrame:
    """Return candidate block pairs, pruned to nodes with a close match by sketch distance.

    Near-duplicates collide in many segments, so identical block pairs are deduplicated, keeping
    the lowest segment.
    """
    code_type = "struct<keys: array<bigint>, sketch: array<bigint>>"
    code = F.arrow_udf(lambda vectors: quantiser.codes(vectors), code_type)("vector")
    encoded_df = nodes_df.select(
        "node", "label", F.size("vector").alias("size"), code.alias("code")
    )
    items_df = scratch_table(encoded_df).selectExpr(
        "*", "code.keys", "struct(node, code.sketch) AS member"
    )
    probe_masks = [hamming_ball(quantiser.segment_bits, radius=0)] * quantiser.segments
    distance_sql = " + ".join(
        f"bit_count(a.sketch[{n}] ^ b.sketch[{n}])" for n in range(SKETCH_WORDS)
    )
    is_close_sql = f"a.node != b.node AND {distance_sql} <= {quantiser.max_distance}"
    block_pairs_df = find_candidate_block_pairs(
        items_df, probe_masks, ["label", "size"], block_size
    ).where(
        f"size(left) * size(right) > {_SMALL_BLOCK_PAIR_THRESHOLD}"
        f" OR exists(left, a -> exists(right, b -> {is_close_sql}))"
    )
    filter_by_distance = partial(_filter_candidates, quantiser.max_distance)
    return scratch_table(
        block_pairs_df.mapInArrow(
            filter_by_distance, from_arrow_schema(_BLOCK_PAIR_SCHEMA)
        )
        .groupBy("first_right", "nodes")
        .agg(F.expr("min(segment) AS segment"))
        .withColumn("meeting", F.monotonically_increasing_id())
    )


def _with_vectors(block_pairs_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Join vectors onto each block pair. An output row holds at most two blocks of vectors."""
    return (
        block_pairs_df.selectExpr("*", "posexplode(nodes) AS (place, node)")
        .join(nodes_df, "node")
        .groupBy("meeting", "segment", "first_right")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, node, copies, vector))) AS all"
            )
        )
    )


def _extract_links(matches_df: DataFrame) -> DataFrame:
    return matches_df.where("parent IS NOT NULL").select("node", "parent")


def _iter_blocks(blocks: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    members, offsets = flatten_list_array(blocks)
    nodes = members.field("node").to_numpy()
    sketch_words = members.field("sketch").flatten().to_numpy().view(np.uint64)
    sketches = sketch_words.reshape(-1, SKETCH_WORDS)
    return (
        (nodes[start:end], sketches[start:end].T) for start, end in pairwise(offsets)
    )


def _filter_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_pairs = []
        metadata = (batch[name].to_pylist() for name in ("segment", "is_same"))
        sides = (_iter_blocks(batch[name]) for name in ("left", "right"))
        for segment, is_same, (left, left_sketches), (right, right_sketches) in zip(
            *metadata, *sides
        ):
            distances = sum(
                np.bitwise_count(a[:, None] ^ b)
                for a, b in zip(left_sketches, right_sketches)
            )
            is_close = (distances <= max_distance) & (left[:, None] != right)
            if is_close.any():
                left_matches = (
                    left[:0] if is_same else np.sort(left[is_close.any(axis=1)])
                )
                nodes = np.concatenate(
                    [left_matches, np.sort(right[is_close.any(axis=0)])]
                )
                block_pairs.append(
                    {
                        "segment": segment,
                        "first_right": len(left_matches),
                        "nodes": nodes,
                    }
                )
        yield pa.RecordBatch.from_pylist(block_pairs, _BLOCK_PAIR_SCHEMA)


def _rerank_candidates(
    quantiser: Quantiser, min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact cosine similarity, yielding links and match counts.

    Rows with a ``parent`` are links. In the other rows, ``partners`` is a node's match count within
    one block pair.
    """
    link_buffer = LinkBuffer()
    for batch in batches:
        counted_nodes, match_counts = [], []
        metadata = (batch[name].to_pylist() for name in ("segment", "first_right"))
        for segment, right_offset, members in zip(*metadata, batch["all"]):
            nodes, copies = (
                members.values.field(name).to_numpy() for name in ("node", "copies")
            )
            vectors = members.values.field("vector")
            unit_vectors = to_unit_vectors(vectors, len(vectors[0]))
            left = slice(right_offset or None)
            right = slice(right_offset, None)
            is_link = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            # Count a pair only in the first segment where it collides, to avoid double counting.
            earlier_keys = quantiser.keys(quantiser.bits(vectors))[:, :segment]
            is_link &= (earlier_keys[left, None] != earlier_keys[None, right]).all(
                axis=2
            )
            if not right_offset:
                is_link = np.triu(is_link, 1)
            counted_nodes += [nodes[left], nodes[right]]
            match_counts += [is_link @ copies[right], copies[left] @ is_link]
            left_indices, right_indices = np.nonzero(is_link)
            link_buffer.add(nodes[left][left_indices], nodes[right][right_indices])
            if link_buffer.is_full:
                yield _build_result_batch(link_buffer.drain())
        if counted_nodes:
            totals = {
                "node": np.concatenate(counted_nodes),
                "partners": np.concatenate(match_counts),
            }
            yield _build_result_batch(pa.record_batch(totals))
    yield _build_result_batch(link_buffer.drain())


def _build_result_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    null_columns = dict.fromkeys(
        ("node", "parent", "partners"), pa.nulls(len(batch), pa.int64())
    )
    return pa.record_batch(null_columns | dict(zip(batch.column_names, batch.columns)))
