"""Near-duplicate detection using SimHash (Charikar, 2002) and exact multi-index hashing search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.batches import flatten_list_array, sizes_to_offsets, make_text_udf
from packhouse.llm.components import LINK_SCHEMA, LinkBuffer, with_component_id
from packhouse.llm.hamming import BLOCK_SIZE, hamming_ball, find_candidate_block_pairs
from packhouse.llm.words import split_words
from packhouse.operators.ordering import top_n_per_key
from packhouse.operators.skew import splittable
from packhouse.sources.scratch import scratch_table

# Matches the seed of Spark's built-in xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 18

# Most block pairs are tiny false positives. Prefilter those up to this many comparisons in the JVM.
_SMALL_BLOCK_PAIR_THRESHOLD = 64


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint as the bitwise strict majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, A-Z is lower-cased, and each shingle's words are joined with
    a single space. Every occurrence of a shingle counts. Text with fewer than ``shingle_words``
    words forms a single shingle; null, empty or blank text returns zero.
    """
    return make_text_udf(partial(_fingerprints, shingle_words), "bigint")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    max_distance: int = 4,
    shingle_words: int = 4,
    segments: int = 3,
    block_size: int = BLOCK_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints within Hamming distance ``max_distance`` are linked, and groups are the connected
    components. The search is exact: ``segments`` and ``block_size`` only affect performance.
    Fingerprints are deduplicated first, so exact duplicates add no search cost.

    Texts with no words have fingerprint zero and are linked normally. Duplicate rows are preserved.
    Rows with a null id are also linked, but never supply the ``component_id``. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if not 2 <= segments <= 64 or not 0 <= max_distance < 64:
        raise ValueError("segments must be from 2 to 64, and max_distance from 0 to 63")
    fingerprint = simhash(text_column, shingle_words).alias("node")
    rows = scratch_table(documents.select(F.col(id_column).alias("id"), fingerprint))
    links = _find_links(
        rows.select("node").distinct(), max_distance, segments, block_size
    )
    grouped = with_component_id(rows, links).select("id", "node", "component_id")
    return grouped.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **search_kwargs: int,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, unchanged.

    Rows that share an id count as one document, and at most one of them is kept. Rows with a null
    id cannot be identified as duplicates and are always kept. ``search_kwargs`` are forwarded to
    ``find_near_duplicate_groups``.

    The texts go through a single anti-join, where Spark can split partitions skewed by a hot or
    null id. Only rows with a repeated id are ranked, and each task emits only its top row per id.
    """
    groups = find_near_duplicate_groups(
        documents, id_column=id_column, text_column=text_column, **search_kwargs
    )
    affected_ids = scratch_table(
        groups.toDF("id", "fingerprint", "component_id")
        .groupBy("id")
        .agg(
            F.expr("any(id != component_id) AS is_duplicate"),
            F.expr("count(*) AS copies"),
        )
        .where("id IS NOT NULL AND (is_duplicate OR copies > 1)")
        .drop("copies")
    )
    rows = documents.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    unaffected = rows.join(affected_ids, "id", "left_anti").select("row.*")
    if (repeated_ids := affected_ids.where("NOT is_duplicate")).isEmpty():
        return unaffected
    repeated_rows = rows.join(repeated_ids, "id", "left_semi").withColumn(
        "text", F.col("row")[text_column]
    )
    return unaffected.union(
        top_n_per_key(splittable(repeated_rows, "id"), "id", "text", 1).select("row.*")
    )


def _find_links(
    nodes: DataFrame, max_distance: int, segments: int, block_size: int
) -> DataFrame:
    """Return star-graph edges with the same components as all pairs within ``max_distance``.

    By the pigeonhole principle, a pair outside the search radius in every segment differs in at
    least ``max_distance + 1`` bits, so no match is missed.
    """
    key_exprs, hamming_balls = [], []
    for segment in range(min(segments, max_distance + 1)):
        low, high = (
            -(-64 * boundary // segments) for boundary in (segment, segment + 1)
        )
        key_exprs.append(f"shiftrightunsigned(node, {low}) & {2 ** (high - low) - 1}L")
        hamming_balls.append(
            hamming_ball(high - low, radius=(max_distance - segment) // segments)
        )
    items = nodes.selectExpr("node AS member", f"array({', '.join(key_exprs)}) AS keys")
    candidates = find_candidate_block_pairs(
        items, hamming_balls, block_size=block_size
    ).where(
        f"size(left) * size(right) > {_SMALL_BLOCK_PAIR_THRESHOLD}"
        f" OR exists(left, a -> exists(right, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance}))"
    )
    verify = partial(_verify_candidates, max_distance)
    return scratch_table(
        candidates.select("left", "right").mapInArrow(verify, LINK_SCHEMA)
    )


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    links = LinkBuffer()
    for batch in batches:
        for left, right in zip(
            _iter_blocks(batch["left"]), _iter_blocks(batch["right"])
        ):
            rows, columns = np.nonzero(
                np.bitwise_count(left[:, None] ^ right) <= max_distance
            )
            links.add(left[rows].view(np.int64), right[columns].view(np.int64))
            if links.is_full:
                yield links.drain()
    yield links.drain()


def _iter_blocks(blocks: pa.Array) -> Iterator[np.ndarray]:
    members, offsets = flatten_list_array(blocks)
    members = members.to_numpy().view(np.uint64)
    return (members[start:end] for start, end in pairwise(offsets))


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    row_indices, start_word, end_word = words.shingles(shingle_words)
    # Normalise whitespace to single spaces so that every shingle is a slice of one buffer.
    normalised = b" ".join(words.data.tobytes().split())
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    votes = np.zeros((len(texts), 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for batch_start in range(0, len(row_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(
            offsets[start_word[batch]].tolist(), (offsets[end_word[batch]] - 1).tolist()
        )
        hashes = np.array(
            [digest(normalised[start:end], _SEED) for start, end in spans], "<u8"
        )
        _add_votes(votes, row_indices[batch], hashes)
    return pa.array(
        np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _add_votes(votes: np.ndarray, text: np.ndarray, hashes: np.ndarray) -> None:
    """Update each text's per-bit votes in place: +1 per hash with the bit set, -1 otherwise."""
    run_starts = np.flatnonzero(np.diff(text, prepend=-1))
    votes[text[run_starts]] -= np.diff(run_starts, append=len(text))[:, None]
    for byte, values in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            set_bit_counts = np.add.reduceat(
                values >> bit & 1, run_starts, dtype=np.int32
            )
            votes[text[run_starts], 8 * byte + bit] += 2 * set_bit_counts
