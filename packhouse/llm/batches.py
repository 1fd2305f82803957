"""Helpers for running NumPy code on Arrow batches of text with bounded memory."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Tool = TypeVar("Tool")

# Intermediate arrays use tens of bytes per byte of text, so batches are sliced to about this size.
_SLICE_BYTES = 2 << 20


def sanitize_text(column: Column | str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = _SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on whole texts, about ``slice_bytes`` at a time.

    The UDF's first argument is the text column. Other columns are sliced at the same rows.
    """

    def process_batch(texts, *extra_columns):
        results = []
        for row_slice in slices(texts, slice_bytes):
            results.append(
                func(*(column[row_slice] for column in (texts, *extra_columns)))
            )
            # Arrow and NumPy use separate allocators and can't reuse each other's retained memory.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    udf = F.arrow_udf(process_batch, return_type)
    return lambda text, *extra_columns: udf(sanitize_text(text), *extra_columns)


def slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Split ``texts`` into the fewest evenly sized row slices of at most about ``slice_bytes``."""
    offsets = to_utf8_buffers(texts)[1] + np.arange(len(texts) + 1)
    num_slices = offsets[-1] // slice_bytes + 1
    boundaries = (
        np.flatnonzero(np.diff(offsets[:-1] // (offsets[-1] // num_slices + 1))) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for tasks that caches the result of ``factory()`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_resource():
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = cloudpickle.loads(cache["recipe"])()
        return cache["tool"]

    return get_resource


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data``, delimited by consecutive byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, delimited by consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets, inverting ``to_list_array``. Null lists count as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )
