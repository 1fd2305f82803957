"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from packhouse.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _ScratchFolder(Location):
    """A new, randomly named temporary directory; the only kind of location that is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        parent = parent or f"{get_shared_folder(spark)}/packhouse"
        super().__init__(spark, f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


_session_folder = cache(_ScratchFolder)
_block_folder: ContextVar[_ScratchFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, where it defaults to a new directory under the
    warehouse that is deleted when the application exits.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = str(
            _ScratchFolder(spark, spark.conf.get("spark.sql.warehouse.dir"))
        )
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/packhouse/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly materialize ``frame`` and truncate its lineage, for results that are reused."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``frame`` as Parquet and read it back in ``spark`` or its own session.

    This is more expensive to write than ``checkpoint``, but gives the optimizer accurate size
    statistics and enables column pruning. The table is deleted when the application exits.
    """
    spark = spark or frame.sparkSession
    path = f"{_block_folder.get() or _session_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables written inside the ``with`` block when it exits."""
    scratch_dir = _ScratchFolder(spark)
    token = _block_folder.set(scratch_dir)
    try:
        yield
    finally:
        _block_folder.reset(token)
        scratch_dir.remove()


def passes() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Return an iterator of materialization functions, one per loop iteration.

    A checkpoint inherits the optimizer's size estimate, which grows multiplicatively with each
    join until query planning stalls. Writing a scratch table every fifth iteration resets it.
    """
    return itertools.cycle([checkpoint] * 4 + [scratch_table])
