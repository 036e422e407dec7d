"""Intermediate tables in the shared folder that spark.checkpoint.dir names,
and the memory of the processes that make them."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliospark.sources.tables import run_dir


Batches = Iterator[pa.RecordBatch]
_ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, rows_per_batch: int | None = None) -> DataFrame:
    """Write `df` once as Parquet and read it back, so that later steps don't
    compute it again and lost executors lose nothing. `rows_per_batch` limits
    what Python functions in it get at once, for rows that are large. What was
    shuffled for the table goes from the disks as soon as it is written."""
    path = run_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    usual = {key: conf.get(key, None) for key in (_ROWS_PER_BATCH, _DROP_SHUFFLES)}
    if rows_per_batch:
        conf.set(_ROWS_PER_BATCH, rows_per_batch)
    conf.set(_DROP_SHUFFLES, True)
    try:
        df.write.parquet(path)
    finally:
        for key, value in usual.items():
            conf.unset(key) if value is None else conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frees_memory(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """For functions given to mapInArrow: when a task is done, give the memory
    that it no longer needs back to the system. Spark keeps the process for
    other tasks, next to the executor's own memory."""
    @wraps(work)
    def wrapped(batches: Batches) -> Batches:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return wrapped


def small_side(table: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A stored table of narrow rows as one side of a join: broadcast if it
    has at most `most` rows, else left to Spark, which shuffles both sides."""
    return F.broadcast(table) if table.count() <= most else table
