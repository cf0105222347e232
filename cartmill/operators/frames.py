"""Helpers for DataFrame unions, size estimation, partitioning and lineage truncation."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.session import default_settings, get_shared_dir, get_shuffle_partitions
from cartmill.sources.files import HadoopFileSystem

SMALL_TASK_BYTES = 4 << 20
RUN_LENGTH = 1000

# Approximate row limit for a task that sorts or hashes its input.
ROWS_PER_TASK = 500_000

# Inputs of up to this many tasks' rows are left to adaptive execution, as they still fit in one task.
SMALL_TASK_COUNT = 8

# Roughly one to two million rows of ids in Parquet.
SMALL_SCAN_BYTES = 12 << 20

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for scans but far too high after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(rows: DataFrame, by: str) -> DataFrame:
    """Repartition a small table across all cores before costly work. Large ones already span them."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, by)
        if estimate_bytes(rows) < parallelism * SMALL_TASK_BYTES
        else rows
    )


def is_large(row_count: int) -> bool:
    """Return whether ``row_count`` is too large for a few tasks, regardless of the core count."""
    return row_count > SMALL_TASK_COUNT * ROWS_PER_TASK


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions that :func:`partition_by` uses for ``row_count`` rows."""
    min_partitions = math.ceil(row_count / ROWS_PER_TASK) if is_large(row_count) else 0
    return max(min_partitions, get_shuffle_partitions(spark))


def partition_by(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by key into enough partitions to process ``row_count`` rows.

    Adaptive execution sizes partitions by compressed bytes, but rows of ids are over ten times
    larger in memory. Large tables therefore get an explicit partition count, which it preserves.
    """
    if not is_large(row_count):
        return rows.repartition(*keys)
    return rows.repartition(get_partition_count(rows.sparkSession, row_count), *keys)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small input splits within the context, unless the user has configured the split size.

    A scan task holds its groups in memory, and all its rows before a wide shuffle. Spark's default
    split of a table of ids contains about twenty million rows.
    """
    return default_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(SMALL_SCAN_BYTES)}
    )


def compute_with_small_splits(
    result: DataFrame, label: str, *tables: DataFrame
) -> DataFrame:
    """Ensure that a job's result is computed from small splits of its input tables.

    Spark sizes the splits only when a query runs, which is after the job has returned it. If any of
    the tables exceeds one small split, the result is therefore materialized eagerly, which does not
    preserve row order.
    """
    if all(estimate_bytes(table) <= SMALL_SCAN_BYTES for table in tables):
        return result
    with use_small_splits(result.sparkSession):
        return materialize(result, label)


def explode_range(rows: DataFrame, end: Column, name: str) -> DataFrame:
    """Explode each row over the numbers 1 through ``end``, splitting long ranges across tasks."""
    chunk_start = F.col("_first")
    return (
        rows.withColumn(
            "_first", F.explode(F.sequence(F.lit(1), end, F.lit(RUN_LENGTH)))
        )
        .repartition(
            get_shuffle_partitions(rows.sparkSession), *rows.columns, chunk_start
        )
        .withColumn(
            name,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + RUN_LENGTH - 1, end))
            ),
        )
        .drop("_first")
    )


def materialize(
    rows: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    *,
    rows_per_file: int = 0,
) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back.

    The table survives executor loss. Unlike a checkpoint, it supports column pruning and gives
    later steps accurate size statistics for broadcast decisions. It is read in the DataFrame's own
    session unless ``spark`` is given. ``rows_per_file`` bounds writer and reader memory when
    individual rows are large.
    """
    spark = spark or rows.sparkSession
    path = (
        f"{_temporary_folder.get() or get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    )
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the tables that :func:`materialize` created within the context.

    Yields a version of that function for results that must outlive the context.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with HadoopFileSystem(spark).temporary_folder(get_shared_dir(spark)) as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield materialize_in_outer_scope
        finally:
            _temporary_folder.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
