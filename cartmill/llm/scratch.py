"""Scoped temporary storage that limits an operator's disk and memory usage to its working set."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartmill.operators.frames import temporary_tables
from cartmill.session import default_settings

LOW_DISK_CONF = {
    # Every step materializes its output, so later steps do not need its shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # The JVM and the Python worker each buffer a batch or two, and tasks process smaller slices.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Open a :func:`temporary_tables` scope that also cleans up shuffle files after each step."""
    with temporary_tables(spark) as persist, default_settings(spark, LOW_DISK_CONF):
        yield persist
