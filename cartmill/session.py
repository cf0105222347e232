"""Helpers for Spark sessions, scratch directories and running independent jobs concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache, partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cartmill.errors import MissingSettingError

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings only affect performance; job results are the same without them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TUNING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying tuning defaults for settings the user has not set.

    Omit ``master`` when running under ``spark-submit``.
    """
    builder = SparkSession.builder.appName("cartmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_conf_defaults(spark, TUNING_SETTINGS)
    return spark


def _apply_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given Spark settings, without overriding any that are already set."""
    applied_keys = _apply_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def is_single_machine(spark: SparkSession) -> bool:
    return is_local_mode(spark) or spark.sparkContext.master.startswith(
        "local-cluster["
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the single-machine fallback for the shared directory, removed when Python exits."""
    return tempfile.TemporaryDirectory(prefix="cartmill-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return cartmill's directory on storage that all executors share and that survives their loss."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_single_machine(spark):
            raise MissingSettingError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        base_dir = f"file:{_get_local_temp_dir().name}"
    return f"{base_dir.rstrip('/')}/cartmill"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run a small number of independent steps concurrently and return their results in order.

    Table sizes vary widely, so processing them sequentially would leave most executors idle.
    """
    with in_order(spark, steps, at_once=max(len(steps), 1)) as results:
        return list(results)


@contextmanager
def in_order(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], at_once: int
) -> Iterator[Iterator[Result]]:
    """Run up to ``at_once`` steps concurrently and yield a lazy iterator over their results.

    Results are in submission order. Steps that have not started when the block exits are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=at_once)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to a few items, such as the six tables, using :func:`run_concurrently`."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(func, item) for item in items)),
            strict=True,
        )
    )
