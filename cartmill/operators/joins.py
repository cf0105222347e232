"""Skew-resistant many-to-one joins.

Keys such as the guest account or a best-selling product hold a large share of the rows. Adaptive
query execution (AQE) splits skewed partitions only in some plans, and not if either side was just
aggregated on the join key, so these joins do not rely on it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.operators.frames import (
    cached,
    estimate_bytes,
    is_large,
    partition_by,
    get_partition_count,
)
from cartmill.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# Hot key detection samples this many bytes per shuffle partition, and at least this fraction.
SAMPLE_BYTES = 4 << 10
MIN_SAMPLE_FRACTION = 0.001

# Keys with fewer occurrences in the sample are treated as sampling noise.
MIN_SAMPLE_OCCURRENCES = 10

# Salt buckets are sized so that this many of them fill an average partition.
SALTS_PER_PARTITION = 16

# Minimum size ratio of parent to batch keys at which pre-filtering the parent is worthwhile.
MIN_FILTER_GAIN = 8

# Maximum stored parent size per task for a shuffle hash join, since hash tables cannot spill.
MAX_HASHED_BYTES = 2 << 20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes, negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    return estimate_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


@dataclass(frozen=True)
class HotKeys:
    """Keys that would skew a shuffle partition, with helpers for salting them.

    ``salts`` maps each hot key to its number of salt buckets. Keys are stored as hashes, which
    handles null and composite keys uniformly. ``row_count`` is the estimated total across all keys.
    """

    columns: Sequence[str]
    salts: Mapping[int, int]
    row_count: int

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Sample the rows to detect keys that each fill at least half of an average partition."""
        return cls.of_each(rows, [columns])[0]

    @classmethod
    def of_each(
        cls, rows: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list[HotKeys]:
        """Detect hot keys for several sets of key columns in a single pass."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        names = [f"key_{index}" for index in range(len(key_sets))]
        keys = rows.select(*(F.xxhash64(*columns) for columns in key_sets)).toDF(*names)
        target_bytes = len(key_sets) * num_partitions * SAMPLE_BYTES
        fraction = min(
            max(MIN_SAMPLE_FRACTION, target_bytes / max(estimate_bytes(keys), 1)), 1.0
        )
        sample = keys.sample(fraction, seed=0).groupingSets(
            [[name] for name in names], *names
        )
        with cached(sample.count()) as counts:
            sample_size = (counts.agg(F.sum("count")).first()[0] or 0) / len(key_sets)
            row_count = round(sample_size / fraction)
            per_partition = sample_size / get_partition_count(
                rows.sparkSession, row_count
            )
            # Safe to collect: each key set has at most twice as many hot keys as partitions.
            hot_counts = counts.filter(
                F.col("count") >= max(MIN_SAMPLE_OCCURRENCES, per_partition / 2)
            ).collect()
        salts: list[dict[int, int]] = [{} for _ in key_sets]
        for *hashes, count in hot_counts:
            index, key = next(
                (i, key) for i, key in enumerate(hashes) if key is not None
            )
            salts[index][key] = math.ceil(SALTS_PER_PARTITION * count / per_partition)
        return [cls(*args, row_count) for args in zip(key_sets, salts, strict=True)]

    @property
    def is_hot(self) -> Column:
        if not self.salts:
            return F.lit(False)
        hashes = ", ".join(f"{key}L" for key in self.salts)
        return F.expr(f"xxhash64({', '.join(self.columns)}) IN ({hashes})")

    @property
    def join_columns(self) -> list[str]:
        return [*self.columns, SALT_COLUMN] if self.salts else list(self.columns)

    def spread(self, rows: DataFrame, by: str) -> DataFrame:
        """Salt the rows of each hot key using a hash of the ``by`` column."""
        if not self.salts:
            return rows
        return rows.withColumn(
            SALT_COLUMN, F.pmod(F.xxhash64(by), self._salt_count()).cast("int")
        )

    def replicate(self, parent: DataFrame) -> DataFrame:
        """Replicate the parent rows of each hot key once per salt value."""
        if not self.salts:
            return parent
        return parent.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salt_count() - 1))
        )

    def _salt_count(self) -> Column:
        entries = ", ".join(f"{key}L, {count}" for key, count in self.salts.items())
        counts = F.expr(f"map({entries})")
        return F.when(self.is_hot, counts[F.xxhash64(*self.columns)]).otherwise(1)


def join_parent(
    rows: DataFrame,
    parent: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
    hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join ``rows`` to a parent table with one row, or a bounded number of rows, per key.

    The parent is broadcast if it fits the broadcast threshold. If only the keys of ``rows`` fit,
    they pre-filter the parent scan, so a small batch never shuffles a large table. Otherwise hot
    keys are detected and only those are salted, which avoids replicating the whole parent.
    The partition count then scales with the row count to bound task size. If each parent partition
    is also small, a shuffle hash join is used to avoid sorting.

    Args:
        on: join key columns, with the same names and types on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: a column that varies within a key. Salts are derived from it deterministically,
            so a retried task sends each row to the same partition.
        keys_like: a DataFrame that has all keys of ``rows`` with a similar distribution but is
            cheaper to read, such as the scan upstream of ``rows``.
        hot_keys: supplies the hot keys lazily, so several joins can share one detection pass.
    """
    columns = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(parent):
        return rows.join(F.broadcast(parent), columns, how)
    if rows.select(*columns).dtypes != parent.select(*columns).dtypes:
        raise TypeError(
            f"the join columns {columns} must have the same types on both sides"
        )
    keys = (rows if keys_like is None else keys_like).select(*columns)
    if fits_broadcast(keys):
        if estimate_bytes(parent) > MIN_FILTER_GAIN * estimate_bytes(keys):
            parent = parent.join(keys.distinct(), columns, "left_semi")
        return rows.join(parent, columns, how)
    skew = hot_keys() if hot_keys else HotKeys.of(keys, columns)
    rows = skew.spread(rows, spread_by)
    parent = skew.replicate(parent)
    if not is_large(skew.row_count):
        return rows.join(parent, skew.join_columns, how).drop(SALT_COLUMN)
    return _join_large(rows, parent, skew.join_columns, how, skew.row_count).drop(
        SALT_COLUMN
    )


def _join_large(
    rows: DataFrame, parent: DataFrame, join_keys: list[str], how: str, row_count: int
) -> DataFrame:
    """Join in partitions of bounded size, reading each parent partition once.

    Spark pushes semi and anti joins below the shuffle and into every branch of a union, so a task
    builds one hash table per branch. A left join is not pushed down, so it is used with a filter.
    """
    partition_bytes = estimate_bytes(parent) // get_partition_count(
        rows.sparkSession, row_count
    )
    rows, parent = (partition_by(side, join_keys, row_count) for side in (rows, parent))
    predicate = {"left_semi": F.isnotnull, "left_anti": F.isnull}.get(how)
    if predicate:
        parent = (
            parent.select(*join_keys).distinct().withColumn("_has_parent", F.lit(True))
        )
    if partition_bytes <= MAX_HASHED_BYTES:
        parent = parent.hint("shuffle_hash")
    if predicate:
        return (
            rows.join(parent, join_keys, "left")
            .filter(predicate("_has_parent"))
            .drop("_has_parent")
        )
    return rows.join(parent, join_keys, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on grouping columns using null-safe equality."""
    aliases = {column: f"_right_{column}" for column in on}
    conditions = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_to_batch_range(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter history to the batch's min/max range. Prunes most rows if ids increase over time."""
    low, high = batch.agg(F.min(column), F.max(column)).first()
    return history.filter(F.col(column).between(F.lit(low), F.lit(high)))
