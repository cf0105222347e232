"""Aggregation on high-cardinality keys, such as grouping order lines by order.

Spark first runs a partial aggregation in each scan task. With such keys, this barely reduces the
data and builds a hash table of the task's entire input. Here only hot keys are pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from cartmill.operators.frames import partition_by
from cartmill.operators.joins import HotKeys, fits_broadcast


def aggregate_by(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, tuple[Callable[[str], Column], Column]],
    *,
    keys_like: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate in bounded-size partitions. A later join or window on ``keys`` reuses the shuffle.

    Args:
        measures: maps each output column to an aggregate function and its input expression. The
            function must be able to merge its own partial results, as ``sum`` and ``bit_or`` can.
        keys_like: one or more of the key columns, from a table with a similar row count that is
            cheap to read, such as the scan that ``df`` was joined from.
        within: additional grouping columns, with low cardinality per key.
    """
    group_columns = [*keys, *within]
    inputs = df.select(
        *group_columns, *(expr.alias(name) for name, (_, expr) in measures.items())
    )
    agg_exprs = [agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*group_columns).agg(*agg_exprs)

    return merge_by(inputs, keys, aggregate, keys_like=keys_like)


def merge_by(
    df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    *,
    keys_like: DataFrame,
) -> DataFrame:
    """Aggregate like :func:`aggregate_by`, using any ``merge_fn`` that can merge its own output."""
    if fits_broadcast(keys_like):
        return merge_fn(df)
    hot_keys = HotKeys.of(keys_like, keys_like.columns)
    if hot_keys.salts:
        df = df.filter(~hot_keys.is_hot).unionByName(
            merge_fn(df.filter(hot_keys.is_hot))
        )
    return merge_fn(partition_by(df, keys, hot_keys.row_count))
