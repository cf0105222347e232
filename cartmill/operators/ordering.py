"""Row numbers, running totals, exact quantiles and top-k over groups of any size.

A plain window processes a whole group, or the whole table, in one task. These operators instead
sort the rows into evenly sized range partitions. Each partition is processed independently and
needs only a one-row summary of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartmill.functions.literals import array_literal
from cartmill.operators.frames import materialize
from cartmill.operators.joins import join_null_safe

_PARTITION_COLUMN = "_slice"
_POSITION_COLUMN = "_position"


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add a partition id and a consecutive position within each partition.

    Range boundaries are sampled, so the result is materialized: all downstream steps and their
    retries must see the same partitions.
    """
    index_columns = {
        _PARTITION_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(index_columns), "slices")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, *, first: int = 1
) -> NumberedRows:
    """Add consecutive row numbers in the given order, which must have no ties."""
    sorted_df = _sort_into_partitions(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy(_PARTITION_COLUMN)
        .agg(F.min(_POSITION_COLUMN), F.count("*"))
        .collect()
    )
    offsets = [0] * (
        partition_stats[-1][_PARTITION_COLUMN] + 1 if partition_stats else 0
    )
    total_rows = 0
    for partition_id, start, row_count in partition_stats:
        offsets[partition_id] = first + total_rows - start
        total_rows += row_count
    row_number = F.col(_POSITION_COLUMN) + F.get(
        array_literal(offsets, "long"), F.col(_PARTITION_COLUMN)
    )
    return NumberedRows(
        sorted_df.withColumn(name, row_number).drop(
            _PARTITION_COLUMN, _POSITION_COLUMN
        ),
        total_rows,
    )


def add_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window aggregates over ordered groups of any size.

    Args:
        group_by: grouping columns; if empty, the whole table is one group.
        order_by: sort order within a group, which must have no ties.
        sums: running sum columns to add, including the current row. Values must be non-null.
        maxima: running maximum columns to add, including the current row.
        totals: group total columns to add. Values must be non-null.
        previous: lag columns to add, null for the first row of a group.
    """
    sums, maxima, totals, previous = (
        exprs or {} for exprs in (sums, maxima, totals, previous)
    )
    sorted_df = _sort_into_partitions(df, [*group_by, *order_by])
    local_keys = [_PARTITION_COLUMN, *group_by]

    partial_aggs = sorted_df.groupBy(*local_keys).agg(
        *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
        *(
            F.max_by(value, _POSITION_COLUMN).alias(name)
            for name, value in previous.items()
        ),
    )
    group_window = Window.partitionBy(*group_by).orderBy(_PARTITION_COLUMN)
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_struct = F.struct(
        *(F.sum(name).over(preceding_partitions).alias(name) for name in sums),
        *(F.max(name).over(preceding_partitions).alias(name) for name in maxima),
        *(F.sum(name).over(all_partitions).alias(name) for name in totals),
        *(F.lag(name).over(group_window).alias(name) for name in previous),
    )
    # Only groups that span a partition boundary need carry-over state: at most two per partition.
    carry_df = (
        partial_aggs.select(
            *local_keys,
            carry_struct.alias("_carry"),
            F.count("*").over(all_partitions).alias("_n"),
        )
        .filter(F.col("_n") > 1)
        .drop("_n")
    )

    local_window = Window.partitionBy(*local_keys).orderBy(_POSITION_COLUMN)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = F.col("_carry")
    results = {}
    for name, value in sums.items():
        results[name] = F.sum(value).over(running_frame) + F.coalesce(
            carry[name], F.lit(0)
        )
    for name, value in maxima.items():
        results[name] = F.greatest(F.max(value).over(running_frame), carry[name])
    for name, value in totals.items():
        results[name] = F.coalesce(carry[name], F.sum(value).over(full_frame))
    for name, value in previous.items():
        is_first_row = F.row_number().over(local_window) == 1
        results[name] = F.when(is_first_row, carry[name]).otherwise(
            F.lag(value).over(local_window)
        )
    return (
        join_null_safe(sorted_df, F.broadcast(carry_df), local_keys, "left")
        .withColumns(results)
        .drop(_PARTITION_COLUMN, _POSITION_COLUMN, "_carry")
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    probabilities: Mapping[str, Fraction],
    count_as: str | None = None,
) -> DataFrame:
    """Return, per group and probability p, the smallest value whose cumulative fraction reaches p.

    Unlike Spark's ``percentile``, this does not collect all values of a group in one buffer. Equal
    values are aggregated before sorting, and nulls are ignored. ``count_as`` names an optional
    output column for the number of values.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(*group_by, column).count()
    cumulative_counts = add_running_aggregates(
        counts,
        group_by,
        [column],
        sums={"up_to": F.col("count")},
        totals={"size": F.col("count")},
    )

    def quantile(p: Fraction) -> Column:
        reaches_quantile = F.col("up_to") * p.denominator >= F.col("size") * p.numerator
        return F.min(F.when(reaches_quantile, F.col(column)))

    count_exprs = [F.max("size").alias(count_as)] if count_as else []
    quantile_exprs = (quantile(p).alias(name) for name, p in probabilities.items())
    return cumulative_counts.groupBy(*group_by).agg(*count_exprs, *quantile_exprs)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies a limit on ``row_number`` in every task before the shuffle (``WindowGroupLimit``,
    for limits up to 1000), so even a very large group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
