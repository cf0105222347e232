"""Column profiling statistics for detecting data drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.operators.frames import union_all
from cartmill.schema import STORE_TABLES, TEXT, Field, Table
from cartmill.sources.shop import Source, open_shop


def _column_stats(field: Field) -> Column:
    is_text = field.type == TEXT
    length_or_value = F.length(field.name) if is_text else F.col(field.name)
    is_padded = F.trim(field.name) != F.col(field.name) if is_text else F.lit(False)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(field.name)).alias("null_count"),
        F.count_if(is_padded).alias("padded_count"),
        F.min(length_or_value).cast(TEXT).alias("smallest"),
        F.max(length_or_value).cast(TEXT).alias("largest"),
    )


def profile_columns(
    spark: SparkSession, source: Source, *, tables: Sequence[Table] = STORE_TABLES
) -> DataFrame:
    """Compute each column's null count, untrimmed string count and min/max in one scan per table.

    String columns report min/max length, so the profile exposes no personal data.
    """
    shop = open_shop(spark, source)
    return union_all(
        shop.read(table)
        .agg(F.array(*map(_column_stats, table.fields)).alias("columns"))
        .select(F.lit(table.name).alias("table_name"), F.inline("columns"))
        for table in tables
    )
