"""Convert small Python collections to Spark literals without a JVM call per element."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array expression that the optimizer constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings, such as a job summary.

    Evaluating it does not require Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    single_row_df = spark.range(0, 1, numPartitions=1)
    return single_row_df.select(
        F.inline(array_literal(records, struct_type.simpleString()))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return create_literal_df(spark, [], schema.simpleString()).limit(0)
