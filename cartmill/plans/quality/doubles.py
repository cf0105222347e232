"""Detect duplicate records with different ids, which key constraints cannot prevent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.operators.frames import materialize, union_all
from cartmill.operators.joins import join_parent
from cartmill.schema import ORDERS, REVIEWS, SHIPMENTS, Table
from cartmill.session import map_concurrently
from cartmill.sources.shop import Source, open_shop

# Rows that match on these columns represent the same event. The date column must come first.
DUPLICATE_EVENT_KEYS = {
    ORDERS: ["order_date", "customer_id"],
    REVIEWS: ["review_date", "customer_id", "product_id"],
    SHIPMENTS: ["shipped_date", "order_id", "shipping_method"],
}


def check_double_entries(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[Table] = tuple(DUPLICATE_EVENT_KEYS),
) -> DataFrame:
    """Find duplicate orders, reviews and shipments.

    Reports count every id, so duplicates inflate them. Returns each duplicate's ``row_id`` with
    ``first_id``, the event's lowest id, and ``copies``, the event's row count.

    Comparisons are null-safe. Undated reviews and shipments must match on every column but the id.
    Undated orders are excluded because customer and status alone cannot identify a duplicate.
    """
    shop = open_shop(spark, source)

    def find_duplicates(table: Table) -> DataFrame:
        is_undated = F.isnull(DUPLICATE_EVENT_KEYS[table][0])
        details = F.when(is_undated, F.struct(*(field.name for field in table.payload)))
        event_key = F.struct(
            *DUPLICATE_EVENT_KEYS[table], details.alias("details")
        ).alias("event")
        df = shop.read(table).filter(~is_undated | F.lit(table != ORDERS))
        df = df.select(F.col(table.id_column).alias("row_id"), event_key)
        duplicate_events = (
            df.groupBy("event")
            .agg(F.min("row_id").alias("first_id"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        return (
            join_parent(
                df, materialize(duplicate_events, "events"), "event", spread_by="row_id"
            )
            .filter(F.col("row_id") != F.col("first_id"))
            .select(
                F.lit(table.name).alias("table_name"), "row_id", "first_id", "copies"
            )
        )

    return union_all(map_concurrently(spark, find_duplicates, tables).values())
