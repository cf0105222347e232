"""Store inspection queries: row counts, entity ids, order lookups and ad hoc SQL."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.literals import create_literal_df
from cartmill.operators.frames import union_all
from cartmill.schema import (
    CUSTOMERS,
    INCOMING_SHIPMENTS,
    ORDERS,
    PRODUCTS,
    STORE_TABLES,
    Table,
)
from cartmill.session import map_concurrently
from cartmill.sources.shop import Shop, Source, open_shop, register_views

log = logging.getLogger(__name__)

# Id lists up to this length are pushed down as a scan filter; longer lists use a semi join.
MAX_FILTER_IDS = 1000


def count_table_rows(shop: Shop) -> dict[Table, int]:
    return map_concurrently(
        shop.spark, lambda table: shop.read(table).count(), STORE_TABLES
    )


def build_load_report(shop: Shop, **metrics: Mapping[Table, int | None]) -> DataFrame:
    """Return one row per table with its load metrics and stored row count (``rows_after``)."""
    return union_all(
        shop.read(table).agg(
            F.lit(table.name).alias("table_name"),
            *(
                F.lit(values[table]).cast("long").alias(name)
                for name, values in metrics.items()
            ),
            F.count("*").alias("rows_after"),
        )
        for table in STORE_TABLES
    )


def table_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each of the six tables, or null for an unreadable table."""
    shop = open_shop(spark, source)

    def try_count(table: Table) -> int | None:
        try:
            return shop.read(table).count()
        except (PySparkException, Py4JJavaError) as error:
            log.warning("%s cannot be read: %s", table.name, error)
            return None

    counts = [
        (table.name, n)
        for table, n in map_concurrently(spark, try_count, STORE_TABLES).items()
    ]
    return create_literal_df(spark, counts, "table_name string, row_count bigint")


def collect_entity_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return all customer, product and order ids. Only the orders table may be empty."""
    shop = open_shop(spark, source)
    shop.require_rows(CUSTOMERS, PRODUCTS)
    return union_all(
        shop.read(table).select(
            F.lit(table.short_name).alias("entity"),
            F.col(table.id_column).alias("entity_id"),
        )
        for table in (CUSTOMERS, PRODUCTS, ORDERS)
    )


def orders_info(
    spark: SparkSession, source: Source, *, order_ids: Sequence[int] | DataFrame = ()
) -> DataFrame:
    """Return the date and status of the given orders, or of all orders if no ids are given.

    ``order_ids`` is a Python list or a DataFrame of any size with an ``order_id`` column.
    """
    orders = open_shop(spark, source).orders.select("order_id", "order_date", "status")
    if not isinstance(order_ids, DataFrame):
        if len(order_ids) <= MAX_FILTER_IDS:
            return (
                orders.filter(F.col("order_id").isin(*order_ids))
                if order_ids
                else orders
            )
        order_ids = create_literal_df(
            spark, [(value,) for value in order_ids], "order_id bigint"
        )
    ids_df = order_ids.select("order_id").dropna()
    return (
        orders
        if ids_df.isEmpty()
        else orders.join(ids_df.distinct(), "order_id", "left_semi")
    )


def orders_info_by_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date and status of orders referenced by incoming shipments, or all if none are."""
    shop = open_shop(spark, source)
    return orders_info(spark, shop, order_ids=shop.read(INCOMING_SHIPMENTS))


def run_sql(spark: SparkSession, source: Source, *, query: str) -> DataFrame:
    """Run a Spark SQL query against the shop views (``customers``, ``order_items``, etc.)."""
    register_views(spark, source)
    return spark.sql(query)
