"""Sample a subset of a store while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.draws import RandomDraws
from cartmill.operators.frames import union_all
from cartmill.operators.joins import join_parent
from cartmill.plans.samples.rows import DEFAULT_SEED
from cartmill.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHIPMENTS,
    Table,
)
from cartmill.session import map_concurrently
from cartmill.sources.shop import Shop, Source, create_empty_shop, open_shop

# Maps each child table to the parent whose sampled rows determine which child rows are copied.
PARENT_TABLES = {
    ORDERS: CUSTOMERS,
    REVIEWS: CUSTOMERS,
    ORDER_ITEMS: ORDERS,
    SHIPMENTS: ORDERS,
}


def sample_store(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    share: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a new store containing a random fraction of the customers and their related rows.

    Related rows are their orders and reviews, those orders' line items and shipments, and all
    referenced products. Returns the sample's row counts per customer.
    """
    source_shop = open_shop(spark, source)
    sample_shop = create_empty_shop(spark, store_dir)
    store = sample_shop.store

    def copy_child_rows(table: Table) -> None:
        parent_ids_df = sample_shop.ids(PARENT_TABLES[table])
        join_key = PARENT_TABLES[table].id_column
        child_df = join_parent(
            source_shop.read(table),
            parent_ids_df,
            join_key,
            "left_semi",
            spread_by=table.key[-1],
        )
        store.replace(table.name, child_df.select(*table.columns))

    is_sampled = RandomDraws(seed, "customer_id").chance("sample", share)
    store.replace(CUSTOMERS.name, source_shop.customers.filter(is_sampled))
    map_concurrently(spark, copy_child_rows, [ORDERS, REVIEWS])
    map_concurrently(spark, copy_child_rows, [ORDER_ITEMS, SHIPMENTS])
    product_ids_df = union_all(
        df.select("product_id") for df in (sample_shop.order_items, sample_shop.reviews)
    )
    store.replace(
        PRODUCTS.name,
        source_shop.products.join(product_ids_df.distinct(), "product_id", "left_semi"),
    )
    store.commit()
    return _count_customer_activity(sample_shop)


def _count_customer_activity(shop: Shop) -> DataFrame:
    def count_by(df: DataFrame, key: str, alias: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(alias))

    order_stats_df = (
        shop.orders.join(
            count_by(shop.order_items, "order_id", "lines"), "order_id", "left"
        )
        .join(count_by(shop.shipments, "order_id", "parcels"), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            F.sum("parcels").alias("shipment_count"),
        )
    )
    return (
        shop.ids(CUSTOMERS)
        .join(order_stats_df, "customer_id", "left")
        .join(
            count_by(shop.reviews, "customer_id", "review_count"), "customer_id", "left"
        )
        .fillna(0)
    )
