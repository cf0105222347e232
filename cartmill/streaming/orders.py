"""Streaming jobs for order ingestion and repeat customer detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.operators.frames import union_all
from cartmill.operators.ordering import top_n_per_group
from cartmill.plans.loading.admission import FeedLoader
from cartmill.schema import CUSTOMERS, INCOMING_ORDERS, ORDERS
from cartmill.sources.shop import Source, open_writable_shop
from cartmill.sources.store import Store
from cartmill.streaming.runner import StreamJob

# The columns that hold the id and the date of a customer's first and second order.
FIRST_TWO_ORDER_COLUMNS = {
    1: ("first_order_id", "first_order_date"),
    2: ("second_order_id", "repeat_since"),
}


def stream_order_intake(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Validate, assign ids to and append incoming orders exactly once. Return all accepted orders.

    Resent rows are deduplicated against the store's record of processed entries, so an entry
    already ingested by a batch load is not ingested again by the stream, and vice versa.
    """
    shop = open_writable_shop(spark, source, store_dir)
    loader = FeedLoader(shop, ORDERS)
    job = StreamJob(spark, "order_intake", source, shop.store, every)
    job.run([INCOMING_ORDERS], loader.admit)
    return loader.accepted.drop("received_at")


def _get_first_two_orders(orders: DataFrame) -> DataFrame:
    order_by = [F.asc_nulls_last("order_date"), "order_id"]
    columns = (
        F.max(F.when(F.col("place") == rank, F.col(column))).alias(name)
        for rank, names in FIRST_TWO_ORDER_COLUMNS.items()
        for column, name in zip(("order_id", "order_date"), names, strict=True)
    )
    return (
        top_n_per_group(orders, ["customer_id"], order_by, 2)
        .groupBy("customer_id")
        .agg(*columns)
    )


def stream_repeat_customers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Track each stored customer's first two orders to find when they became a repeat customer.

    Orders are sorted by date, nulls last, so a late-arriving order can change the result.
    Results are written to ``live_repeat_customers``. The state table ``customer_first_orders`` has
    one small row per customer, regardless of their order count.
    """
    sink = Store(spark, out_dir)
    table = "live_repeat_customers"
    state_table = "customer_first_orders"
    ddl = (
        "customer_id bigint, orders_count bigint, first_order_id bigint, second_order_id bigint,"
        " repeat_since timestamp_ntz"
    )
    sink.declare(table, ddl)
    sink.declare(state_table, f"{ddl}, first_order_date timestamp_ntz")
    job = StreamJob(spark, table, source, sink, every)

    def merge_batch(batch_df: DataFrame) -> None:
        orders = batch_df.select("customer_id", "order_id", "order_date")
        batch_counts = orders.groupBy("customer_id").agg(F.count("*").alias("arrived"))
        previous_state = sink.read(state_table).join(
            batch_counts, "customer_id", "left_semi"
        )
        matched_counts = batch_counts.join(job.shop.ids(CUSTOMERS), "customer_id")
        affected_df = matched_counts.join(previous_state, "customer_id", "left")
        previous_orders = union_all(
            affected_df.select("customer_id", *columns).toDF(*orders.columns)
            for columns in FIRST_TWO_ORDER_COLUMNS.values()
        )
        first_orders = _get_first_two_orders(
            orders.unionByName(previous_orders.dropna(subset="order_id"))
        )
        orders_count = (F.zeroifnull("orders_count") + F.col("arrived")).alias(
            "orders_count"
        )
        updates_df = affected_df.select("customer_id", orders_count).join(
            first_orders, "customer_id"
        )
        upserted_df = sink.upsert(state_table, updates_df, ["customer_id"])
        sink.upsert(
            table, upserted_df.filter(F.col("orders_count") > 1), ["customer_id"]
        )

    job.run([ORDERS], merge_batch)
    return sink.read(table)
