"""Streaming jobs that track shipment status and flag orders that miss the shipping SLA."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.dates import timestamp_literal, add_days
from cartmill.functions.rules import to_stored_value
from cartmill.functions.text import is_status_in
from cartmill.operators.frames import materialize, temporary_tables
from cartmill.operators.joins import join_parent, filter_to_batch_range
from cartmill.operators.screening import is_valid, validate_rows
from cartmill.plans.loading.admission import quarantine
from cartmill.schema import INCOMING_SHIPMENTS, ORDERS, SHIPMENTS
from cartmill.session import run_concurrently
from cartmill.sources.shop import Source
from cartmill.sources.store import Store
from cartmill.streaming.runner import StreamJob

SHIPPING_SLA_DAYS = 3


def stream_shipment_status(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain the shipment notice count and the latest notice, by ``entry_id``, for each order.

    Notices that fail validation are quarantined once in ``rejected_shipment_notices``.
    """
    store = Store(spark, out_dir)
    table = "shipment_tracking"
    store.declare(
        table,
        "order_id bigint, notice_count bigint, entry_id bigint, shipped_date timestamp_ntz,"
        " delivery_date timestamp_ntz, shipping_method string, status string",
    )
    job = StreamJob(spark, table, source, store, every)
    feed = INCOMING_SHIPMENTS

    def process_batch(batch: DataFrame) -> None:
        current_state = store.read(table)
        entries = job.new_entries(batch)
        validated = validate_rows(entries, feed, job.shop.parent_ids(feed))
        notices = validated.filter(is_valid()).withColumns(
            {"notice_count": F.lit(1), "status": to_stored_value(feed["status"])}
        )
        details = F.struct(*current_state.drop("order_id", "notice_count").columns)
        updates = (
            current_state.join(
                entries.select("order_id").distinct(), "order_id", "left_semi"
            )
            .unionByName(notices.select(*current_state.columns))
            .groupBy("order_id")
            .agg(
                F.sum("notice_count").alias("notice_count"),
                F.max_by(details, "entry_id").alias("latest"),
            )
            .select("order_id", "notice_count", "latest.*")
        )
        run_concurrently(
            spark,
            lambda: store.upsert(table, updates, ["order_id"]),
            lambda: quarantine(
                store, "rejected_shipment_notices", validated.filter(~is_valid())
            ),
        )

    job.run([feed], process_batch)
    return store.read(table)


def _get_on_time_order_ids(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the IDs of orders with a shipment between the order date and the deadline."""
    joined = join_parent(shipments, orders, "order_id", spread_by="shipment_id")
    on_time = joined.filter(
        F.col("shipped_date").between(F.col("order_date"), F.col("deadline"))
    )
    return on_time.select("order_id").distinct()


def stream_unshipped_orders(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: datetime = datetime(2026, 1, 1),
    every: str | None = None,
) -> DataFrame:
    """Flag dated, uncancelled orders that have missed the three-day shipping SLA by ``as_of``.

    Either stream may arrive arbitrarily late. New orders are joined against the full shipment
    history, and new shipments against the orders that are still unmatched. Orders with a future
    deadline stay in ``orders_not_yet_due`` until a run with a later ``as_of`` flags them.
    """
    store = Store(spark, out_dir)
    overdue_table = "unshipped_orders"
    pending_table = "orders_not_yet_due"
    schema = "order_id long, customer_id long, order_date timestamp_ntz, deadline timestamp_ntz"
    store.declare(overdue_table, schema)
    store.declare(pending_table, schema)
    job = StreamJob(spark, overdue_table, source, store, every)
    history_table = f"{overdue_table}_parcels"
    is_due = F.col("deadline") <= timestamp_literal(as_of)

    def append_by_deadline(orders: DataFrame) -> None:
        store.append_any(overdue_table, orders.filter(is_due))
        store.append_any(pending_table, orders.filter(~is_due))

    def process_batch(orders: DataFrame, shipments: DataFrame) -> None:
        new_shipments = shipments.select(
            "order_id", "shipment_id", "shipped_date"
        ).dropna()
        new_shipments = store.append(history_table, new_shipments)
        for table in (overdue_table, pending_table):
            store.delete(
                table,
                materialize(
                    _get_on_time_order_ids(store.read(table), new_shipments), "cleared"
                ),
            )
        deadline = add_days(F.col("order_date"), SHIPPING_SLA_DAYS).alias("deadline")
        orders = orders.filter(
            F.isnotnull("order_date") & ~is_status_in("cancelled").eqNullSafe(True)
        )
        orders = orders.select("order_id", "customer_id", "order_date", deadline)
        on_time_ids = _get_on_time_order_ids(
            orders, filter_to_batch_range(store.read(history_table), orders, "order_id")
        )
        append_by_deadline(
            materialize(orders.join(on_time_ids, "order_id", "left_anti"), "open")
        )

    if store.progress.setdefault(f"{overdue_table}_as_of", str(as_of)) != str(as_of):
        open_orders = store.read(overdue_table).union(store.read(pending_table))
        store.drop(overdue_table)
        store.drop(pending_table)
        with temporary_tables(spark):
            append_by_deadline(open_orders)
        store.progress[f"{overdue_table}_as_of"] = str(as_of)
        store.commit()
    job.run([ORDERS, SHIPMENTS], process_batch)
    return store.read(overdue_table)
