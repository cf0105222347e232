"""Jobs that append incoming batches to the store.

Resent rows are deduplicated. Accepted entries get defaults and consecutive ids, in ``entry_id``
order, after the largest stored id. Rejected entries go to ``rejected_<feed>`` with their reasons.
Jobs are idempotent: a rerun adds nothing and returns the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill import schema
from cartmill.errors import IntegrityError
from cartmill.plans.inventory import build_load_report, count_table_rows
from cartmill.plans.loading.admission import FeedLoader, LoadCounts
from cartmill.schema import FEED_BY_TABLE, ORDER_ITEMS, STORE_TABLES, Table
from cartmill.session import map_concurrently
from cartmill.sources.shop import Shop, Source, open_shop, open_writable_shop


def _append(
    spark: SparkSession, source: Source, store_dir: str | None, *tables: Table
) -> DataFrame:
    """Load the tables' feeds in one commit and return the last table's accepted entries."""
    feeds = open_shop(spark, source)
    shop = open_writable_shop(spark, feeds, store_dir)
    batches = {table: feeds.read_checked(FEED_BY_TABLE[table]) for table in tables}
    last_loader = FeedLoader(shop, tables[-1])
    is_first_batch = last_loader.is_new
    load_counts = [
        FeedLoader(shop, table).admit(batch) for table, batch in batches.items()
    ]
    if any(counts != LoadCounts() for counts in load_counts):
        shop.store.commit()
    accepted_df = last_loader.accepted.drop("order_entry_id", "received_at")
    if is_first_batch:
        return accepted_df
    return accepted_df.join(
        batches[last_loader.table].select("entry_id").distinct(),
        "entry_id",
        "left_semi",
    )


def append_customers(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Append new customers, rejecting emails that are already stored or used by an earlier entry."""
    return _append(spark, source, store_dir, schema.CUSTOMERS)


def append_products(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Append new products with their prices rounded to cents. Corrections are skipped."""
    return _append(spark, source, store_dir, schema.PRODUCTS)


def append_orders(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Append new orders from existing customers and return them with their assigned ids."""
    return _append(spark, source, store_dir, schema.ORDERS)


def append_order_items(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Append new orders, then their line items using the assigned order ids. Return the line items.

    Valid line items are deduplicated by order and product, keeping the first. Rejecting a line item
    does not reject its order.
    """
    return _append(spark, source, store_dir, schema.ORDERS, ORDER_ITEMS)


def append_reviews(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Append reviews of existing products by existing customers. No purchase is required."""
    return _append(spark, source, store_dir, schema.REVIEWS)


def append_shipments(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Append carrier notices for existing orders as shipments."""
    return _append(spark, source, store_dir, schema.SHIPMENTS)


def ingest_batch(shop: Shop, feeds: Shop) -> dict[Table, LoadCounts]:
    """Ingest every feed present in the batch. The caller must commit."""
    tables = [table for table in STORE_TABLES if feeds.has(FEED_BY_TABLE[table])]
    parents = {table: shop.parent_ids(FEED_BY_TABLE[table]) for table in tables}

    def load_table(table: Table) -> LoadCounts:
        return FeedLoader(shop, table).admit(
            feeds.read_checked(FEED_BY_TABLE[table]), parents[table]
        )

    load_counts = dict.fromkeys(STORE_TABLES, LoadCounts())
    load_counts |= map_concurrently(
        shop.spark, load_table, [table for table in tables if table != ORDER_ITEMS]
    )
    if ORDER_ITEMS in tables:
        load_counts[ORDER_ITEMS] = load_table(ORDER_ITEMS)
    return load_counts


def load_batch(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Append all feeds of a batch in one commit and return a per-table load report.

    Foreign keys may reference only rows stored before the batch, except that line items reference
    the batch's orders. With ``strict``, any rejected entry fails the load.
    """
    feeds = open_shop(spark, source).require_feeds()
    shop = open_writable_shop(spark, feeds, store_dir)
    rows_before = count_table_rows(shop)
    load_counts = ingest_batch(shop, feeds)
    rejected = {
        FEED_BY_TABLE[table].name: counts.rejected
        for table, counts in load_counts.items()
        if counts.rejected
    }
    if strict and rejected:
        raise IntegrityError(
            f"nothing was loaded, because entries were rejected: {rejected}"
        )
    if any(counts != LoadCounts() for counts in load_counts.values()):
        shop.store.commit()
    return build_load_report(
        shop,
        rows_before=rows_before,
        rows_added={table: counts.added for table, counts in load_counts.items()},
        rows_rejected={table: counts.rejected for table, counts in load_counts.items()},
    )
