"""Jobs that append sample data to a store. Generated rows satisfy all declared constraints."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.errors import EmptyTable
from cartmill.functions.literals import create_empty_df, create_literal_df
from cartmill.functions.text import is_status_in
from cartmill.operators.frames import temporary_tables
from cartmill.operators.ordering import number_rows
from cartmill.plans.inventory import build_load_report, count_table_rows
from cartmill.plans.samples.rows import (
    DEFAULT_AS_OF,
    DEFAULT_SEED,
    IdPool,
    SampleGenerator,
)
from cartmill.plans.samples.vocabulary import MAIL_DOMAINS
from cartmill.schema import (
    CUSTOMERS,
    FEED_BY_TABLE,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHIPMENTS,
    Table,
)
from cartmill.session import map_concurrently, run_concurrently
from cartmill.sources.shop import Shop, Source, open_shop, open_writable_shop
from cartmill.sources.store import Store

# A Python sequence of ids or, for sets of any size, a DataFrame containing the id column.
Ids = Sequence[int] | DataFrame | None


class SampleLoader:
    """Context manager that stages sample rows and commits them together on successful exit.

    Each ``add_`` method returns the new rows. A count of ``None`` doubles the table. ``chosen``
    restricts which customers, products or orders the new rows reference. Null and unknown ids are
    ignored, but an id list that matches no existing row raises ``EmptyTable``.
    """

    def __init__(
        self,
        shop: Shop,
        seed: int = DEFAULT_SEED,
        as_of: datetime = DEFAULT_AS_OF,
        chosen: Mapping[Table, Ids] | None = None,
    ):
        self.shop = shop
        self.sampler = SampleGenerator(shop.spark, seed, as_of)
        self._chosen = {
            table: ids for table, ids in (chosen or {}).items() if ids is not None
        }
        self._pools: dict[Table, IdPool] = {}
        self._changed = False
        for table in self._chosen:
            if self._eligible(table).isEmpty():
                raise EmptyTable(f"none of the listed ids is in {table.name}")

    def __enter__(self) -> SampleLoader:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None and self._changed:
            self.shop.store.commit()

    def add_customers(self, count: int | None) -> DataFrame:
        ids = self._claim(CUSTOMERS, count)
        return self._append(
            CUSTOMERS, self.sampler.customers(ids, self._free_mailbox()), ids
        )

    def add_products(self, count: int | None) -> DataFrame:
        ids = self._claim(PRODUCTS, count)
        return self._append(PRODUCTS, self.sampler.products(ids), ids)

    def add_orders(self, count: int | None) -> tuple[DataFrame, DataFrame]:
        """Append sample orders and return them with their line items."""
        ids = self._claim(ORDERS, count)
        if not ids:
            return self._nothing(ORDERS), self._nothing(ORDER_ITEMS)
        customer_pool, product_pool = self.pools()
        items_df = self.sampler.order_items(
            self.sampler.blank(ORDERS, ids)[0], product_pool
        )
        orders_df, items_df = run_concurrently(
            self.shop.spark,
            lambda: self._append(ORDERS, self.sampler.orders(ids, customer_pool), ids),
            lambda: self._append(ORDER_ITEMS, items_df, ids),
        )
        return orders_df, items_df

    def add_reviews(self, count: int | None) -> DataFrame:
        ids = self._claim(REVIEWS, count)
        if not ids:
            return self._nothing(REVIEWS)
        return self._append(REVIEWS, self.sampler.reviews(ids, *self.pools()), ids)

    def add_shipments(self, limit: int = 0, *, only_missing: bool = False) -> DataFrame:
        """Append shipments for the first ``limit`` shipped or delivered orders by id (0 for all)."""
        _validate_count(SHIPMENTS, limit)
        spark = self.shop.spark
        first_id, _ = run_concurrently(
            spark,
            lambda: self.shop.next_id(SHIPMENTS),
            lambda: self.shop.require_rows(ORDERS),
        )
        orders_df = (
            self._eligible(ORDERS)
            .drop("customer_id")
            .filter(is_status_in("shipped", "delivered"))
        )
        if only_missing:
            existing_df = self.shop.shipments.select("order_id").distinct()
            orders_df = orders_df.join(existing_df, "order_id", "left_anti")
        with temporary_tables(spark):
            numbered = number_rows(
                orders_df, ["order_id"], "shipment_id", first=first_id
            )
            ids = self._claim(SHIPMENTS, min(numbered.size, limit or numbered.size))
            # Filter on the new id because limit() would move the rows into a single partition.
            shipments_df = self.sampler.shipments(
                numbered.rows.filter(F.col("shipment_id") < ids.stop)
            )
            return self._append(SHIPMENTS, shipments_df, ids, shipments_df.columns)

    def pools(self) -> tuple[IdPool, IdPool]:
        """Return the customer and product id pools to sample from, including newly added ids."""
        missing = [table for table in (CUSTOMERS, PRODUCTS) if table not in self._pools]
        self._pools |= map_concurrently(
            self.shop.spark, lambda t: IdPool.of(self._eligible(t), t), missing
        )
        return self._pools[CUSTOMERS], self._pools[PRODUCTS]

    def _eligible(self, table: Table) -> DataFrame:
        df, ids, key = self.shop.read(table), self._chosen.get(table), table.id_column
        if ids is None:
            return df
        if not isinstance(ids, DataFrame):
            ids = create_literal_df(
                self.shop.spark, [(value,) for value in ids], f"{key} bigint"
            )
        return df.join(ids.select(key).distinct(), key, "left_semi")

    def _nothing(self, table: Table) -> DataFrame:
        self.shop.require_rows(CUSTOMERS, PRODUCTS)
        return create_empty_df(self.shop.spark, table.schema)

    def _claim(self, table: Table, count: int | None) -> range:
        _validate_count(table, count)
        return self.shop.claim_ids(
            table, self.shop.read(table).count() if count is None else count
        )

    def _append(
        self, table: Table, df: DataFrame, ids: range, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Stage the rows and read them back. ``columns`` may include columns not in the table."""
        df = df.select(*(columns or table.columns))
        if not ids:
            return create_empty_df(self.shop.spark, df.schema)
        self._changed = True
        self._pools.pop(table, None)
        staging_dir = self.shop.store.stage(table.name, df)
        self.shop.store.attach(table.name, table.schema, staging_dir)
        return self.shop.spark.read.schema(df.schema).parquet(staging_dir)

    def _free_mailbox(self) -> int:
        """Return one more than the highest numeric email suffix in use at the sample domains."""
        pattern = f"([0-9]+)@(?:{'|'.join(map(re.escape, MAIL_DOMAINS))})$"
        suffix = F.regexp_extract("email", pattern, 1)
        max_suffix_df = self.shop.customers.filter(suffix != "").agg(
            F.max(suffix.try_cast("long"))
        )
        return (max_suffix_df.first()[0] or 0) + 1


def _validate_count(table: Table, count: int | None) -> None:
    if count is not None and count < 0:
        raise ValueError(f"cannot add {count} rows to {table.name}")


def _group_lines_by_order(
    items_df: DataFrame, orders_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate sample line items (at most four per order) into one row per order.

    Order columns are unioned in and carried through the same aggregation to avoid a join.
    """
    order_columns = [] if orders_df is None else orders_df.drop("order_id").columns
    df = (
        items_df
        if orders_df is None
        else items_df.unionByName(orders_df, allowMissingColumns=True)
    )
    item = F.when(F.isnotnull("product_id"), F.struct("product_id", "quantity"))
    sorted_items = F.sort_array(F.collect_list(item))
    return df.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in order_columns),
        sorted_items["product_id"].alias("product_ids"),
        sorted_items["quantity"].alias("quantities"),
    )


def synth_customers(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append synthetic customers with unique emails, doubling the table by default."""
    with SampleLoader(
        open_writable_shop(spark, source, store_dir), seed, as_of
    ) as loader:
        return loader.add_customers(count)


def synth_products(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append synthetic products priced by category, doubling the table by default."""
    with SampleLoader(
        open_writable_shop(spark, source, store_dir), seed, as_of
    ) as loader:
        return loader.add_products(count)


def synth_orders(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    count: int | None = None,
    customer_ids: Ids = None,
    product_ids: Ids = None,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append synthetic orders and line items for existing customers and products.

    Doubles the number of orders by default. Returns each new order with its ``product_ids`` in
    ascending order and the corresponding ``quantities``.
    """
    shop = open_writable_shop(spark, source, store_dir)
    id_filters = {CUSTOMERS: customer_ids, PRODUCTS: product_ids}
    with temporary_tables(spark), SampleLoader(shop, seed, as_of, id_filters) as loader:
        orders_df, items_df = loader.add_orders(count)
    return _group_lines_by_order(items_df, orders_df)


def synth_reviews(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    count: int | None = None,
    customer_ids: Ids = None,
    product_ids: Ids = None,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append synthetic reviews for existing customers and products, doubling the table by default."""
    shop = open_writable_shop(spark, source, store_dir)
    id_filters = {CUSTOMERS: customer_ids, PRODUCTS: product_ids}
    with temporary_tables(spark), SampleLoader(shop, seed, as_of, id_filters) as loader:
        return loader.add_reviews(count)


def expand_order_items(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate line items with distinct existing products for every order, ignoring current items.

    The items are written to the ``sample_order_items`` table and returned as one row per order.
    """
    shop = open_shop(spark, source)
    out_store = Store(spark, out_dir)
    with temporary_tables(spark):
        generated_df = SampleGenerator(spark, seed).order_items(
            shop.orders, IdPool.of(shop.products, PRODUCTS)
        )
        items_df = out_store.replace("sample_order_items", generated_df)
    out_store.commit()
    line_count = F.size("product_ids").alias("line_count")
    return _group_lines_by_order(items_df).select(
        "order_id", line_count, "product_ids", "quantities"
    )


def derive_shipments(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    order_ids: Ids = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append a shipment for every shipped or delivered order, even if it already has one.

    Each shipment ships one to three days after the order date and is delivered one to seven days
    later. ``order_ids`` restricts the job to those orders.
    """
    shop = open_writable_shop(spark, source, store_dir)
    with SampleLoader(shop, seed, chosen={ORDERS: order_ids}) as loader:
        return loader.add_shipments()


def derive_shipments_limited(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    limit: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append shipments for the first ``limit`` shipped or delivered orders, ordered by id.

    The limit defaults to half the total order count, and 0 means no limit.
    """
    shop = open_writable_shop(spark, source, store_dir)
    with SampleLoader(shop, seed) as loader:
        return loader.add_shipments(
            shop.orders.count() // 2 if limit is None else limit
        )


def backfill_missing_shipments(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append a shipment for each shipped or delivered order that has none. Idempotent."""
    with SampleLoader(open_writable_shop(spark, source, store_dir), seed) as loader:
        return loader.add_shipments(only_missing=True)


def populate_store(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    customers: int | None = None,
    products: int | None = None,
    orders: int | None = None,
    reviews: int | None = None,
    shipments: int | None = None,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append sample rows to all six tables in one commit and report the row counts.

    Each count defaults to the table's current row count, and 0 skips the table. ``shipments`` is an
    upper bound, since only shipped and delivered orders get a shipment. ``source`` may be an empty
    directory.
    """
    counts = {
        CUSTOMERS: customers,
        PRODUCTS: products,
        ORDERS: orders,
        REVIEWS: reviews,
        SHIPMENTS: shipments,
    }
    for table, count in counts.items():
        _validate_count(table, count)
    shop = open_writable_shop(spark, source, store_dir)
    rows_before = count_table_rows(shop)
    rows_requested = {
        table: rows_before[table] if n is None else n for table, n in counts.items()
    }

    with temporary_tables(spark), SampleLoader(shop, seed, as_of) as loader:
        stages = (
            {CUSTOMERS: loader.add_customers, PRODUCTS: loader.add_products},
            {ORDERS: loader.add_orders},
            {REVIEWS: loader.add_reviews, SHIPMENTS: loader.add_shipments},
        )
        for stage in stages:
            tables = [table for table in stage if rows_requested[table]]
            run_concurrently(
                spark,
                *(partial(stage[table], rows_requested[table]) for table in tables),
            )

    report_df = build_load_report(
        shop,
        rows_before=rows_before,
        rows_requested={**rows_requested, ORDER_ITEMS: None},
    )
    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return report_df.select(
        "table_name", "rows_before", "rows_requested", rows_added, "rows_after"
    )


def populate_for_ids(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    customer_ids: Ids = None,
    product_ids: Ids = None,
    order_ids: Ids = None,
    orders: int | None = None,
    reviews: int | None = None,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append sample orders, reviews and shipments for the given customer, product and order ids.

    Omitted id lists are read from the incoming batch: customer ids from its orders, product ids
    from its line items, and order ids from its shipments. An omitted count doubles the table.
    All rows are written in one commit. Returns each new order, review and shipment with the ids
    it references.
    """
    source_shop = open_shop(spark, source)
    id_sources = [
        (CUSTOMERS, customer_ids, ORDERS),
        (PRODUCTS, product_ids, ORDER_ITEMS),
    ]
    id_filters = {
        table: source_shop.read_checked(FEED_BY_TABLE[child]) if ids is None else ids
        for table, ids, child in [*id_sources, (ORDERS, order_ids, SHIPMENTS)]
    }
    shop = open_writable_shop(spark, source_shop, store_dir)
    with temporary_tables(spark), SampleLoader(shop, seed, as_of, id_filters) as loader:
        # Add shipments first, otherwise an unknown id in the order filter could match a new order.
        shipments_df, _ = run_concurrently(spark, loader.add_shipments, loader.pools)
        (orders_df, items_df), reviews_df = run_concurrently(
            spark,
            lambda: loader.add_orders(orders),
            lambda: loader.add_reviews(reviews),
        )

    def build_report(
        table: Table, df: DataFrame, *foreign_keys: Column | str | None
    ) -> DataFrame:
        columns = (F.lit(None) if key is None else key for key in foreign_keys)
        return df.select(F.lit(table.name), table.id_column, *columns)

    return (
        build_report(
            ORDERS,
            _group_lines_by_order(items_df, orders_df),
            None,
            "customer_id",
            "product_ids",
        )
        .union(
            build_report(
                REVIEWS, reviews_df, None, "customer_id", F.array("product_id")
            )
        )
        .union(build_report(SHIPMENTS, shipments_df, "order_id", None, None))
        .toDF("table_name", "new_id", "order_id", "customer_id", "product_ids")
    )
