"""Provide a consistent view of the shop's tables, backed by a store or by Parquet exports."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill import schema
from cartmill.errors import EmptyTable, SchemaMismatchError, StoreExistsError
from cartmill.functions.literals import create_empty_df
from cartmill.operators.joins import join_parent
from cartmill.schema import Table
from cartmill.sources.store import Store, get_input_files

log = logging.getLogger(__name__)

MERGED_ACCOUNTS_TABLE = "merged_accounts"

# Default batch names for multi-batch jobs, in processing order.
BATCH_NAMES = ("incoming", "later")


class Shop:
    """Read the tables in a directory using their declared schemas.

    The directory is either a :class:`~cartmill.sources.store.Store`, pinned to its snapshot when
    opened, or contains exports: one Parquet file or directory ``<table>.parquet`` per table.
    Incoming feeds are always exports, located in the same directory or in ``batch_dir``. Their
    file names are prefixed with ``batch_name``, which defaults to "incoming".
    """

    def __init__(
        self, store: Store, batch_dir: str | None = None, batch_name: str = "incoming"
    ):
        self.store = store
        self.spark = store.spark
        self.batch_dir = store.files.absolute(batch_dir) if batch_dir else store.root
        self.batch_name = batch_name

    def with_batch(self, name: str) -> Shop:
        return Shop(self.store, self.batch_dir, name)

    def batches(self, names: Sequence[str]) -> list[Shop]:
        """Return a shop for each named batch that contains at least one feed."""
        return [
            shop
            for shop in map(self.with_batch, names)
            if any(map(shop.has, schema.FEEDS))
        ]

    def reopened(self, version: int | None = None) -> Shop:
        return Shop(
            Store(self.spark, self.store.root, version), self.batch_dir, self.batch_name
        )

    def export_path(self, table: Table) -> str:
        if table in schema.STORE_TABLES:
            return f"{self.store.root}/{table.name}.parquet"
        return f"{self.batch_dir}/{self.batch_name}_{table.short_name}.parquet"

    def has(self, table: Table) -> bool:
        return table.name in self.store or self.store.files.exists(
            self.export_path(table)
        )

    def read(self, table: Table) -> DataFrame:
        if table.name in self.store:
            return self.store.read(table.name)
        return self.spark.read.schema(table.schema).parquet(self.export_path(table))

    def read_if_sent(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame for a feed missing from the batch."""
        if table in schema.STORE_TABLES or self.has(table):
            return self.read(table)
        if self.batch_dir != self.store.root:
            self.require_feeds()
        log.warning("there is no %s", self.export_path(table))
        return create_empty_df(self.spark, table.schema)

    def require_feeds(self) -> Shop:
        """Raise if the batch contains no feeds, which usually indicates a mistyped path."""
        if not any(self.has(feed) for feed in schema.FEEDS):
            raise EmptyTable(f"{self.batch_dir} holds no {self.batch_name} feed")
        return self

    def check_columns(self, table: Table) -> None:
        """Raise if an export is missing a declared column, which Spark would fill with nulls."""
        if table.name not in self.store:
            actual_cols = self.spark.read.parquet(self.export_path(table)).columns
            missing = sorted(
                set(table.columns) - {column.lower() for column in actual_cols}
            )
            if missing:
                raise SchemaMismatchError(
                    f"{self.export_path(table)} lacks the columns {missing}"
                )

    def read_checked(self, table: Table) -> DataFrame:
        self.check_columns(table)
        return self.read(table)

    def require_rows(self, *tables: Table) -> None:
        for table in tables:
            if self.read(table).isEmpty():
                raise EmptyTable(f"{table.name} has no rows; load or make some first")

    def ids(self, table: Table) -> DataFrame:
        return self.read(table).select(table.id_column)

    def parent_ids(self, table: Table) -> dict[Table, DataFrame]:
        """Return the current IDs of each store table that ``table`` references by foreign key."""
        parents = (field.parent for field in table.foreign_keys)
        return {
            parent: self.ids(parent)
            for parent in parents
            if parent in schema.STORE_TABLES
        }

    def to_open_accounts(self, entries: DataFrame) -> DataFrame:
        """Remap the ``customer_id`` of merged accounts to the surviving account's ID."""
        if (
            MERGED_ACCOUNTS_TABLE not in self.store
            or "customer_id" not in entries.columns
        ):
            return entries
        id_map = self.store.read(MERGED_ACCOUNTS_TABLE).select(
            "customer_id", "main_customer_id"
        )
        return (
            join_parent(entries, id_map, "customer_id", "left", spread_by="entry_id")
            .withColumn("customer_id", F.coalesce("main_customer_id", "customer_id"))
            .select(*entries.columns)
        )

    def next_id(self, table: Table) -> int:
        """Return the max ID plus one, or 1 if empty. Only a store's first load scans the table."""
        last_ids = self.store.progress.setdefault("last_ids", {})
        if table.name not in last_ids:
            last_ids[table.name] = (
                self.read(table).agg(F.max(table.id_column)).first()[0] or 0
            )
        return last_ids[table.name] + 1

    def claim_ids(self, table: Table, count: int) -> range:
        """Reserve the next ``count`` IDs. The reservation persists only if the store commits."""
        start_id = self.next_id(table)
        self.store.progress["last_ids"][table.name] += count
        return range(start_id, start_id + count)

    @property
    def customers(self) -> DataFrame:
        return self.read(schema.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.read(schema.PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schema.ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.read(schema.ORDER_ITEMS)

    @property
    def reviews(self) -> DataFrame:
        return self.read(schema.REVIEWS)

    @property
    def shipments(self) -> DataFrame:
        return self.read(schema.SHIPMENTS)


# Input type for every job: a directory path or an open Shop.
Source = str | os.PathLike | Shop


def open_shop(
    spark: SparkSession, source: Source, batch_dir: str | None = None
) -> Shop:
    shop = source if isinstance(source, Shop) else Shop(Store(spark, os.fspath(source)))
    return Shop(shop.store, batch_dir) if batch_dir else shop


def create_empty_shop(spark: SparkSession, store_dir: str | None = None) -> Shop:
    """Create an empty store in ``store_dir`` or a new scratch directory. Raise if one exists."""
    shop = Shop(Store(spark, store_dir))
    if shop.store.version or any(shop.has(table) for table in schema.STORE_TABLES):
        raise StoreExistsError(f"{shop.store.root} already holds a store")
    return shop


def open_writable_shop(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> Shop:
    """Open the target store for a write job: the one in ``store_dir``, or a new scratch store.

    A new store is initialized from the exports in its directory or, if there are none, from the
    tables of ``source``. No data is copied: the store references the existing files, which are
    never modified and must not be moved. Files added to an export later are not included in the
    store. Tables missing from these inputs start out empty.
    """
    shop = Shop(Store(spark, store_dir))
    store, source_shop = shop.store, shop
    if not any(shop.has(table) for table in schema.STORE_TABLES):
        source_shop = open_shop(spark, source)
        for name in source_shop.store.table_names:
            store.adopt(name, source_shop.store.listing(name))
        store.progress["last_ids"] = dict(
            source_shop.store.progress.get("last_ids", {})
        )
    for table in schema.STORE_TABLES:
        if table.name not in store:
            files = (
                get_input_files(source_shop.read(table))
                if source_shop.has(table)
                else []
            )
            store.attach(table.name, table.schema, *files)
    return shop


def distinct_entries(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed by ``entry_id``. Each task drops its duplicates before the shuffle."""
    return feed.dropDuplicates(["entry_id"])


def get_insert_entries(df: DataFrame, feed: Table) -> DataFrame:
    """Return the deduplicated insert entries: all entries except product corrections."""
    if feed == schema.INCOMING_PRODUCTS:
        df = df.filter(df["product_id"].isNull())
    return distinct_entries(df)


def register_views(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    """Register store tables as temp views: ``customers``, ``orders``, ``order_items``, etc."""
    shop = open_shop(spark, source)
    views = {t.short_name: shop.read(t) for t in schema.STORE_TABLES if shop.has(t)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
