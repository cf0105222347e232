"""Incremental refresh of published aggregates from incoming batches.

Stored order lines are read only once, when a table is first published. State tables track the
entries seen, the entries counted, and pending lines whose order or product has not arrived yet. The
state is committed with the aggregates, so results do not depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.money import amount, money_or_zero, money_sum
from cartmill.functions.rules import to_stored_value
from cartmill.operators.frames import materialize, temporary_tables
from cartmill.operators.joins import join_null_safe, join_parent, filter_to_batch_range
from cartmill.operators.screening import is_valid, validate_rows
from cartmill.plans.loading.admission import (
    accepted_table_name,
    register_new_entries,
    filter_unseen_entries,
)
from cartmill.plans.reports.standard import monthly_revenue, sum_spend_by_customer
from cartmill.plans.sales import order_month
from cartmill.schema import INCOMING_ORDER_ITEMS, INCOMING_ORDERS, Table
from cartmill.session import run_concurrently
from cartmill.sources.shop import Shop, Source, open_shop
from cartmill.sources.store import Store


class SalesAggregate:
    """The aggregate table ``name`` in ``out``, holding a sales ``total`` for each ``key``."""

    def __init__(self, shop: Shop, out: Store, name: str, key: str, total: str):
        self.shop = shop
        self.out = out
        self.name = name
        self.key = key
        self.total = total

    def refresh(self, build_initial: Callable[[], DataFrame]) -> DataFrame:
        """Apply the batch, upserting only the affected keys. ``build_initial`` seeds a new table.

        Returns the refreshed table with the columns ``before`` (null for a new key) and ``added``.
        """
        out = self.out
        name = self.name
        key = [self.key]
        total = self.total
        with temporary_tables(self.shop.spark):
            published, sales = run_concurrently(
                self.shop.spark,
                lambda: (
                    out.read(name)
                    if name in out
                    else out.replace(name, build_initial())
                ),
                self._new_sales,
            )
            deltas = sales.groupBy(*key).agg(money_sum("amount").alias("added"))
            previous_totals = published.withColumnRenamed(total, "before")
            changes = join_null_safe(deltas, previous_totals, key, "left")
            changes = changes.withColumn(
                total, money_or_zero("before") + F.col("added")
            )
            upserted = out.upsert(name, changes, key)
        out.commit()

        refreshed = join_null_safe(out.read(name), upserted.drop(total), key, "left")
        previous_totals = F.when(F.isnull("added"), F.col(total)).otherwise(
            F.col("before")
        )
        return refreshed.withColumns(
            {"before": previous_totals, "added": money_or_zero("added")}
        )

    def _orders(self) -> DataFrame:
        """Record this batch's valid orders and return them with those of all earlier batches."""
        feed = INCOMING_ORDERS
        order_date = to_stored_value(feed["order_date"]).alias("order_date")
        orders = self._new_entries(feed, self.shop.parent_ids(feed))
        orders = orders.select("entry_id", "customer_id", order_date)
        state_table = self._record(feed, orders)
        self.out.append_any(
            state_table, filter_unseen_entries(self.out, [state_table], orders)
        )
        all_orders = self.out.read(state_table)
        return all_orders.select(
            F.col("entry_id").alias("order_entry_id"), "customer_id", order_month()
        )

    def _matched_lines(self) -> DataFrame:
        """Return new and pending lines that match an order and a price. The rest stay pending."""
        feed = INCOMING_ORDER_ITEMS
        pending_table = f"{self.name}_waiting_order_items"
        key = list(feed.unique)
        columns = [*feed.unique, "entry_id", "quantity"]
        orders, lines = run_concurrently(
            self.shop.spark, self._orders, lambda: self._new_entries(feed, {})
        )
        lines = lines.select(*columns)
        self.out.attach(pending_table, lines.schema)
        lines = lines.union(self.out.read(pending_table))
        deduplicated = lines.groupBy(*key).agg(
            F.min("entry_id"), F.min_by("quantity", "entry_id")
        )
        joined = deduplicated.toDF(*columns)
        prices = self.shop.products.select("product_id", "price")
        for parent, (join_key, salt_column) in ((orders, key), (prices, reversed(key))):
            joined = join_parent(
                joined, parent, join_key, "left", spread_by=salt_column, keys_like=lines
            )
        joined = materialize(joined, "lines")
        is_matched = F.isnotnull("customer_id") & F.isnotnull("price")
        self.out.drop(pending_table)
        self.out.append_any(pending_table, joined.filter(~is_matched).select(*columns))
        return joined.filter(is_matched).withColumn("amount", amount())

    def _new_sales(self) -> DataFrame:
        """Return the batch's sales deltas as an ``amount`` per line, with customer and month.

        Only the lowest ``entry_id`` per order and product counts. If that entry arrives late, the
        previously counted entry's amount is retracted, unless the store itself had loaded it.
        """
        feed = INCOMING_ORDER_ITEMS
        key = list(INCOMING_ORDER_ITEMS.unique)
        lines = self._matched_lines()
        state_columns = [*key, F.struct("entry_id", "amount").alias("counted")]
        state_table = self._record(feed, lines.select(*state_columns))
        already_counted = (
            filter_to_batch_range(self.out.read(state_table), lines, key[0])
            .groupBy(*key)
            .agg(F.min("counted").alias("rival"), F.lit(True).alias("taken"))
        )
        should_count = F.isnull("taken") | (F.col("entry_id") < F.col("rival.entry_id"))
        sales = materialize(
            lines.join(already_counted, key, "left").filter(should_count), "sales"
        )
        self.out.append_any(state_table, sales.select(*state_columns))
        return sales.withColumn(
            "amount", F.col("amount") - F.zeroifnull("rival.amount")
        )

    def _new_entries(
        self, feed: Table, parents: Mapping[Table, DataFrame]
    ) -> DataFrame:
        seen_table = f"{self.name}_seen_{feed.short_name}"
        entries = register_new_entries(
            self.out, seen_table, self.shop.read_checked(feed)
        )
        return validate_rows(self.shop.to_open_accounts(entries), feed, parents).filter(
            is_valid()
        )

    def _record(self, feed: Table, df: DataFrame) -> str:
        """The name of the record of counted entries, which has the columns of the rows."""
        state_table = f"{self.name}_counted_{feed.short_name}"
        accepted_table = accepted_table_name(feed)
        if state_table not in self.out:
            # Entries that the store has already loaded are included in the initial totals.
            paths = (
                self.shop.store.listing(accepted_table).paths
                if accepted_table in self.shop.store
                else []
            )
            self.out.attach(state_table, df.schema, *paths)
        return state_table


def refresh_monthly_revenue(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Add incoming orders to ``revenue_by_month``. Late-arriving orders update earlier months."""
    shop = open_shop(spark, source)
    aggregate = SalesAggregate(
        shop, Store(spark, out_dir), "revenue_by_month", "month", "total_revenue"
    )
    return aggregate.refresh(lambda: monthly_revenue(spark, shop)).select(
        "month",
        money_or_zero("before").alias("revenue_before"),
        F.col("added").alias("revenue_added"),
        "total_revenue",
    )


def refresh_customer_lifetime_value(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Add incoming orders to ``lifetime_values``, inserting rows for first-time buyers."""
    shop = open_shop(spark, source)
    aggregate = SalesAggregate(
        shop, Store(spark, out_dir), "lifetime_values", "customer_id", "lifetime_value"
    )
    return aggregate.refresh(
        lambda: sum_spend_by_customer(shop).drop("customer_name")
    ).select(
        "customer_id",
        F.col("before").alias("value_before"),
        F.col("added").alias("value_added"),
        "lifetime_value",
    )
