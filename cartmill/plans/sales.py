"""Sales definitions shared by all jobs that report monetary amounts.

A sale is an order line with a matching order and product. Its ``amount`` is the quantity times the
product's current price, as the store has no price history. All order statuses are included.

Sales are available at line, product or order grain. Order lines are by far the largest table, and
each grain shuffles them at most once per joined table that is too large to broadcast. Aggregating
per product or per order reuses the shuffle that the join already requires.

If the store contains the fact table from :mod:`cartmill.plans.publishing.facts` and has not changed
since it was built, sales are read directly from that table without any joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartmill.functions.dates import truncate_to_month
from cartmill.functions.money import amount, money_sum
from cartmill.operators.grouping import aggregate_by
from cartmill.operators.joins import HotKeys, join_parent
from cartmill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartmill.sources.shop import Shop

FACT_TABLE = "order_line_facts"


def get_sales_version(shop: Shop) -> str | None:
    """Return a token that changes whenever sales may have changed, or None for plain exports."""
    names = [table.name for table in (ORDER_ITEMS, ORDERS, PRODUCTS)]
    return (
        shop.store.state_of(names)
        if all(name in shop.store for name in names)
        else None
    )


def _read_current_facts(shop: Shop) -> DataFrame | None:
    version = get_sales_version(shop)
    if version is None or shop.store.progress.get(FACT_TABLE) != version:
        return None
    return shop.store.read(FACT_TABLE).withColumn("amount", amount())


def order_month() -> Column:
    return truncate_to_month("order_date").alias("month")


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_date").isNotNull())


def join_orders(
    lines: DataFrame, orders: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join order lines to orders, adding the given order columns."""
    projected = orders.select("order_id", *columns)
    return join_parent(lines, projected, "order_id", spread_by="product_id")


def join_products(
    lines: DataFrame, products: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join order lines to products, adding the given product columns."""
    projected = products.select("product_id", *columns)
    return join_parent(lines, projected, "product_id", spread_by="order_id")


def compute_line_sales(
    shop: Shop,
    order_columns: Sequence[Column | str],
    product_columns: Sequence[str] = (),
    lines: DataFrame | None = None,
) -> DataFrame:
    """Return line-level sales with ``price``, ``amount`` and the given order and product columns.

    If provided, ``lines`` is used instead of the stored order lines.
    """
    if lines is None:
        if (facts := _read_current_facts(shop)) is not None:
            output_columns = (*ORDER_ITEMS.columns, *order_columns, *product_columns)
            return facts.select(*output_columns, "price", "amount")
        lines = shop.order_items
    get_hot_keys = cache(lambda: HotKeys.of_each(lines, [["order_id"], ["product_id"]]))
    join = partial(join_parent, keys_like=lines)
    orders = shop.orders.select("order_id", *order_columns)
    products = shop.products.select("product_id", "price", *product_columns)
    with_orders = join(
        lines,
        orders,
        "order_id",
        spread_by="product_id",
        hot_keys=lambda: get_hot_keys()[0],
    )
    priced_lines = join(
        with_orders,
        products,
        "product_id",
        spread_by="order_id",
        hot_keys=lambda: get_hot_keys()[1],
    )
    return priced_lines.withColumn("amount", amount())


def aggregate_product_sales(shop: Shop, *order_keys: Column) -> DataFrame:
    """Aggregate ``line_count``, ``units`` and ``amount`` by product and the named ``order_keys``.

    The result also includes the product's ``category`` and ``price``. The keys must have low
    cardinality (e.g. month) so that best sellers do not skew the join to product prices.
    """
    products = shop.products.select("product_id", "category", "price")
    key_names = shop.orders.select(*order_keys).columns

    def sum_by_product(
        lines: DataFrame, key_source: DataFrame, *extra_keys: str
    ) -> DataFrame:
        aggregations = {
            "line_count": (F.sum, F.lit(1)),
            "units": (F.sum, F.col("quantity")),
        }
        ids = key_source.select("product_id")
        return aggregate_by(
            lines, ["product_id"], aggregations, keys_like=ids, within=extra_keys
        )

    if (facts := _read_current_facts(shop)) is not None:
        lines = facts.select(*products.columns, *order_keys, "quantity")
        sales = sum_by_product(lines, facts, "category", "price", *key_names)
    else:
        lines = join_orders(shop.order_items, shop.orders, *order_keys)
        sales = sum_by_product(lines, shop.order_items, *key_names).join(
            products, "product_id"
        )
    return sales.withColumn("amount", amount("units"))


def sum_per_order(
    shop: Shop, lines: DataFrame, *extra_keys: str, **measures: Column
) -> DataFrame:
    """Sum measures of the shop's order lines, optionally enriched, by order and ``extra_keys``."""
    aggregations = {name: (F.sum, measure) for name, measure in measures.items()}
    ids = shop.order_items.select("order_id")
    return aggregate_by(
        lines, ["order_id"], aggregations, keys_like=ids, within=extra_keys
    )


def order_totals(shop: Shop) -> DataFrame:
    """Sum ``units`` and ``amount`` of priced lines per order id, even without a matching order."""
    priced_lines = join_products(shop.order_items, shop.products, "price")
    return sum_per_order(shop, priced_lines, units=F.col("quantity"), amount=amount())


def aggregate_order_sales(shop: Shop) -> DataFrame:
    """Return orders that have sales, with their total ``units`` and ``amount``."""
    if (facts := _read_current_facts(shop)) is not None:
        aggregations = F.sum("quantity").alias("units"), F.sum("amount").alias("amount")
        return facts.groupBy(*ORDERS.columns).agg(*aggregations)
    return order_totals(shop).join(shop.orders, "order_id")


def build_buyer_profiles(shop: Shop) -> DataFrame:
    """Compute ``last_order_at``, ``order_count`` and ``total_spent`` per stored customer.

    Only sales with an order date are included.
    """
    return (
        filter_dated_orders(aggregate_order_sales(shop))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_at"),
            F.count("*").alias("order_count"),
            money_sum("amount").alias("total_spent"),
        )
        .join(shop.ids(CUSTOMERS), "customer_id")
    )
