"""The denormalized sales fact table that other teams use for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.money import MONEY, amount
from cartmill.functions.text import customer_name
from cartmill.operators.joins import join_parent
from cartmill.operators.screening import REASON_COLUMN, is_valid
from cartmill.plans.sales import FACT_TABLE, order_month, get_sales_version
from cartmill.schema import ORDER_ITEMS, TEXT
from cartmill.sources.shop import Source, open_shop
from cartmill.sources.store import Store

UNMATCHED_LINES_TABLE = "unmatched_order_lines"


def order_line_facts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish every sale with its order, product, customer name and amount, partitioned by month.

    Lines with an unknown order or product are written to ``unmatched_order_lines`` in the same
    pass. An unknown customer only leaves the name null. A rerun overwrites both tables.

    When the table is published to the source store, revenue reports use it to skip their joins
    until the store's order lines, orders or products next change.
    """
    shop = open_shop(spark, source)
    out = Store(spark, out_dir)
    lines = shop.order_items
    customer_names = shop.customers.select("customer_id", customer_name())
    orders = join_parent(
        shop.orders, customer_names, "customer_id", "left", spread_by="order_id"
    )
    products = shop.products.select("product_id", "category", "price")
    priced_lines = join_parent(
        lines, products, "product_id", "left", spread_by="order_id"
    )
    joined = join_parent(
        priced_lines,
        orders,
        "order_id",
        "left",
        spread_by="product_id",
        keys_like=lines,
    )

    # Stored orders always have a customer id and stored products a price, so null means no match.
    reason = F.when(F.isnull("customer_id"), "order_id is unknown").when(
        F.isnull("price"), "product_id is unknown"
    )
    facts = joined.select(
        "order_id",
        "product_id",
        "customer_id",
        "customer_name",
        "order_date",
        order_month(),
        "status",
        "category",
        "quantity",
        "price",
        amount().cast(MONEY).alias("line_amount"),
        reason.alias(REASON_COLUMN),
    )
    # Range partitioning splits a large month across tasks without each writing a file per month.
    repartitioned = facts.repartitionByRange("month", *ORDER_ITEMS.key)
    match_status = F.when(is_valid(), "matched").otherwise("unmatched")
    parts = out.stage_parts(FACT_TABLE, repartitioned, match_status, ["month"])
    out.drop(FACT_TABLE)
    out.drop(UNMATCHED_LINES_TABLE)
    out.attach(FACT_TABLE, facts.drop(REASON_COLUMN).schema, *parts["matched"])
    out.attach(
        UNMATCHED_LINES_TABLE,
        ORDER_ITEMS.schema.add(REASON_COLUMN, TEXT),
        *parts["unmatched"],
    )
    out.progress[FACT_TABLE] = get_sales_version(shop)
    out.commit()
    return out.read(FACT_TABLE)
