"""Publish the nine standard reports in a single commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartmill.functions.money import amount
from cartmill.operators.frames import materialize, temporary_tables, union_all
from cartmill.operators.joins import join_parent
from cartmill.plans.reports import standard
from cartmill.plans.sales import order_month, sum_per_order
from cartmill.session import map_concurrently, run_concurrently
from cartmill.sources.shop import Shop, Source, open_shop
from cartmill.sources.store import Store

# Maps each report to the column that is summed for its control total.
REPORT_METRICS = {
    "monthly_revenue": "total_revenue",
    "top_customers_by_spend": "total_spent",
    "avg_items_per_order": "avg_items_per_order",
    "revenue_by_category": "category_revenue",
    "best_selling_products": "total_units_sold",
    "avg_order_value": "avg_order_value",
    "repeat_customers": "orders_count",
    "product_ratings": "review_count",
    "customer_lifetime_value": "lifetime_value",
}


def _orders(shop: Shop) -> DataFrame:
    """Aggregate lines per order into total ``units`` and the ``amount`` of the ``priced`` lines.

    ``stored`` is the order's row count in the store. ``order_id`` is nulled out when that is 1.
    """
    # Keep one row per product so that the price join cannot fan out and double-count units.
    price = F.sum("price").cast("decimal(18,2)").alias("price")
    prices = shop.products.groupBy("product_id").agg(
        price, F.lit(1).cast("byte").alias("priced")
    )
    lines = join_parent(
        shop.order_items, prices, "product_id", "left", spread_by="order_id"
    )
    order_headers = shop.orders.select(
        "order_id", "customer_id", order_month(), F.lit(1).alias("stored")
    )
    return (
        sum_per_order(
            shop,
            lines,
            units=F.col("quantity"),
            amount=amount(),
            priced=F.col("priced"),
        )
        .join(order_headers, "order_id", "left")
        .withColumn("stored", F.count("stored").over(Window.partitionBy("order_id")))
        .withColumn("order_id", F.when(F.col("stored") != 1, F.col("order_id")))
    )


def _aggregate_product_units(shop: Shop, order_totals: DataFrame) -> DataFrame:
    """Return each product's total units sold, plus ``units`` and ``line_count`` in stored orders.

    Lines are joined only to missing or duplicated orders, which avoids a shuffle if those are few.
    """
    anomalous_orders = order_totals.select("order_id", "stored").dropna().distinct()
    anomalous_orders = materialize(anomalous_orders, "exceptions")
    order_row_count = F.when(
        F.isnotnull("order_id"), F.nullifzero(F.coalesce("stored", F.lit(1)))
    )
    return (
        join_parent(
            shop.order_items,
            anomalous_orders,
            "order_id",
            "left",
            spread_by="product_id",
        )
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("total_units_sold"),
            F.sum(F.col("quantity") * order_row_count).alias("units"),
            F.sum(order_row_count).alias("line_count"),
        )
    )


def _build_reports(shop: Shop) -> dict[str, DataFrame]:
    """Build all reports. Seven share two scans of the lines: one by order and one by product."""
    order_totals = materialize(_orders(shop), "order-totals")
    stored_orders = order_totals.filter(F.col("stored") > 0)
    sales = stored_orders.filter(F.col("priced") > 0)
    spend, products = run_concurrently(
        shop.spark,
        lambda: materialize(standard.sum_spend_by_customer(shop, sales), "spend"),
        lambda: materialize(
            _aggregate_product_units(shop, order_totals), "product-totals"
        ),
    )
    products = products.join(shop.products, "product_id").withColumn(
        "amount", amount("units")
    )
    return {
        "monthly_revenue": standard.sum_revenue_by_month(sales),
        "top_customers_by_spend": standard.get_top_spenders(spend),
        "avg_items_per_order": standard.compute_avg_items_per_order(stored_orders),
        "revenue_by_category": standard.sum_revenue_by_category(
            products.filter("line_count > 0")
        ),
        "best_selling_products": standard.get_best_sellers(products),
        "avg_order_value": standard.compute_avg_order_value(sales),
        "repeat_customers": standard.repeat_customers(shop.spark, shop),
        "product_ratings": standard.product_ratings(shop.spark, shop),
        "customer_lifetime_value": spend.orderBy(F.desc("lifetime_value")),
    }


def stage_reports(shop: Shop, out: Store) -> dict[str, DataFrame]:
    """Overwrite the nine reports in ``out`` and return them as written. The caller must commit."""
    with temporary_tables(shop.spark):
        reports = _build_reports(shop)
        return map_concurrently(
            shop.spark, lambda name: out.replace(name, reports[name]), reports
        )


def run_analytics_reports(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Compute the nine standard reports from one store snapshot and overwrite them atomically.

    Each is written to a table of the same name. Returns each table's row count and control total.
    """
    out = Store(spark, out_dir)
    reports = stage_reports(open_shop(spark, source), out)
    out.commit()
    return union_all(
        df.agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            F.sum(REPORT_METRICS[name]).cast("double").alias("measure_total"),
        )
        for name, df in reports.items()
    )
