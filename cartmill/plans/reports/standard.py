"""The shop's nine standard reports. See :mod:`cartmill.plans.sales` for how a sale is defined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.money import money_sum, safe_divide
from cartmill.functions.text import customer_name
from cartmill.operators.frames import compute_with_small_splits
from cartmill.plans.sales import (
    compute_line_sales,
    order_month,
    aggregate_order_sales,
    aggregate_product_sales,
    sum_per_order,
)
from cartmill.sources.shop import Shop, Source, open_shop

DEFAULT_TOP_N = 10


def _with_customer_names(shop: Shop, customer_metrics: DataFrame) -> DataFrame:
    """Join customer names after aggregation to keep string columns out of its shuffles."""
    measures = [
        column for column in customer_metrics.columns if column != "customer_id"
    ]
    joined = customer_metrics.join(shop.customers, "customer_id")
    return joined.select("customer_id", customer_name(), *measures)


def sum_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Sum line-level or order-level sales by ``month``."""
    monthly_totals = sales.groupBy("month").agg(
        money_sum("amount").alias("total_revenue")
    )
    return monthly_totals.orderBy(F.asc_nulls_last("month"))


def sum_spend_by_customer(shop: Shop, sales: DataFrame | None = None) -> DataFrame:
    """Return the name and ``lifetime_value`` of stored customers, using all sales by default."""
    sales = compute_line_sales(shop, ["customer_id"]) if sales is None else sales
    spend = sales.groupBy("customer_id").agg(
        money_sum("amount").alias("lifetime_value")
    )
    return _with_customer_names(shop, spend)


def get_top_spenders(spend: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    top_spenders = spend.orderBy(F.desc("lifetime_value"), "customer_id").limit(count)
    return top_spenders.withColumnRenamed("lifetime_value", "total_spent")


def compute_avg_order_value(orders: DataFrame) -> DataFrame:
    return orders.agg(
        safe_divide(F.sum("amount"), F.count("*")).alias("avg_order_value")
    )


def compute_avg_items_per_order(orders: DataFrame) -> DataFrame:
    return orders.agg(F.avg("units").alias("avg_items_per_order"))


def sum_revenue_by_category(sales: DataFrame) -> DataFrame:
    category_totals = sales.groupBy("category").agg(
        money_sum("amount").alias("category_revenue")
    )
    return category_totals.orderBy(F.desc("category_revenue"))


def get_best_sellers(products: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    product_units = products.select("product_id", "name", "total_units_sold")
    return product_units.orderBy(F.desc("total_units_sold"), "product_id").limit(count)


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per calendar month of the order date, sorted ascending with nulls last."""
    return sum_revenue_by_month(
        compute_line_sales(open_shop(spark, source), [order_month()])
    )


def top_customers_by_spend(
    spark: SparkSession, source: Source, *, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top customers by total spend, breaking ties by lowest id."""
    return get_top_spenders(sum_spend_by_customer(open_shop(spark, source)), count)


def avg_items_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average units per non-empty order, including lines with no matching product."""
    shop = open_shop(spark, source)
    order_units = sum_per_order(shop, shop.order_items, units=F.col("quantity"))
    average = compute_avg_items_per_order(order_units.join(shop.orders, "order_id"))
    return compute_with_small_splits(average, "mean", shop.order_items, shop.orders)


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per category, highest first. Names match exactly; null is its own group."""
    shop = open_shop(spark, source)
    sales = (
        aggregate_product_sales(shop)
        .groupBy("category")
        .agg(money_sum("amount").alias("amount"))
    )
    sales = compute_with_small_splits(
        sales, "categories", shop.order_items, shop.orders, shop.products
    )
    return sum_revenue_by_category(sales)


def best_selling_products(
    spark: SparkSession, source: Source, *, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top products by units across all order lines, breaking ties by lowest id."""
    shop = open_shop(spark, source)
    units = shop.order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_units_sold")
    )
    return get_best_sellers(units.join(shop.products, "product_id"), count)


def avg_order_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average order total, excluding orders without sales."""
    shop = open_shop(spark, source)
    average = compute_avg_order_value(aggregate_order_sales(shop))
    return compute_with_small_splits(
        average, "mean", shop.order_items, shop.orders, shop.products
    )


def repeat_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with multiple orders, most orders first. Includes orders without lines."""
    shop = open_shop(spark, source)
    order_counts = shop.orders.groupBy("customer_id").agg(
        F.count("*").alias("orders_count")
    )
    repeat_buyers = order_counts.filter(F.col("orders_count") > 1)
    return _with_customer_names(shop, repeat_buyers).orderBy(F.desc("orders_count"))


def product_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average rating and review count per reviewed product.

    Rows are sorted by average rating, descending with nulls first. A review with a null rating is
    counted but does not affect the average.
    """
    shop = open_shop(spark, source)
    return (
        shop.reviews.groupBy("product_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count("*").alias("review_count"))
        .join(shop.products, "product_id")
        .select("product_id", "name", "avg_rating", "review_count")
        .orderBy(F.desc_nulls_first("avg_rating"))
    )


def customer_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total spend of each customer with at least one purchase, highest first."""
    return sum_spend_by_customer(open_shop(spark, source)).orderBy(
        F.desc("lifetime_value")
    )
