"""Product sales and rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.money import MONEY, amount, safe_divide
from cartmill.functions.text import is_status_in
from cartmill.operators.joins import join_parent
from cartmill.operators.ordering import add_running_aggregates, top_n_per_group
from cartmill.plans.sales import (
    filter_dated_orders,
    aggregate_product_sales,
    join_orders,
)
from cartmill.sources.shop import Source, open_shop


def top_products_per_category(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return each category's top products by units across all lines, breaking ties by lowest id."""
    shop = open_shop(spark, source)
    product_units = (
        shop.order_items.groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
        .join(shop.products, "product_id")
    )
    top_products = top_n_per_group(
        product_units, ["category"], [F.desc("units_sold"), "product_id"], count
    )
    return top_products.select("category", "place", "product_id", "name", "units_sold")


def product_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise sales, distinct buyers, returns and ratings per product, including unsold ones.

    Sales and reviews are each aggregated per product before the join to avoid fan-out.
    """
    shop = open_shop(spark, source)
    is_returned = is_status_in("returned").alias("returned")
    sales = (
        join_orders(
            shop.order_items, shop.orders, "customer_id", "order_date", is_returned
        )
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum(F.when(F.col("returned"), F.col("quantity"))).alias("units_returned"),
            F.max("order_date").alias("last_sold_at"),
        )
    )
    review_stats = shop.reviews.groupBy("product_id").agg(
        F.count("*").alias("review_count"), F.avg("rating").alias("avg_rating")
    )
    return (
        shop.products.join(sales, "product_id", "left")
        .join(review_stats, "product_id", "left")
        .fillna(0, ["units_sold", "buyers", "units_returned", "review_count"])
        .select(
            "product_id",
            "category",
            "units_sold",
            amount("units_sold").cast(MONEY).alias("revenue"),
            "buyers",
            "units_returned",
            "last_sold_at",
            "review_count",
            "avg_rating",
        )
    )


def product_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all sold products by revenue and compute the cumulative revenue share at each rank."""
    revenue = aggregate_product_sales(open_shop(spark, source)).select(
        "product_id", F.col("amount").cast(MONEY).alias("revenue")
    )
    ranked = add_running_aggregates(
        revenue,
        group_by=[],
        order_by=[F.desc("revenue"), "product_id"],
        sums={"place": F.lit(1), "cumulative_revenue": F.col("revenue")},
        totals={"all_revenue": F.col("revenue")},
    )
    cumulative_share = safe_divide(F.col("cumulative_revenue"), F.col("all_revenue"))
    return ranked.withColumn("cumulative_share", cumulative_share).drop("all_revenue")


def verified_purchase_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the count and average rating of verified and unverified reviews per product.

    A review is verified if the customer had bought the product by the review date, so only the
    first purchase matters. Aggregating to it avoids a many-to-many join between the guest
    account's orders and reviews.
    """
    shop = open_shop(spark, source)
    join_keys = ["customer_id", "product_id"]
    first_purchases = (
        join_orders(
            shop.order_items,
            filter_dated_orders(shop.orders),
            "customer_id",
            "order_date",
        )
        .groupBy(*join_keys)
        .agg(F.min("order_date").alias("first_bought_at"))
    )
    is_verified = F.coalesce(
        F.col("first_bought_at") <= F.col("review_date"), F.lit(False)
    )
    return (
        join_parent(
            shop.reviews, first_purchases, join_keys, "left", spread_by="review_id"
        )
        .groupBy("product_id")
        .agg(
            F.count_if(is_verified).alias("verified_count"),
            F.count_if(~is_verified).alias("other_count"),
            F.avg(F.when(is_verified, F.col("rating"))).alias("verified_avg"),
            F.avg(F.when(~is_verified, F.col("rating"))).alias("other_avg"),
        )
        .join(shop.products.select("product_id"), "product_id")
    )
