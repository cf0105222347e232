"""Revenue time series reports. Windows run after aggregation, on monthly or daily rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartmill.functions.dates import truncate_to_day, month_index
from cartmill.functions.money import (
    MONEY,
    amount,
    money_or_zero,
    money_sum,
    safe_divide,
)
from cartmill.operators.frames import compute_with_small_splits
from cartmill.operators.screening import validate_rows
from cartmill.plans.loading.merge import filter_corrections, get_latest_corrections
from cartmill.plans.sales import (
    filter_dated_orders,
    compute_line_sales,
    order_month,
    aggregate_order_sales,
    order_totals,
    aggregate_product_sales,
    sum_per_order,
    join_products,
)
from cartmill.schema import PRODUCT_CORRECTIONS
from cartmill.sources.shop import Source, open_shop


def monthly_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly orders, buyers, new buyers, units, revenue, average order value and growth.

    Sales without an order date are excluded. ``month_ratio`` and ``year_ratio`` divide revenue by
    that of one and twelve calendar months earlier, and are null if that month had no revenue.
    """
    shop = open_shop(spark, source)
    buyer_months = (
        filter_dated_orders(aggregate_order_sales(shop))
        .groupBy("customer_id", order_month())
        .agg(
            F.count("*").alias("order_count"),
            F.sum("units").alias("units"),
            money_sum("amount").alias("revenue"),
        )
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    monthly_totals = buyer_months.groupBy("month").agg(
        F.sum("order_count").alias("order_count"),
        F.count("*").alias("buyers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_buyers"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    )
    monthly_totals = compute_with_small_splits(
        monthly_totals, "months", shop.order_items, shop.orders, shop.products
    )

    def compute_revenue_ratio(months_back: int) -> Column:
        lag_window = Window.orderBy(month_index("month")).rangeBetween(
            -months_back, -months_back
        )
        return safe_divide(F.col("revenue"), F.max("revenue").over(lag_window))

    return monthly_totals.withColumns(
        {
            "avg_order_value": safe_divide(F.col("revenue"), F.col("order_count")),
            "month_ratio": compute_revenue_ratio(1),
            "year_ratio": compute_revenue_ratio(12),
        }
    )


def category_month_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue, units and distinct orders by month and category.

    The result includes subtotals and a grand total. ``level`` distinguishes them from groups with
    a null month or category. ``count_distinct`` would shuffle every order once per level, so lines
    are instead aggregated per order and category, and totals across categories count only the
    first row of each order.
    """
    shop = open_shop(spark, source)
    order_window = Window.partitionBy("order_id").orderBy("category")
    lines = join_products(shop.order_items, shop.products, "category", "price")
    sums = sum_per_order(
        shop, lines, "category", revenue=amount(), units=F.col("quantity")
    )
    order_categories = sums.withColumn("place", F.row_number().over(order_window))
    base_totals = (
        order_categories.join(shop.orders, "order_id")
        .groupBy(order_month(), "category")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.count("*").alias("orders_with_category"),
            F.count_if(F.col("place") == 1).alias("orders_counted_here"),
        )
    )
    base_totals = compute_with_small_splits(
        base_totals, "cells", shop.order_items, shop.orders, shop.products
    )
    all_months = F.grouping("month") == 1
    all_categories = F.grouping("category") == 1
    level = (
        F.when(all_months & all_categories, "total")
        .when(all_months, "category")
        .when(all_categories, "month")
        .otherwise("month_category")
    )
    order_count = F.when(all_categories, F.sum("orders_counted_here")).otherwise(
        F.sum("orders_with_category")
    )
    return (
        base_totals.cube("month", "category")
        .agg(
            level.alias("level"),
            money_sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            order_count.alias("order_count"),
        )
        .select("level", "month", "category", "revenue", "units", "order_count")
    )


def revenue_by_order_status(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order count, revenue and share of monthly revenue by month and lowercased status.

    The standard reports include cancelled and returned orders in revenue; this shows how much they
    contribute. Orders without sales are counted with a total of zero.
    """
    shop = open_shop(spark, source)
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    status_totals = (
        shop.orders.join(order_totals(shop), "order_id", "left")
        .groupBy(order_month(), F.lower("status").alias("status"))
        .agg(
            F.count("*").alias("order_count"),
            money_or_zero(F.sum("amount")).alias("revenue"),
        )
        .withColumn("revenue_share", safe_divide(F.col("revenue"), month_total))
    )
    return compute_with_small_splits(
        status_totals, "statuses", shop.order_items, shop.orders, shop.products
    )


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily revenue, its 7-day moving average and running total from first to last sale."""
    daily_sales = (
        compute_line_sales(
            open_shop(spark, source), [truncate_to_day("order_date").alias("sales_day")]
        )
        .filter(F.col("sales_day").isNotNull())
        .groupBy("sales_day")
        .agg(money_sum("amount").alias("revenue"))
    )
    # Fill date gaps: each sales day also generates the zero-revenue days that follow it.
    gap_end = F.date_sub(F.lead("sales_day").over(Window.orderBy("sales_day")), 1)
    day_revenue = F.when(F.col("order_day") == F.col("sales_day"), F.col("revenue"))
    all_days = (
        daily_sales.withColumn("gap_end", F.coalesce(gap_end, "sales_day"))
        .withColumn("order_day", F.explode(F.sequence("sales_day", "gap_end")))
        .select("order_day", money_or_zero(day_revenue).alias("revenue"))
    )
    rolling_window = Window.orderBy("order_day").rowsBetween(-6, Window.currentRow)
    cumulative_window = Window.orderBy("order_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    moving_avg = F.sum("revenue").over(rolling_window) / F.count("*").over(
        rolling_window
    )
    return all_days.withColumns(
        {
            "avg_7_days": F.round(moving_avg, 2).cast(MONEY),
            "running_revenue": F.sum("revenue").over(cumulative_window),
        }
    )


def price_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how pending price corrections would restate historical monthly revenue.

    Reports use the current price for every line, so corrections apply retroactively. Run this
    before :func:`~cartmill.plans.loading.merge.merge_product_corrections` to preview the impact.
    """
    shop = open_shop(spark, source)
    feed = shop.read(PRODUCT_CORRECTIONS)
    pending_corrections = validate_rows(
        filter_corrections(feed), PRODUCT_CORRECTIONS, {}
    )
    new_prices = get_latest_corrections(pending_corrections).select(
        "product_id", "new_price"
    )
    monthly_impact = (
        aggregate_product_sales(shop, order_month())
        .join(new_prices, "product_id", "left")
        .withColumn("new_price", F.coalesce("new_price", "price"))
        .groupBy("month")
        .agg(
            money_sum("amount").alias("revenue_now"),
            money_sum(amount("units", "new_price")).alias("revenue_restated"),
            money_sum(amount("units", "new_price") - F.col("amount")).alias(
                "difference"
            ),
            F.sum(
                F.when(
                    F.col("new_price") != F.col("price"), F.col("line_count")
                ).otherwise(0)
            ).alias("lines_affected"),
        )
    )
    return compute_with_small_splits(
        monthly_impact, "months", shop.order_items, shop.orders, shop.products, feed
    )
