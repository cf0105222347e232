"""Reports that allow approximation. Only distinct buyer counts benefit enough to use a sketch."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartmill.functions.money import MONEY
from cartmill.operators.ordering import exact_quantiles
from cartmill.plans.sales import compute_line_sales, order_month, aggregate_order_sales
from cartmill.sources.shop import Source, open_shop
from cartmill.sources.store import Store

# HyperLogLog with 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
BUYER_SKETCH_BITS = 14


def estimate_distinct_buyers(sketch: Column) -> Column:
    """Estimate the number of distinct buyers in a HyperLogLog sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of buyers.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_monthly_buyers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category.

    The sketches are published to the ``buyer_sketches`` table. To cover longer periods without
    rereading the orders, merge any of its rows with ``hll_union_agg`` and pass the result to
    :func:`estimate_distinct_buyers`.
    """
    sketches = (
        compute_line_sales(
            open_shop(spark, source), ["customer_id", order_month()], ["category"]
        )
        .filter(F.col("month").isNotNull())
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("sketch"),
        )
    )
    output_store = Store(spark, out_dir)
    published = output_store.replace("buyer_sketches", sketches)
    output_store.commit()
    running_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("category").orderBy("month")
    )
    return published.withColumn("to_date", running_sketch).select(
        "category",
        "month",
        "line_count",
        estimate_distinct_buyers(F.col("sketch")).alias("buyers"),
        estimate_distinct_buyers(F.col("to_date")).alias("buyers_to_date"),
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of order totals per month.

    The results are exact. Spark's sketch uses doubles, which lose cent precision on large totals.
    Totals are pre-aggregated by value before sorting, so the sort is cheap relative to the joins.
    """
    probabilities = {
        "p50": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "p99": Fraction(99, 100),
    }
    amount = F.col("amount").cast(MONEY)
    totals = aggregate_order_sales(open_shop(spark, source)).select(
        order_month(), amount
    )
    return exact_quantiles(
        totals, ["month"], "amount", probabilities, count_as="order_count"
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, *, min_share: float = 0.0015
) -> DataFrame:
    """Return the products that account for at least ``min_share`` of all order lines.

    Counts are exact, however low the threshold. Only one column is scanned, and each task shuffles
    one row per product.
    """
    lines = open_shop(spark, source).order_items
    return (
        lines.groupBy("product_id")
        .agg(F.count("*").alias("estimated_lines"))
        .withColumn("total_lines", lines.agg(F.count("*")).scalar())
        .filter(F.col("estimated_lines") >= min_share * F.col("total_lines"))
    )
