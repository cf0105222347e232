"""Streaming aggregation of order lines into revenue and best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.dates import truncate_to_day
from cartmill.functions.money import MONEY, money_sum
from cartmill.operators.joins import filter_to_batch_range
from cartmill.operators.ordering import top_n_per_group
from cartmill.plans.sales import compute_line_sales, order_month
from cartmill.schema import INCOMING_ORDER_ITEMS, ORDER_ITEMS
from cartmill.sources.shop import Source
from cartmill.sources.store import Store
from cartmill.streaming.runner import StreamJob


def stream_monthly_revenue(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly revenue and line counts as the lines of stored orders arrive."""
    sink = Store(spark, out_dir)
    table = "live_monthly_revenue"
    sink.declare(
        table, f"month timestamp_ntz, total_revenue {MONEY}, line_count bigint"
    )
    job = StreamJob(spark, table, source, sink, every)

    def merge_batch(lines: DataFrame) -> None:
        totals = (
            compute_line_sales(job.shop, [order_month()], lines=lines)
            .select(
                "month",
                F.col("amount").alias("total_revenue"),
                F.lit(1).alias("line_count"),
            )
            .unionByName(sink.read(table))
            .groupBy("month")
            .agg(
                money_sum("total_revenue").alias("total_revenue"),
                F.sum("line_count").alias("line_count"),
            )
        )
        sink.replace(table, totals)

    job.run([ORDER_ITEMS], merge_batch)
    return sink.read(table)


def stream_best_sellers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    count: int = 10,
    every: str | None = None,
) -> DataFrame:
    """Maintain each day's top stored products by units ordered, from the raw order line feed.

    Each batch appends its units per arrival date and product to ``daily_product_units``. Only days
    within the batch's date range are re-ranked.
    """
    sink = Store(spark, out_dir)
    table = "daily_best_sellers"
    units_table = "daily_product_units"
    sink.declare(
        table, "sales_day date, place int, product_id bigint, name string, units bigint"
    )
    job = StreamJob(spark, table, source, sink, every)

    def update_rankings(batch_df: DataFrame) -> None:
        batch_units = (
            job.new_entries(batch_df)
            .filter(F.col("quantity") > 0)
            .groupBy(truncate_to_day("received_at").alias("sales_day"), "product_id")
            .agg(F.sum("quantity").alias("units"))
        )
        batch_units = sink.append(units_table, batch_units)
        daily_totals = (
            filter_to_batch_range(sink.read(units_table), batch_units, "sales_day")
            .groupBy("sales_day", "product_id")
            .agg(F.sum("units").alias("units"))
            .join(job.shop.products.select("product_id", "name"), "product_id")
        )
        top_products = top_n_per_group(
            daily_totals, ["sales_day"], [F.desc("units"), "product_id"], count
        )
        sink.upsert(table, top_products, ["sales_day"])

    job.run([INCOMING_ORDER_ITEMS], update_rankings)
    return sink.read(table)
