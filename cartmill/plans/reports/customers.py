"""Customer activity and retention reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartmill.functions.dates import (
    days_between,
    epoch_micros,
    month_index,
    truncate_to_month,
)
from cartmill.functions.money import MONEY, money_or_zero
from cartmill.functions.text import email_key
from cartmill.operators.frames import materialize, temporary_tables
from cartmill.operators.joins import HotKeys, join_parent
from cartmill.operators.ordering import exact_quantiles, add_running_aggregates
from cartmill.plans.sales import (
    build_buyer_profiles,
    filter_dated_orders,
    compute_line_sales,
)
from cartmill.sources.shop import Source, open_shop

SCORE_LEVELS = 5


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise orders, spend, top category and reviews per customer, including inactive ones.

    ``top_category`` is the non-null category with the highest spend. Ties are broken by category
    name, ascending.
    """
    shop = open_shop(spark, source)
    order_stats = shop.orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )
    sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("spent"), "category")
    )
    spend = (
        compute_line_sales(shop, ["customer_id"], ["category"])
        .groupBy("customer_id", "category")
        .agg(F.sum("amount").alias("spent"))
        .groupBy("customer_id")
        .agg(
            F.sum("spent").alias("total_spent"),
            F.min(sort_key)["category"].alias("top_category"),
        )
    )
    review_counts = shop.reviews.groupBy("customer_id").agg(
        F.count("*").alias("review_count")
    )
    return (
        shop.customers.select("customer_id")
        .join(order_stats, "customer_id", "left")
        .join(spend, "customer_id", "left")
        .join(review_counts, "customer_id", "left")
        .fillna(0, ["order_count", "review_count"])
        .withColumn("total_spent", money_or_zero("total_spent"))
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by the month of the first order."""
    shop = open_shop(spark, source)
    # The collected set is bounded by the number of calendar months, regardless of order count.
    active_months = (
        filter_dated_orders(shop.orders)
        .groupBy("customer_id")
        .agg(F.collect_set(truncate_to_month("order_date")).alias("months"))
        .join(shop.customers, "customer_id")
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def reorder_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's dated orders and compute the days since the previous order.

    Most customers use a regular window. Hot keys, such as the guest account, are distributed
    across tasks to avoid skew.
    """
    orders = filter_dated_orders(open_shop(spark, source).orders).select(
        "order_id", "customer_id", "order_date"
    )
    sort_columns = ["order_date", "order_id"]
    lag_columns = {
        "previous_order_id": F.col("order_id"),
        "previous_date": F.col("order_date"),
    }
    hot_keys = HotKeys.of(orders, ["customer_id"])

    customer_window = Window.partitionBy("customer_id").orderBy(*sort_columns)
    history = orders.filter(~hot_keys.is_hot).withColumns(
        {
            "order_number": F.row_number().over(customer_window).cast("long"),
            **{
                name: F.lag(value).over(customer_window)
                for name, value in lag_columns.items()
            },
        }
    )
    if hot_keys.salts:
        hot_key_history = add_running_aggregates(
            orders.filter(hot_keys.is_hot),
            group_by=["customer_id"],
            order_by=sort_columns,
            sums={"order_number": F.lit(1)},
            previous=lag_columns,
        )
        history = history.unionByName(hot_key_history)
    gap_days = days_between(F.col("previous_date"), F.col("order_date"))
    return history.select(
        "order_id",
        "customer_id",
        "order_number",
        "previous_order_id",
        gap_days.alias("gap_days"),
    )


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM) by quintile.

    A score increases by one for each full 20% of buyers with a strictly smaller value, so equal
    values always get the same score. This is equivalent to comparing against four exact quantiles.
    """
    buyers = materialize(build_buyer_profiles(open_shop(spark, source)), "buyers")
    measures = {
        "recency_score": epoch_micros("last_order_at").cast(MONEY),
        "frequency_score": F.col("order_count").cast(MONEY),
        "monetary_score": F.col("total_spent"),
    }
    unpivoted = buyers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    probabilities = {
        f"step_{i}": Fraction(i, SCORE_LEVELS) for i in range(1, SCORE_LEVELS)
    }
    with temporary_tables(spark):
        quantiles = exact_quantiles(
            unpivoted, ["measure"], "value", probabilities
        ).collect()
    cutoffs = {
        row["measure"]: [row[name] for name in probabilities] for row in quantiles
    }

    def compute_score(name: str) -> Column:
        above_cutoff = (
            (measures[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, [])
        )
        return sum(above_cutoff, start=F.lit(1))

    return buyers.withColumns({name: compute_score(name) for name in measures})


def duplicate_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts with the same email address, ignoring case and leading or trailing spaces.

    Each row includes its duplicate group's lowest customer id, account count and total order count.
    """
    shop = open_shop(spark, source)
    accounts = shop.customers.select(
        "customer_id", email_key("email").alias("email_key")
    ).filter(F.col("email_key") != "")
    order_counts = shop.orders.groupBy("customer_id").count()
    duplicate_groups = (
        accounts.join(order_counts, "customer_id", "left")
        .groupBy("email_key")
        .agg(
            F.min("customer_id").alias("main_customer_id"),
            F.count("*").alias("account_count"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("group_orders"),
        )
        .filter(F.col("account_count") > 1)
    )
    duplicates = join_parent(
        accounts, duplicate_groups, "email_key", spread_by="customer_id"
    )
    return duplicates.select("customer_id", *duplicate_groups.columns)
