"""Shipment reports. Carriers and statuses are compared case-insensitively, without trimming."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartmill.functions.dates import truncate_to_day, days_between, truncate_to_month
from cartmill.functions.text import carrier, is_status_in
from cartmill.operators.joins import join_null_safe, join_parent
from cartmill.operators.ordering import exact_quantiles
from cartmill.sources.shop import Source, open_shop

SLOW_TRANSIT_DAYS = 7


def carrier_delivery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise transit and handling days of delivered shipments per carrier and month.

    Transit time runs from shipping to delivery, and its percentiles are exact. Shipments with a
    null or negative transit time are excluded. Handling time runs from order to shipping and
    requires a matching order with a non-null date.
    """
    shop = open_shop(spark, source)
    group_keys = ["carrier", "month"]
    delivered = shop.shipments.filter(
        is_status_in("delivered") & (F.col("delivery_date") >= F.col("shipped_date"))
    ).select(
        "shipment_id",
        "order_id",
        "shipped_date",
        carrier(),
        truncate_to_month("shipped_date").alias("month"),
        days_between(F.col("shipped_date"), F.col("delivery_date")).alias("transit"),
    )
    order_dates = shop.orders.select("order_id", "order_date")
    handling_days = days_between(F.col("order_date"), F.col("shipped_date"))
    delivery_stats = (
        join_parent(delivered, order_dates, "order_id", "left", spread_by="shipment_id")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("shipment_count"),
            F.avg("transit").alias("avg_transit_days"),
            F.count_if(F.col("transit") > SLOW_TRANSIT_DAYS).alias("over_7_days"),
            F.avg(handling_days).alias("avg_handling_days"),
        )
    )
    probabilities = {
        "median_transit_days": Fraction(1, 2),
        "p90_transit_days": Fraction(9, 10),
    }
    percentiles = exact_quantiles(delivered, group_keys, "transit", probabilities)
    return join_null_safe(delivery_stats, percentiles, group_keys, "inner").select(
        *group_keys,
        "shipment_count",
        "avg_transit_days",
        *probabilities,
        "over_7_days",
        "avg_handling_days",
    )


def fulfilment_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """Check shipments against order status and dates. Return one row per order and failed check."""
    shop = open_shop(spark, source)
    shipment_stats = shop.shipments.groupBy("order_id").agg(
        F.count("*").alias("shipment_count"),
        F.count_if(is_status_in("delivered")).alias("confirmed"),
        F.min("shipped_date").alias("first_shipped"),
        F.bool_or(F.col("delivery_date") < F.col("shipped_date")).alias(
            "dates_reversed"
        ),
    )
    has_shipments = F.col("shipment_count") > 0
    checks = {
        "missing_shipment": is_status_in("shipped", "delivered") & ~has_shipments,
        "unexpected_shipment": is_status_in("pending", "processing", "cancelled")
        & has_shipments,
        "delivery_unconfirmed": is_status_in("delivered") & (F.col("confirmed") == 0),
        "shipped_before_order": F.col("first_shipped") < F.col("order_date"),
        "delivered_before_shipped": F.col("dates_reversed"),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        shop.orders.join(shipment_stats, "order_id", "left")
        .fillna(0, ["shipment_count"])
        .select("order_id", F.explode(violations).alias("problem"), "shipment_count")
        .filter(F.col("problem").isNotNull())
    )


def shipments_in_transit_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count the shipments in transit per carrier at the end of each day.

    Shipments without a delivery date remain in transit. The series ends on the latest ship date.
    To avoid exploding shipments into one row per day, each emits +1 on its ship date and -1 on its
    delivery date, and the window runs only over the net change per carrier and day.
    """
    shipments = (
        open_shop(spark, source)
        .shipments.filter(F.col("shipped_date").isNotNull())
        .select(
            carrier(),
            truncate_to_day("shipped_date").alias("left"),
            truncate_to_day("delivery_date").alias("arrived"),
        )
    )
    last_ship_date = shipments.agg(F.max("left")).scalar()
    events = F.array(
        F.struct(F.col("left").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("arrived").alias("day"), F.lit(-1).alias("change")),
    )
    daily_changes = (
        shipments.filter(F.col("arrived").isNull() | (F.col("arrived") > F.col("left")))
        .select("carrier", F.inline(events))
        .filter(F.col("day").isNotNull())
        .groupBy("carrier", "day")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy("carrier").orderBy("day")
    return (
        daily_changes.withColumns(
            {
                "parcels": F.sum("change").over(window),
                "next_change": F.lead("day").over(window),
            }
        )
        .withColumn("until", F.least(F.date_sub("next_change", 1), last_ship_date))
        .filter((F.col("parcels") > 0) & (F.col("day") <= F.col("until")))
        .select(
            "carrier",
            F.explode(F.sequence("day", "until")).alias("transit_day"),
            "parcels",
        )
    )
