"""Daily revenue forecasts from each category's recent level times shop-wide weekly seasonality.

A single bulk order or placeholder price can outweigh a month of sales. To limit the effect of such
outliers, seasonality is estimated from order line counts, not revenue, and the level is a median.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.dates import truncate_to_day
from cartmill.functions.literals import array_literal
from cartmill.functions.money import money_or_zero, money_sum
from cartmill.operators.frames import materialize
from cartmill.plans.learning.registry import DEFAULT_CUTOFF, publish
from cartmill.plans.sales import compute_line_sales
from cartmill.sources.shop import Source, open_shop
from cartmill.sources.store import Store

# Both lookback windows are whole weeks, so every weekday has equal weight.
LEVEL_DAYS = 8 * 7
SEASONALITY_DAYS = 52 * 7


def _compute_weekly_seasonality(daily_sales: DataFrame) -> list[float]:
    """Return each weekday's seasonal index (1 is average), starting with the cutoff's weekday."""
    history = daily_sales.filter(F.col("offset").between(-SEASONALITY_DAYS, -1))
    line_counts = dict(history.groupBy(F.pmod("offset", 7)).sum("lines").collect())
    smoothed = [line_counts.get(weekday, 0) + 1 for weekday in range(7)]
    return [7 * count / sum(smoothed) for count in smoothed]


def forecast_category_revenue(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF.date(),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily revenue from the cutoff onward for each category with prior sales.

    The result includes actual revenue. Error is reported against a seasonal naive baseline that
    repeats the last week before the cutoff.
    """
    store = Store(spark, out_dir)
    offset = F.datediff(truncate_to_day("order_date"), F.lit(cutoff)).alias("offset")
    daily_sales = materialize(
        compute_line_sales(open_shop(spark, source), [offset], ["category"])
        .filter(F.col("offset") < horizon_days)
        .groupBy("category", "offset")
        .agg(money_sum("amount").alias("revenue"), F.count("*").alias("lines")),
        "category-days",
    )
    seasonality = array_literal(_compute_weekly_seasonality(daily_sales), "double")

    def revenue_on(day: Column) -> Column:
        return money_or_zero(F.try_element_at("by_day", day))

    def seasonality_on(day: Column) -> Column:
        return F.get(seasonality, F.pmod(day, 7))

    # Each category's map is bounded by the level lookback window plus the forecast horizon.
    recent_revenue = F.when(
        F.col("offset") >= -LEVEL_DAYS, F.struct("offset", "revenue")
    )
    level_days = F.sequence(F.lit(-LEVEL_DAYS), F.lit(-1))
    deseasonalized = F.sort_array(
        F.transform(level_days, lambda day: revenue_on(day) / seasonality_on(day))
    )
    days_ahead = F.col("offset")
    forecasts = (
        daily_sales.groupBy("category")
        .agg(
            F.min("offset").alias("first"),
            F.map_from_entries(F.collect_list(recent_revenue)).alias("by_day"),
        )
        .filter(F.col("first") < 0)
        .withColumn(
            "level",
            (deseasonalized[LEVEL_DAYS // 2 - 1] + deseasonalized[LEVEL_DAYS // 2]) / 2,
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .select(
            "category",
            F.date_add(F.lit(cutoff), days_ahead).alias("forecast_day"),
            revenue_on(days_ahead).alias("actual_revenue"),
            F.greatest(F.col("level") * seasonality_on(days_ahead), F.lit(0.0)).alias(
                "forecast_revenue"
            ),
            revenue_on(days_ahead % 7 - 7).alias("last_week_revenue"),
        )
    )
    saved_forecasts = store.replace("revenue_forecasts", forecasts)

    def total_absolute_error(forecast_column: str) -> Column:
        return F.sum(F.abs(F.col("actual_revenue") - F.col(forecast_column))).cast(
            "double"
        )

    metrics = saved_forecasts.agg(
        total_absolute_error("forecast_revenue").alias("absolute_error"),
        total_absolute_error("last_week_revenue").alias("absolute_error_of_last_week"),
    )
    publish(store, "forecast_category_revenue", metrics)
    return saved_forecasts.drop("last_week_revenue")
