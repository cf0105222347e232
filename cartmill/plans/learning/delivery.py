"""Transit time prediction from the overall median plus carrier, weekday and month effects.

Each effect is the median residual after the preceding effects (Tukey's median polish), which is
robust to outliers such as shipments lost for weeks. Training scans the shipments once to build a
histogram whose size depends on the number of carriers, not the number of shipments.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.dates import truncate_to_day, days_between, timestamp_literal
from cartmill.functions.text import is_status_in
from cartmill.operators.frames import materialize, temporary_tables
from cartmill.operators.joins import join_parent
from cartmill.plans.learning.registry import DEFAULT_CUTOFF, publish
from cartmill.sources.shop import Source, open_shop
from cartmill.sources.store import Store

# Transit times are counted in one-hour bins.
BINS_PER_DAY = 24

# Shrink each effect toward zero, as if this many zero-residual shipments had also been observed.
PRIOR_SHIPMENT_COUNT = 3


def _factor_columns() -> dict[str, Column]:
    return {
        "carrier": F.coalesce(F.lower(F.trim("shipping_method")), F.lit("")),
        "weekday": F.weekday(truncate_to_day("shipped_date")),
        "month": F.month(truncate_to_day("shipped_date")),
    }


def _round_to_bin(days: Column) -> Column:
    return F.rint(days * BINS_PER_DAY) / BINS_PER_DAY


def _add_effect(df: DataFrame, model: Store, factor: str, spread_by: str) -> DataFrame:
    effects = model.read(f"transit_effects_of_{factor}")
    joined = join_parent(df, effects, factor, "left", spread_by=spread_by)
    return joined.withColumn(
        "estimate", F.col("estimate") + F.zeroifnull("effect")
    ).drop("effect")


def fit_transit_times(shipments: DataFrame, model: Store) -> None:
    """Fit the model on shipments with ``actual_days`` and save it to the store."""
    factors = _factor_columns()
    days = _round_to_bin(F.col("actual_days")).alias("days")
    bins = shipments.withColumns(factors).groupBy(*factors, days)
    with temporary_tables(model.spark):
        histogram = materialize(bins.count(), "transit-times")
        median_days = (
            histogram.agg(F.percentile("days", 0.5, F.col("count"))).first()[0] or 0.0
        )
        model.progress["typical_transit_days"] = median_days

        estimates = histogram.withColumn("estimate", F.lit(median_days))
        median_residual = F.percentile(
            _round_to_bin(F.col("days") - F.col("estimate")), 0.5, F.col("count")
        )
        effect = (
            median_residual * F.sum("count") / (F.sum("count") + PRIOR_SHIPMENT_COUNT)
        )
        for factor in factors:
            effects = estimates.groupBy(factor).agg(effect.alias("effect"))
            model.replace(f"transit_effects_of_{factor}", effects)
            estimates = _add_effect(estimates, model, factor, spread_by="days")


def score_transit_times(shipments: DataFrame, model: Store) -> DataFrame:
    """Add ``predicted_days`` from a saved model. Unseen carriers or months have zero effect."""
    factors = _factor_columns()
    median_days = F.lit(model.progress["typical_transit_days"])
    estimates = shipments.withColumns({**factors, "estimate": median_days})
    for factor in factors:
        estimates = _add_effect(estimates, model, factor, spread_by="shipment_id")
    predicted = F.greatest("estimate", F.lit(0.0)).alias("predicted_days")
    return estimates.select(*shipments.columns, predicted)


def predict_delivery_days(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return predicted and actual transit times for shipments sent on or after the cutoff."""
    store = Store(spark, out_dir)
    transit_days = days_between(F.col("shipped_date"), F.col("delivery_date"))
    shipments = open_shop(spark, source).shipments.withColumn(
        "actual_days",
        F.when(is_status_in("delivered") & (transit_days >= 0), transit_days),
    )
    is_training = F.isnotnull("actual_days") & (
        F.col("delivery_date") < timestamp_literal(cutoff)
    )
    fit_transit_times(shipments.filter(is_training), store)

    scored = score_transit_times(
        shipments.filter(F.col("shipped_date") >= timestamp_literal(cutoff)), store
    )
    scored = scored.select("shipment_id", "actual_days", "predicted_days")
    scored = store.replace("predicted_transit", scored)

    def mae(prediction: Column | float) -> Column:
        return F.avg(F.abs(F.col("actual_days") - prediction))

    metrics = scored.agg(
        F.count("actual_days").alias("held_out_rows"),
        mae(F.col("predicted_days")).alias("mae"),
        mae(store.progress["typical_transit_days"]).alias("mae_of_median"),
    )
    publish(store, "predict_delivery_days", metrics)
    return scored
