"""Repeat purchase prediction.

To avoid data leakage, the model is trained on the period before the one it predicts: features are
computed as of one horizon before the cutoff, and labels come from orders between then and the cutoff.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.dates import days_between, timestamp_literal
from cartmill.plans.learning import registry
from cartmill.plans.sales import filter_dated_orders
from cartmill.schema import CUSTOMERS
from cartmill.sources.shop import Shop, Source, open_shop
from cartmill.sources.store import Store

MODEL_NAME = "predict_repeat_purchase"

HORIZON_DAYS = 90

# Lookback windows for the order count features, in days before the prediction time.
LOOKBACK_DAYS = (30, 90, 365)

FEATURE_NAMES = (
    "past_orders",
    "days_since_last",
    "days_since_first",
    *(f"orders_in_{days}_days" for days in LOOKBACK_DAYS),
)


def _build_feature_vector(columns: list[Column]) -> Column:
    return array_to_vector(F.array(*(F.log1p(column) for column in columns))).alias(
        "features"
    )


def build_customer_features(
    shop: Shop, as_of: datetime, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build stored customers' ``features`` at ``as_of`` and their ``ordered_again`` label."""
    age = days_between(F.col("order_date"), timestamp_literal(as_of))
    past_age = F.when(F.col("age") > 0, F.col("age"))
    return (
        filter_dated_orders(shop.orders)
        .filter(
            F.col("order_date")
            < timestamp_literal(as_of + timedelta(days=horizon_days))
        )
        .select("customer_id", age.alias("age"))
        .groupBy("customer_id")
        .agg(
            F.count(past_age).alias("past_orders"),
            F.min(past_age).alias("days_since_last"),
            F.max(past_age).alias("days_since_first"),
            *(
                F.count_if(past_age <= days).alias(f"orders_in_{days}_days")
                for days in LOOKBACK_DAYS
            ),
            F.bool_or(F.col("age") <= 0).alias("ordered_again"),
        )
        .filter(F.col("past_orders") > 0)
        .join(shop.ids(CUSTOMERS), "customer_id")
        .select(
            "customer_id",
            "past_orders",
            "ordered_again",
            _build_feature_vector([*map(F.col, FEATURE_NAMES)]),
        )
    )


def score_customers(shop: Shop, as_of: datetime, model_store: Store) -> DataFrame:
    """Predict each customer's ``probability`` of reordering after ``as_of`` using a saved model."""
    customers = build_customer_features(shop, as_of).drop("ordered_again")
    return registry.with_probability(
        customers, registry.load_classifier(model_store, MODEL_NAME)
    )


def predict_repeat_purchase(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: datetime = registry.DEFAULT_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each prior buyer's probability of ordering within the horizon, with the true label."""
    shop = open_shop(spark, source)
    output_store = Store(spark, out_dir)
    train_df = build_customer_features(
        shop, cutoff - timedelta(days=horizon_days), horizon_days
    )
    placeholder_df = spark.range(0, 1, numPartitions=1).select(
        _build_feature_vector([F.lit(0)] * len(FEATURE_NAMES))
    )
    model = registry.fit_classifier(
        output_store,
        MODEL_NAME,
        train_df.withColumnRenamed("ordered_again", "label"),
        placeholder_df,
        regParam=0.01,
    )
    scored = registry.with_probability(
        build_customer_features(shop, cutoff, horizon_days), model
    )
    scored = output_store.replace("repeat_purchase_chances", scored)
    registry.publish(
        output_store, MODEL_NAME, registry.evaluate_classifier(scored, "ordered_again")
    )
    return scored
