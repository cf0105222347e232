"""Rating prediction from the global mean plus product and customer biases.

These are the baseline estimates of Koren (2008). Most customers write only a review or two, too few
to learn latent factors from, and each bias takes one aggregation, which hot keys cannot skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.dates import timestamp_literal
from cartmill.operators.joins import join_parent
from cartmill.plans.learning.registry import DEFAULT_CUTOFF, publish
from cartmill.schema import REVIEWS
from cartmill.sources.shop import Source, open_shop
from cartmill.sources.store import Store

RATING_FIELD = REVIEWS["rating"]

# Shrink each bias toward zero, as if this many zero-residual reviews had also been observed.
PRIOR_REVIEW_COUNT = 3

# Biases are fitted in this order, each on the residuals of the preceding ones.
BIAS_KEYS = ("product_id", "customer_id")


def _add_rating_estimate(
    reviews: DataFrame, model: Store, keys: Sequence[str]
) -> DataFrame:
    """Add ``estimate``: the mean rating plus the biases for the given keys."""
    df = reviews.withColumn("estimate", F.lit(model.progress["mean_rating"]))
    for key in keys:
        biases = model.read(f"rating_leanings_by_{key}")
        df = (
            join_parent(
                df, biases, key, "left", spread_by="review_id", keys_like=reviews
            )
            .withColumn("estimate", F.col("estimate") + F.zeroifnull("leaning"))
            .drop("leaning")
        )
    return df


def fit_ratings(reviews: DataFrame, model: Store) -> None:
    """Fit the model on rated reviews and save it to the store."""
    mean = F.coalesce(
        F.avg("rating"), F.lit((RATING_FIELD.minimum + RATING_FIELD.maximum) / 2)
    )
    model.progress["mean_rating"] = reviews.agg(mean).first()[0]
    bias = F.sum(F.col("rating") - F.col("estimate")) / (
        F.count("*") + PRIOR_REVIEW_COUNT
    )
    for index, key in enumerate(BIAS_KEYS):
        estimates = _add_rating_estimate(reviews, model, BIAS_KEYS[:index])
        biases = estimates.groupBy(key).agg(bias.alias("leaning"))
        model.replace(f"rating_leanings_by_{key}", biases)


def score_ratings(reviews: DataFrame, model: Store) -> DataFrame:
    """Add ``predicted_rating`` from a saved model. Unseen customers or products have zero bias."""
    clipped = F.least(
        F.greatest("estimate", F.lit(RATING_FIELD.minimum)), F.lit(RATING_FIELD.maximum)
    )
    estimates = _add_rating_estimate(reviews, model, BIAS_KEYS)
    return estimates.select(*reviews.columns, clipped.alias("predicted_rating"))


def predict_ratings(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict ratings for reviews on or after the cutoff, using only customer and product ids."""
    reviews = open_shop(spark, source).reviews
    store = Store(spark, out_dir)
    before_cutoff = F.col("review_date") < timestamp_literal(cutoff)
    fit_ratings(reviews.filter(before_cutoff & F.isnotnull("rating")), store)
    holdout = reviews.filter(~before_cutoff).select(
        "review_id", "customer_id", "product_id", "rating"
    )
    scored = store.replace("predicted_ratings", score_ratings(holdout, store))

    def rmse(prediction: Column | float) -> Column:
        return F.sqrt(F.avg((F.col("rating") - prediction) ** 2))

    metrics = scored.agg(
        F.count("rating").alias("held_out_rows"),
        rmse(F.col("predicted_rating")).alias("rmse"),
        rmse(store.progress["mean_rating"]).alias("rmse_of_mean"),
    )
    publish(store, "predict_ratings", metrics)
    return scored
