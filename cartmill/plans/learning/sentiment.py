"""Binary sentiment classification of review comments."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.dates import timestamp_literal
from cartmill.functions.literals import create_literal_df
from cartmill.operators.frames import repartition_if_small
from cartmill.plans.learning import registry
from cartmill.sources.shop import Source, open_shop
from cartmill.sources.store import Store

MODEL_NAME = "review_sentiment"

MIN_POSITIVE_RATING = 4

# Unigrams and bigrams are hashed into this many features, which avoids building a vocabulary.
NUM_FEATURES = 1 << 16

# Standardization is disabled so that regularization keeps the weights of rare words small.
TRAINING_PARAMS = {"regParam": 0.001, "standardization": False, "maxIter": 15}


def with_features(df: DataFrame) -> DataFrame:
    """Hash the unigrams and bigrams of ``comment`` into ``features``. Bigrams capture negation."""
    tokens = F.regexp_extract_all(
        F.lower("comment"), F.lit(r"[\p{L}\p{M}\p{N}']+|\p{So}"), 0
    )
    next_tokens = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words",
        next_tokens,
        lambda token, next_token: F.concat_ws(" ", token, next_token),
    )
    terms_df = df.withColumn("words", tokens).withColumn(
        "terms", F.concat("words", bigrams)
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(terms_df).drop("words", "terms")


def score_comments(df: DataFrame, model_store: Store) -> DataFrame:
    """Add the ``probability`` that each non-null ``comment`` is positive, using a saved model."""
    return registry.with_probability(
        with_features(df), registry.load_classifier(model_store, MODEL_NAME)
    )


def review_sentiment(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: datetime = registry.DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on rated comments from before the cutoff, and score later, undated or unrated ones.

    ``favourable`` indicates whether the rating is at least 4, and is null for unrated reviews.
    """
    output_store = Store(spark, out_dir)
    reviews = open_shop(spark, source).reviews.filter(F.col("comment") != "")
    is_positive = F.col("rating") >= MIN_POSITIVE_RATING
    is_train = F.isnotnull("rating") & (
        F.col("review_date") < timestamp_literal(cutoff)
    ).eqNullSafe(True)

    train_df = reviews.filter(is_train).select(
        "review_id", is_positive.alias("label"), "comment"
    )
    train_df = with_features(repartition_if_small(train_df, by="review_id"))
    placeholder_df = with_features(create_literal_df(spark, [("",)], "comment string"))
    model = registry.fit_classifier(
        output_store, MODEL_NAME, train_df, placeholder_df, **TRAINING_PARAMS
    )

    holdout_df = reviews.filter(~is_train).select(
        "review_id", is_positive.alias("favourable"), "comment"
    )
    scored = registry.with_probability(
        with_features(repartition_if_small(holdout_df, by="review_id")), model
    )
    scored = output_store.replace("review_sentiments", scored.drop("comment"))
    registry.publish(
        output_store, MODEL_NAME, registry.evaluate_classifier(scored, "favourable")
    )
    return scored
