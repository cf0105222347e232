"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.dates import truncate_to_day
from cartmill.functions.literals import create_literal_df
from cartmill.operators.frames import materialize
from cartmill.plans.sales import build_buyer_profiles
from cartmill.session import run_concurrently
from cartmill.sources.shop import Source, open_shop
from cartmill.sources.store import Store

# A feature with a standard deviation below this is constant apart from floating-point error.
MIN_STDDEV = 1e-9


def _standardize(column: Column, mean: float | None, stddev: float | None) -> Column:
    return (column - mean) / stddev if (stddev or 0) > MIN_STDDEV else F.lit(0.0)


def customer_segments(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    segments: int = 5,
    as_of: date = date(2026, 1, 1),
    seed: int = 0,
) -> DataFrame:
    """Cluster buyers into segments by recency, frequency and spend.

    Frequency and spend are log-transformed so that outliers do not form their own clusters. All
    three features are then standardized to mean 0 and variance 1. Publishes ``customer_segments``,
    ``segment_scaling`` (scaling parameters) and ``segment_centres`` (scaled centroids and sizes).
    """
    output_store = Store(spark, out_dir)
    recency = F.datediff(F.lit(as_of), truncate_to_day("last_order_at")).alias(
        "recency_days"
    )
    profiles = build_buyer_profiles(open_shop(spark, source))
    profiles = profiles.select("customer_id", recency, "order_count", "total_spent")
    # Initial centroids are sampled by row position, so sort the rows to make runs reproducible.
    buyers = materialize(profiles.sortWithinPartitions("customer_id"), "buyers")

    features = {
        "recency": F.col("recency_days"),
        "frequency": F.log1p("order_count"),
        "spend": F.log1p(F.greatest("total_spent", F.lit(0))),
    }
    feature_stats = buyers.agg(
        *(F.array(F.avg(c), F.stddev_pop(c)) for c in features.values())
    ).first()
    scaling_params = [
        (name, *stats) for name, stats in zip(features, feature_stats, strict=True)
    ]
    scaled = {
        name: _standardize(features[name], mean, stddev)
        for name, mean, stddev in scaling_params
    }
    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled.values()))
    )
    if buyers.isEmpty():
        clustered_df = features_df.withColumn("segment", F.lit(0))
    else:
        k_means = KMeans(
            k=segments, seed=seed, tol=0.01, maxIter=60, predictionCol="segment"
        )
        clustered_df = k_means.fit(features_df).transform(features_df)

    assignments = output_store.replace(
        "customer_segments", clustered_df.drop("features")
    )
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("size"),
        *(F.avg(column).alias(name) for name, column in scaled.items()),
    )
    scaling_df = create_literal_df(
        spark, scaling_params, "measure string, mean double, deviation double"
    )
    run_concurrently(
        spark,
        lambda: output_store.replace("segment_centres", centroids),
        lambda: output_store.replace("segment_scaling", scaling_df),
    )
    output_store.commit()
    return assignments
