"""Streaming aggregation of reviews into product ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.operators.screening import is_valid, validate_rows
from cartmill.plans.loading.admission import quarantine
from cartmill.schema import INCOMING_REVIEWS, PRODUCTS
from cartmill.session import run_concurrently
from cartmill.sources.shop import Source
from cartmill.sources.store import Store
from cartmill.streaming.runner import StreamJob

# The table stores integer sums so that the mean does not depend on aggregation order.
SUM_COLUMNS = ("review_count", "new_reviews", "rated_reviews", "rating_sum")


def _to_partial_sums(reviews: DataFrame, *, new: bool) -> DataFrame:
    has_rating = F.isnotnull("rating").cast("long")
    values = (F.lit(1), F.lit(int(new)), has_rating, F.zeroifnull("rating"))
    return reviews.select("product_id", *values).toDF("product_id", *SUM_COLUMNS)


def _aggregate_by_product(partial_sums: DataFrame) -> DataFrame:
    totals = partial_sums.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    return totals.withColumn("avg_rating", F.try_divide("rating_sum", "rated_reviews"))


def stream_product_ratings(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain each product's review count and mean rating, initialized from the stored reviews.

    Entries that fail validation are quarantined once in ``rejected_review_entries``.
    """
    sink = Store(spark, out_dir)
    table = "live_product_ratings"
    job = StreamJob(spark, table, source, sink, every)
    if table not in sink:
        initial_totals = _aggregate_by_product(
            _to_partial_sums(job.shop.reviews, new=False)
        )
        sink.replace(table, initial_totals.join(job.shop.ids(PRODUCTS), "product_id"))
        sink.commit()

    def merge_batch(batch_df: DataFrame) -> None:
        entries = job.shop.to_open_accounts(job.new_entries(batch_df))
        validated_df = validate_rows(
            entries, INCOMING_REVIEWS, job.shop.parent_ids(INCOMING_REVIEWS)
        )
        batch_totals = _aggregate_by_product(
            _to_partial_sums(validated_df.filter(is_valid()), new=True)
        )
        previous_totals = sink.read(table).join(batch_totals, "product_id", "left_semi")
        run_concurrently(
            spark,
            lambda: sink.upsert(
                table,
                _aggregate_by_product(previous_totals.unionByName(batch_totals)),
                ["product_id"],
            ),
            lambda: quarantine(
                sink, "rejected_review_entries", validated_df.filter(~is_valid())
            ),
        )

    job.run([INCOMING_REVIEWS], merge_batch)
    return sink.read(table).select(
        "product_id", "review_count", "new_reviews", "avg_rating"
    )
