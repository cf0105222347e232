"""Test model accuracy on post-cutoff holdout data and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartmill.functions.literals import create_literal_df
from cartmill.plans.learning import (
    delivery,
    forecast,
    ratings,
    recommendations,
    repeat_purchase,
    segments,
    sentiment,
)
from cartmill.sources.shop import open_shop
from cartmill.sources.store import Store
from tests.support.awkward import generate_edge_case_shop
from tests.support.results import (
    assert_same_rows,
    connect_duckdb,
    rows_of,
    collect_values,
)

CUTOFF = datetime(2025, 10, 1)


def read_quality_metrics(spark, out, job):
    return Store(spark, out).read(f"{job.__name__}_quality").first()


def area_under_roc(rows):
    pos, neg = (
        np.array([p for label, p in rows if label is target])
        for target in (True, False)
    )
    return ((pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2) / (
        len(pos) * len(neg)
    )


def test_rating_model_beats_mean_baseline_and_rescores_consistently(
    spark, supplied, out
):
    predictions_df = ratings.predict_ratings(spark, supplied, out)
    actual, predicted = np.array(
        rows_of(predictions_df.dropna(), "rating", "predicted_rating")
    ).T
    rmse = np.sqrt(np.mean((actual - predicted) ** 2))
    assert rmse <= 0.92 * actual.std()
    assert read_quality_metrics(
        spark, out, ratings.predict_ratings
    ).rmse == pytest.approx(rmse)
    rescored_df = ratings.score_ratings(
        predictions_df.drop("predicted_rating"), Store(spark, out)
    )
    assert_same_rows(rows_of(rescored_df), rows_of(predictions_df))


def test_sentiment_model_meets_auc_threshold_and_does_not_truncate_comments(
    spark, supplied, out
):
    scored_df = sentiment.review_sentiment(spark, supplied, out)
    auc = area_under_roc(rows_of(scored_df, "favourable", "probability"))
    assert auc >= 0.85
    reported_auc = read_quality_metrics(
        spark, out, sentiment.review_sentiment
    ).area_under_roc
    assert reported_auc == pytest.approx(auc, abs=0.01)

    # Synthetic comments, ordered from least to most favourable.
    padding = "hm " * 20_000
    suffixes = ["the lid is useless and flimsy", "", "the lid is superb and lovely"]
    texts = list(enumerate(padding + suffix for suffix in suffixes))
    comments_df = create_literal_df(spark, texts, "n int, comment string")
    probs = [
        row[-1]
        for row in rows_of(sentiment.score_comments(comments_df, Store(spark, out)))
    ]
    assert probs[0] < probs[1] < probs[2]


def test_repeat_purchase_model_meets_auc_threshold_and_rescores_consistently(
    spark, supplied, out
):
    scored_df = repeat_purchase.predict_repeat_purchase(spark, supplied, out)
    assert area_under_roc(rows_of(scored_df, "ordered_again", "probability")) >= 0.8
    expected = connect_duckdb(supplied).execute("""
        SELECT customer_id, count(*) FILTER (order_date < '2025-10-01') AS past,
               bool_or(order_date >= '2025-10-01' AND order_date < '2025-12-30')
        FROM shop_orders JOIN shop_customers USING (customer_id)
        GROUP BY customer_id HAVING past > 0 ORDER BY customer_id
    """)
    assert rows_of(scored_df.drop("probability")) == expected.fetchall()
    rescored_df = repeat_purchase.score_customers(
        open_shop(spark, supplied), CUTOFF, Store(spark, out)
    )
    assert_same_rows(rows_of(rescored_df), rows_of(scored_df.drop("ordered_again")))


def test_delivery_model_beats_median_baseline_and_rescores_consistently(
    spark, supplied, out
):
    predictions_df = delivery.predict_delivery_days(spark, supplied, out)
    actual, predicted = np.array(
        rows_of(predictions_df.dropna(), "actual_days", "predicted_days")
    ).T
    mae = np.abs(actual - predicted).mean()
    assert mae <= 0.7 * np.abs(actual - np.median(actual)).mean()
    assert read_quality_metrics(
        spark, out, delivery.predict_delivery_days
    ).mae == pytest.approx(mae)
    holdout_df = open_shop(spark, supplied).shipments.filter(
        "shipped_date >= '2025-10-01'"
    )
    rescored_df = delivery.score_transit_times(holdout_df, Store(spark, out))
    columns = "shipment_id", "predicted_days"
    assert_same_rows(rows_of(rescored_df, *columns), rows_of(predictions_df, *columns))


def test_segments_are_compact_and_centroids_are_published(spark, supplied, out):
    customers = np.array(
        rows_of(segments.customer_segments(spark, supplied, out)), dtype=float
    )
    features = np.column_stack([customers[:, 1], np.log1p(customers[:, 2:4])])
    features, labels = (features - features.mean(0)) / features.std(0), customers[
        :, 4
    ].astype(int)
    centroids = np.array([features[labels == segment].mean(0) for segment in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_centroid == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.32 * (features**2).sum()
    published = np.array(rows_of(Store(spark, out).read("segment_centres")))
    assert published[:, 1].tolist() == np.bincount(labels).tolist()
    assert published[:, 2:] == pytest.approx(centroids)


def test_customers_with_identical_features_share_a_segment(spark, make_shop):
    shop = make_shop(
        orders=[(i, i, "2025-01-01") for i in (1, 2, 3)],
        order_items=[(i, 10, 1) for i in (1, 2, 3)],
    )
    assert collect_values(segments.customer_segments(spark, shop), "segment") == [
        0,
        0,
        0,
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, supplied, out):
    daily_sales = connect_duckdb(supplied).execute("""
        SELECT category, CAST(order_date AS DATE), sum(quantity * price)
        FROM shop_order_items JOIN shop_orders USING (order_id)
        JOIN shop_products USING (product_id) GROUP BY ALL
    """)
    revenue = Counter(
        {(category, day): total for category, day, total in daily_sales.fetchall()}
    )
    rows = rows_of(forecast.forecast_category_revenue(spark, supplied, out))
    assert len(rows) == 28 * len(
        {c for c, day in revenue if day and day < CUTOFF.date()}
    )
    model_error = naive_error = 0.0
    for category, day, actual, predicted in rows:
        assert actual == revenue[category, day]
        baseline_day = date(2025, 9, 24) + timedelta((day - CUTOFF.date()).days % 7)
        model_error += abs(float(actual) - predicted)
        naive_error += float(abs(actual - revenue[category, baseline_day]))
    assert model_error <= naive_error
    metrics = read_quality_metrics(spark, out, forecast.forecast_category_revenue)
    assert tuple(metrics) == pytest.approx((model_error, naive_error))


def test_recommendations_beat_popularity_baseline(spark, supplied, out):
    recommendations.recommend_products(spark, supplied, out)
    hits, baseline_hits = read_quality_metrics(
        spark, out, recommendations.recommend_products
    )
    assert hits > baseline_hits > 0


@pytest.mark.parametrize("front_ranks", [12, recommendations.FRONT_RANKS])
def test_recommendations_match_brute_force_scoring(
    spark, awkward, as_if_huge, out, monkeypatch, front_ranks
):
    monkeypatch.setattr(recommendations, "FRONT_RANKS", front_ranks)
    conn = connect_duckdb(awkward)
    category_by_product = dict(
        conn.execute("SELECT product_id, category FROM shop_products").fetchall()
    )
    purchases = conn.execute("""
        SELECT customer_id, product_id, min(order_date) < '2025-10-01'
        FROM shop_order_items JOIN shop_orders USING (order_id)
        JOIN shop_products USING (product_id) JOIN shop_customers USING (customer_id)
        WHERE order_date IS NOT NULL GROUP BY ALL
    """).fetchall()
    holdout_pairs = {
        (customer, product) for customer, product, is_train in purchases if not is_train
    }
    purchase_history = defaultdict(set)
    for customer, product, is_train in purchases:
        if is_train:
            purchase_history[customer].add(product)
    buyer_counts = Counter(
        product for purchased in purchase_history.values() for product in purchased
    )
    category_counts = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )

    expected, baseline_pairs, prior = [], set(), recommendations.PRIOR_PURCHASE_COUNT
    for customer, purchased in purchase_history.items():
        category_affinity, scores = (
            Counter(category_by_product[product] for product in purchased),
            {},
        )
        for product in category_by_product.keys() - purchased:
            category = category_by_product[product]
            count = buyer_counts[product]
            affinity = category_affinity[category] * (
                count / max(category_counts[category], 1)
            )
            scores[product] = (affinity + prior * (count / buyer_counts.total())) / (
                len(purchased) + prior
            )
        top_products = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:10]
        expected += [
            (customer, rank, *item) for rank, item in enumerate(top_products, 1)
        ]
        baseline_pairs |= {
            (customer, p)
            for p in sorted(scores, key=lambda p: (-buyer_counts[p], p))[:10]
        }

    assert_same_rows(
        rows_of(recommendations.recommend_products(spark, awkward, out)), expected
    )
    hits = len({(row[0], row[2]) for row in expected} & holdout_pairs), len(
        baseline_pairs & holdout_pairs
    )
    assert (
        tuple(read_quality_metrics(spark, out, recommendations.recommend_products))
        == hits
    )


PREDICTION_CASES = [
    (ratings.predict_ratings, ["review_id", "predicted_rating"], 1, 5),
    (sentiment.review_sentiment, ["review_id", "probability"], 0, 1),
    (repeat_purchase.predict_repeat_purchase, ["customer_id", "probability"], 0, 1),
    (delivery.predict_delivery_days, ["shipment_id", "predicted_days"], 0, math.inf),
    (recommendations.recommend_products, ["customer_id", "product_id", "score"], 0, 1),
    (
        forecast.forecast_category_revenue,
        ["category", "forecast_day", "forecast_revenue"],
        0,
        math.inf,
    ),
]


@pytest.fixture(scope="module")
def other_future(make_shop):
    """Build the edge-case shop with post-cutoff orders dropped and ratings/deliveries altered."""
    shop = generate_edge_case_shop()

    def is_holdout(timestamp):
        return timestamp is not None and timestamp >= CUTOFF

    shop["orders"] = [row for row in shop["orders"] if not is_holdout(row[2])]
    shop["reviews"] = [
        (*r[:3], 1, *r[4:]) if is_holdout(r[5]) else r for r in shop["reviews"]
    ]
    shop["shipments"] = [
        (*r[:3], None, r[4]) if is_holdout(r[3]) else r for r in shop["shipments"]
    ]
    return make_shop(**shop)


@pytest.mark.parametrize(("job", "columns", "low", "high"), PREDICTION_CASES)
def test_predictions_are_in_range_and_free_of_data_leakage(
    spark, awkward, other_future, job, columns, low, high
):
    predictions = rows_of(job(spark, awkward), *columns)
    assert predictions
    assert all(math.isfinite(row[-1]) and low <= row[-1] <= high for row in predictions)
    assert_same_rows(rows_of(job(spark, other_future), *columns), predictions)


@pytest.mark.parametrize(
    "job", [*(case[0] for case in PREDICTION_CASES), segments.customer_segments]
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        ratings.predict_ratings,
        sentiment.review_sentiment,
        delivery.predict_delivery_days,
    ],
)
def test_predictions_are_non_null_without_training_data(spark, awkward, job):
    predictions_df = job(spark, awkward, cutoff=datetime(2000, 1, 1))
    row_count, non_null_count = predictions_df.agg(
        F.count("*"), F.count(predictions_df.columns[-1])
    ).first()
    assert row_count == non_null_count > 0
