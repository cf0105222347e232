"""Tests for product grouping and ranking when many products appear in exactly the same baskets."""

import random

import pytest

from cartmill.plans.reports.affinity import product_groups, product_rank
from tests.support.results import (
    assert_matches_reference_sql,
    assert_same_rows,
    rows_of,
)


def make_shop_from_baskets(make_shop, baskets, product_ids):
    items = [
        (order_id, product_id, 1)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    return make_shop(
        order_items=items, products=[(n, "P", None, "1.00") for n in product_ids]
    )


def test_handles_three_identical_baskets_of_100000_products(spark, make_shop):
    product_ids = range(100_000)
    shop = make_shop_from_baskets(make_shop, [product_ids] * 3, product_ids)
    groups_df = product_groups(spark, shop).groupBy("group_id", "group_size").count()
    assert rows_of(groups_df) == [(0, 100_000, 100_000)]
    ranks_df = product_rank(spark, shop).groupBy("neighbours", "score").count()
    assert_same_rows(rows_of(ranks_df), [(99_999, 1e-5, 100_000)])


@pytest.mark.parametrize("job", [product_groups, product_rank])
def test_collapsing_products_with_identical_baskets_preserves_results(
    spark, make_shop, job
):
    rng = random.Random(3)
    bundles = [range(10 * n, 10 * n + rng.randint(1, 5)) for n in range(30)]
    baskets = [
        [p for bundle in rng.sample(bundles, rng.randint(1, 5)) for p in bundle]
        for _ in range(60)
    ]
    shop = make_shop_from_baskets(make_shop, baskets, [n for n in range(300) if n % 7])
    assert_matches_reference_sql(job(spark, shop), job, shop)
