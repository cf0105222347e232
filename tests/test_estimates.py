from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cartmill.plans.reports import estimates
from cartmill.sources.store import Store
from tests.support.results import connect_duckdb, rows_of, sort_rows

SALES_SUBQUERY = """(
    SELECT *, CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
)"""


@pytest.fixture(params=["large", "awkward", "empty"])
def shop(request, data_dir):
    is_large = request.param == "large"
    return (
        str(data_dir / "sf0.1") if is_large else request.getfixturevalue(request.param)
    )


def test_buyer_estimates_are_within_five_percent(spark, shop, out):
    exact_result = connect_duckdb(shop).execute(f"""
        SELECT category, month, count(*), count(DISTINCT customer_id),
               sum(count(DISTINCT customer_id) FILTER (month = first_month))
                   OVER (PARTITION BY category ORDER BY month)
        FROM (
            SELECT *, min(month) OVER (PARTITION BY category, customer_id) AS first_month
            FROM {SALES_SUBQUERY}
        )
        WHERE month IS NOT NULL
        GROUP BY category, month
    """)
    estimated_rows = rows_of(estimates.approx_monthly_buyers(spark, shop, out))
    for row, expected in zip(
        estimated_rows, sort_rows(exact_result.fetchall()), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_repeat_purchases_do_not_change_buyer_estimates(spark, make_shop):
    def estimate_buyers(purchases):
        shop = make_shop(
            orders=[
                (i, buyer, datetime(2025, m, 1))
                for i, (m, buyer) in enumerate(purchases)
            ],
            order_items=[(i, 10, 1) for i in range(len(purchases))],
        )
        return rows_of(estimates.approx_monthly_buyers(spark, shop).drop("line_count"))

    unique_purchases = [
        (month, month * i)
        for month, n in enumerate((5, 900, 9000), 1)
        for i in range(n)
    ]
    assert estimate_buyers(unique_purchases) == estimate_buyers(
        unique_purchases[::-1] + unique_purchases[::3]
    )


def test_published_sketches_can_be_merged_across_periods(spark, supplied, out):
    estimates.approx_monthly_buyers(spark, supplied, out)
    total_buyers_expr = estimates.estimate_distinct_buyers(F.hll_union_agg("sketch"))
    estimate = (
        Store(spark, out).read("buyer_sketches").agg(total_buyers_expr).first()[0]
    )
    query = f"SELECT count(DISTINCT customer_id) FROM {SALES_SUBQUERY} WHERE month IS NOT NULL"
    assert estimate == pytest.approx(
        connect_duckdb(supplied).execute(query).fetchall()[0][0], rel=0.03
    )


def test_quantiles_are_observed_totals_within_rank_error(spark, shop):
    exact_result = connect_duckdb(shop).execute(f"""
        SELECT month, list(total ORDER BY total)
        FROM (
            SELECT month, sum(quantity * CAST(price AS DECIMAL(38, 2))) AS total
            FROM {SALES_SUBQUERY} GROUP BY order_id, month
        )
        GROUP BY month
    """)
    totals = dict(exact_result.fetchall())
    estimated_rows = rows_of(estimates.approx_order_value_quantiles(spark, shop))
    assert {row[0]: row[1] for row in estimated_rows} == {
        m: len(t) for m, t in totals.items()
    }
    for month, count, *values in estimated_rows:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            ranks = range(
                bisect_left(totals[month], value), bisect_right(totals[month], value)
            )
            assert any(
                abs(rank + 1 - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def assert_frequent_products_found(spark, shop):
    query = "SELECT product_id, count(*) FROM shop_order_items GROUP BY ALL"
    exact_counts = dict(connect_duckdb(shop).execute(query).fetchall())
    total = sum(exact_counts.values())
    estimated_rows = rows_of(estimates.approx_frequent_products(spark, shop))
    assert {row[0] for row in estimated_rows} >= {
        p for p, n in exact_counts.items() if n >= 0.002 * total
    }
    for product_id, estimate, total_lines in estimated_rows:
        assert exact_counts[product_id] >= 0.001 * total
        assert abs(estimate - exact_counts[product_id]) <= 0.0005 * total
        assert total_lines == total


def test_finds_frequent_products(spark, shop):
    assert_frequent_products_found(spark, shop)


def test_finds_frequent_products_in_long_tail_distribution(spark, make_shop):
    items = [(i, i % 49 if i % 10 == 0 else 100 + i, 1) for i in range(150_000)]
    assert_frequent_products_found(spark, make_shop(order_items=items))


def test_low_min_share_returns_all_qualifying_products(spark, make_shop):
    shop = make_shop(order_items=[(1, product_id, 1) for product_id in range(20_000)])
    assert (
        estimates.approx_frequent_products(spark, shop, min_share=0.00004).count()
        == 20_000
    )


def test_outlier_order_does_not_affect_quantiles_of_other_months(spark, make_shop):
    orders = [(n, 1, datetime(2025, 1 if n else 5, 1)) for n in range(9000)]
    products = [(1, "Pin", None, "0.01"), (2, "Yacht", None, "99999999.99")]

    def estimate_quantiles(outlier_quantity):
        items = [(0, 2, outlier_quantity), *((n, 1, n) for n in range(1, 9000))]
        shop = make_shop(orders=orders, products=products, order_items=items)
        return rows_of(estimates.approx_order_value_quantiles(spark, shop))

    january, may = estimate_quantiles(2**31 - 1)
    assert january == estimate_quantiles(1)[0]
    assert may[2] * 100 == 9999999999 * (2**31 - 1)
