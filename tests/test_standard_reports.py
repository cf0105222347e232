"""Check the values and row order of the nine standard reports against hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest

from cartmill.plans.reports import standard
from tests.support.results import collect_rows

EXPECTED_SPEND = [(1, "Ann Lee", Decimal("68.50")), (2, "Bob Ray", Decimal("30.00"))]


def test_monthly_revenue_includes_cancelled_orders_and_skips_months_without_items(
    spark, small
):
    assert collect_rows(standard.monthly_revenue(spark, small)) == [
        (datetime(2024, 1, 1), Decimal("48.50")),
        (datetime(2024, 2, 1), Decimal("50.00")),
    ]


def test_monthly_revenue_sorts_null_month_last(spark, make_shop):
    shop = make_shop(orders=[(100, 1, None), (101, 1, "2024-02-01")])
    rows = collect_rows(standard.monthly_revenue(spark, shop))
    assert [month for month, _ in rows] == [datetime(2024, 2, 1), None]


def test_spend_excludes_customers_without_purchases(spark, small):
    assert collect_rows(standard.top_customers_by_spend(spark, small)) == EXPECTED_SPEND
    assert (
        collect_rows(standard.customer_lifetime_value(spark, small)) == EXPECTED_SPEND
    )


def test_top_n_reports_break_ties_by_lowest_id(spark, make_shop):
    ids = range(12, 0, -1)
    shop = make_shop(
        customers=[(i, "Same", "Name", f"{i}@shop.example") for i in ids],
        products=[(i, "Same", None, "1.00") for i in ids],
        orders=[(i, i) for i in ids],
        order_items=[(i, i, 1) for i in ids],
    )
    for report in (standard.top_customers_by_spend, standard.best_selling_products):
        assert [row[0] for row in collect_rows(report(spark, shop))] == list(
            range(1, 11)
        )


def test_averages_exclude_orders_without_items(spark, small):
    assert standard.avg_items_per_order(spark, small).first()[0] == pytest.approx(
        10 / 3
    )
    assert standard.avg_order_value(spark, small).first()[0] == pytest.approx(98.5 / 3)


def test_revenue_by_category_groups_null_categories(spark, small):
    assert collect_rows(standard.revenue_by_category(spark, small)) == [
        ("Home", Decimal("60.00")),
        (None, Decimal("30.00")),
        ("Books", Decimal("8.50")),
    ]


def test_best_sellers_are_ranked_by_units(spark, small):
    expected = [(12, "Ball", 6), (10, "Lamp", 3), (11, "Novel", 1)]
    assert collect_rows(standard.best_selling_products(spark, small)) == expected


def test_repeat_customers_counts_orders_without_items(spark, make_shop):
    shop = make_shop(
        orders=[(1, 1), (2, 1), (3, 2), (4, 2), (5, 2), (6, 3), (7, 9), (8, 9)]
    )
    expected = [(2, "Bob Ray", 3), (1, "Ann Lee", 2)]
    assert collect_rows(standard.repeat_customers(spark, shop)) == expected


def test_unrated_reviews_are_counted_but_not_averaged(spark, small):
    expected = [(13, "Sock", None, 1), (10, "Lamp", 5.0, 2), (11, "Novel", 2.5, 2)]
    assert collect_rows(standard.product_ratings(spark, small)) == expected


def test_sums_stay_exact_when_cents_exceed_int64(spark, make_shop):
    max_int = 2**31 - 1
    shop = make_shop(
        products=[(10, "Placeholder", None, "99999999.99")],
        order_items=[(101, 10, max_int), (102, 10, max_int)],
    )
    assert standard.monthly_revenue(spark, shop).first()[1] == 2 * max_int * Decimal(
        "99999999.99"
    )
