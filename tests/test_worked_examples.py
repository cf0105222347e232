"""Test reports and audits against hand-computed results. All names and emails are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cartmill.catalog import jobs
from tests.support.results import assert_same_rows, collect_rows

JAN = datetime(2024, 1, 1)
FEB = datetime(2024, 2, 1)
ARRIVAL = datetime(2026, 1, 5)
FIRST = datetime(2024, 1, 30)
SECOND = datetime(2024, 2, 1, 12)
ANN = "ann@shop.example"

# Order totals are 60, 20, 30, 0 and 10. The data includes product, category and order ties.
SHOP = {
    "customers": [
        (1, "A", "L", ANN),
        (2, "B", "R", "bob@shop.example"),
        (3, "A", "L", f" {ANN}"),
    ],
    "products": [
        (10, "Lamp", "Home", "20.00"),
        (11, "Rug", "Home", "10.00"),
        (12, "Ball", None, "5.00"),
        (13, "Novel", "Books", "20.00"),
        (14, "Sock", "Clothing", "3.00"),
    ],
    "orders": [
        (100, 1, FIRST, "delivered"),
        (101, 1, SECOND, "Returned"),
        (102, 2, SECOND, "shipped"),
        (103, 2, SECOND, "pending"),
        (104, 3, None, None),
    ],
    "order_items": [
        *(
            (100, 10, 1),
            (100, 13, 2),
            (101, 11, 2),
            (102, 10, 1),
            (102, 12, 2),
            (104, 12, 2),
        ),
        (999, 13, 1),
    ],
    "reviews": [
        (1, 1, 10, 5, None, FIRST),
        (2, 2, 10, 2, None, FEB),
        (3, 2, 10, None, None, ARRIVAL),
        (4, 3, 12, 4, "good", None),
        (5, 3, 12, 4, "good", None),
        (6, 3, 12, 1, "good", None),
    ],
    "shipments": [
        (1, 100, "2024-01-31", "2024-02-02", "UPS", "delivered"),
        (2, 100, "2024-01-29", "2024-02-06", "ups", "Delivered"),
        (3, 103, "2024-02-02", "2024-02-01", None, "in_transit"),
        (4, 103, "2024-02-02", "2024-02-02", None, None),
    ],
    "incoming_customers": [
        (7, ARRIVAL, "A", "L", ANN),
        (4, ARRIVAL, "A", "L", ANN, JAN),
    ],
    "incoming_products": [(1, ARRIVAL, 10, "A correction")],
    "incoming_orders": [(1, ARRIVAL, 1), (2, ARRIVAL, 1, FEB, "")],
    "incoming_order_items": [
        *[(1, ARRIVAL, 1, 10, 0)] * 3,
        *((2, ARRIVAL, 1, 10, 1), (3, ARRIVAL, None, 10, None), (4, ARRIVAL, 2, 10, 1)),
    ],
    "incoming_reviews": [(1, ARRIVAL, 1, 10, 6), (2, ARRIVAL, 1, 10, 5, None, FEB)],
    "incoming_shipments": [(1, ARRIVAL, 100)],
}

EXPECTED = {
    "check_primary_keys": [("incoming_order_items", 1, 3)],
    "check_order_item_key": [
        ("incoming_order_items", 1, 10, 2),
        ("incoming_order_items", None, 10, 1),
    ],
    "check_unique_email": [(ANN, 1, 2, 4)],
    "check_value_ranges": [
        ("incoming_order_items", 1, "quantity", 0),
        ("incoming_reviews", 1, "rating", 6),
    ],
    "fill_defaults": [
        ("incoming_customers", 4, JAN, None, 0),
        ("incoming_customers", 7, ARRIVAL, None, 1),
        ("incoming_orders", 1, ARRIVAL, "pending", 2),
        ("incoming_orders", 2, FEB, "", 0),
        ("incoming_reviews", 1, ARRIVAL, None, 1),
        ("incoming_reviews", 2, FEB, None, 0),
        ("incoming_shipments", 1, None, "in_transit", 1),
    ],
    "check_double_entries": [
        ("shop_orders", 103, 102, 2),
        ("shop_reviews", 5, 4, 2),
        ("shop_shipments", 4, 3, 2),
    ],
    "monthly_kpis": [
        (JAN, 1, 1, 1, 3, 60, 60.0, None, None),
        (FEB, 2, 2, 1, 5, 50, 25.0, 50 / 60, None),
    ],
    "category_month_rollup": [
        ("month_category", JAN, "Books", 40, 2, 1),
        ("month_category", JAN, "Home", 20, 1, 1),
        ("month_category", FEB, "Home", 40, 3, 2),
        ("month_category", FEB, None, 10, 2, 1),
        ("month_category", None, None, 10, 2, 1),
        ("month", JAN, None, 60, 3, 1),
        ("month", FEB, None, 50, 5, 2),
        ("month", None, None, 10, 2, 1),
        ("category", None, "Books", 40, 2, 1),
        ("category", None, "Home", 60, 4, 3),
        ("category", None, None, 20, 4, 2),
        ("total", None, None, 120, 10, 4),
    ],
    "revenue_by_order_status": [
        (JAN, "delivered", 1, 60, 1.0),
        (FEB, "pending", 1, 0, 0.0),
        (FEB, "returned", 1, 20, 0.4),
        (FEB, "shipped", 1, 30, 0.6),
        (None, None, 1, 10, 1.0),
    ],
    "daily_revenue_trend": [
        (date(2024, 1, 30), 60, 60, 60),
        (date(2024, 1, 31), 0, 30, 60),
        (date(2024, 2, 1), 50, Decimal("36.67"), 110),
    ],
    "top_products_per_category": [
        ("Books", 1, 13, "Novel", 3),
        ("Home", 1, 10, "Lamp", 2),
        ("Home", 2, 11, "Rug", 2),
        (None, 1, 12, "Ball", 4),
    ],
    "product_scorecard": [
        (10, "Home", 2, 40, 2, 0, SECOND, 3, 3.5),
        (11, "Home", 2, 20, 1, 2, SECOND, 0, None),
        (12, None, 4, 20, 2, 0, SECOND, 3, 3.0),
        (13, "Books", 2, 40, 1, 0, FIRST, 0, None),
        (14, "Clothing", 0, 0, 0, 0, None, 0, None),
    ],
    "product_revenue_concentration": [
        (10, 40, 1, 40, 1 / 3),
        (13, 40, 2, 80, 2 / 3),
        (11, 20, 3, 100, 5 / 6),
        (12, 20, 4, 120, 1.0),
    ],
    "verified_purchase_ratings": [(10, 2, 1, 5.0, 2.0), (12, 0, 3, None, 3.0)],
    "customer_summary": [
        (1, 2, FIRST, SECOND, 80, "Books", 1),
        (2, 2, SECOND, SECOND, 30, "Home", 2),
        (3, 1, None, None, 10, None, 3),
    ],
    "cohort_retention": [(JAN, 0, 1, 1, 1.0), (JAN, 1, 1, 1, 1.0), (FEB, 0, 1, 1, 1.0)],
    "reorder_intervals": [
        (100, 1, 1, None, None),
        (101, 1, 2, 100, 2.5),
        (102, 2, 1, None, None),
        (103, 2, 2, 102, 0.0),
    ],
    "customer_rfm_scores": [(1, SECOND, 2, 80, 1, 3, 3), (2, SECOND, 1, 30, 1, 1, 1)],
    "duplicate_accounts": [(1, ANN, 1, 2, 3), (3, ANN, 1, 2, 3)],
    "carrier_delivery_times": [("ups", JAN, 2, 5.0, 2.0, 8.0, 1, 0.0)],
    "fulfilment_exceptions": [
        (100, "shipped_before_order", 2),
        (102, "missing_shipment", 0),
        (103, "delivered_before_shipped", 2),
        (103, "unexpected_shipment", 2),
    ],
    "shipments_in_transit_daily": [
        ("ups", date(2024, 1, 29), 1),
        ("ups", date(2024, 1, 30), 1),
        ("ups", date(2024, 1, 31), 2),
        ("ups", date(2024, 2, 1), 2),
        ("ups", date(2024, 2, 2), 1),
    ],
}


@pytest.fixture(scope="module")
def shop(make_shop):
    return make_shop(**SHOP)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, shop, name):
    assert_same_rows(collect_rows(jobs()[name](spark, shop)), EXPECTED[name])
