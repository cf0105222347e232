"""Test physical plan properties that query results on small tables cannot reveal."""

import re

import pytest

from cartmill.catalog import jobs
from cartmill.plans.inventory import orders_info
from cartmill.plans.reports import products, standard
from tests.support.plans import get_query_plan

READ_ONLY_JOBS = [
    name
    for name, job in jobs().items()
    if re.search(r"\.(reports|quality)\.", job.__module__)
    and "affinity" not in job.__module__
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_reports_use_only_native_operators_and_equi_joins(spark, small, name):
    plan = get_query_plan(jobs()[name](spark, small))
    assert not re.search("Python|ExistingRDD|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "report", [standard.top_customers_by_spend, standard.best_selling_products]
)
def test_top_n_reports_avoid_global_sort(spark, small, report):
    assert "TakeOrderedAndProject" in get_query_plan(report(spark, small))


def test_top_products_per_category_applies_limit_before_shuffle(spark, small):
    assert "row_number(), 10, Partial" in get_query_plan(
        products.top_products_per_category(spark, small)
    )


def test_reports_prune_unused_columns(spark, small):
    assert "comment" not in get_query_plan(standard.product_ratings(spark, small))
    assert not re.search(
        "status|name|created_at", get_query_plan(standard.monthly_revenue(spark, small))
    )


def test_tables_above_size_threshold_are_not_broadcast(spark, small, as_if_huge):
    assert "Broadcast" not in get_query_plan(
        standard.customer_lifetime_value(spark, small)
    )


def test_short_id_list_is_pushed_down_to_scan(spark, small):
    assert "In(order_id, [1,2,3])" in get_query_plan(
        orders_info(spark, small, order_ids=[1, 2, 3])
    )
