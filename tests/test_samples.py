import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from pathlib import Path

import pytest

from cartmill.errors import EmptyTable
from cartmill.plans.loading.create import create_store
from cartmill.plans.samples import populate, vocabulary
from cartmill.plans.samples.subset import sample_store
from cartmill.schema import STORE_TABLES
from cartmill.session import get_shared_dir
from cartmill.sources.shop import open_shop
from cartmill.sources.store import Store
from tests.support.results import (
    LARGE_DATA_CONF,
    connect_duckdb,
    rows_of,
    settings,
    collect_values,
)

AS_OF = datetime(2026, 1, 1)
ROW_COUNTS = {
    "customers": 40,
    "products": 9,
    "orders": 120,
    "reviews": 30,
    "shipments": 15,
}

# Allowed values for generated sample rows.
ORDER_STATUSES = "pending processing shipped delivered cancelled returned".split()
CARRIERS = "UPS FedEx USPS DHL".split()
ADJECTIVES = "great terrible excellent poor decent fantastic awful amazing".split()
PRICE_RANGES = {
    "Electronics": (50, 2000),
    "Home": (10, 500),
    "Clothing": (5, 150),
    "Books": (5, 50),
    "Toys": (5, 100),
    "Sports": (10, 300),
    "Beauty": (5, 100),
}


def assert_uniform(values, choices):
    """Assert that exactly these choices occur, each within five sigma of its expected count."""
    counts, choices = Counter(values), list(choices)
    expected = counts.total() / len(choices)
    assert set(counts) == set(choices)
    assert all(abs(count - expected) <= 5 * expected**0.5 for count in counts.values())


def assert_uniform_over_days(timestamps, days):
    assert_uniform(
        ((AS_OF - ts) * 10 // timedelta(days) for ts in timestamps), range(10)
    )


def test_synth_customers(spark, small):
    ids, first_names, last_names, emails, created_at = zip(
        *rows_of(populate.synth_customers(spark, small, count=6000)), strict=True
    )
    assert ids == tuple(range(4, 6004))
    assert_uniform(first_names, vocabulary.FIRST_NAMES)
    assert_uniform(last_names, vocabulary.LAST_NAMES)
    assert_uniform_over_days(created_at, 730)
    assert len(set(emails)) == 6000
    for first, last, email in zip(first_names, last_names, emails, strict=True):
        assert (
            re.fullmatch(r"([a-z.]+)\d*@[a-z.]+", email)[1] == f"{first}.{last}".lower()
        )


def test_synth_customers_avoids_existing_emails(spark, small, make_shop):
    emails = collect_values(populate.synth_customers(spark, small), "email")
    shop = make_shop(
        customers=[(i, "A", "B", email) for i, email in enumerate(emails, 1)]
    )
    assert set(
        collect_values(populate.synth_customers(spark, shop), "email")
    ).isdisjoint(emails)


def test_synth_products(spark, small):
    ids, names, categories, prices, created_at = zip(
        *rows_of(populate.synth_products(spark, small, count=200_000)), strict=True
    )
    assert ids == tuple(range(14, 200_014))
    assert all(re.fullmatch(r"\w+ \w+ [A-Z][a-z]+", name) for name in set(names))
    assert_uniform(categories, PRICE_RANGES)
    assert_uniform_over_days(created_at, 730)
    for category, (low, high) in PRICE_RANGES.items():
        category_prices = [
            p for c, p in zip(categories, prices, strict=True) if c == category
        ]
        assert low <= min(category_prices) and max(category_prices) <= high
        assert_uniform(
            (min(9, (p - low) * 10 // (high - low)) for p in category_prices), range(10)
        )
        if category == "Books":
            assert (min(category_prices), max(category_prices)) == (low, high)


def test_synth_orders_samples_sparse_ids_uniformly(spark, make_shop, out):
    customer_ids = [-3, 5, 2**40]
    product_ids = [1, 2, 70, 900, 2**33]
    shop = make_shop(
        customers=[(i, "A", "B", str(i)) for i in customer_ids],
        products=[(i, "P", None, "1.00") for i in product_ids],
    )
    ids, customers, dates, statuses, baskets, quantities = zip(
        *rows_of(populate.synth_orders(spark, shop, out, count=8000)), strict=True
    )
    assert ids == tuple(range(104, 8104))
    assert_uniform(
        zip(customers, statuses, strict=True),
        [(c, s) for c in customer_ids for s in ORDER_STATUSES],
    )
    assert_uniform_over_days(dates, 365)
    assert_uniform(map(len, baskets), range(1, 5))
    for size in range(1, 5):
        assert_uniform(
            (tuple(b) for b in baskets if len(b) == size),
            combinations(product_ids, size),
        )
    assert_uniform((n for basket in quantities for n in basket), range(1, 6))
    assert open_shop(spark, out).order_items.count() == 5 + sum(map(len, baskets))


@pytest.mark.parametrize("products", [1, 2, 3])
def test_basket_size_is_capped_at_catalog_size(spark, make_shop, products):
    shop = make_shop(
        products=[(i, "P", None, "1.00") for i in range(products)],
        orders=[(i, 1) for i in range(600)],
    )
    baskets = rows_of(populate.expand_order_items(spark, shop))
    assert [basket[0] for basket in baskets] == list(range(600))
    assert_uniform((basket[1] for basket in baskets), range(1, products + 1))
    assert all(
        size == len(set(ids)) == len(quantities) for _, size, ids, quantities in baskets
    )


def test_synth_reviews(spark, small):
    ids, customers, products, ratings, comments, dates = zip(
        *rows_of(populate.synth_reviews(spark, small, count=6000)), strict=True
    )
    assert ids == tuple(range(6, 6006))
    assert_uniform(
        zip(customers, products, strict=True),
        [(c, p) for c in (1, 2, 3) for p in range(10, 14)],
    )
    pattern = r"This product is (\w+)\. [A-Z]\w+( \w+){7}\."
    adjectives = [re.fullmatch(pattern, comment)[1] for comment in comments]
    assert_uniform(
        zip(ratings, adjectives, strict=True),
        [(rating, word) for rating in range(1, 6) for word in ADJECTIVES],
    )
    assert_uniform_over_days(dates, 365)


class TestShipments:
    def test_created_only_for_shipped_and_delivered_orders(self, spark, make_shop):
        statuses = [
            "pending",
            "Shipped",
            "DELIVERED",
            "shipped ",
            None,
            "",
            "delivered",
        ]
        shop = make_shop(
            orders=[(i, 1, None, status) for i, status in enumerate(statuses)]
        )
        shipments_df = populate.derive_shipments(spark, shop)
        assert rows_of(shipments_df.drop("shipping_method")) == [
            (1, 8, None, None, None, "in_transit"),
            (2, 9, None, None, None, "delivered"),
            (6, 10, None, None, None, "delivered"),
        ]

    def test_lead_times_and_carriers_are_uniform_and_independent(self, spark, supplied):
        columns = "order_date", "shipped_date", "delivery_date", "shipping_method"
        rows = rows_of(populate.derive_shipments(spark, supplied).dropna(), *columns)
        assert_uniform(
            (
                (shipped - ordered, arrived - shipped, carrier)
                for ordered, shipped, arrived, carrier in rows
            ),
            [
                (timedelta(handling_days), timedelta(transit_days), carrier)
                for handling_days in range(1, 4)
                for transit_days in range(1, 8)
                for carrier in CARRIERS
            ],
        )

    def test_limit_returns_prefix_of_full_result(self, spark, awkward, as_if_huge):
        all_rows = rows_of(populate.derive_shipments(spark, awkward))
        for limit, expected in (
            (7, all_rows[:7]),
            (0, all_rows),
            (None, all_rows[:150]),
        ):
            limited_df = populate.derive_shipments_limited(spark, awkward, limit=limit)
            assert rows_of(limited_df) == expected

    def test_backfill_is_idempotent(self, spark, small, out):
        backfilled_df = populate.backfill_missing_shipments(spark, small, out)
        assert rows_of(backfilled_df, "order_id", "shipment_id") == [(102, 8)]
        assert populate.backfill_missing_shipments(spark, small, out).isEmpty()
        assert Store(spark, out).version == 1


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (populate.synth_orders, "customers"),
        (populate.synth_orders, "products"),
        (populate.synth_reviews, "customers"),
        (populate.synth_reviews, "products"),
        (populate.expand_order_items, "products"),
        (populate.derive_shipments, "orders"),
        (populate.derive_shipments_limited, "orders"),
        (populate.backfill_missing_shipments, "orders"),
        (populate.populate_store, "products"),
        (populate.populate_store, "orders"),
    ],
)
def test_empty_parent_table_raises_without_committing(
    spark, make_shop, out, job, table
):
    with pytest.raises(EmptyTable, match=table):
        job(spark, make_shop(**{table: []}), out)
    assert Store(spark, out).version == 0


@pytest.mark.parametrize(
    "job",
    [
        populate.synth_customers,
        populate.synth_products,
        populate.synth_orders,
        populate.synth_reviews,
    ],
)
def test_zero_count_writes_nothing(spark, small, out, job):
    assert job(spark, small, out, count=0).isEmpty()
    assert not Path(out).exists()


class TestPopulateStore:
    def test_store_populated_from_scratch_satisfies_constraints(self, spark, out):
        report_df = populate.populate_store(spark, out, out, **ROW_COUNTS)
        rows_added = dict(rows_of(report_df, "table_name", "rows_added"))
        assert 120 <= rows_added.pop("shop_order_items") <= 480
        assert rows_added == {
            f"shop_{table}": count for table, count in ROW_COUNTS.items()
        }
        assert collect_values(create_store(spark, out), "rows_rejected") == [0] * 6

    def test_output_is_deterministic_per_seed(self, spark, small, tmp_path):
        def generate_tables(name, seed):
            populate.populate_store(
                spark, small, str(tmp_path / name), seed=seed, **ROW_COUNTS
            )
            return [
                rows_of(open_shop(spark, tmp_path / name).read(t)) for t in STORE_TABLES
            ]

        baseline = generate_tables("first", seed=1)
        with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "3"}):
            assert generate_tables("same", seed=1) == baseline
        assert all(
            a != b
            for a, b in zip(generate_tables("other", seed=2), baseline, strict=True)
        )

    def test_tables_are_doubled_by_default_and_skipped_on_zero(self, spark, small):
        report_df = populate.populate_store(spark, small, orders=0, shipments=0)
        assert rows_of(report_df) == [
            ("shop_customers", 3, 3, 3, 6),
            ("shop_order_items", 5, None, 0, 5),
            ("shop_orders", 4, 0, 0, 4),
            ("shop_products", 4, 4, 4, 8),
            ("shop_reviews", 5, 5, 5, 10),
            ("shop_shipments", 1, 0, 0, 1),
        ]

    def test_rejects_negative_counts(self, spark, small):
        with pytest.raises(ValueError, match="-1 rows"):
            populate.populate_store(spark, small, reviews=-1)


def test_sample_store_includes_all_rows_related_to_sampled_customers(
    spark, supplied, out
):
    counts = rows_of(sample_store(spark, supplied, out))
    assert abs(len(counts) - 300) <= 1.5 * 3000**0.5

    conn = connect_duckdb(supplied)
    conn.execute(
        "CREATE TABLE chosen AS SELECT unnest(?) AS customer_id",
        [[r[0] for r in counts]],
    )
    join_clauses = {
        "customers": "chosen USING (customer_id)",
        "orders": "chosen USING (customer_id)",
        "reviews": "chosen USING (customer_id)",
        "order_items": "orders USING (order_id)",
        "shipments": "orders USING (order_id)",
        "products": "(FROM order_items UNION BY NAME FROM reviews) USING (product_id)",
    }
    for name, join_clause in join_clauses.items():
        conn.execute(f"CREATE TABLE {name} AS FROM shop_{name} SEMI JOIN {join_clause}")
    for table in STORE_TABLES:
        expected = conn.execute(f"FROM {table.short_name} ORDER BY 1, 2").fetchall()
        assert rows_of(open_shop(spark, out).read(table)) == expected

    sources = (
        "orders",
        "order_items NATURAL JOIN orders",
        "shipments JOIN orders USING (order_id)",
    )
    subqueries = ", ".join(
        f"(SELECT count(*) FROM {source} WHERE customer_id = chosen.customer_id)"
        for source in (*sources, "reviews")
    )
    assert (
        counts
        == conn.execute(f"SELECT *, {subqueries} FROM chosen ORDER BY 1").fetchall()
    )


class TestChosenIds:
    LISTS = {
        "customer_ids": [3, 1, 3, 77],
        "product_ids": [12, 11],
        "order_ids": [104, 103, 102],
    }

    def test_uses_only_listed_existing_ids_regardless_of_list_order(self, spark, small):
        df = populate.populate_for_ids(
            spark, small, orders=40, reviews=40, **self.LISTS
        )
        assert set(collect_values(df, "customer_id")) == {1, 3, None}
        assert set(
            collect_values(df.selectExpr("explode(product_ids) AS id"), "id")
        ) == {11, 12}
        assert rows_of(df.dropna(subset="order_id")) == [
            ("shop_shipments", 8, 102, None, None)
        ]
        reversed_ids = {name: ids[::-1] for name, ids in self.LISTS.items()}
        rerun_df = populate.populate_for_ids(
            spark, small, orders=40, reviews=40, **reversed_ids
        )
        assert len(rows_of(df)) == 81 and rows_of(rerun_df) == rows_of(df)

    def test_individual_jobs_accept_id_filters(self, spark, small):
        id_filters = {
            "customer_ids": spark.range(2, 3).toDF("customer_id"),
            "product_ids": [13],
        }
        orders_df = populate.synth_orders(spark, small, count=3, **id_filters)
        assert rows_of(orders_df, "customer_id", "product_ids") == [(2, [13])] * 3
        reviews_df = populate.synth_reviews(spark, small, count=3, **id_filters)
        assert rows_of(reviews_df, "customer_id", "product_id") == [(2, 13)] * 3
        shipments_df = populate.derive_shipments(spark, small, order_ids=[100, 101])
        assert collect_values(shipments_df, "order_id") == [100]

    def test_rejects_id_list_with_no_matching_rows(self, spark, small, out):
        with pytest.raises(EmptyTable, match="shop_orders"):
            populate.populate_for_ids(
                spark, small, out, **self.LISTS | {"order_ids": [104]}
            )
        assert Store(spark, out).version == 0


def test_shipment_jobs_clean_up_temp_tables(spark, small, out):
    scratch_dir = Path(get_shared_dir(spark))
    paths_before = set(scratch_dir.glob("*"))
    assert populate.derive_shipments(spark, small, out).count() == 2
    assert set(scratch_dir.glob("*")) == paths_before
