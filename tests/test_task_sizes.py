"""Check how much data a single task sorts or holds in memory for large tables."""

import re
from pathlib import Path
from unittest.mock import PropertyMock, patch

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from cartmill.operators import baskets, frames
from cartmill.operators.grouping import aggregate_by
from cartmill.operators.joins import join_parent
from cartmill.operators.ordering import top_n_per_group
from cartmill.plans.learning import recommendations
from cartmill.plans.learning.recommendations import generate_candidates
from cartmill.plans.loading import create, recurring
from cartmill.plans.loading.admission import FeedLoader
from cartmill.plans.loading.create import create_store
from cartmill.plans.quality import keys
from cartmill.plans.reports import revenue, standard
from cartmill.plans.reports.affinity import product_groups
from cartmill.schema import CUSTOMERS, FEED_BY_TABLE, ORDER_ITEMS, ORDERS
from cartmill.session import default_settings
from cartmill.sources.shop import distinct_entries, open_shop, open_writable_shop
from cartmill.sources.store import Store
from tests.support.plans import (
    executed_plans,
    get_query_plan,
    capture_shuffle_writes,
    capture_shuffle_reads,
)
from tests.support.results import (
    assert_matches_reference_sql,
    rows_of,
    settings,
    collect_values,
)

ROWS_PER_TASK = 1000


@pytest.fixture(autouse=True)
def small_tasks(as_if_huge):
    with patch.object(frames, "ROWS_PER_TASK", ROWS_PER_TASK):
        yield


@pytest.fixture
def many(spark):
    """Return a skewed DataFrame where 20% of rows have key 7 and some keys are null."""
    key = F.when(F.col("id") % 5 == 0, 7).when(
        F.col("id") % 97 != 1, F.col("id") % 3000
    )
    return spark.range(20 * ROWS_PER_TASK, numPartitions=2).withColumn("key", key)


def max_partition_rows(df):
    return max(collect_values(df.groupBy(F.spark_partition_id()).count(), "count"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_parent_avoids_sorting_large_input(spark, many, how):
    parent_df = spark.range(2500).selectExpr(
        "nullif(id % 2000, 3) AS key", "-id AS extra"
    )
    joined_df = join_parent(many, parent_df, "key", how, spread_by="id")
    assert "Sort" not in get_query_plan(joined_df)
    assert rows_of(joined_df) == rows_of(many.join(parent_df, "key", how))


def test_oversized_parent_falls_back_to_sort_merge_join(spark, many):
    parent_df = spark.range(10**9).toDF("key")
    assert "SortMergeJoin" in get_query_plan(
        join_parent(many, parent_df, "key", spread_by="id")
    )


def test_upsert_into_large_table_replaces_hot_and_null_keys(spark, many, out):
    store = Store(spark, out)
    updates_df = many.filter("id IN (0, 1, 2)")
    store.append("rows", many)
    store.upsert("rows", updates_df, ["key"])
    assert rows_of(store.read("rows")) == rows_of(
        many.filter("key NOT IN (7, 2)").union(updates_df)
    )


def test_aggregate_by_bounds_task_size_regardless_of_parallelism(many):
    with patch.object(
        SparkContext, "defaultParallelism", PropertyMock(return_value=500)
    ):
        sums_df = aggregate_by(
            many, ["id"], {"n": (F.sum, F.lit(1))}, keys_like=many.select("id")
        )
    assert max_partition_rows(sums_df) < 1.25 * ROWS_PER_TASK


def test_create_store_splits_loaded_and_rejected_rows_without_sorting(spark, small):
    with executed_plans(spark) as plans:
        create_store(spark, small)
    write_plans = [plan for plan in plans if "WriteFiles" in plan]
    assert len(write_plans) == 6
    assert not any(re.search(r"part#\d+ ASC", plan) for plan in write_plans)


def test_basket_scan_uses_small_splits_and_restores_session_conf(spark, small):
    get_split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes
    sizes = []

    def materialize_spy(df, label):
        sizes.append(get_split_bytes())
        return frames.materialize(df, label)

    original_size = get_split_bytes()
    with patch.object(baskets, "materialize", materialize_spy):
        product_groups(spark, small)
    assert max(sizes) < original_size / 10
    assert get_split_bytes() == original_size


def test_foreign_key_check_deduplicates_in_bounded_tasks(spark, make_shop):
    orders = [
        (entry_id, "2024-01-01", entry_id % 5) for entry_id in range(12 * ROWS_PER_TASK)
    ]
    shop_dir = make_shop(incoming_orders=orders + orders[:1] * 3 * ROWS_PER_TASK)
    with patch.object(keys, "distinct_entries", wraps=distinct_entries) as dedup_spy:
        result_df = keys.check_foreign_keys(spark, shop_dir)
    assert_matches_reference_sql(result_df, keys.check_foreign_keys, shop_dir)
    for (df,), _ in dedup_spy.call_args_list:
        counts_df = df.groupBy(F.spark_partition_id()).agg(
            F.count_distinct("entry_id").alias("n")
        )
        assert max(collect_values(counts_df, "n"), default=0) < 1.25 * ROWS_PER_TASK


def test_key_exceeding_task_size_is_hot_regardless_of_row_share(spark):
    df = spark.range(80 * ROWS_PER_TASK, numPartitions=2)
    df = df.withColumn("key", F.when(F.col("id") % 25 == 0, 0).otherwise(F.col("id")))
    joined_df = join_parent(
        df, spark.range(300).toDF("key"), "key", "left", spread_by="id"
    )
    assert max_partition_rows(joined_df) < 1.5 * ROWS_PER_TASK


@pytest.mark.parametrize("others", [40, 2000])
def test_candidate_count_does_not_grow_with_purchase_history(spark, others):
    """Customer 0 bought the 100 best sellers and 400 products that nobody else bought."""
    products_df = spark.range(1000).selectExpr("id AS product_id", "'Home' AS category")
    heavy_buyer_df = (
        spark.range(1000).filter("id < 100 OR id >= 600").selectExpr("0L", "id")
    )
    other_buyers_df = spark.range(2400).selectExpr(
        f"1 + id * {others} DIV 2400", "id % 600"
    )
    purchases_df = heavy_buyer_df.union(other_buyers_df).toDF(
        "customer_id", "product_id"
    )
    purchases_df = purchases_df.withColumn("category", F.lit("Home"))
    default_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(spark, default_conf):
        candidates_df = generate_candidates(products_df, purchases_df, 3)
        candidate_ids = collect_values(
            candidates_df.filter("customer_id = 0"), "product_id"
        )
        top_ranked_df = top_n_per_group(candidates_df, ["customer_id"], ["rank"], 1)
        assert candidate_ids == [100, 100, 101, 101, 102, 102]
        assert collect_values(top_ranked_df, "customer_id") == list(range(others + 1))


def test_retry_does_not_shuffle_previously_accepted_entries(spark, make_shop):
    """Entry 0 is quarantined until customer 4 signs up, after all other orders are loaded."""
    orders = [
        (entry_id, "2026-01-01", 1 if entry_id else 4)
        for entry_id in range(ROWS_PER_TASK)
    ]
    orphan = (ROWS_PER_TASK, "2026-01-01", 99)
    # The name and email address are synthetic test data.
    signup = (1, "2026-01-02", "Dee", "Orr", "dee@shop.example")
    feeds = open_shop(
        spark, make_shop(incoming_orders=[*orders, orphan], incoming_customers=[signup])
    )
    shop = open_writable_shop(spark, feeds)
    for table in (ORDERS, CUSTOMERS):
        FeedLoader(shop, table).admit(feeds.read(FEED_BY_TABLE[table]))
    with capture_shuffle_reads(spark) as counts:
        assert recurring._retry_quarantined(shop) == 1
    assert 0 < sum(counts) < ROWS_PER_TASK / 10
    assert collect_values(FeedLoader(shop, ORDERS).accepted, "entry_id") == list(
        range(ROWS_PER_TASK)
    )
    assert collect_values(FeedLoader(shop, ORDERS).rejected, "entry_id") == [
        ROWS_PER_TASK
    ]


@pytest.fixture(scope="module")
def busy(make_shop):
    """Build order items for 24 tasks: product 0 is in every order; others rarely repeat in a month."""
    order_ids = range(6 * ROWS_PER_TASK)
    product_ids = range(1500)
    return make_shop(
        products=[(p, "Lamp", f"kind {p % 7}", f"{p % 90}.25") for p in product_ids],
        orders=[(o, 1, f"2024-{o % 12 + 1:02d}-15") for o in order_ids],
        order_items=[
            (o, line and 1 + (3 * o + line) % 1499, 1 + line)
            for o in order_ids
            for line in range(4)
        ],
        incoming_products=[
            (p, "2026-01-01", p, None, None, 1.005) for p in product_ids[::5]
        ],
    )


def test_rollup_aggregates_orders_in_bounded_tasks(spark, busy):
    job = revenue.category_month_rollup
    result_df = job(spark, busy)
    with capture_shuffle_reads(spark) as counts:
        assert_matches_reference_sql(result_df, job, busy)
    assert max(counts) < 1.75 * ROWS_PER_TASK


def test_create_store_validates_keys_in_bounded_tasks(spark, busy):
    with capture_shuffle_reads(spark) as counts:
        create._validate_constraints(open_shop(spark, busy).order_items, ORDER_ITEMS)
    assert max(counts) < 1.25 * ROWS_PER_TASK


def test_product_pairs_are_counted_in_bounded_tasks(spark):
    """Products 0 and 1 are in every basket, and most other pairs co-occur only once."""
    product_expr = "IF(id % 12 < 2, id % 12, 12 * pmod(hash(id), 80) + id % 12)"
    df = spark.range(6000).selectExpr(
        "id DIV 12 AS order_id", f"{product_expr} AS product_id"
    )
    pairs_df = baskets.Baskets(df).pairs(3)
    with capture_shuffle_reads(spark) as counts:
        actual = rows_of(pairs_df)
    joined_df = df.toDF("order_id", "a").join(df.toDF("order_id", "b"), "order_id")
    assert actual == rows_of(
        joined_df.filter("a < b").groupBy("a", "b").count().filter("count >= 3")
    )
    assert max(counts) < 1.5 * ROWS_PER_TASK


def test_foreign_keys_are_looked_up_in_bounded_tasks(spark, busy):
    result_df = keys.check_foreign_keys(spark, busy)
    with capture_shuffle_reads(spark) as counts:
        assert_matches_reference_sql(result_df, keys.check_foreign_keys, busy)
    assert max(counts) < 1.75 * ROWS_PER_TASK


def test_price_change_impact_aggregates_in_bounded_tasks(spark, busy):
    job = revenue.price_change_impact
    result_df = job(spark, busy)
    with capture_shuffle_reads(spark) as counts:
        assert_matches_reference_sql(result_df, job, busy)
    assert max(counts) < 1.75 * ROWS_PER_TASK


def test_hits_are_counted_once_per_recommendation_in_bounded_tasks(spark):
    recs_df = spark.range(20 * ROWS_PER_TASK).selectExpr("id DIV 10", "id % 10")
    recs_df = recs_df.toDF("customer_id", "product_id")
    bought_df = recs_df.filter("product_id = 3")
    recs = {
        "same": recs_df,
        "shifted": recs_df.withColumn("product_id", F.col("product_id") + 5),
    }
    with capture_shuffle_reads(spark) as counts:
        hits_df = recommendations.count_hits(
            recs, bought_df.union(bought_df), 20 * ROWS_PER_TASK
        )
        assert rows_of(hits_df) == [(2 * ROWS_PER_TASK, 0)]
    assert max(counts) < 1.25 * ROWS_PER_TASK


@pytest.fixture
def long_files(spark, busy, tmp_path):
    """Rewrite `busy` with many small row groups; by default Spark reads each file in one task."""
    for file in Path(busy).glob("*.parquet"):
        options = {"compression": "none", "use_dictionary": False}
        pq.write_table(
            pq.read_table(file), tmp_path / file.name, row_group_size=250, **options
        )
    with (
        patch.object(frames, "SMALL_SCAN_BYTES", 20 * ROWS_PER_TASK),
        default_settings(spark, {"spark.sql.files.minPartitionNum": "1"}),
    ):
        yield str(tmp_path)


def assert_scans_are_bounded(spark, job, shop_dir):
    """Assert that per-task shuffle writes are bounded, with headroom for hot key sampling."""
    with capture_shuffle_writes(spark) as counts:
        assert_matches_reference_sql(job(spark, shop_dir), job, shop_dir)
    assert max(counts) < 3 * ROWS_PER_TASK
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_rollup_scans_items_in_bounded_tasks(spark, long_files):
    assert_scans_are_bounded(spark, revenue.category_month_rollup, long_files)


@pytest.mark.parametrize(
    "job",
    [
        revenue.monthly_kpis,
        revenue.revenue_by_order_status,
        standard.avg_items_per_order,
        standard.avg_order_value,
    ],
)
def test_order_total_reports_scan_items_in_bounded_tasks(spark, long_files, job):
    assert_scans_are_bounded(spark, job, long_files)


def test_create_store_scans_exports_in_bounded_tasks(spark, long_files):
    assert_scans_are_bounded(spark, create_store, long_files)


def test_bulk_basket_pairs_are_generated_in_bounded_tasks(spark):
    """All 150 baskets exceed `max_ordinary_size`, yielding enough pairs for about 40 tasks."""
    product_expr = "2 * (id % 24) + pmod(hash(id), 2)"
    df = spark.range(3600).selectExpr(
        "id DIV 24 AS order_id", f"{product_expr} AS product_id"
    )
    with capture_shuffle_writes(spark) as counts:
        actual = rows_of(baskets.Baskets(df, max_ordinary_size=6).pairs(1))
    joined_df = df.toDF("order_id", "a").join(df.toDF("order_id", "b"), "order_id")
    assert actual == rows_of(joined_df.filter("a < b").groupBy("a", "b").count())
    assert max(counts) < 2 * ROWS_PER_TASK


def test_foreign_key_check_scans_in_bounded_tasks(spark, long_files):
    assert_scans_are_bounded(spark, keys.check_foreign_keys, long_files)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_union_branches_share_one_shuffled_hash_join(spark, many, how):
    union_df = many.union(many.filter("id % 2 = 0"))
    parent_df = spark.range(2000).toDF("key")
    joined_df = join_parent(union_df, parent_df, "key", how, spread_by="id")
    assert len(re.findall(r"\) ShuffledHashJoin", get_query_plan(joined_df))) == 1
    assert rows_of(joined_df) == rows_of(union_df.join(parent_df, "key", how))


def test_price_change_impact_scans_items_in_bounded_tasks(spark, long_files):
    assert_scans_are_bounded(spark, revenue.price_change_impact, long_files)


def test_revenue_by_category_scans_items_in_bounded_tasks(spark, long_files):
    assert_scans_are_bounded(spark, standard.revenue_by_category, long_files)


def test_small_splits_apply_only_after_explicit_split_size_is_unset(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    with settings(session, {conf_key: "300k"}), frames.use_small_splits(session):
        assert session.conf.get(conf_key) == "300k"
    assert session.conf.get(conf_key, None) is None
    with frames.use_small_splits(session):
        assert session.conf.get(conf_key) == str(frames.SMALL_SCAN_BYTES)
