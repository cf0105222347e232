"""Tests for multi-batch jobs with duplicate, out-of-order and conflicting batches."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartmill.plans.loading import append, merge
from cartmill.plans.loading.recurring import retry_rejected, update_store_and_reports
from cartmill.plans.publishing import refresh
from cartmill.plans.reports.standard import product_ratings
from cartmill.sources.shop import open_shop
from cartmill.sources.store import Store
from tests.support.failures import crash_at_commit
from tests.support.ledger import ReferenceLoader
from tests.support.results import rows_of, sort_rows

ARRIVAL_DATE = "2026-01-05"


@pytest.fixture(scope="module")
def thirds(supplied, tmp_path_factory):
    """Split the supplied feeds into three batches by arrival time.

    The orders feed's batches are reversed, and the last batch also replays the first.
    """
    batch_dirs = [tmp_path_factory.mktemp("batch") for _ in range(3)]
    for name in ("customers", "products", "orders", "order_items"):
        feed = pq.read_table(f"{supplied}/incoming_{name}.parquet").sort_by(
            "received_at"
        )
        batch_size = len(feed) // 3 + 1
        chunks = [feed.slice(batch_size * i, batch_size) for i in range(3)]
        first, second, last = reversed(chunks) if name == "orders" else chunks
        batches = [first, second, pa.concat_tables([last, first])]
        for batch_dir, batch in zip(batch_dirs, batches, strict=True):
            pq.write_table(batch, batch_dir / f"incoming_{name}.parquet")
    return [str(batch_dir) for batch_dir in batch_dirs]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (merge.merge_customers_by_email, ["email", "first_name", "last_name"]),
        (merge.merge_product_corrections, ["product_id", "name", "category", "price"]),
        (refresh.refresh_monthly_revenue, ["month", "total_revenue"]),
        (refresh.refresh_customer_lifetime_value, ["customer_id", "lifetime_value"]),
    ],
)
def test_incremental_batches_match_single_batch(
    spark, supplied, thirds, out, job, columns
):
    for batch_dir in [*thirds, thirds[0]]:
        result_df = job(spark, open_shop(spark, supplied, batch_dir), out)
    assert rows_of(result_df, *columns) == rows_of(job(spark, supplied), *columns)


def test_order_item_keeps_lowest_entry_id_even_if_it_arrives_late(
    spark, make_shop, out
):
    for item in (
        (9, ARRIVAL_DATE, 1, 10, 5),
        (8, ARRIVAL_DATE, 1, 10, 2),
        (10, ARRIVAL_DATE, 1, 10, 7),
    ):
        batch_dir = make_shop(
            incoming_orders=[(1, ARRIVAL_DATE, 3)], incoming_order_items=[item]
        )
        result_df = refresh.refresh_customer_lifetime_value(spark, batch_dir, out)
    assert rows_of(result_df, "customer_id", "lifetime_value")[-1] == (3, 40)


def test_recurring_job_recovers_from_crash_and_matches_reference_loader(
    spark, awkward, tmp_path, out
):
    store_dir = str(tmp_path / "store")
    reference = ReferenceLoader(awkward)
    expected = []
    for batch_number, prefix in enumerate(("incoming", "later"), 1):
        reference.take_batch(batch_number, prefix)
        expected += [(batch_number, *row) for row in reference.monthly_revenue()]

    with crash_at_commit(1, just_after=True):
        update_store_and_reports(spark, awkward, store_dir, out)
    assert rows_of(
        update_store_and_reports(spark, awkward, store_dir, out)
    ) == sort_rows(expected)
    ratings_df = Store(spark, out).read("product_ratings")
    assert rows_of(ratings_df) == rows_of(product_ratings(spark, store_dir))

    commit_files = set(Path(tmp_path).rglob("*.json"))
    update_store_and_reports(spark, awkward, store_dir, out, batches=["incoming"])
    assert rows_of(retry_rejected(spark, awkward, store_dir)) == sort_rows(
        reference.fates()
    )
    assert set(Path(tmp_path).rglob("*.json")) == commit_files


def test_retries_match_reference_loader(spark, supplied):
    reference = ReferenceLoader(supplied)
    reference.take_batch(1, "incoming")
    reference.take_batch(2, "later")
    assert any(is_accepted for *_, is_accepted, _ in reference.fates())
    assert rows_of(retry_rejected(spark, supplied)) == sort_rows(reference.fates())


def test_retry_requires_only_the_store(spark, make_shop, out):
    items = [(1, ARRIVAL_DATE, 5, 10, 2), (2, ARRIVAL_DATE, 5, 11, 0)]
    append.append_order_items(spark, make_shop(incoming_order_items=items), out)
    append.append_orders(spark, make_shop(incoming_orders=[(5, ARRIVAL_DATE, 1)]), out)
    for _ in range(2):
        retry_rejected(spark, out, out)
        rejected_df = Store(spark, out).read("rejected_incoming_order_items")
        assert rows_of(rejected_df, "entry_id", "reason") == [
            (2, "quantity is out of range")
        ]
        assert rows_of(open_shop(spark, out).order_items)[5:] == [(104, 10, 2)]
