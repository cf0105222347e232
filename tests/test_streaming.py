import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from cartmill.errors import StreamResumeError
from cartmill.plans.loading.append import append_order_items, append_orders
from cartmill.plans.loading.upkeep import compact_store
from cartmill.sources.shop import open_shop, open_writable_shop
from cartmill.sources.store import Store
from cartmill.streaming import orders, reviews, runner, sales, shipments
from tests.support.failures import crash_at_commit
from tests.support.results import assert_matches_reference_sql, rows_of, collect_values
from tests.support.tables import SMALL_SHOP, TABLES, write_table

NOON = datetime(2025, 6, 1, 12)


class StreamingShop:
    """Small shop dataset whose streaming tables start empty and grow one file at a time."""

    def __init__(self, folder: Path, *streaming_tables: str):
        self.folder = folder
        for name in TABLES:
            self.add(
                name, *([] if name in streaming_tables else SMALL_SHOP.get(name, []))
            )

    def add(self, name: str, *rows: tuple) -> None:
        folder = self.folder / f"{TABLES[name].name}.parquet"
        # Spark ignores hidden files, so write to one and rename it to prevent partial reads.
        write_table(folder / ".draft", TABLES[name], rows)
        (folder / ".draft").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (sales.stream_monthly_revenue, None),
        (sales.stream_best_sellers, None),
        (orders.stream_repeat_customers, None),
        (reviews.stream_product_ratings, "rejected_review_entries"),
        (shipments.stream_shipment_status, "rejected_shipment_notices"),
        (shipments.stream_unshipped_orders, None),
    ],
)
def test_recovers_from_crashes_before_and_after_commit(
    spark, awkward, out, job, quarantine
):
    with crash_at_commit(3, just_after=True):
        job(spark, awkward, out)
    with crash_at_commit(1):
        job(spark, awkward, out)
    assert_matches_reference_sql(job(spark, awkward, out), job, awkward)
    if quarantine:
        rejected_ids = collect_values(Store(spark, out).read(quarantine), "entry_id")
        assert rejected_ids and len(rejected_ids) == len(set(rejected_ids))


def test_order_intake_matches_batch_load_and_keeps_ids_stable(
    spark, awkward, out, tmp_path
):
    with crash_at_commit(2, just_after=True):
        orders.stream_order_intake(spark, awkward, out)
    rows_before_restart = rows_of(open_shop(spark, out).orders)
    with crash_at_commit(1):
        orders.stream_order_intake(spark, awkward, out)
    streamed_df = orders.stream_order_intake(spark, awkward, out)

    batch_df = append_orders(spark, awkward, str(tmp_path / "batch"))
    assert rows_of(streamed_df.drop("order_id")) == rows_of(batch_df.drop("order_id"))
    assert collect_values(streamed_df, "order_id") == collect_values(
        batch_df, "order_id"
    )
    assert 300 < len(rows_before_restart)
    assert set(rows_before_restart) < set(rows_of(open_shop(spark, out).orders))
    stream_rejects, batch_rejects = (
        rows_of(Store(spark, folder).read("rejected_incoming_orders"))
        for folder in (out, tmp_path / "batch")
    )
    assert stream_rejects == batch_rejects


def test_repeat_customers_sorts_late_arrivals_by_event_time(spark, tmp_path, out):
    shop = StreamingShop(tmp_path / "shop", "orders")
    shop.add("orders", (1, 1, NOON), (2, 1, None), (3, 2, NOON))
    assert rows_of(orders.stream_repeat_customers(spark, shop.folder, out)) == [
        (1, 2, 1, 2, None)
    ]
    shop.add("orders", (4, 1, NOON - timedelta(400)))
    assert rows_of(orders.stream_repeat_customers(spark, shop.folder, out)) == [
        (1, 3, 4, 1, NOON)
    ]


def test_product_can_reenter_best_sellers(spark, tmp_path, out):
    shop = StreamingShop(tmp_path / "shop", "incoming_order_items")

    def ingest_and_rank(*items):
        shop.add("incoming_order_items", *items)
        return rows_of(
            sales.stream_best_sellers(spark, shop.folder, out, count=1), "name", "units"
        )

    assert ingest_and_rank((1, NOON, 1, 10, 2), (2, NOON, 1, 11, 3)) == [("Novel", 3)]
    assert ingest_and_rank((2, NOON, 1, 11, 3), (3, NOON, 1, 10, 2)) == [("Lamp", 4)]


def test_on_time_shipment_clears_flag_regardless_of_arrival_order(spark, tmp_path, out):
    shop = StreamingShop(tmp_path / "shop", "orders", "shipments")
    deadline = NOON + timedelta(hours=72)
    epsilon = timedelta(microseconds=1)

    def ingest_and_get_flagged(table, *rows):
        shop.add(table, *rows)
        return collect_values(
            shipments.stream_unshipped_orders(spark, shop.folder, out), "order_id"
        )

    assert (
        ingest_and_get_flagged("shipments", (1, 1, NOON), (2, 2, NOON - epsilon)) == []
    )
    assert ingest_and_get_flagged(
        "orders", (1, 1, NOON), (2, 1, NOON), (3, 1, NOON)
    ) == [2, 3]
    late_arrivals = [
        (3, 1, deadline + epsilon),
        (4, 2, deadline + epsilon),
        (5, 3, deadline),
    ]
    assert ingest_and_get_flagged("shipments", *late_arrivals) == [2]


def test_resume_fails_with_different_source_table(spark, small, awkward, out):
    sales.stream_monthly_revenue(spark, small, out)
    with pytest.raises(StreamResumeError, match="has read"):
        sales.stream_monthly_revenue(spark, awkward, out)


def test_resume_fails_when_source_file_is_replaced(spark, make_shop, out):
    shop = make_shop()
    sales.stream_monthly_revenue(spark, shop, out)
    write_table(
        Path(shop, "shop_order_items.parquet"), TABLES["order_items"], [(100, 10, 1)]
    )
    with pytest.raises(StreamResumeError, match="has changed"):
        sales.stream_monthly_revenue(spark, shop, out)


def test_resume_fails_when_checkpoint_is_missing(spark, small, out):
    store = Store(spark, out)
    store.progress["live_monthly_revenue_batch"] = 4
    store.commit()
    with pytest.raises(StreamResumeError, match="is gone"):
        sales.stream_monthly_revenue(spark, small, out)


@contextmanager
def running_revenue_stream(spark, source, out):
    """Run the stream and yield a function that polls the live table for a total line count."""

    def wait_for_line_count(count):
        deadline = time.monotonic() + 120
        table = "live_monthly_revenue"
        while time.monotonic() < deadline:
            store = Store(spark, out)
            if (
                table in store
                and sum(collect_values(store.read(table), "line_count")) == count
            ):
                return
            time.sleep(0.2)
        pytest.fail(f"the table never showed {count} lines")

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            sales.stream_monthly_revenue, spark, source, out, every="1 second"
        )
        try:
            yield wait_for_line_count
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()


def test_running_stream_picks_up_new_files(spark, tmp_path, out):
    shop = StreamingShop(tmp_path / "shop", "order_items")
    with running_revenue_stream(spark, shop.folder, out) as wait_for_line_count:
        wait_for_line_count(0)
        shop.add("order_items", (100, 10, 1), (100, 11, 1))
        wait_for_line_count(2)


def test_stream_reads_store_commits_without_copying_tables(
    spark, make_shop, tmp_path, out
):
    store_dir = str(tmp_path / "store")

    def load_order(entry_id):
        batch = {"incoming_orders": [(entry_id, NOON, 1)]}
        batch["incoming_order_items"] = [(entry_id, NOON, entry_id, 10, 1)]
        append_order_items(spark, make_shop(**batch), store_dir)

    open_writable_shop(spark, make_shop(), store_dir).store.commit()
    with running_revenue_stream(spark, store_dir, out) as wait_for_line_count:
        wait_for_line_count(5)
        load_order(1)
        wait_for_line_count(6)
    load_order(2)
    compact_store(spark, store_dir)
    resumed_df = sales.stream_monthly_revenue(spark, store_dir, out)
    assert rows_of(resumed_df, "line_count", "total_revenue") == [
        (2, 40),
        (2, 48.5),
        (3, 50),
    ]
    assert Store(spark, out).table_names == ["live_monthly_revenue"]


def test_single_file_source_is_split_into_micro_batches(spark, tmp_path, out):
    sales.stream_monthly_revenue(spark, StreamingShop(tmp_path / "shop").folder, out)
    snapshots = (
        Store(spark, out, version).read("live_monthly_revenue") for version in (2, 3, 4)
    )
    assert [sum(collect_values(df, "line_count")) for df in snapshots] == [2, 4, 5]


def test_batches_are_balanced_by_bytes_and_cover_all_input():
    full = runner.FileSplit("t", "a", 0, 60)
    partial = runner.FileSplit("t", "b", 30, 60)
    assert runner.split_into_batches({full: 10, partial: 20}) == [
        [("t", "a", 0, 40)],
        [("t", "a", 40, 60), ("t", "b", 30, 40)],
        [("t", "b", 40, 60)],
    ]


def test_order_is_flagged_only_once_deadline_is_reached(spark, make_shop, out):
    shop = make_shop(orders=[(1, 1, NOON), (2, 1, NOON + timedelta(1))], shipments=[])
    for days, expected_ids in ((3, [1]), (4, [1, 2])):
        df = shipments.stream_unshipped_orders(
            spark, shop, out, as_of=NOON + timedelta(days)
        )
        assert collect_values(df, "order_id") == expected_ids
        assert rows_of(Store(spark, out).read("unshipped_orders")) == rows_of(df)
