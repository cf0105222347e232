"""Test the store contents written by load jobs. All names and addresses are fictitious."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cartmill.errors import (
    EmptyTable,
    IntegrityError,
    SchemaMismatchError,
    StoreExistsError,
)
from cartmill.plans.inventory import table_counts
from cartmill.plans.loading import append, daily, merge
from cartmill.plans.loading.admission import FeedLoader
from cartmill.plans.loading.create import create_store
from cartmill.schema import STORE_TABLES
from cartmill.sources.shop import open_shop
from cartmill.sources.store import Store
from tests.support.failures import crash_at_commit
from tests.support.results import (
    assert_matches_reference_sql,
    collect_store_tables,
    rows_of,
    collect_values,
)
from tests.support.tables import SMALL_SHOP

DAY_1, DAY_2, DAY_3 = (datetime(2026, 1, day, 8) for day in (1, 2, 3))

BATCH = {
    "incoming_customers": [
        (1, DAY_1, "Dee", "Orr", "dee@shop.example"),
        (2, DAY_1, "Ann", "New", "ann@shop.example"),
        (3, DAY_1, None, "x" * 51, "eve@shop.example"),
        (4, DAY_1, "Dee", "Again", "dee@shop.example"),
        (5, DAY_1, "Eve", "", "eve@shop.example"),
    ],
    "incoming_products": [
        (1, DAY_1, None, "Mug", None, 1.005),
        (2, DAY_1, None, "Yacht", None, 1e9),
        (3, DAY_1, 10, "Desk lamp", None, 21.0),
        (4, DAY_1, 10, None, None, 22.0),
        (5, DAY_1, 10, "Too dear", None, float("inf")),
        (6, DAY_1, 99, "Unknown"),
    ],
    "incoming_orders": [
        (8, DAY_1, 2, None, ""),
        (5, DAY_2, 1),
        (5, DAY_2, 1),
        (6, DAY_3, 4),
    ],
    "incoming_order_items": [
        (1, DAY_1, 5, 10, 0),
        (2, DAY_1, 5, 10, 2),
        (3, DAY_1, 5, 10, 3),
        (4, DAY_1, 6, 10, 1),
    ],
    "incoming_reviews": [(1, DAY_1, 1, 10, None, "fine"), (2, DAY_1, 1, 99, 6)],
    "incoming_shipments": [
        (1, DAY_1, 103),
        (2, DAY_1, 104),
        (2, DAY_1, 104),
        (3, DAY_1),
    ],
}


@pytest.fixture(scope="module")
def batch(make_shop):
    return make_shop(**BATCH)


def read_rejection_reasons(spark, store_dir, table, key_column="entry_id"):
    return rows_of(Store(spark, store_dir).read(table), key_column, "reason")


def drop_column(data_dir, table, column):
    path = Path(data_dir) / f"{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)


class TestCreateStore:
    def test_rejections_cascade_to_child_tables(self, spark, make_shop, out):
        invalid_customer = (2, "B" * 51, "Ray", "bob@shop.example")
        create_store(
            spark,
            make_shop(customers=[SMALL_SHOP["customers"][0], invalid_customer]),
            out,
        )
        assert read_rejection_reasons(
            spark, out, "rejected_shop_customers", "customer_id"
        ) == [(2, "first_name is longer than 50")]
        assert read_rejection_reasons(
            spark, out, "rejected_shop_order_items", "order_id"
        ) == 2 * [(102, "order_id is unknown")]
        assert collect_values(open_shop(spark, out).orders, "order_id") == [100, 101]

    def test_valid_rows_are_stored_unchanged_and_never_overwritten(
        self, spark, small, out
    ):
        create_store(spark, small, out)
        for table in STORE_TABLES:
            stored_df, source_df = (
                open_shop(spark, path).read(table) for path in (out, small)
            )
            assert rows_of(stored_df) == rows_of(source_df)
        for existing_dir in (out, small):
            with pytest.raises(StoreExistsError):
                create_store(spark, small, existing_dir)

    @pytest.mark.parametrize(
        ("tables", "message"),
        [
            ({"order_items": [(100, 10, 1), (100, 10, 2)]}, "is repeated"),
            ({"products": [(10, "Lamp", "Home", None)]}, "lacks"),
            ({"orders": [(None, 1)]}, "lacks"),
        ],
    )
    def test_invalid_export_raises_integrity_error(
        self, spark, make_shop, out, tables, message
    ):
        with pytest.raises(IntegrityError, match=message):
            create_store(spark, make_shop(**tables), out)
        assert Store(spark, out).version == 0

    def test_missing_column_raises_schema_mismatch(self, spark, make_shop):
        shop = make_shop()
        drop_column(shop, "shop_orders", "status")
        with pytest.raises(SchemaMismatchError, match="status"):
            create_store(spark, shop)


@pytest.fixture(scope="module")
def loaded(spark, batch, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    append.load_batch(spark, batch, store_dir)
    return store_dir


class TestLoadBatch:
    def test_assigns_defaults_and_ids_and_preserves_existing_rows(
        self, spark, batch, loaded
    ):
        before = open_shop(spark, batch)
        after = open_shop(spark, loaded)
        assert rows_of(after.orders) == [
            *rows_of(before.orders),
            (104, 1, DAY_2, "pending"),
            (105, 2, DAY_1, ""),
        ]
        assert rows_of(after.order_items)[-1] == (104, 10, 2)
        assert rows_of(after.products)[-1] == (14, "Mug", None, Decimal("1.01"), DAY_1)
        assert rows_of(after.shipments)[-1] == (8, 103, None, None, None, "in_transit")

    @pytest.mark.parametrize(
        ("feed", "expected"),
        [
            (
                "customers",
                [
                    (2, "email already taken"),
                    (3, "first_name is missing; last_name is longer than 50"),
                    (4, "email already taken"),
                ],
            ),
            ("products", [(2, "price does not fit")]),
            ("orders", [(6, "customer_id is unknown")]),
            (
                "order_items",
                [
                    (1, "quantity is out of range"),
                    (3, "order_entry_id and product_id already taken"),
                    (4, "order_entry_id is unknown"),
                ],
            ),
            ("reviews", [(2, "rating is out of range; product_id is unknown")]),
            ("shipments", [(2, "order_id is unknown"), (3, "order_id is missing")]),
        ],
    )
    def test_rejected_entries_are_quarantined_with_reasons(
        self, spark, loaded, feed, expected
    ):
        assert (
            read_rejection_reasons(spark, loaded, f"rejected_incoming_{feed}")
            == expected
        )

    def test_load_is_atomic_and_idempotent(self, spark, batch, loaded, out):
        with crash_at_commit():
            append.load_batch(spark, batch, out)
        assert Store(spark, out).table_names == []
        append.load_batch(spark, batch, out)
        rerun_df = append.load_batch(spark, batch, out)
        assert set(rows_of(rerun_df, "rows_added", "rows_rejected")) == {(0, 0)}
        assert collect_store_tables(spark, out) == collect_store_tables(spark, loaded)

    def test_strict_mode_failure_leaves_store_unchanged(self, spark, small, batch, out):
        create_store(spark, small, out)
        with pytest.raises(IntegrityError, match="incoming_orders"):
            append.load_batch(spark, batch, out, strict=True)
        assert rows_of(table_counts(spark, out)) == rows_of(table_counts(spark, small))

    def test_directory_without_feeds_raises(self, spark, loaded):
        with pytest.raises(EmptyTable, match="no incoming feed"):
            append.load_batch(spark, loaded)


class TestAppend:
    def test_empty_batch_writes_nothing(self, spark, small, out):
        assert append.append_order_items(spark, small, out).isEmpty()
        assert not Path(out).exists()

    def test_missing_feed_column_raises_schema_mismatch(self, spark, make_shop):
        shop = make_shop(**BATCH)
        drop_column(shop, "incoming_reviews", "rating")
        with pytest.raises(SchemaMismatchError, match="rating"):
            append.append_reviews(spark, shop)

    def test_overlapping_batch_keeps_ids_and_continues_sequence(
        self, spark, make_shop, batch, out
    ):
        append.append_orders(spark, batch, out)
        next_batch = make_shop(incoming_orders=[(8, DAY_1, 2, None, ""), (7, DAY_3, 3)])
        result_df = append.append_orders(spark, next_batch, out)
        assert rows_of(result_df, "entry_id", "order_id") == [(7, 106), (8, 105)]
        assert collect_values(open_shop(spark, out).orders, "order_id") == list(
            range(100, 107)
        )

    def test_order_items_can_reference_order_from_earlier_batch(
        self, spark, make_shop, batch, out
    ):
        append.append_order_items(spark, batch, out)
        next_batch = make_shop(
            incoming_order_items=[(8, DAY_3, 5, 10, 1), (9, DAY_3, 5, 11, 1)]
        )
        assert rows_of(append.append_order_items(spark, next_batch, out)) == [
            (9, 104, 11, 1)
        ]

    def test_export_directory_can_be_used_as_store(self, spark, make_shop, batch):
        export_dir = make_shop(orders=[(500, 1)])
        append.append_orders(spark, batch, export_dir)
        assert collect_values(open_shop(spark, export_dir).orders, "order_id") == [
            500,
            501,
            502,
        ]
        assert pq.read_table(f"{export_dir}/shop_orders.parquet").num_rows == 1

    def test_ids_start_at_one_in_an_empty_table(self, spark, make_shop):
        shop = make_shop(customers=[], incoming_customers=BATCH["incoming_customers"])
        assert collect_values(append.append_customers(spark, shop), "customer_id") == [
            1,
            2,
            3,
        ]


class TestDailyLoad:
    EXPECTED = [
        (date(2026, 1, 1), 1, 0, 104, 104),
        (date(2026, 1, 2), 1, 0, 105, 105),
        (date(2026, 1, 3), 0, 1, None, None),
    ]

    @pytest.mark.parametrize("finished_days", [1, 2])
    def test_readers_see_only_committed_days(self, spark, batch, out, finished_days):
        with crash_at_commit(finished_days + 1):
            daily.load_orders_daily(spark, batch, out)
        shop = open_shop(spark, out)
        assert shop.orders.count() == 4 + finished_days
        assert (
            max(shop.store.progress[daily.FINISHED_DAYS_TABLE])
            == f"2026-01-0{finished_days}"
        )

        assert rows_of(daily.load_orders_daily(spark, batch, out)) == self.EXPECTED
        assert Store(spark, out).version == 3

    def test_staging_failure_preserves_earlier_days(self, spark, batch, out):
        original_stage = FeedLoader.stage
        original_decide = FeedLoader.decide
        validated_ids = []

        def failing_stage(loader, decision):
            if decision.tally.rejected:
                raise RuntimeError("crash staged by the test")
            return original_stage(loader, decision)

        def spy_decide(loader, rows, **options):
            validated_ids.extend(collect_values(rows, "entry_id"))
            return original_decide(loader, rows, **options)

        with patch.object(FeedLoader, "stage", failing_stage), pytest.raises(
            RuntimeError
        ):
            daily.load_orders_daily(spark, batch, out)
        assert Store(spark, out).version == 2
        written_paths = set(Path(out, "shop_orders").iterdir())
        with patch.object(FeedLoader, "decide", spy_decide):
            assert rows_of(daily.load_orders_daily(spark, batch, out)) == self.EXPECTED
        assert (
            validated_ids == [6]
            and set(Path(out, "shop_orders").iterdir()) == written_paths
        )

    def test_late_arriving_entry_is_loaded(self, spark, make_shop, batch, out):
        daily.load_orders_daily(spark, batch, out)
        late_batch = make_shop(
            incoming_orders=[*BATCH["incoming_orders"], (9, DAY_1, 1)]
        )
        first_day = (date(2026, 1, 1), 2, 0, 104, 106)
        assert rows_of(daily.load_orders_daily(spark, late_batch, out)) == [
            first_day,
            *self.EXPECTED[1:],
        ]

    @pytest.mark.parametrize("stop_at", [0.0, 0.8, 1.0])
    def test_resumed_load_matches_reference_for_any_stop_point(
        self, spark, awkward, stop_at
    ):
        result_df = daily.resume_daily_load(spark, awkward, stop_at=stop_at)
        assert_matches_reference_sql(result_df, daily.resume_daily_load, awkward)


class TestMerge:
    @pytest.mark.parametrize(
        ("job", "quarantine", "rejected"),
        [
            (merge.merge_customers_by_email, "rejected_customer_forms", [3]),
            (merge.merge_product_corrections, "rejected_product_corrections", [5, 6]),
            (merge.merge_order_status, "unmatched_shipment_notices", [2, 3]),
        ],
    )
    def test_merge_is_idempotent(self, spark, batch, out, job, quarantine, rejected):
        job(spark, batch, out)
        first_run_tables = collect_store_tables(spark, out)
        outcomes = {row[-1] for row in rows_of(job(spark, batch, out))}
        assert outcomes in ({"unchanged"}, {False})
        assert collect_store_tables(spark, out) == first_run_tables
        assert [row[0] for row in first_run_tables[quarantine]] == rejected

    def test_each_column_takes_latest_valid_value(self, spark, batch):
        merged_rows = rows_of(merge.merge_product_corrections(spark, batch))
        assert merged_rows[0] == (10, "Desk lamp", "Home", Decimal("22.00"), None, True)

    def test_ids_assigned_by_merge_are_not_reused(self, spark, make_shop, batch, out):
        merge.merge_customers_by_email(spark, batch, out)
        next_batch = make_shop(
            incoming_customers=[(9, DAY_2, "Flo", "Ash", "flo@shop.example")]
        )
        append.append_customers(spark, next_batch, out)
        assert collect_values(open_shop(spark, out).customers, "customer_id") == [
            1,
            2,
            3,
            4,
            5,
            6,
        ]

    def test_empty_feed_writes_no_table_data(self, spark, small, out):
        merge.merge_order_status(spark, small, out)
        assert not list(Path(out).rglob("*.parquet"))
