"""Tests for store maintenance jobs. All names and email addresses are fictional."""

import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cartmill.errors import StoreExistsError, TransferMismatchError
from cartmill.plans.loading import append, merge, upkeep
from cartmill.plans.quality.keys import check_foreign_keys
from cartmill.sources.shop import open_shop
from cartmill.sources.store import Store
from tests.support.results import collect_store_tables, rows_of, collect_values

ARRIVAL_DATE = "2026-01-05"


def test_merge_duplicate_accounts_reassigns_rows_and_prevents_id_reuse(
    spark, make_shop, out
):
    emails = ["ann@shop.example", " ANN@shop.example", "Ann@Shop.example "]
    source = make_shop(
        customers=[(i, "Ann", "Lee", email) for i, email in enumerate(emails, 1)],
        incoming_customers=[(1, ARRIVAL_DATE, "Dee", "Orr", "dee@shop.example")],
    )
    merged_df = upkeep.merge_duplicate_accounts(spark, source, out)
    assert rows_of(merged_df) == [(2, 1, 2, 1), (3, 1, 0, 1)]
    assert collect_values(open_shop(spark, out).orders, "customer_id") == [1] * 4
    assert check_foreign_keys(spark, out).isEmpty()
    assert upkeep.merge_duplicate_accounts(spark, source, out).isEmpty()

    append.append_customers(spark, source, out)
    assert collect_values(open_shop(spark, out).customers, "customer_id") == [1, 4]


def test_append_orders_remaps_merged_accounts_to_primary_account(spark, supplied, out):
    count_without_merge = append.append_orders(spark, supplied).count()
    merged_df = upkeep.merge_duplicate_accounts(spark, supplied, out)
    accepted_df = append.append_orders(spark, supplied, out)
    assert accepted_df.count() == count_without_merge
    assert accepted_df.join(merged_df, "customer_id").isEmpty()


def test_compaction_reduces_file_count_and_preserves_rows(spark, make_shop, out):
    batches = [
        make_shop(incoming_reviews=[(entry_id, ARRIVAL_DATE, 1, 10)])
        for entry_id in (1, 2)
    ]
    for batch in batches:
        append.append_reviews(spark, batch, out)
    merge.merge_order_status(
        spark, make_shop(incoming_shipments=[(1, ARRIVAL_DATE, 103)]), out
    )
    tables_before = collect_store_tables(spark, out)

    def run_compaction(**options):
        report_df = upkeep.compact_store(spark, out, **options).filter(
            "files_after < files_before"
        )
        return rows_of(report_df, "table_name", "row_count", "files_after")

    assert run_compaction(target_bytes=100) == []
    with patch.object(type(spark.range(0)), "coalesce", lambda df, _: df.limit(1)):
        with pytest.raises(TransferMismatchError):
            run_compaction()
    assert Store(spark, out).version == 3
    expected = [
        ("accepted_incoming_reviews", 2, 1),
        ("shop_orders", 4, 1),
        ("shop_reviews", 7, 1),
    ]
    assert run_compaction() == expected
    assert run_compaction() == []
    append.append_reviews(spark, batches[0], out)
    assert (
        collect_store_tables(spark, out) == tables_before
        and Store(spark, out).version == 4
    )


def test_erase_customers_deletes_rows_and_prevents_reingestion(
    spark, make_shop, out, tmp_path
):
    source_dir = str(tmp_path / "old")
    dee_email = "dee@shop.example"
    sign_ups = [
        (1, ARRIVAL_DATE, "Dee", "Orr", dee_email),
        (2, ARRIVAL_DATE, None, "Orr", dee_email),
    ]
    batch = make_shop(
        incoming_customers=sign_ups,
        incoming_orders=[(1, ARRIVAL_DATE, 4)],
        incoming_order_items=[(1, ARRIVAL_DATE, 1, 10, 1)],
    )
    append.append_customers(spark, batch, source_dir)
    append.append_order_items(spark, batch, source_dir)

    emails = [dee_email, dee_email, "ann@shop.example", "BOB@shop.example"]
    assert rows_of(upkeep.erase_customers(spark, source_dir, out, emails=emails)) == [
        ("shop_customers", 4, 2, 2),
        ("shop_order_items", 6, 4, 2),
        ("shop_orders", 5, 3, 2),
        ("shop_products", 4, 0, 4),
        ("shop_reviews", 5, 3, 2),
        ("shop_shipments", 1, 1, 0),
    ]
    rows_on_disk = [
        pq.read_table(file).to_pylist() for file in Path(out).rglob("*.parquet")
    ]
    assert not re.search(
        "Orr|Lee", repr([rows_on_disk, collect_store_tables(spark, out)])
    )
    assert check_foreign_keys(spark, out).isEmpty()
    assert set(
        collect_values(
            upkeep.erase_customers(spark, out, emails=emails), "rows_deleted"
        )
    ) == {0}
    with pytest.raises(StoreExistsError):
        upkeep.erase_customers(spark, source_dir, source_dir, emails=emails)

    assert set(collect_values(append.load_batch(spark, batch, out), "rows_added")) == {
        0
    }
    new_order_df = append.append_orders(
        spark, make_shop(incoming_orders=[(2, ARRIVAL_DATE, 2)]), out
    )
    assert collect_values(new_order_df, "order_id") == [105]


def test_dry_run_recognizes_processed_entries_without_modifying_store(
    spark, make_shop, out
):
    orders = [(1, ARRIVAL_DATE, 1), (2, ARRIVAL_DATE, 2)]
    append.append_orders(spark, make_shop(incoming_orders=orders[:1]), out)
    shop_with_batch = open_shop(spark, out, batch_dir=make_shop(incoming_orders=orders))
    dry_run_df = append.append_orders(spark, shop_with_batch)
    assert rows_of(dry_run_df, "entry_id", "order_id") == [(1, 104), (2, 105)]
    assert Store(spark, out).version == 1
