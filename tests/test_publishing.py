import shutil
from datetime import datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cartmill.plans.loading.append import append_order_items
from cartmill.plans.loading.merge import merge_product_corrections
from cartmill.plans.publishing import facts, layouts, prices, refresh, reports
from cartmill.plans.reports import revenue, standard
from cartmill.plans.reports.customers import customer_summary
from cartmill.sources.shop import open_shop, open_writable_shop
from cartmill.sources.store import Store
from tests.support.awkward import TEXTS
from tests.support.failures import crash_at_commit
from tests.support.plans import get_query_plan
from tests.support.results import assert_matches_reference_sql, rows_of, collect_values
from tests.support.tables import TABLES, write_table

ARRIVAL_DATE = "2026-01-05"


def test_reports_are_replaced_atomically(spark, small, awkward, out):
    def assert_published_from(shop):
        for name in reports.REPORT_METRICS:
            expected_df = getattr(standard, name)(spark, shop)
            assert rows_of(Store(spark, out).read(name)) == rows_of(expected_df)

    reports.run_analytics_reports(spark, small, out)
    with crash_at_commit():
        reports.run_analytics_reports(spark, awkward, out)
    assert_published_from(small)
    reports.run_analytics_reports(spark, awkward, out)
    assert_published_from(awkward)


def test_fact_table_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, small, make_shop, out
):
    facts.order_line_facts(spark, small, out)
    shop = make_shop(
        orders=[
            (1, 1, "2024-05-09"),
            (2, 77, None),
            (3, 1, "0001-01-09"),
            (4, 1, "9999-12-31"),
        ],
        order_items=[
            (1, 10, 1),
            (2, 10, 1),
            (3, 10, 1),
            (4, 10, 1),
            (9, 10, 1),
            (1, 99, 1),
        ],
    )
    published_df = facts.order_line_facts(spark, shop, out)
    assert rows_of(published_df, "order_id", "customer_name", "month") == [
        (1, "Ann Lee", datetime(2024, 5, 1)),
        (2, None, None),
        (3, "Ann Lee", datetime(1, 1, 1)),
        (4, "Ann Lee", datetime(9999, 12, 1)),
    ]
    assert len({file.split("/")[-2] for file in published_df.inputFiles()}) == 4
    assert rows_of(Store(spark, out).read(facts.UNMATCHED_LINES_TABLE)) == [
        (1, 99, 1, "product_id is unknown"),
        (9, 10, 1, "order_id is unknown"),
    ]


def test_reports_use_fact_table_until_it_is_stale(spark, awkward, out):
    open_writable_shop(spark, awkward, out).store.commit()
    facts.order_line_facts(spark, out, out)
    reports_without_joins = (
        standard.monthly_revenue,
        standard.revenue_by_category,
        standard.avg_order_value,
        revenue.monthly_kpis,
        revenue.daily_revenue_trend,
    )
    reports_with_joins = (
        standard.customer_lifetime_value,
        revenue.price_change_impact,
        customer_summary,
    )
    for report in reports_without_joins + reports_with_joins:
        result_df = report(spark, open_shop(spark, out, batch_dir=awkward))
        assert facts.FACT_TABLE in get_query_plan(result_df)
        assert ("Join" in get_query_plan(result_df)) == (report in reports_with_joins)
        assert_matches_reference_sql(result_df, report, awkward)

    merge_product_corrections(spark, awkward, out)
    restated = rows_of(
        revenue.price_change_impact(spark, awkward), "month", "revenue_restated"
    )
    assert rows_of(standard.monthly_revenue(spark, out)) == restated


class TestLayouts:
    @pytest.mark.parametrize(
        ("job", "layout"),
        [
            (layouts.layout_orders_by_customer, layouts.ORDERS_BY_CUSTOMER),
            (layouts.layout_items_by_order, layouts.ITEMS_BY_ORDER),
            (layouts.layout_items_by_product, layouts.ITEMS_BY_PRODUCT),
        ],
    )
    def test_files_are_range_partitioned_and_balanced(
        self, spark, awkward, out, job, layout
    ):
        source_df = open_shop(spark, awkward).read(layout.table)
        layout_df = job(spark, awkward, out)
        assert rows_of(layout_df, *source_df.columns) == rows_of(source_df)

        files = [
            pq.read_table(urlparse(file).path)
            for file in sorted(layout_df.inputFiles())
        ]
        values = [value for file in files for value in file[layout.column].to_pylist()]
        assert all(a <= b for a, b in pairwise(values))
        assert max(file.num_rows for file in files) < 2 * len(values) / len(files)

        matched_df = layout.lookup(spark, out, values[0])
        assert matched_df.count() == values.count(values[0])
        assert f"EqualTo({layout.column},{values[0]})" in get_query_plan(matched_df)

    def test_categories_round_trip_and_support_partition_pruning(
        self, spark, make_shop, out
    ):
        categories = [None, "none", "__HIVE_DEFAULT_PARTITION__", "..", "007", *TEXTS]
        shop = make_shop(
            products=[(i, "P", name, "1.00") for i, name in enumerate(categories)]
        )
        layout_df = layouts.layout_products_by_category(spark, shop, out)
        assert rows_of(layout_df) == rows_of(open_shop(spark, shop).products)
        for product_id, category in enumerate(categories):
            matched_df = layouts.PRODUCTS_BY_CATEGORY.lookup(spark, out, category)
            assert collect_values(matched_df, "product_id") == [product_id]
            assert "PartitionFilters: [isnotnull(folder" in get_query_plan(matched_df)

    def test_refresh_writes_only_stale_layouts(self, spark, awkward, out, tmp_path):
        store_dir = str(tmp_path / "store")

        def refresh_and_verify():
            outcomes = dict(rows_of(layouts.refresh_layouts(spark, store_dir, out)))
            for layout in layouts.LAYOUTS:
                layout_df = (
                    Store(spark, out).read(layout.name).select(*layout.table.columns)
                )
                assert rows_of(layout_df) == rows_of(
                    open_shop(spark, store_dir).read(layout.table)
                )
            return [outcomes[layout.name] for layout in layouts.LAYOUTS]

        layouts.refresh_layouts(spark, awkward, out)
        append_order_items(spark, awkward, store_dir)
        assert refresh_and_verify() == ["extended", "extended", "extended", "current"]
        merge_product_corrections(spark, awkward, store_dir)
        assert refresh_and_verify() == ["current", "current", "current", "written"]
        paths_before = set(Path(out).rglob("*"))
        assert (
            refresh_and_verify() == ["current"] * 4
            and set(Path(out).rglob("*")) == paths_before
        )

    def test_only_committed_layout_is_reused(self, spark, small, awkward, out):
        with crash_at_commit():
            layouts.layout_items_by_order(spark, awkward, out)
        layout_df = layouts.layout_items_by_order(spark, small, out)
        assert layout_df.count() == 5
        assert (
            layouts.layout_items_by_order(spark, small, out).inputFiles()
            == layout_df.inputFiles()
        )


@pytest.fixture(scope="module")
def batches(make_shop):
    """Return two overlapping batches; the second adds a line to an order from the first."""
    order = (1, ARRIVAL_DATE, 3, "2024-01-15")
    line = (1, ARRIVAL_DATE, 1, 13, 1)
    return [
        make_shop(
            incoming_orders=[order, (2, ARRIVAL_DATE, 2)], incoming_order_items=[line]
        ),
        make_shop(
            order_items=[],
            incoming_orders=[order],
            incoming_order_items=[
                line,
                (2, ARRIVAL_DATE, 1, 13, 5),
                (3, ARRIVAL_DATE, 2, 10, 1),
            ],
        ),
    ]


class TestRefresh:
    @pytest.mark.parametrize(
        ("job", "report"),
        [
            (refresh.refresh_monthly_revenue, standard.monthly_revenue),
            (refresh.refresh_customer_lifetime_value, standard.customer_lifetime_value),
        ],
    )
    def test_totals_match_full_recomputation(
        self, spark, batches, out, tmp_path, job, report
    ):
        store_dir = str(tmp_path / "store")
        for batch in batches:
            append_order_items(spark, batch, store_dir)
            with crash_at_commit():
                job(spark, batch, out)
            job(spark, batch, out)
        expected_df = report(spark, store_dir).drop("customer_name")
        assert rows_of(job(spark, batches[-1], out), *expected_df.columns) == rows_of(
            expected_df
        )

    def test_already_loaded_lines_are_not_double_counted(self, spark, batches, out):
        append_order_items(spark, batches[0], out)
        refreshed_df = refresh.refresh_monthly_revenue(
            spark, open_shop(spark, out, batches[1])
        )
        append_order_items(spark, batches[1], out)
        expected_df = standard.monthly_revenue(spark, out)
        assert rows_of(refreshed_df, *expected_df.columns) == rows_of(expected_df)

    def test_unaffected_months_keep_totals_and_files(self, spark, batches, out):
        refresh.refresh_monthly_revenue(spark, batches[0], out)
        before_df = Store(spark, out).read("revenue_by_month")
        assert collect_values(before_df, "total_revenue") == [
            Decimal("50.00"),
            Decimal("51.50"),
        ]
        refresh.refresh_monthly_revenue(spark, batches[1], out)
        after_df = Store(spark, out).read("revenue_by_month")
        assert rows_of(after_df) == [
            *rows_of(before_df),
            (datetime(2026, 1, 1), Decimal("20.00")),
        ]
        assert set(before_df.inputFiles()) < set(after_df.inputFiles())


def test_store_ignores_files_added_to_export_after_commit(spark, make_shop, out):
    export_dir = make_shop()
    table = TABLES["order_items"]
    table_dir = Path(out, "exports", f"{table.name}.parquet")
    shutil.copytree(
        export_dir, table_dir.parent, ignore=shutil.ignore_patterns(table_dir.name)
    )
    write_table(table_dir / "first.parquet", table, [(100, 10, 1)])
    open_writable_shop(spark, table_dir.parent, out).store.commit()
    facts.order_line_facts(spark, out, out)
    write_table(table_dir / "second.parquet", table, [(103, 10, 1)])
    assert open_shop(spark, out).order_items.count() == 1
    assert collect_values(standard.monthly_revenue(spark, out), "total_revenue") == [20]


def test_late_correction_revises_price_history_idempotently(spark, make_shop, out):
    def make_correction(entry_id, day, price):
        return entry_id, datetime(2026, 1, day), 10, None, None, price

    initial_rows = [
        make_correction(1, 1, 20.0),
        make_correction(5, 8, 25.0),
        make_correction(7, 9, 25.0),
    ]
    late_rows = [
        make_correction(3, 4, 21.0),
        make_correction(4, 20, 99.0),
        make_correction(5, 2, 77.0),
    ]
    shop = make_shop(incoming_products=initial_rows, later_products=late_rows)
    for _ in range(2):
        assert rows_of(
            prices.product_price_history(spark, shop, out).filter("product_id = 10")
        ) == [
            (10, 1, 20, None, datetime(2026, 1, 4)),
            (10, 2, 21, datetime(2026, 1, 4), datetime(2026, 1, 8)),
            (10, 3, 25, datetime(2026, 1, 8), None),
        ]
        assert Store(spark, out).version == 2
