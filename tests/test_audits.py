from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from cartmill.catalog import jobs
from cartmill.errors import EmptyTable
from cartmill.plans.quality.profile import profile_columns
from cartmill.plans.quality.values import (
    check_decimal_fit,
    check_not_null,
    check_varchar_lengths,
)
from cartmill.schema import INCOMING_ORDERS, ORDERS
from cartmill.sources.shop import open_shop
from tests.support.results import rows_of
from tests.support.tables import write_table

ARRIVAL_DATE = "2026-01-05"


def test_prices_are_rounded_from_shortest_decimal_representation(spark, make_shop):
    prices = [1.005, -2.675, 99999999.994, 99999999.995, float("nan"), -5.25, None]
    shop = make_shop(
        incoming_products=[
            (i, ARRIVAL_DATE, None, "P", None, price) for i, price in enumerate(prices)
        ]
    )
    assert rows_of(check_decimal_fit(spark, shop).drop("price")) == [
        (0, "rounded", Decimal("1.01")),
        (1, "rounded", Decimal("-2.68")),
        (2, "rounded", Decimal("99999999.99")),
        (3, "overflow", None),
        (4, "overflow", None),
    ]


def test_varchar_length_check_counts_code_points(spark, make_shop):
    # Synthetic statuses: emoji, letters with combining accents, and spaces.
    statuses = ["\U0001f600" * 20, "e\u0301" * 11, " " * 21]
    shop = make_shop(
        incoming_orders=[(i, ARRIVAL_DATE, 1, None, s) for i, s in enumerate(statuses)]
    )
    violations = rows_of(check_varchar_lengths(spark, shop), "entry_id", "text_length")
    assert violations == [(1, 22), (2, 21)]


def test_missing_feeds_are_treated_as_empty_with_warning(spark, tmp_path, caplog):
    write_table(tmp_path / "incoming_orders.parquet", INCOMING_ORDERS, [])
    assert (
        rows_of(check_not_null(spark, tmp_path), "entry_count", "null_count")
        == [(0, 0)] * 12
    )
    assert "incoming_reviews.parquet" in caplog.text


@pytest.mark.parametrize(
    "name", [name for name in jobs() if name.startswith(("check_", "fill_"))]
)
def test_audit_fails_on_invalid_input_path(spark, out, name):
    with pytest.raises((EmptyTable, AnalysisException)):
        jobs()[name](spark, out)


def test_store_audit_fails_on_invalid_batch_path(spark, small, out):
    with pytest.raises(EmptyTable, match="no incoming feed"):
        jobs()["check_foreign_keys"](spark, open_shop(spark, small, batch_dir=out))


def test_profile_reports_nulls_padding_and_ranges(spark, make_shop):
    shop = make_shop(orders=[(9, 1, "2024-01-02", " new"), (10, -1, None, ""), (11, 1)])
    assert rows_of(
        profile_columns(spark, shop, tables=[ORDERS]).drop("table_name")
    ) == [
        ("customer_id", 3, 0, 0, "-1", "1"),
        ("order_date", 3, 2, 0, "2024-01-02 00:00:00", "2024-01-02 00:00:00"),
        ("order_id", 3, 0, 0, "9", "11"),
        ("status", 3, 1, 1, "0", "4"),
    ]


def test_profile_includes_empty_tables(spark, empty):
    assert (
        rows_of(profile_columns(spark, empty), "row_count", "largest")
        == [(0, None)] * 29
    )
