"""Tests for CSV and database transfers. Malformed strings and credentials are synthetic."""

import os
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from cartmill.schema import ORDERS, REVIEWS, STORE_TABLES
from cartmill.sources.csv_files import read_csv, write_csv
from cartmill.sources.shop import open_shop
from tests.support.results import rows_of

SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "\t", "\0", "#", "N", "\ufeff"]


def assert_csv_round_trip(spark, make_shop, texts):
    """Assert that each string round-trips through CSV as both a middle and a final field."""
    min_timestamp = "0001-01-01 00:00:00.000001"
    shop_dir = make_shop(
        orders=[(i, 1, None, text) for i, text in enumerate(texts)],
        reviews=[(i, 1, 1, None, text, min_timestamp) for i, text in enumerate(texts)],
    )
    for table in (ORDERS, REVIEWS):
        source_df = open_shop(spark, shop_dir).read(table)
        write_csv(source_df, f"{shop_dir}/{table.name}.csv")
        loaded_df = read_csv(spark, table, f"{shop_dir}/{table.name}.csv")
        assert rows_of(loaded_df) == [(*row, None) for row in rows_of(source_df)]


class TestCsv:
    def test_special_character_combinations_round_trip(self, spark, make_shop):
        texts = [
            "".join(chars)
            for n in range(5)
            for chars in product(SPECIAL_CHARS, repeat=n)
        ]
        assert_csv_round_trip(spark, make_shop, [None, "NULL", "x" * 2_000_000, *texts])

    @settings(max_examples=5, deadline=None, database=None, derandomize=True)
    @given(texts=st.lists(st.text(), min_size=100))
    def test_arbitrary_unicode_round_trips(self, spark, make_shop, texts):
        assert_csv_round_trip(spark, make_shop, texts)
