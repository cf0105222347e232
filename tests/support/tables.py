"""Helpers for writing small shop datasets as Parquet exports without Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartmill.schema import FEEDS, PRICE, STORE_TABLES, TIME, Table

LATER_FEEDS = tuple(
    replace(feed, name=f"later_{feed.short_name}")
    for feed in FEEDS
    if feed.short_name in ("products", "orders", "order_items")
)
TABLES = {
    table.name.removeprefix("shop_"): table
    for table in STORE_TABLES + FEEDS + LATER_FEEDS
}

_STRING_PARSERS = {TIME: datetime.fromisoformat, PRICE: Decimal}


def write_table(file: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Write rows to Parquet. Timestamps and prices may be strings; trailing nulls may be omitted."""
    records = [
        {
            field.name: (
                _STRING_PARSERS.get(field.type, str)(value)
                if isinstance(value, str)
                else value
            )
            for field, value in zip(table.fields, row, strict=False)
        }
        for row in rows
    ]
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), file)


def write_shop(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table (``orders``, ``incoming_orders``, etc.), leaving unspecified ones empty."""
    assert rows_by_table.keys() <= TABLES.keys()
    for name, table in TABLES.items():
        write_table(
            folder / f"{table.name}.parquet", table, rows_by_table.get(name, [])
        )
    return str(folder)


# A dataset small enough to verify by hand. All names and email addresses are synthetic.
SMALL_SHOP = {
    "customers": [
        (1, "Ann", "Lee", "ann@shop.example", "2023-01-01"),
        (2, "Bob", "Ray", "bob@shop.example", "2023-02-01"),
        (3, "Cid", "Fox", "cid@shop.example"),
    ],
    "products": [
        (10, "Lamp", "Home", "20.00"),
        (11, "Novel", "Books", "8.50"),
        (12, "Ball", None, "5.00"),
        (13, "Sock", "Clothing", "3.00"),
    ],
    "orders": [
        (100, 1, "2024-01-31 23:59:59.999999", "delivered"),
        (101, 1, "2024-02-01 00:00:00", "cancelled"),
        (102, 2, "2024-02-29 12:00:00", "SHIPPED"),
        (103, 2, "2024-03-01 00:00:00", "pending"),
    ],
    "order_items": [
        (100, 10, 2),
        (100, 11, 1),
        (101, 12, 4),
        (102, 10, 1),
        (102, 12, 2),
    ],
    "reviews": [
        (1, 1, 10, 5),
        (2, 2, 10, None),
        (3, 1, 11, 2),
        (4, 1, 11, 3),
        (5, 3, 13, None),
    ],
    "shipments": [(7, 100, "2024-02-02", "2024-02-05", "UPS", "delivered")],
}
