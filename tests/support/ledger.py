"""Pure-Python, row-by-row reference implementation used to verify the load jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq

ID_COLUMNS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": None,
    "reviews": "review_id",
    "shipments": "shipment_id",
}
REQUIRED_COLUMNS = ("first_name", "last_name", "email", "name", "price", "quantity")
MAX_LENGTHS = {"email": 100, "name": 100, "status": 20}
MAX_LENGTHS |= dict.fromkeys(
    ["first_name", "last_name", "category", "shipping_method"], 50
)


def round_to_cents(price: float) -> Decimal | None:
    if math.isfinite(price) and abs(price) < 99_999_999.995:
        return Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def has_valid_values(entry: dict) -> bool:
    non_null = {name: value for name, value in entry.items() if value is not None}
    return (
        all(len(non_null.get(name, "")) <= limit for name, limit in MAX_LENGTHS.items())
        and round_to_cents(non_null.get("price", 0.0)) is not None
        and non_null.get("quantity", 1) >= 1
        and 1 <= non_null.get("rating", 1) <= 5
    )


class ReferenceLoader:
    def __init__(self, folder: str):
        self.folder = Path(folder)
        self.rows = {
            key: {row[key]: row for row in self._read(f"shop_{table}")}
            for table, key in ID_COLUMNS.items()
            if key
        }
        self.lines = self._read("shop_order_items")
        self.taken = {row["email"] for row in self.rows["customer_id"].values()}
        self.seen = set()
        self.accepted = {}
        self.quarantined = {}
        self.corrected = {}

    def _read(self, table: str) -> list[dict]:
        path = self.folder / f"{table}.parquet"
        return pq.read_table(path).to_pylist() if path.exists() else []

    def _admit(self, table: str, entry: dict, existing_ids: dict) -> bool:
        primary_key = ID_COLUMNS[table]
        key_columns = [column for column in existing_ids if column in entry]
        order_id = self.accepted.get(("orders", entry.get("order_entry_id")))
        unique_key = (
            entry.get("email", object())
            if primary_key
            else (order_id, entry["product_id"])
        )
        if not (
            has_valid_values(entry)
            and all(entry.get(column, "") is not None for column in REQUIRED_COLUMNS)
            and all(
                column == primary_key or entry[column] in existing_ids[column]
                for column in key_columns
            )
            and (primary_key or order_id is not None)
            and unique_key not in self.taken
        ):
            return False
        self.taken.add(unique_key)
        new_id = max(self.rows[primary_key], default=0) + 1 if primary_key else order_id
        self.accepted[table, entry["entry_id"]] = new_id
        if primary_key:
            date = entry.get("order_date") or entry["received_at"]
            self.rows[primary_key][new_id] = {
                "order_date": date,
                "price": round_to_cents(entry.get("price", 0.0)),
            }
        else:
            self.lines.append(entry | {"order_id": order_id})
        return True

    def take_batch(self, batch_number: int, prefix: str) -> None:
        pre_batch_ids = {key: set(rows) for key, rows in self.rows.items()}
        corrections = []
        for table in ID_COLUMNS:
            for entry in sorted(
                self._read(f"{prefix}_{table}"), key=lambda row: row["entry_id"]
            ):
                if (table, entry["entry_id"]) in self.seen:
                    continue
                self.seen.add((table, entry["entry_id"]))
                if table == "products" and entry["product_id"] is not None:
                    corrections.append(entry)
                elif not self._admit(table, entry, pre_batch_ids):
                    self.quarantined[table, entry["entry_id"]] = batch_number, entry
        for table in ID_COLUMNS:
            for pending_key in sorted(self.quarantined.keys() - self.accepted.keys()):
                if pending_key[0] == table:
                    self._admit(table, self.quarantined[pending_key][1], self.rows)
        for entry in corrections:
            product = self.rows["product_id"].get(entry["product_id"])
            entry_id = entry["entry_id"]
            is_valid = (
                product and has_valid_values(entry) and entry["price"] is not None
            )
            if is_valid and entry_id >= self.corrected.get(
                entry["product_id"], entry_id
            ):
                self.corrected[entry["product_id"]] = entry_id
                product["price"] = round_to_cents(entry["price"])

    def monthly_revenue(self) -> list[tuple]:
        totals = defaultdict(Decimal)
        for item in self.lines:
            order, product = (
                self.rows[key].get(item[key]) for key in ("order_id", "product_id")
            )
            if order and product:
                date = order["order_date"]
                month = date and date.replace(
                    day=1, hour=0, minute=0, second=0, microsecond=0
                )
                totals[month] += item["quantity"] * product["price"]
        return list(totals.items())

    def fates(self) -> list[tuple]:
        return [
            (
                f"shop_{key[0]}",
                key[1],
                batch_number,
                key in self.accepted,
                self.accepted.get(key),
            )
            for key, (batch_number, _) in self.quarantined.items()
        ]
