"""Seeded generator for a shop dataset of edge cases.

Keys are skewed: one customer, product, order and email address each account for about a third of
the rows in the tables that use them. The data also includes bulk orders, negative IDs, IDs wider
than 53 bits, timestamps in DST gaps and overlaps, and strings at and over their length limits.
All names, email addresses and malformed strings are synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timedelta

TEXTS = [
    "",
    " ",
    "Ann",
    " ann ",
    "ANN",
    "Zoe\u0308",
    "Zoë",
    "Жанна",
    "NULL",
    "\\N",
    'a,"b"',
    "two\r\nlines\n",
    "a/b=50%:c",
    "\U0001f600" * 50,
    "\uffff",
    "x" * 51,
    "y" * 101,
]
ORDER_STATUSES = [
    "pending",
    "Processing",
    "SHIPPED",
    "delivered",
    "Cancelled",
    "returned",
] * 2
EDGE_CASE_STATUSES = ["shipped ", "", None, "z" * 20, "z" * 21]
SHIPMENT_STATUSES = ["delivered", "DELIVERED", "in_transit", "lost"] * 2
CARRIERS = ["UPS", "ups", " UPS", "DHL", "DHL", "", None, "c" * 51]
CATEGORIES = [
    "Home",
    "Home",
    "Home",
    "home",
    "Toys",
    "",
    None,
    "\U0001f600",
    "\uffff",
    "k" * 51,
]
PRICES = ["0.00", "-4.10", "0.01", "5.00", "5.00", "19.99", "250.75", "99999999.99"]
RAW_PRICES = [
    1.005,
    2.675,
    -0.005,
    0.004,
    1e-30,
    0.1 + 0.2,
    5.0,
    99999999.994,
    99999999.995,
    1e300,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 1),
    datetime(2025, 10, 1),
    datetime(2025, 12, 29),
    datetime(2025, 12, 29, 0, 0, 0, 1),
]
DELAYS = [timedelta(hours=h) for h in (-5, 0, 1, 30, 71, 72, 168, 400)] + [
    timedelta(3, 0, 1)
]


def generate_edge_case_shop(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def make_ids(count: int) -> list[int]:
        return [*rng.sample(range(1, 3 * count), count - 3), 0, -7, 2**53 + 1]

    def pick_fk(parent_ids: list[int], *, nullable: bool = False) -> int | None:
        unmatched_ids = [999_999, None] if nullable else [999_999]
        return pick(
            rng.choices([parent_ids[:1], parent_ids, unmatched_ids], [33, 62, 5])[0]
        )

    def pick_timestamp() -> datetime | None:
        timestamp = datetime(2024, 1, 1) + timedelta(days=731) * rng.random()
        return pick(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.25 else timestamp

    def add_random_delay(start: datetime | None) -> datetime | None:
        return (
            start + pick(DELAYS) if start and rng.random() < 0.9 else pick_timestamp()
        )

    def make_customer() -> tuple:
        address = pick(["m{}@x.example", "M{}@X.example ", "É{}@x.example"]).format(
            rng.randrange(40)
        )
        email = rng.choices(["all@x.example", address, pick(TEXTS)], [33, 57, 10])[0]
        return pick(TEXTS), pick(TEXTS), email, pick_timestamp()

    def make_shipment(order_id: int | None) -> tuple:
        shipped_at = add_random_delay(order_dates.get(order_id))
        return (
            order_id,
            shipped_at,
            add_random_delay(shipped_at),
            pick(CARRIERS),
            pick(SHIPMENT_STATUSES + EDGE_CASE_STATUSES),
        )

    def make_review(**fk_options: bool) -> tuple:
        rating = pick([None, 0, 6, *range(1, 6), *range(1, 6)])
        foreign_keys = pick_fk(customer_ids, **fk_options), pick_fk(
            product_ids, **fk_options
        )
        return *foreign_keys, rating, pick([None, *TEXTS]), pick_timestamp()

    def make_product() -> tuple:
        corrected_id = pick([None, pick_fk(product_ids)])
        name = pick([None, *TEXTS])
        return corrected_id, name, pick(CATEGORIES), pick(raw_prices), pick_timestamp()

    def pick_current_or_future_fk(parent_ids: list[int]) -> int | None:
        return pick([pick_fk(parent_ids), max(parent_ids) + rng.randrange(45)])

    def make_feed(
        count: int, make_payload: Callable[[], tuple], step: int = 2
    ) -> list[tuple]:
        rows = []
        for entry_id in range(1, step * count, step):
            received_at = datetime(2026, 1, 1) + timedelta(days=4) * rng.random()
            values = [
                None if rng.random() < 0.06 else value for value in make_payload()
            ]
            num_copies = count // 2 if entry_id == 5 else pick([1, 1, 1, 2, 3])
            rows += [(entry_id, received_at, *values)] * num_copies
        return rng.sample(rows, len(rows))

    customer_ids = make_ids(60)
    product_ids = make_ids(40)
    order_ids = make_ids(300)
    order_dates = {order_id: pick_timestamp() for order_id in order_ids}
    item_keys = {(pick_fk(order_ids), pick_fk(product_ids)) for _ in range(900)}
    item_keys |= {
        (order_id, product_id)
        for order_id in order_ids[10:24]
        for product_id in product_ids[3:7]
    }
    for size, order_id in zip((700, 450, 430, 410), order_ids, strict=False):
        item_keys |= {
            (order_id, product_id) for product_id in rng.sample(range(2500), size)
        }
    statuses = ORDER_STATUSES + EDGE_CASE_STATUSES
    raw_prices = [*RAW_PRICES, float("nan"), float("-inf"), None]
    order_entry_ids = list(range(1, 160, 2))
    return {
        "customers": [(i, *make_customer()) for i in customer_ids],
        "products": [
            (i, pick(TEXTS), pick(CATEGORIES), pick(PRICES), pick_timestamp())
            for i in product_ids
        ],
        "orders": [
            (i, pick_fk(customer_ids), order_dates[i], pick(statuses))
            for i in order_ids
        ],
        "order_items": [
            (*key, pick([-1, 0, 1, 1, 1, 2, 5, 2**31 - 1])) for key in sorted(item_keys)
        ],
        "reviews": [(i, *make_review()) for i in make_ids(200)],
        "shipments": [(i, *make_shipment(pick_fk(order_ids))) for i in make_ids(400)],
        "incoming_customers": make_feed(90, make_customer),
        "incoming_products": make_feed(120, make_product),
        "incoming_orders": make_feed(
            80, lambda: (pick_fk(customer_ids), pick_timestamp(), pick(statuses))
        ),
        "incoming_order_items": make_feed(
            400,
            lambda: (
                pick_fk(order_entry_ids),
                pick_fk(product_ids),
                pick([-1, 0, 1, 1, 2, 3, 9]),
            ),
        ),
        "incoming_reviews": make_feed(80, lambda: make_review(nullable=True)),
        "incoming_shipments": make_feed(
            150, lambda: make_shipment(pick_fk(order_ids, nullable=True))
        ),
        # Half of these entries reuse an entry ID from the first batch with a different payload.
        "later_products": make_feed(100, make_product, 3),
        "later_orders": make_feed(
            70,
            lambda: (
                pick_current_or_future_fk(customer_ids),
                pick_timestamp(),
                pick(statuses),
            ),
            3,
        ),
        "later_order_items": make_feed(
            300,
            lambda: (rng.randrange(60), pick_current_or_future_fk(product_ids), 2),
            3,
        ),
    }
