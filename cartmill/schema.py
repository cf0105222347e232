"""The shop's data model: six store tables, six incoming feeds and their constraints.

Parquet enforces no constraints, so they are declared here once. Loads, audits, CSV and database
transfers all derive their behaviour from these declarations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from graphlib import TopologicalSorter

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Null satisfies every constraint except ``required``."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    default: str | None = None
    defaults_to_arrival: bool = False
    parent: Table | None = None

    @property
    def has_range(self) -> bool:
        return self.minimum is not None or self.maximum is not None

    @property
    def has_default(self) -> bool:
        return self.default is not None or self.defaults_to_arrival


@dataclass(frozen=True)
class Table:
    """A table definition with a primary key and an optional ``unique`` constraint on new rows."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def short_name(self) -> str:
        """The table name without its ``shop_`` or ``incoming_`` prefix."""
        return self.name.partition("_")[2]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def has_id(self) -> bool:
        return len(self.key) == 1

    @property
    def id_column(self) -> str:
        """The primary key column. Not available for order items, which have a composite key."""
        (column,) = self.key
        return column

    @property
    def payload(self) -> list[Field]:
        """The fields supplied by the source system: all except the row id and ``received_at``."""
        return [
            f for f in self.fields if (f.name,) != self.key and f.name != "received_at"
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


CUSTOMERS = Table(
    "shop_customers",
    key=("customer_id",),
    unique=("email",),
    fields=(
        Field("customer_id", ID, required=True),
        Field("first_name", TEXT, required=True, max_length=50),
        Field("last_name", TEXT, required=True, max_length=50),
        Field("email", TEXT, required=True, max_length=100),
        Field("created_at", TIME, defaults_to_arrival=True),
    ),
)

PRODUCTS = Table(
    "shop_products",
    key=("product_id",),
    fields=(
        Field("product_id", ID, required=True),
        Field("name", TEXT, required=True, max_length=100),
        Field("category", TEXT, max_length=50),
        Field("price", PRICE, required=True),
        Field("created_at", TIME, defaults_to_arrival=True),
    ),
)

ORDERS = Table(
    "shop_orders",
    key=("order_id",),
    fields=(
        Field("order_id", ID, required=True),
        Field("customer_id", ID, required=True, parent=CUSTOMERS),
        Field("order_date", TIME, defaults_to_arrival=True),
        Field("status", TEXT, max_length=20, default="pending"),
    ),
)

ORDER_ITEMS = Table(
    "shop_order_items",
    key=("order_id", "product_id"),
    fields=(
        Field("order_id", ID, required=True, parent=ORDERS),
        Field("product_id", ID, required=True, parent=PRODUCTS),
        Field("quantity", INT, required=True, minimum=1),
    ),
)

REVIEWS = Table(
    "shop_reviews",
    key=("review_id",),
    fields=(
        Field("review_id", ID, required=True),
        Field("customer_id", ID, required=True, parent=CUSTOMERS),
        Field("product_id", ID, required=True, parent=PRODUCTS),
        Field("rating", INT, minimum=1, maximum=5),
        Field("comment", TEXT),
        Field("review_date", TIME, defaults_to_arrival=True),
    ),
)

SHIPMENTS = Table(
    "shop_shipments",
    key=("shipment_id",),
    fields=(
        Field("shipment_id", ID, required=True),
        Field("order_id", ID, required=True, parent=ORDERS),
        Field("shipped_date", TIME),
        Field("delivery_date", TIME),
        Field("shipping_method", TEXT, max_length=50),
        Field("status", TEXT, max_length=20, default="in_transit"),
    ),
)

# Parent tables are listed before their child tables.
STORE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, REVIEWS, SHIPMENTS)


def iter_dependency_levels() -> Iterator[tuple[Table, ...]]:
    """Yield groups of store tables in topological order. Each references only earlier groups."""
    sorter = TopologicalSorter(
        {t: [f.parent for f in t.foreign_keys] for t in STORE_TABLES}
    )
    sorter.prepare()
    while tables := sorter.get_ready():
        yield tables
        sorter.done(*tables)


def _define_feed(name: str, *fields: Field, unique: tuple[str, ...] = ()) -> Table:
    """Define a raw input feed. Rows with the same ``entry_id`` are duplicates of one entry."""
    metadata_fields = (
        Field("entry_id", ID, required=True),
        Field("received_at", TIME, required=True),
    )
    return Table(
        name, key=("entry_id",), fields=metadata_fields + fields, unique=unique
    )


INCOMING_CUSTOMERS = _define_feed(
    "incoming_customers", *CUSTOMERS.payload, unique=("email",)
)
INCOMING_ORDERS = _define_feed("incoming_orders", *ORDERS.payload)
INCOMING_REVIEWS = _define_feed("incoming_reviews", *REVIEWS.payload)
INCOMING_SHIPMENTS = _define_feed("incoming_shipments", *SHIPMENTS.payload)

# Prices arrive as floating-point numbers and must fit PRICE once rounded to cents.
RAW_PRICE = DoubleType()

# Constraints for inserts: an entry without a product_id is a new product.
INCOMING_PRODUCTS = _define_feed(
    "incoming_products",
    Field("product_id", ID, parent=PRODUCTS),
    *(replace(f, type=RAW_PRICE) if f.type == PRICE else f for f in PRODUCTS.payload),
)

# An entry with a product_id is a partial update to that product, so all other fields are optional.
PRODUCT_CORRECTIONS = replace(
    INCOMING_PRODUCTS,
    fields=tuple(replace(field, required=False) for field in INCOMING_PRODUCTS.fields),
)

INCOMING_ORDER_ITEMS = _define_feed(
    "incoming_order_items",
    Field("order_entry_id", ID, required=True, parent=INCOMING_ORDERS),
    *(field for field in ORDER_ITEMS.fields if field.name != "order_id"),
    unique=("order_entry_id", "product_id"),
)

FEEDS = (
    INCOMING_CUSTOMERS,
    INCOMING_PRODUCTS,
    INCOMING_ORDERS,
    INCOMING_ORDER_ITEMS,
    INCOMING_REVIEWS,
    INCOMING_SHIPMENTS,
)

FEED_BY_TABLE = dict(zip(STORE_TABLES, FEEDS, strict=True))
