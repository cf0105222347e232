"""Generate sample data as DataFrames, without writing to a store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill import schema
from cartmill.errors import EmptyTable
from cartmill.functions.dates import add_days
from cartmill.functions.draws import RandomDraws
from cartmill.functions.literals import array_literal
from cartmill.functions.text import is_status_in
from cartmill.operators.ordering import number_rows
from cartmill.plans.samples import vocabulary as words
from cartmill.schema import PRICE, Table

DEFAULT_SEED = 0
DEFAULT_AS_OF = datetime(2026, 1, 1)

# Lookback windows: two years for customers and products, one year for orders and reviews.
CATALOG_DAYS = 730
ACTIVITY_DAYS = 365

MAX_LINES_PER_ORDER = 4
MAX_QUANTITY = 5
SENTENCE_LENGTH = 8
HANDLING_DAYS = (1, 3)
TRANSIT_DAYS = (1, 7)

ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class IdPool:
    """A table's ids with a contiguous zero-based index, used to sample ids uniformly.

    Ids have gaps and may not fit on one machine, so sampling joins on the index. The sampled
    indices are uniformly distributed, which avoids skew in the join.
    """

    ids: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, table: Table) -> IdPool:
        pool = cls(
            *number_rows(df.select(table.id_column), [table.id_column], "slot", first=0)
        )
        if not pool.size:
            raise EmptyTable(f"{table.name} has no rows; load or make some first")
        return pool

    def draw(self, df: DataFrame, index: Column) -> DataFrame:
        """Join each row to the id at the given pool index."""
        return df.withColumn("slot", index).join(self.ids, "slot").drop("slot")


@dataclass(frozen=True)
class SampleGenerator:
    """Generates sample rows for each table from a seed, with dates up to ``as_of``."""

    spark: SparkSession
    seed: int = DEFAULT_SEED
    as_of: datetime = DEFAULT_AS_OF

    def blank(self, table: Table, ids: range) -> tuple[DataFrame, RandomDraws]:
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, len(ids) // ROWS_PER_TASK
        )
        df = self.spark.range(ids.start, ids.stop, numPartitions=num_partitions).toDF(
            table.id_column
        )
        return df, RandomDraws(self.seed, table.id_column)

    def customers(self, ids: range, first_suffix: int = 1) -> DataFrame:
        """Generate customers whose emails have a unique numeric suffix, from ``first_suffix`` up."""
        df, rng = self.blank(schema.CUSTOMERS, ids)
        suffix = (F.col("customer_id") - ids.start + first_suffix).cast("string")
        username = F.lower(F.concat_ws(".", "first_name", "last_name"))
        domain = rng.one_of("domain", words.MAIL_DOMAINS)
        return (
            df.withColumn("first_name", rng.one_of("first_name", words.FIRST_NAMES))
            .withColumn("last_name", rng.one_of("last_name", words.LAST_NAMES))
            .withColumn("email", F.concat(username, suffix, F.lit("@"), domain))
            .withColumn(
                "created_at", rng.moment("created_at", self.as_of, CATALOG_DAYS)
            )
        )

    def products(self, ids: range) -> DataFrame:
        """Generate products priced in whole cents within their category's price range."""
        df, rng = self.blank(schema.PRODUCTS, ids)
        price_ranges = [
            {"category": category, "low": low * 100, "high": high * 100}
            for category, (low, high) in words.PRICE_RANGES.items()
        ]
        ranges_array = array_literal(
            price_ranges, "struct<category: string, low: int, high: int>"
        )
        price_range = F.get(
            ranges_array, rng.between("category", 0, len(price_ranges) - 1)
        )
        price_cents = rng.between("price", price_range["low"], price_range["high"])
        name = F.concat_ws(
            " ",
            rng.one_of("founder", words.LAST_NAMES),
            rng.one_of("company", words.COMPANY_SUFFIXES),
            rng.one_of("word", words.PRODUCT_WORDS),
        )
        return df.withColumns(
            {
                "name": name,
                "category": price_range["category"],
                "price": (price_cents * F.expr("0.01BD")).cast(PRICE),
                "created_at": rng.moment("created_at", self.as_of, CATALOG_DAYS),
            }
        )

    def orders(self, ids: range, customer_pool: IdPool) -> DataFrame:
        df, rng = self.blank(schema.ORDERS, ids)
        return customer_pool.draw(
            df, rng.below("customer", customer_pool.size)
        ).withColumns(
            {
                "order_date": rng.moment("order_date", self.as_of, ACTIVITY_DAYS),
                "status": rng.one_of("status", words.ORDER_STATUSES),
            }
        )

    def order_items(self, orders_df: DataFrame, product_pool: IdPool) -> DataFrame:
        """Generate one to four line items per order, each with a distinct product."""
        rng = RandomDraws(self.seed, "order_id")
        max_items = min(MAX_LINES_PER_ORDER, product_pool.size)
        indices = rng.distinct_below("product", product_pool.size, max_items)
        quantities = [
            rng.between(f"quantity/{i}", 1, MAX_QUANTITY) for i in range(max_items)
        ]
        candidates = [
            F.struct(indices[i].alias("slot"), quantities[i].alias("quantity"))
            for i in range(max_items)
        ]
        items = F.slice(F.array(*candidates), 1, rng.between("lines", 1, max_items))
        exploded_df = orders_df.select("order_id", F.inline(items))
        return product_pool.draw(exploded_df, F.col("slot")).select(
            *schema.ORDER_ITEMS.columns
        )

    def reviews(
        self, ids: range, customer_pool: IdPool, product_pool: IdPool
    ) -> DataFrame:
        df, rng = self.blank(schema.REVIEWS, ids)
        df = customer_pool.draw(df, rng.below("customer", customer_pool.size))
        df = product_pool.draw(df, rng.below("product", product_pool.size))
        first_word, *other_words = (
            rng.one_of(f"word/{i}", words.SENTENCE_WORDS)
            for i in range(SENTENCE_LENGTH)
        )
        comment = F.concat(
            F.lit("This product is "),
            rng.one_of("adjective", words.ADJECTIVES),
            F.lit(". "),
            F.concat_ws(" ", F.initcap(first_word), *other_words),
            F.lit("."),
        )
        rating_field = schema.REVIEWS["rating"]
        return df.withColumns(
            {
                "rating": rng.between(
                    "rating", rating_field.minimum, rating_field.maximum
                ),
                "comment": comment,
                "review_date": rng.moment("review_date", self.as_of, ACTIVITY_DAYS),
            }
        )

    def shipments(self, orders_df: DataFrame) -> DataFrame:
        """Generate one shipment per order. ``orders_df`` must include the ``shipment_id`` to use."""
        rng = RandomDraws(self.seed, "order_id")
        shipped_date = add_days(
            F.col("order_date"), rng.between("handling", *HANDLING_DAYS)
        )
        delivery_date = add_days(shipped_date, rng.between("transit", *TRANSIT_DAYS))
        return orders_df.select(
            "order_id",
            "shipment_id",
            "order_date",
            shipped_date.alias("shipped_date"),
            delivery_date.alias("delivery_date"),
            rng.one_of("carrier", words.CARRIERS).alias("shipping_method"),
            F.when(is_status_in("delivered"), "delivered")
            .otherwise("in_transit")
            .alias("status"),
        )
