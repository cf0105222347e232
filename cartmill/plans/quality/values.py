"""Data quality checks for the values in an incoming batch. Resent rows are counted once.

Checks that list violations filter before deduplicating, so only the violating rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.money import stored_price
from cartmill.functions.rules import is_out_of_range, is_price_overflow, to_stored_value
from cartmill.operators.frames import union_all
from cartmill.schema import FEEDS, INCOMING_PRODUCTS, TEXT, TIME, Table
from cartmill.sources.shop import Source, get_insert_entries, open_shop


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return the entry count and null count for each required feed field.

    Product corrections may omit any field and are excluded.
    """
    shop = open_shop(spark, source).require_feeds()

    def count_nulls(feed: Table) -> DataFrame:
        required_columns = [field.name for field in feed.payload if field.required]
        return (
            get_insert_entries(shop.read_if_sent(feed), feed)
            .agg(
                F.lit(feed.name).alias("table_name"),
                F.count("*").alias("entry_count"),
                *(
                    F.count_if(F.col(name).isNull()).alias(name)
                    for name in required_columns
                ),
            )
            .unpivot(
                ["table_name", "entry_count"],
                required_columns,
                "column_name",
                "null_count",
            )
        )

    counts = union_all(count_nulls(feed) for feed in FEEDS)
    return counts.select("table_name", "column_name", "entry_count", "null_count")


def check_value_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find entries whose quantity is not positive or whose rating is outside 1 to 5."""
    shop = open_shop(spark, source).require_feeds()
    return union_all(
        shop.read_if_sent(feed)
        .filter(is_out_of_range(field))
        .select(
            F.lit(feed.name).alias("table_name"),
            "entry_id",
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("bad_value"),
        )
        for feed in FEEDS
        for field in feed.fields
        if field.has_range
    ).distinct()


def check_varchar_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming strings that exceed the target column's length, in Unicode code points."""
    shop = open_shop(spark, source).require_feeds()

    def compute_lengths(feed: Table) -> DataFrame:
        length_structs = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.length(field.name).alias("text_length"),
                F.lit(field.max_length).alias("max_length"),
            )
            for field in feed.fields
            if field.max_length
        ]
        table_name = F.lit(feed.name).alias("table_name")
        return shop.read_if_sent(feed).select(
            table_name, "entry_id", F.inline(F.array(*length_structs))
        )

    varchar_feeds = [
        feed for feed in FEEDS if any(field.max_length for field in feed.fields)
    ]
    lengths = union_all(compute_lengths(feed) for feed in varchar_feeds)
    return lengths.filter(F.col("text_length") > F.col("max_length")).distinct()


def check_decimal_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming prices that the store would reject (``overflow``) or round (``rounded``)."""
    price = F.col("price")
    violation_type = F.when(is_price_overflow(price), "overflow").when(
        stored_price(price).cast("double") != price, "rounded"
    )
    products = open_shop(spark, source).require_feeds().read_if_sent(INCOMING_PRODUCTS)
    checked = products.select(
        "entry_id",
        "price",
        violation_type.alias("problem"),
        stored_price(price).alias("stored_price"),
    )
    return checked.filter(F.col("problem").isNotNull()).distinct()


def fill_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's timestamp and status with load defaults applied, and how many were used.

    A missing timestamp defaults to the arrival time. A missing status defaults to ``pending`` for
    orders and ``in_transit`` for shipments.
    """
    shop = open_shop(spark, source).require_feeds()

    def apply_defaults(feed: Table) -> DataFrame:
        fields = [field for field in feed.fields if field.has_default]
        values_by_type = {field.type: to_stored_value(field) for field in fields}
        return get_insert_entries(shop.read_if_sent(feed), feed).select(
            F.lit(feed.name).alias("table_name"),
            "entry_id",
            values_by_type.get(TIME, F.lit(None).cast(TIME)).alias("row_time"),
            values_by_type.get(TEXT, F.lit(None).cast(TEXT)).alias("status"),
            sum(F.col(field.name).isNull().cast("int") for field in fields).alias(
                "defaults_used"
            ),
        )

    return union_all(
        apply_defaults(feed)
        for feed in FEEDS
        if any(f.has_default for f in feed.fields)
    )
