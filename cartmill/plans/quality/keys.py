"""Data quality checks for primary keys, email uniqueness and foreign keys.

Each check either counts rows per key without a join or distributes hot keys across its join tasks,
so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill import schema
from cartmill.functions.literals import array_literal
from cartmill.operators.frames import compute_with_small_splits, union_all
from cartmill.operators.grouping import merge_by
from cartmill.operators.joins import join_parent
from cartmill.schema import FEEDS, STORE_TABLES, Table
from cartmill.sources.shop import Shop, Source, distinct_entries, open_shop


def _rows(shop: Shop, table: Table) -> DataFrame:
    """Read a store table's rows or a feed's distinct entries, adding a ``table_name`` column."""
    df = shop.read_if_sent(table)
    df = distinct_entries(df) if table in FEEDS else df
    return df.withColumn("table_name", F.lit(table.name))


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or duplicate single-column keys in the store and feeds, including resent rows."""
    shop = open_shop(spark, source)
    keys = union_all(
        shop.read_if_sent(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id_column).alias("key_value"),
        )
        for table in STORE_TABLES + FEEDS
        if table.has_id
    )
    return (
        keys.groupBy("table_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
    )


def check_order_item_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored or incoming (order, product) keys that are duplicated or contain a null."""
    shop = open_shop(spark, source)
    order_columns = {
        schema.ORDER_ITEMS: "order_id",
        schema.INCOMING_ORDER_ITEMS: "order_entry_id",
    }
    key_counts = union_all(
        _rows(shop, table)
        .groupBy("table_name", F.col(column).alias("order_ref"), "product_id")
        .agg(F.count("*").alias("line_count"))
        for table, column in order_columns.items()
    )
    has_null_key = F.col("order_ref").isNull() | F.col("product_id").isNull()
    return key_counts.filter(has_null_key | (F.col("line_count") > 1))


def check_unique_email(spark: SparkSession, source: Source) -> DataFrame:
    """Find emails that would be exact duplicates if all incoming customers were loaded."""
    shop = open_shop(spark, source)
    stored = shop.customers.select("email", F.lit(None).cast("long").alias("entry_id"))
    incoming = _rows(shop, schema.INCOMING_CUSTOMERS).select("email", "entry_id")
    return (
        stored.unionByName(incoming)
        .filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count_if(F.col("entry_id").isNull()).alias("stored_count"),
            F.count("entry_id").alias("incoming_count"),
            F.min("entry_id").alias("first_entry_id"),
        )
        .filter(F.col("stored_count") + F.col("incoming_count") > 1)
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find required foreign key values that have no parent row, in the store and feeds.

    All references to a parent table are checked in a single join. Only orphaned references are
    counted, so no task holds aggregation state for every id it reads.
    """
    shop = open_shop(spark, source)
    tables = STORE_TABLES + FEEDS
    foreign_keys = [
        (t, field) for t in tables for field in t.foreign_keys if field.required
    ]
    parents = dict.fromkeys(field.parent for _, field in foreign_keys)
    raw_dfs = {
        table: shop.read_if_sent(table) for table in {*parents, *dict(foreign_keys)}
    }

    def deduplicate_entries(df: DataFrame) -> DataFrame:
        return merge_by(
            df, ["entry_id"], distinct_entries, keys_like=df.select("entry_id")
        )

    deduplicated_dfs = {
        t: deduplicate_entries(df) if t in FEEDS else df for t, df in raw_dfs.items()
    }

    def get_references(parent: Table, dfs: dict[Table, DataFrame]) -> DataFrame:
        """Return the ids that reference ``parent``, with their foreign key's index as ``role``."""
        return union_all(
            dfs[t]
            .select(field.name, F.lit(fk_index), F.hash(*t.key))
            .toDF("id", "role", "row")
            for fk_index, (t, field) in enumerate(foreign_keys)
            if field.parent == parent
        ).filter(F.col("id").isNotNull())

    def find_orphans(parent: Table) -> DataFrame:
        parent_ids = deduplicated_dfs[parent].select(
            F.col(parent.id_column).alias("id")
        )
        options = {"spread_by": "row", "keys_like": get_references(parent, raw_dfs)}
        return join_parent(
            get_references(parent, deduplicated_dfs),
            parent_ids,
            "id",
            "left_anti",
            **options,
        )

    fk_names = array_literal(
        [[t.name, field.name] for t, field in foreign_keys], "array<string>"
    )
    orphan_counts = (
        union_all(map(find_orphans, parents))
        .groupBy("role", "id")
        .count()
        .select(fk_names[F.col("role")][0], fk_names[F.col("role")][1], "id", "count")
        .toDF("table_name", "column_name", "missing_id", "row_count")
    )
    return compute_with_small_splits(orphan_counts, "missing", *raw_dfs.values())
