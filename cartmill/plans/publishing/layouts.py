"""Table copies clustered for point lookups, similar to database indexes.

Each copy is sorted by the lookup column, so Parquet statistics let a lookup skip unrelated files
and row groups. The table's key is the secondary sort key, which spreads a hot value across several
files instead of producing one oversized file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.literals import create_literal_df
from cartmill.operators.frames import estimate_bytes
from cartmill.schema import ORDER_ITEMS, ORDERS, PRODUCTS, Table
from cartmill.session import map_concurrently
from cartmill.sources.shop import Shop, Source, open_shop
from cartmill.sources.store import Store, get_input_files

TARGET_FILE_BYTES = 512 << 20

_PARTITION_COLUMN = "folder"


def _encode_partition_value(value: Column) -> Column:
    """Return a filesystem-safe encoding that, unlike Spark's, distinguishes null from empty."""
    return F.coalesce(F.sha2(value, 224), F.lit("none"))


@dataclass(frozen=True)
class Layout:
    """A copy of ``table`` for lookups by ``column``, partitioned by value if ``split`` is set."""

    table: Table
    column: str
    split: bool = False

    @property
    def name(self) -> str:
        return f"{self.table.short_name}_by_{self.column}"

    def publish(
        self, spark: SparkSession, source: Source, out_dir: str | None
    ) -> DataFrame:
        """Write the copy unless a complete one exists, and return all its rows."""
        out = Store(spark, out_dir)
        if self.name not in out:
            self.refresh(open_shop(spark, source), out)
            out.commit()
        return out.read(self.name).drop(_PARTITION_COLUMN)

    def refresh(self, shop: Shop, out: Store) -> str:
        """Sync the copy with its source table and return the outcome. The caller must commit.

        If the only change is new source files, their rows are appended to an unpartitioned copy as
        additional sorted files, which still allow data skipping. Otherwise the copy is rewritten.
        """
        df = shop.read(self.table)
        checkpoint_key = f"{self.name}_made_from"
        current_files = {file: out.files.stamp(file) for file in get_input_files(df)}
        previous_files = out.progress.get(checkpoint_key) if self.name in out else None
        if current_files == previous_files:
            return "current"
        out.progress[checkpoint_key] = current_files
        if (
            previous_files
            and previous_files.items() <= current_files.items()
            and not self.split
        ):
            new_rows = shop.spark.read.schema(df.schema).parquet(
                *(current_files.keys() - previous_files.keys())
            )
            out.append(self.name, self._arranged(new_rows))
            return "extended"
        out.replace(
            self.name, self._arranged(df), [_PARTITION_COLUMN] if self.split else []
        )
        return "written"

    def _arranged(self, df: DataFrame) -> DataFrame:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, estimate_bytes(df) // TARGET_FILE_BYTES)
        sort_columns = list(
            dict.fromkeys(
                [_PARTITION_COLUMN if self.split else self.column, *self.table.key]
            )
        )
        if self.split:
            df = df.withColumn(
                _PARTITION_COLUMN, _encode_partition_value(F.col(self.column))
            )
        return df.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)

    def lookup(
        self, spark: SparkSession, out_dir: str, value: int | str | None
    ) -> DataFrame:
        """Return the rows of the published copy whose lookup column matches ``value``."""
        lookup_value = F.lit(value).cast(self.table[self.column].type)
        df = Store(spark, out_dir).read(self.name)
        if self.split:
            return df.filter(
                F.col(_PARTITION_COLUMN) == _encode_partition_value(lookup_value)
            ).drop(_PARTITION_COLUMN)
        return df.filter(F.col(self.column) == lookup_value)


ORDERS_BY_CUSTOMER = Layout(ORDERS, "customer_id")
ITEMS_BY_ORDER = Layout(ORDER_ITEMS, "order_id")
ITEMS_BY_PRODUCT = Layout(ORDER_ITEMS, "product_id")
PRODUCTS_BY_CATEGORY = Layout(PRODUCTS, "category", split=True)
LAYOUTS = (ORDERS_BY_CUSTOMER, ITEMS_BY_ORDER, ITEMS_BY_PRODUCT, PRODUCTS_BY_CATEGORY)


def layout_orders_by_customer(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish orders clustered by customer so that lookups avoid a full scan."""
    return ORDERS_BY_CUSTOMER.publish(spark, source, out_dir)


def layout_items_by_order(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish order lines clustered by order so that lookups avoid a full scan."""
    return ITEMS_BY_ORDER.publish(spark, source, out_dir)


def layout_items_by_product(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish order lines clustered by product so that lookups avoid a full scan."""
    lines = ITEMS_BY_PRODUCT.publish(spark, source, out_dir)
    return lines.select("product_id", "order_id", "quantity")


def layout_products_by_category(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish products partitioned by their exact category value."""
    return PRODUCTS_BY_CATEGORY.publish(spark, source, out_dir)


def refresh_layouts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Refresh all four lookup copies in a single commit.

    Returns each ``copy`` with its ``outcome``: ``current`` if it was already up to date,
    ``extended`` if new rows were appended, and ``written`` if it was written in full.
    """
    shop = open_shop(spark, source)
    out = Store(spark, out_dir)
    outcomes = map_concurrently(
        spark, lambda layout: layout.refresh(shop, out), LAYOUTS
    )
    if set(outcomes.values()) != {"current"}:
        out.commit()
    report = [(layout.name, outcome) for layout, outcome in outcomes.items()]
    return create_literal_df(spark, report, "copy string, outcome string")
