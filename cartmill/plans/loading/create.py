"""Initial load of a store from exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.errors import IntegrityError
from cartmill.operators.frames import partition_by, use_small_splits, union_all
from cartmill.operators.screening import REASON_COLUMN, is_valid, validate_rows
from cartmill.schema import STORE_TABLES, TEXT, Table, iter_dependency_levels
from cartmill.session import default_settings, map_concurrently
from cartmill.sources.shop import Source, create_empty_shop, open_shop

# One open writer per output partition (loaded, rejected) lets tasks skip buffering and sorting rows.
# Spark falls back to sorting as soon as this limit is reached, so it is 3 rather than 2.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def _validate_constraints(df: DataFrame, table: Table) -> None:
    """Raise on a duplicate key or a null in a required column, which indicate a corrupt export."""
    required_columns = [field.name for field in table.fields if field.required]
    has_nulls = F.array_contains(
        F.array(*(F.isnull(name) for name in required_columns)), True
    )
    keys_df = df.select(*table.key, has_nulls.alias("incomplete"))
    # Valid keys are unique, so partial aggregation before the shuffle would only waste memory.
    violation = (
        partition_by(keys_df, table.key, df.count())
        .groupBy(*table.key)
        .agg(F.count("*").alias("copies"), F.bool_or("incomplete").alias("incomplete"))
        .filter((F.col("copies") > 1) | F.col("incomplete"))
        .first()
    )
    if violation:
        key = {name: violation[name] for name in table.key}
        problem = (
            f"lacks one of {required_columns}"
            if violation["incomplete"]
            else "is repeated"
        )
        raise IntegrityError(f"in {table.name}, the row {key} {problem}")


def create_store(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Build a new store from the six exports, loading only the rows that pass validation.

    Rows that violate a constraint or reference a row that was not loaded go to ``rejected_<table>``,
    so rejections cascade to child tables. Returns the read, loaded and rejected counts per table.
    """
    exports = open_shop(spark, source)
    shop = create_empty_shop(spark, store_dir)
    store = shop.store

    def validate_export(table: Table) -> None:
        _validate_constraints(exports.read_checked(table), table)

    def load_table(table: Table) -> None:
        validated_df = validate_rows(exports.read(table), table, shop.parent_ids(table))
        load_status = F.when(is_valid(), "loaded").otherwise("rejected")
        staged_paths = store.stage_parts(table.name, validated_df, load_status)
        store.attach(table.name, table.schema, *staged_paths["loaded"])
        store.attach(
            f"rejected_{table.name}",
            table.schema.add(REASON_COLUMN, TEXT),
            *staged_paths["rejected"],
        )

    with use_small_splits(spark), default_settings(spark, _UNSORTED_WRITE_CONF):
        map_concurrently(spark, validate_export, STORE_TABLES)
        for tables in iter_dependency_levels():
            map_concurrently(spark, load_table, tables)
    store.commit()

    def count_rows(table: Table) -> DataFrame:
        dfs_by_metric = {
            "rows_read": exports.read(table),
            "rows_loaded": shop.read(table),
            "rows_rejected": store.read(f"rejected_{table.name}"),
        }
        tagged_df = union_all(
            df.select(F.lit(name).alias("place")) for name, df in dfs_by_metric.items()
        )
        return tagged_df.agg(
            F.lit(table.name).alias("table_name"),
            *(F.count_if(F.col("place") == name).alias(name) for name in dfs_by_metric),
        )

    return union_all(count_rows(table) for table in STORE_TABLES)
