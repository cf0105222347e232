"""Store maintenance jobs: account deduplication, file compaction and customer erasure."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.literals import create_literal_df
from cartmill.operators.frames import materialize, temporary_tables, union_all
from cartmill.operators.joins import join_parent
from cartmill.operators.screening import REASON_COLUMN
from cartmill.plans.inventory import build_load_report, count_table_rows
from cartmill.plans.loading.admission import accepted_table_name, rejected_table_name
from cartmill.plans.reports.customers import duplicate_accounts
from cartmill.plans.sales import FACT_TABLE
from cartmill.plans.transfer import require_same_rows
from cartmill.schema import (
    CUSTOMERS,
    FEEDS,
    INCOMING_CUSTOMERS,
    INCOMING_ORDERS,
    ORDERS,
    REVIEWS,
    STORE_TABLES,
    Table,
)
from cartmill.session import map_concurrently
from cartmill.sources.shop import (
    MERGED_ACCOUNTS_TABLE,
    Shop,
    Source,
    create_empty_shop,
    open_shop,
    open_writable_shop,
)
from cartmill.sources.store import Store, get_input_files

# Table listing the files outside the new store that still contain erased customers' rows.
SUPERSEDED_FILES = "superseded_files"


def merge_duplicate_accounts(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Merge accounts whose emails differ only in case or surrounding spaces into the oldest one.

    Reassigns the duplicates' orders and reviews and deletes the duplicates in a single commit. The
    ``merged_accounts`` table archives them and redirects later entries that reference them to the
    main account. Returns each merged account with its counts of reassigned rows.
    """
    shop = open_writable_shop(spark, source, store_dir)
    duplicates = duplicate_accounts(spark, shop).select(
        "customer_id", "main_customer_id"
    )
    to_merge = duplicates.filter(F.col("customer_id") != F.col("main_customer_id"))
    archived = shop.store.append(
        MERGED_ACCOUNTS_TABLE, shop.customers.join(to_merge, "customer_id")
    )
    id_mapping = archived.select(*duplicates.columns)

    def reassign_rows(table: Table) -> DataFrame:
        affected = join_parent(
            shop.read(table), id_mapping, "customer_id", spread_by=table.id_column
        )
        reassigned = affected.withColumn("moved_from", F.col("customer_id"))
        reassigned = reassigned.withColumn("customer_id", F.col("main_customer_id"))
        return (
            shop.store.upsert(table.name, reassigned, table.key)
            .groupBy(F.col("moved_from").alias("customer_id"))
            .agg(F.count("*").alias(f"{table.short_name}_moved"))
        )

    with temporary_tables(spark):
        order_counts, review_counts = map_concurrently(
            spark, reassign_rows, [ORDERS, REVIEWS]
        ).values()
    # Record the id high-water mark before deleting so that deleted accounts' ids are never reused.
    shop.next_id(CUSTOMERS)
    shop.store.delete(CUSTOMERS.name, archived.select("customer_id"))
    shop.store.commit()
    return (
        id_mapping.join(order_counts, "customer_id", "left")
        .join(review_counts, "customer_id", "left")
        .fillna(0)
    )


def _is_partitioned(df: DataFrame) -> bool:
    return any(
        f"/{name}=" in file for file in df.inputFiles()[:1] for name in df.columns
    )


def _compact(store: Store, name: str, target_bytes: int) -> tuple[str, int, int, int]:
    """Compact small files until the file count stops dropping, as merged files compress better."""
    files = initial_files = get_input_files(store.read(name))
    while not _is_partitioned(store.read(name)):
        sizes = {file: store.files.size(file) for file in files}
        small_files = [file for file in files if sizes[file] < target_bytes / 2]
        num_output_files = math.ceil(sum(map(sizes.get, small_files)) / target_bytes)
        if num_output_files >= len(small_files):
            break
        df = store.read(name, small_files)
        require_same_rows(
            name, df, store.rewrite(name, small_files, df.coalesce(num_output_files))
        )
        files = get_input_files(store.read(name))
    return name, store.read(name).count(), len(initial_files), len(files)


def compact_store(
    spark: SparkSession, source: Source, *, target_bytes: int = 256 << 20
) -> DataFrame:
    """Compact the small files that loads and merges have left in the store ``source``.

    Skips partitioned tables and files of at least half the target size. Compaction needs no
    shuffle, and the job fails without committing if any row differs after the rewrite. Returns each
    table's row count and its file counts before and after.
    """
    store = open_shop(spark, source).store
    report = map_concurrently(
        spark, lambda name: _compact(store, name, target_bytes), store.table_names
    )
    if any(
        files_before != files_after for *_, files_before, files_after in report.values()
    ):
        store.commit()
    report_schema = (
        "table_name string, row_count bigint, files_before int, files_after int"
    )
    return create_literal_df(spark, list(report.values()), report_schema)


def _collect_erasure_keys(shop: Shop, emails: DataFrame) -> list[DataFrame]:
    """Return a single-column DataFrame for each key that links rows to the given customers."""
    store = shop.store
    emails = materialize(emails.select("email").dropna().distinct(), "emails")
    customer_ids = shop.customers.join(emails, "email", "left_semi").select(
        "customer_id"
    )
    customer_ids = materialize(customer_ids, "customers")
    orders = join_parent(
        shop.orders, customer_ids, "customer_id", "left_semi", spread_by="order_id"
    )
    orders = materialize(orders.select("order_id"), "orders")
    key_dfs = [emails, customer_ids, customer_ids.toDF("main_customer_id"), orders]
    if accepted_table_name(INCOMING_ORDERS) in store:
        entries = store.read(accepted_table_name(INCOMING_ORDERS)).join(
            orders, "order_id", "left_semi"
        )
        key_dfs.append(
            materialize(entries.select("entry_id").toDF("order_entry_id"), "entries")
        )
    return key_dfs


def erase_customers(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    emails: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Create a new store without the given customers or their orders, lines, reviews and shipments.

    Emails are matched exactly and default to those in the batch's customer feed. The customers'
    rows are also deleted from the accepted-entry and quarantine tables. Only tombstones of their
    entries remain, so replaying an old batch cannot restore them, and their ids are never reused.

    Only files containing affected rows are rewritten. The new store references the rest in place,
    and its ``superseded_files`` table lists the files that must be deleted with the old store.
    """
    source_shop = open_shop(spark, source)
    if emails is None:
        emails = source_shop.read_checked(INCOMING_CUSTOMERS)
    elif not isinstance(emails, DataFrame):
        emails = create_literal_df(
            spark, [(email,) for email in emails], "email string"
        )
    shop = open_writable_shop(
        spark, source_shop, create_empty_shop(spark, store_dir).store.root
    )
    store = shop.store
    rows_before = count_table_rows(shop)
    map_concurrently(
        spark, shop.next_id, [table for table in STORE_TABLES if table.has_id]
    )
    store.drop(FACT_TABLE)

    def read_seen_entries(feed: Table) -> DataFrame:
        names = (accepted_table_name(feed), rejected_table_name(feed))
        return union_all(
            store.read(name).select("entry_id", "received_at") for name in names
        )

    def delete_matching_rows(name: str) -> dict[str, int]:
        columns = store.read(name, []).columns
        return store.delete(
            name, *(key_df for key_df in key_dfs if key_df.columns[0] in columns)
        )

    with temporary_tables(spark):
        seen_by_feed = {
            feed: read_seen_entries(feed)
            for feed in FEEDS
            if accepted_table_name(feed) in store
        }
        key_dfs = _collect_erasure_keys(shop, emails)
        deletions = map_concurrently(spark, delete_matching_rows, store.table_names)
        for feed, entries_before in seen_by_feed.items():
            erased_entries = entries_before.join(
                read_seen_entries(feed), "entry_id", "left_anti"
            )
            empty_df = store.read(rejected_table_name(feed), [])
            tombstones = empty_df.unionByName(
                erased_entries.withColumn(REASON_COLUMN, F.lit("erased")), True
            )
            store.append_any(rejected_table_name(feed), tombstones)
    superseded_files = sorted(
        {(file,) for counts_by_file in deletions.values() for file in counts_by_file}
    )
    store.replace(
        SUPERSEDED_FILES, create_literal_df(spark, superseded_files, "file string")
    )
    store.commit()
    rows_deleted = {
        table: sum(deletions[table.name].values()) for table in STORE_TABLES
    }
    return build_load_report(shop, rows_before=rows_before, rows_deleted=rows_deleted)
