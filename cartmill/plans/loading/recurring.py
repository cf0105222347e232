"""Incremental batch processing: load, retry rejected entries, merge updates and republish.

A batch's name is the prefix of its feed file names, such as ``later`` in ``later_orders.parquet``.
The store identifies batches by a fingerprint of their entries, regardless of name, and numbers them
from 1. Each batch is applied to the store in one commit, and already processed batches are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.operators.frames import temporary_tables, union_all
from cartmill.plans.loading.admission import FeedLoader, filter_unseen_entries
from cartmill.plans.loading.append import ingest_batch
from cartmill.plans.loading.merge import apply_corrections, apply_notices
from cartmill.plans.publishing.reports import stage_reports
from cartmill.plans.transfer import fingerprint
from cartmill.schema import (
    FEEDS,
    INCOMING_PRODUCTS,
    INCOMING_SHIPMENTS,
    STORE_TABLES,
    Table,
    iter_dependency_levels,
)
from cartmill.session import map_concurrently
from cartmill.sources.shop import (
    BATCH_NAMES,
    Shop,
    Source,
    open_shop,
    open_writable_shop,
)
from cartmill.sources.store import Store

REVENUE_BY_BATCH_TABLE = "monthly_revenue_by_batch"


def _rejection_log_name(table: Table) -> str:
    return f"ever_rejected_{table.short_name}"


def _enumerate_batches(
    shop: Shop, feeds: Shop, batch_names: Sequence[str]
) -> Iterator[tuple[int, Shop]]:
    known_digests = shop.store.progress.setdefault("batches", [])
    for batch in feeds.batches(batch_names):
        entries = union_all(
            batch.read(feed).select(F.lit(feed.name).alias("feed"), "entry_id")
            for feed in FEEDS
            if batch.has(feed)
        )
        digest = "/".join(map(str, fingerprint(entries)))
        known_digests += [] if digest in known_digests else [digest]
        yield known_digests.index(digest) + 1, batch


def _claim_batch_step(store: Store, step: str, batch_id: int) -> bool:
    """Mark the batch's step as done in the next commit, and return whether it was still pending."""
    completed_ids = store.progress.setdefault(f"batches_{step}", [])
    is_pending = batch_id not in completed_ids
    completed_ids += [batch_id] * is_pending
    return is_pending


def _retry_quarantined(shop: Shop) -> int:
    """Revalidate quarantined entries, parent tables first, and return the number accepted."""

    def retry_table(table: Table) -> int:
        return FeedLoader(shop, table).retry().added

    # Entry values are immutable, so only foreign key and uniqueness violations can resolve on retry.
    retry_levels = (
        [t for t in tables if t.foreign_keys or t.unique]
        for tables in iter_dependency_levels()
    )
    return sum(
        sum(map_concurrently(shop.spark, retry_table, tables).values())
        for tables in retry_levels
    )


def _load_and_retry(shop: Shop, batch_id: int, batch: Shop) -> None:
    def log_rejections(table: Table) -> None:
        rejected_df = FeedLoader(shop, table).rejected.select(
            "entry_id", F.lit(batch_id).alias("batch")
        )
        log_name = _rejection_log_name(table)
        shop.store.append_any(
            log_name, filter_unseen_entries(shop.store, [log_name], rejected_df)
        )

    ingest_batch(shop, batch)
    with temporary_tables(shop.spark):
        map_concurrently(shop.spark, log_rejections, STORE_TABLES)
    _retry_quarantined(shop)


def retry_rejected(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    batches: Sequence[str] = BATCH_NAMES,
) -> DataFrame:
    """Load any new batches, and after each accept quarantined entries whose parent row now exists.

    If there is no new batch, quarantined entries are still revalidated using only the store.
    Returns every entry these loads have quarantined, with its source ``batch``, whether it has since
    been ``admitted`` and, if so, its ``store_id`` (the order id for line items).
    """
    feeds = open_shop(spark, source)
    shop = open_writable_shop(spark, feeds, store_dir)
    store = shop.store
    initial_version = shop.store.version
    for batch_id, batch in _enumerate_batches(shop, feeds, batches):
        if _claim_batch_step(store, "loaded", batch_id):
            _load_and_retry(shop, batch_id, batch)
            store.commit()
    if store.version == initial_version and _retry_quarantined(shop):
        store.commit()

    def get_retry_outcomes(table: Table) -> DataFrame:
        store.declare(_rejection_log_name(table), "entry_id bigint, batch int")
        id_column = table.key[0]
        return (
            store.read(_rejection_log_name(table))
            .join(FeedLoader(shop, table).accepted, "entry_id", "left")
            .select(
                F.lit(table.name),
                "entry_id",
                "batch",
                F.isnotnull(id_column),
                id_column,
            )
            .toDF("table_name", "entry_id", "batch", "admitted", "store_id")
        )

    return union_all(map(get_retry_outcomes, STORE_TABLES))


def update_store_and_reports(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    out_dir: str | None = None,
    *,
    batches: Sequence[str] = BATCH_NAMES,
) -> DataFrame:
    """Run the recurring job: load each batch, retry, merge corrections and notices, and republish.

    The nine reports are fully recomputed from the store after each batch, using the prices at that
    point. If a run stops between the store commit and the report commit, the next run publishes the
    missing reports. Returns the ``monthly_revenue`` published after each ``batch``.
    """
    feeds = open_shop(spark, source)
    feeds.with_batch(batches[0]).require_feeds()
    shop = open_writable_shop(spark, feeds, store_dir)
    store, output_store = shop.store, Store(spark, out_dir)
    output_store = store if output_store.root == store.root else output_store
    merge_fns = {
        INCOMING_PRODUCTS: apply_corrections,
        INCOMING_SHIPMENTS: apply_notices,
    }

    def merge_batch(batch: Shop) -> None:
        with temporary_tables(spark):
            map_concurrently(
                spark,
                lambda feed: merge_fns[feed](shop, batch.read(feed)),
                filter(batch.has, merge_fns),
            )

    def publish_latest() -> None:
        for batch_id in store.progress.get("batches_merged", [])[-1:]:
            if _claim_batch_step(output_store, "published", batch_id):
                revenue = stage_reports(shop, output_store)["monthly_revenue"]
                output_store.append(
                    REVENUE_BY_BATCH_TABLE,
                    revenue.select(F.lit(batch_id).alias("batch"), "*"),
                )
                output_store.commit()

    publish_latest()
    for batch_id, batch in _enumerate_batches(shop, feeds, batches):
        if _claim_batch_step(store, "loaded", batch_id):
            _load_and_retry(shop, batch_id, batch)
        if _claim_batch_step(store, "merged", batch_id):
            merge_batch(batch)
            store.commit()
            publish_latest()
    return output_store.read(REVENUE_BY_BATCH_TABLE)
