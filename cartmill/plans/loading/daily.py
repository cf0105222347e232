"""Resumable backfill of orders with one commit per arrival day."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.dates import truncate_to_day, add_days
from cartmill.operators.frames import temporary_tables
from cartmill.plans.loading.admission import ValidationResult, FeedLoader, LoadCounts
from cartmill.schema import ID, INCOMING_ORDERS, ORDERS, TIME
from cartmill.session import in_order
from cartmill.sources.shop import Source, open_shop, open_writable_shop

# Checkpoint key in ``store.progress``. Its value maps each committed day to a digest of its feed rows.
FINISHED_DAYS_TABLE = "finished_order_days"

MAX_CONCURRENT_DAYS = 6


def _load_days(
    loader: FeedLoader, batch: DataFrame, commit_fraction: float = 1.0
) -> None:
    """Commit pending days in chronological order, each as soon as it is staged.

    Committed days are filtered out in the scan unless their feed rows have changed, in which case
    late-arriving rows are loaded with the next ids rather than lost. The load stops after
    committing ``commit_fraction`` of the days, while later days are still being written.
    """
    store = loader.store
    arrival_day = truncate_to_day("received_at")
    checkpoint = store.progress.setdefault(FINISHED_DAYS_TABLE, {})
    digest = F.sum(F.xxhash64("entry_id").cast("decimal(20,0)")).cast("string")
    digests = dict(batch.groupBy(arrival_day).agg(digest).collect())
    pending_days = [day for day in digests if checkpoint.get(str(day)) != digests[day]]
    if not pending_days:
        return

    with temporary_tables(store.spark):
        _, *result_dfs = loader.decide(
            batch.filter(arrival_day.isin(pending_days)),
            order_by=[arrival_day, "entry_id"],
        )
        daily_counts = [
            dict(df.groupBy(arrival_day).count().collect()) for df in result_dfs
        ]

        def stage_day(load_day: date) -> tuple:
            day_start = F.lit(load_day).cast(TIME)
            received_at = F.col("received_at")
            day_filter = (received_at >= day_start) & (
                received_at < add_days(day_start, 1)
            )
            day_dfs = (df.filter(day_filter) for df in result_dfs)
            counts = LoadCounts(
                *(count_by_day.get(load_day, 0) for count_by_day in daily_counts)
            )
            return counts, *loader.stage(ValidationResult(counts, *day_dfs))

        days = sorted(daily_counts[0] | daily_counts[1])
        write_tasks = [partial(stage_day, day) for day in days]
        with in_order(store.spark, write_tasks, MAX_CONCURRENT_DAYS) as staged_results:
            for load_day, staged in zip(
                days[: int(len(days) * commit_fraction)], staged_results, strict=False
            ):
                loader.attach(*staged)
                checkpoint[str(load_day)] = digests[load_day]
                store.commit()


def load_orders_daily(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Append incoming orders day by day, resuming from the last checkpoint.

    Ids are assigned by arrival day and then by ``entry_id``. Returns each day's added and rejected
    order counts and its first and last order id, as read back from the store.
    """
    feeds = open_shop(spark, source)
    loader = FeedLoader(open_writable_shop(spark, feeds, store_dir), ORDERS)
    _load_days(loader, feeds.read_checked(INCOMING_ORDERS))

    rejected_df = loader.rejected.select(
        "received_at", F.lit(None).cast(ID).alias("order_id")
    )
    return (
        loader.accepted.select(*rejected_df.columns)
        .unionByName(rejected_df)
        .groupBy(truncate_to_day("received_at").alias("load_day"))
        .agg(
            F.count("order_id").alias("orders_added"),
            F.count_if(F.isnull("order_id")).alias("orders_rejected"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
        )
    )


def resume_daily_load(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    *,
    stop_at: float = 0.5,
) -> DataFrame:
    """Simulate crash recovery by interrupting the daily load partway through a day and restarting.

    The first run commits the fraction ``stop_at`` of the days and aborts with the next day's files
    written but not committed. The second run relies only on the store's committed state. The result
    matches :func:`load_orders_daily` regardless of where the interruption occurs.
    """
    feeds = open_shop(spark, source)
    loader = FeedLoader(open_writable_shop(spark, feeds, store_dir), ORDERS)
    _load_days(loader, feeds.read_checked(INCOMING_ORDERS), stop_at)
    return load_orders_daily(spark, feeds, loader.store.root)
