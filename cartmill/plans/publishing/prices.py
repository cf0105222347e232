"""Product price history (SCD Type 2). The store itself holds only the current price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.functions.money import stored_price
from cartmill.operators.frames import materialize, temporary_tables
from cartmill.operators.joins import join_parent
from cartmill.operators.ordering import add_running_aggregates
from cartmill.operators.screening import is_valid, validate_rows
from cartmill.plans.loading.admission import register_new_entries
from cartmill.plans.loading.merge import filter_corrections
from cartmill.schema import PRODUCT_CORRECTIONS, TIME
from cartmill.sources.shop import BATCH_NAMES, Shop, Source, open_shop
from cartmill.sources.store import Store

PRICE_HISTORY_TABLE = "product_price_history"

# Each product's initial price (with null timestamp and entry id) and all its price corrections.
PRICE_EVENTS_TABLE = "product_price_events"


def _build_price_periods(events: DataFrame) -> DataFrame:
    """Collapse events into maximal constant-price periods, for any number of events per product."""
    partition_by = ["product_id"]
    time_order = [F.asc_nulls_first("valid_from")]
    price = F.col("price")
    # An entry takes effect on arrival unless one with a higher id has been received by then.
    event_order = [*time_order, F.desc("entry_id")]
    with_max_id = add_running_aggregates(
        events, partition_by, event_order, maxima={"newest": F.col("entry_id")}
    )
    effective = with_max_id.filter(F.col("entry_id").eqNullSafe(F.col("newest")))
    with_previous_price = add_running_aggregates(
        effective, partition_by, time_order, previous={"before": price}
    )
    periods = add_running_aggregates(
        with_previous_price.filter(~price.eqNullSafe(F.col("before"))),
        partition_by,
        [F.desc_nulls_last("valid_from")],
        sums={"from_last": F.lit(1)},
        totals={"periods": F.lit(1)},
        previous={"valid_to": F.col("valid_from")},
    )
    version = (F.col("periods") - F.col("from_last") + 1).cast("int").alias("version")
    return periods.select("product_id", version, "price", "valid_from", "valid_to")


def _seed_price_history(shop: Shop, out: Store) -> None:
    """Initialize the history of products that have none, using their stored price."""
    new_products = shop.products.select("product_id", "price")
    if PRICE_HISTORY_TABLE in out:
        new_products = new_products.join(
            out.read(PRICE_HISTORY_TABLE).filter(F.col("version") == 1),
            "product_id",
            "left_anti",
        )
    new_products = materialize(new_products, "products")
    null_time = F.lit(None).cast(TIME)
    null_id = F.lit(None).cast("long")
    out.append_any(
        PRICE_EVENTS_TABLE,
        new_products.withColumns({"valid_from": null_time, "entry_id": null_id}),
    )
    periods = new_products.select("product_id", F.lit(1).alias("version"), "price")
    out.append_any(
        PRICE_HISTORY_TABLE,
        periods.withColumns({"valid_from": null_time, "valid_to": null_time}),
    )


def _apply_price_corrections(batch: Shop, out: Store) -> None:
    feed = PRODUCT_CORRECTIONS
    entries = register_new_entries(
        out, f"{PRICE_HISTORY_TABLE}_seen_entries", batch.read_checked(feed)
    )
    new_events = (
        validate_rows(filter_corrections(entries), feed, batch.parent_ids(feed))
        .filter(is_valid() & F.isnotnull("price"))
        .select("product_id", stored_price(F.col("price")), "received_at", "entry_id")
        .toDF(*out.read(PRICE_EVENTS_TABLE).columns)
    )
    new_events = materialize(new_events, "corrections")
    if not new_events.isEmpty():
        out.append(PRICE_EVENTS_TABLE, new_events)
        affected_ids = new_events.select("product_id").distinct()
        events = join_parent(
            out.read(PRICE_EVENTS_TABLE),
            affected_ids,
            "product_id",
            spread_by="entry_id",
        )
        out.upsert(PRICE_HISTORY_TABLE, _build_price_periods(events), ["product_id"])


def product_price_history(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    batches: Sequence[str] = BATCH_NAMES,
) -> DataFrame:
    """Incrementally maintain each product's prices and their validity periods, batch by batch.

    The effective price comes from the correction with the highest ``entry_id`` received so far, so
    a late-arriving correction may revise earlier periods. Only products affected by a batch are
    recomputed. A product's history starts with its price when this job first saw it, so run the job
    before merging a batch's corrections. ``valid_to`` is exclusive, and a null bound is open-ended.
    """
    shop = open_shop(spark, source)
    out = Store(spark, out_dir)
    shop.with_batch(batches[0]).require_feeds()
    for batch in shop.batches(batches):
        state_before = out.state_of(out.table_names)
        with temporary_tables(spark):
            _seed_price_history(shop, out)
            if batch.has(PRODUCT_CORRECTIONS):
                _apply_price_corrections(batch, out)
        if out.state_of(out.table_names) != state_before:
            out.commit()
    return out.read(PRICE_HISTORY_TABLE)
