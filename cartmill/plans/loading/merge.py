"""Jobs that merge feed updates into stored tables.

Each merge first reduces its feed to one row per key, so a skewed key costs no more than any other.
Only files that contain changed rows are rewritten. The store tracks which entries have been
applied, so a replayed or late-arriving entry never overwrites a newer one. Every job returns the
full merged table with the outcome for each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill import schema
from cartmill.functions.rules import to_stored_value
from cartmill.functions.text import is_status_in
from cartmill.operators.frames import materialize, temporary_tables
from cartmill.operators.joins import join_parent
from cartmill.operators.ordering import number_rows, top_n_per_group
from cartmill.operators.screening import (
    REASON_COLUMN,
    is_valid,
    exclude_existing_keys,
    validate_rows,
)
from cartmill.plans.loading.admission import (
    accepted_table_name,
    filter_unseen_entries,
    quarantine,
    rejected_table_name,
)
from cartmill.schema import CUSTOMERS, ORDERS, PRODUCT_CORRECTIONS, PRODUCTS, Table
from cartmill.session import run_concurrently
from cartmill.sources.shop import (
    Shop,
    Source,
    distinct_entries,
    open_shop,
    open_writable_shop,
)

CORRECTABLE_COLUMNS = ("name", "category", "price")

APPLIED_FORMS_TABLE = "applied_customer_forms"
ACCEPTED_CORRECTIONS_TABLE = "accepted_product_corrections"
REJECTED_CORRECTIONS_TABLE = "rejected_product_corrections"


def _merge(
    spark: SparkSession,
    source: Source,
    store_dir: str | None,
    table: Table,
    apply_changes: Callable[[Shop, DataFrame], DataFrame],
    feed: Table,
) -> DataFrame:
    """Apply and commit changes, and return the table with outcome columns (null if unchanged)."""
    feeds = open_shop(spark, source)
    shop = open_writable_shop(spark, feeds, store_dir)
    with temporary_tables(spark):
        upserted_df = apply_changes(shop, feeds.read_checked(feed))
    shop.store.commit()
    outcomes = upserted_df.drop(*(field.name for field in table.payload))
    return shop.read(table).join(outcomes, table.id_column, "left")


def apply_forms(shop: Shop, batch: DataFrame) -> DataFrame:
    """Stage the upsert for :func:`merge_customers_by_email` and return the uncommitted changed rows."""
    store = shop.store
    feed = schema.INCOMING_CUSTOMERS
    store.declare(APPLIED_FORMS_TABLE, "email string, applied_entry_id bigint")
    forms = validate_rows(distinct_entries(batch), feed, {})
    latest = top_n_per_group(
        forms.filter(is_valid()), ["email"], [F.desc("entry_id")], 1
    )
    applied = store.read(APPLIED_FORMS_TABLE)
    is_stale = [
        latest["email"] == applied["email"],
        F.col("entry_id") <= F.col("applied_entry_id"),
    ]
    stored_values = (to_stored_value(field).alias(field.name) for field in feed.payload)
    pending_forms = latest.join(applied, is_stale, "left_anti").select(
        "entry_id", *stored_values
    )
    pending_forms = materialize(pending_forms, "winners")

    name_struct = F.struct("first_name", "last_name")
    new_names = pending_forms.select("email", name_struct.alias("new"))
    updated = (
        join_parent(shop.customers, new_names, "email", spread_by="customer_id")
        .filter(name_struct != F.col("new"))
        .select("customer_id", "new.*", "email", "created_at")
    )
    new_customers = exclude_existing_keys(pending_forms, shop.customers, ["email"])
    inserted = number_rows(
        new_customers, ["entry_id"], "customer_id", first=shop.next_id(CUSTOMERS)
    )
    shop.claim_ids(CUSTOMERS, inserted.size)

    changes = updated.withColumn("outcome", F.lit("updated")).unionByName(
        inserted.rows.drop("entry_id").withColumn("outcome", F.lit("inserted"))
    )
    newly_applied = pending_forms.select(
        "email", F.col("entry_id").alias("applied_entry_id")
    )
    upserted_df, *_ = run_concurrently(
        shop.spark,
        lambda: store.upsert(CUSTOMERS.name, changes, CUSTOMERS.key),
        lambda: store.append_any(APPLIED_FORMS_TABLE, newly_applied),
        lambda: quarantine(store, "rejected_customer_forms", forms.filter(~is_valid())),
    )
    return upserted_df


def merge_customers_by_email(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Upsert sign-ups and profile forms by exact email match, using the latest entry per email.

    Matching customers have their names updated. Unmatched emails are inserted as new customers.
    ``outcome`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    merged = _merge(
        spark, source, store_dir, CUSTOMERS, apply_forms, schema.INCOMING_CUSTOMERS
    )
    return merged.fillna({"outcome": "unchanged"})


def filter_corrections(feed_df: DataFrame) -> DataFrame:
    """Return the product feed rows that correct a product rather than add one."""
    return feed_df.filter(F.col("product_id").isNotNull())


def get_latest_corrections(validated_df: DataFrame) -> DataFrame:
    """Return ``new_<field>`` per product, from the latest valid correction that sets that field."""
    agg_exprs = []
    for name in CORRECTABLE_COLUMNS:
        ordering_key = F.when(F.col(name).isNotNull(), F.col("entry_id"))
        value = to_stored_value(PRODUCT_CORRECTIONS[name])
        agg_exprs.append(F.max_by(value, ordering_key).alias(f"new_{name}"))
    return validated_df.filter(is_valid()).groupBy("product_id").agg(*agg_exprs)


def apply_corrections(shop: Shop, batch: DataFrame) -> DataFrame:
    """Stage the upsert for :func:`merge_product_corrections` and return the uncommitted changed rows."""
    store = shop.store
    feed = PRODUCT_CORRECTIONS
    corrections = filter_corrections(batch)
    tracking_tables = [accepted_table_name(feed), rejected_table_name(feed)]
    new_df = filter_unseen_entries(
        store,
        [ACCEPTED_CORRECTIONS_TABLE, REJECTED_CORRECTIONS_TABLE, *tracking_tables],
        corrections,
    )
    new_df = materialize(
        validate_rows(new_df, feed, shop.parent_ids(feed), keys_like=corrections),
        "corrections",
    )
    run_concurrently(
        shop.spark,
        lambda: store.append_any(ACCEPTED_CORRECTIONS_TABLE, new_df.filter(is_valid())),
        lambda: store.append_any(
            REJECTED_CORRECTIONS_TABLE, new_df.filter(~is_valid())
        ),
    )
    affected_ids = new_df.filter(is_valid()).select("product_id").distinct()
    history = join_parent(
        store.read(ACCEPTED_CORRECTIONS_TABLE),
        affected_ids,
        "product_id",
        "left_semi",
        spread_by="entry_id",
    )
    corrected = F.struct(
        *(F.coalesce(f"new_{name}", name).alias(name) for name in CORRECTABLE_COLUMNS)
    )
    changes = (
        shop.products.join(get_latest_corrections(history), "product_id")
        .withColumn("corrected", corrected)
        .filter(F.col("corrected") != F.struct(*CORRECTABLE_COLUMNS))
        .select("product_id", "corrected.*", "created_at", F.lit(True).alias("changed"))
    )
    return store.upsert(PRODUCTS.name, changes, PRODUCTS.key)


def merge_product_corrections(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Apply catalog corrections as partial updates, using the latest value of each field.

    A correction that fails any rule is rejected entirely. ``changed`` flags the updated products.
    """
    merged = _merge(
        spark, source, store_dir, PRODUCTS, apply_corrections, PRODUCT_CORRECTIONS
    )
    return merged.fillna({"changed": False})


def apply_notices(shop: Shop, notices: DataFrame) -> DataFrame:
    """Stage the upsert for :func:`merge_order_status` and return the uncommitted changed rows."""
    feed = schema.INCOMING_SHIPMENTS
    shipment_status = to_stored_value(feed["status"])
    shipment_flags = notices.groupBy("order_id").agg(
        F.bool_or(is_status_in("delivered", status=shipment_status)).alias("arrived"),
        F.bool_or(is_status_in("in_transit", status=shipment_status)).alias(
            "on_its_way"
        ),
    )
    is_unshipped = is_status_in("pending", "processing")
    new_status = F.when(
        (is_unshipped | is_status_in("shipped")) & F.col("arrived"), "delivered"
    ).when(is_unshipped & F.col("on_its_way"), "shipped")
    changes = (
        shop.orders.join(shipment_flags, "order_id")
        .withColumn("status", new_status)
        .filter(F.col("status").isNotNull())
        .select(*ORDERS.columns, F.lit(True).alias("changed"))
    )
    reason = F.when(F.isnull("order_id"), "order_id is missing").otherwise(
        "order_id is unknown"
    )
    unmatched_df = join_parent(
        distinct_entries(notices),
        shop.ids(ORDERS),
        "order_id",
        "left_anti",
        spread_by="entry_id",
        keys_like=notices,
    ).select(*feed.columns, reason.alias(REASON_COLUMN))
    upserted_df, _ = run_concurrently(
        shop.spark,
        lambda: shop.store.upsert(ORDERS.name, changes, ORDERS.key),
        lambda: quarantine(shop.store, "unmatched_shipment_notices", unmatched_df),
    )
    return upserted_df


def merge_order_status(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Advance order status to ``shipped`` or ``delivered`` based on carrier notices.

    Status transitions are forward-only, and orders that are cancelled, returned or in an unknown
    state are left unchanged, so duplicate or out-of-order notices do not affect the result.
    """
    merged = _merge(
        spark, source, store_dir, ORDERS, apply_notices, schema.INCOMING_SHIPMENTS
    )
    return merged.fillna({"changed": False})
