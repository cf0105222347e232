"""Feed ingestion: validate entries, fill defaults, assign ids, then append or quarantine.

Every entry is written to exactly one of two store tables, ``accepted_<feed>`` or
``rejected_<feed>``. Together they track processed entries, which makes loads idempotent: replayed
or overlapping batches add no duplicates. Accepted entries are written once: the same files back
both ``accepted_<feed>`` and, read without ``entry_id``, the target shop table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartmill.functions.rules import to_stored_value
from cartmill.operators.frames import materialize, temporary_tables, union_all
from cartmill.operators.joins import filter_to_batch_range
from cartmill.operators.ordering import NumberedRows, number_rows
from cartmill.operators.screening import (
    REASON_COLUMN,
    is_valid,
    reject_duplicates,
    validate_rows,
)
from cartmill.schema import (
    FEED_BY_TABLE,
    ID,
    INCOMING_ORDERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TEXT,
    Table,
)
from cartmill.session import run_concurrently
from cartmill.sources.shop import Shop, distinct_entries
from cartmill.sources.store import Store

# Tracks product feed entries that loads skipped because the corrections merge handles them.
SKIPPED_PRODUCTS_TABLE = "passed_over_incoming_products"


class LoadCounts(NamedTuple):
    added: int = 0
    rejected: int = 0


def accepted_table_name(feed: Table) -> str:
    return f"accepted_{feed.name}"


def rejected_table_name(feed: Table) -> str:
    return f"rejected_{feed.name}"


def filter_unseen_entries(
    store: Store, table_names: Sequence[str], entries: DataFrame
) -> DataFrame:
    """Return distinct entries whose ``entry_id`` is in none of the tables, ignoring missing tables."""
    deduplicated = distinct_entries(entries)
    table_names = [
        name for name in table_names if name in store and store.listing(name).paths
    ]
    if not table_names:
        return deduplicated
    seen_ids = union_all(store.read(name).select("entry_id") for name in table_names)
    return deduplicated.join(
        filter_to_batch_range(seen_ids, entries, "entry_id"), "entry_id", "left_anti"
    )


def register_new_entries(
    store: Store, table_name: str, entries: DataFrame
) -> DataFrame:
    """Return the distinct entries not yet in ``table_name``, and append their ids to it."""
    new_entries = materialize(
        filter_unseen_entries(store, [table_name], entries), "entries"
    )
    store.append_any(table_name, new_entries.select("entry_id"))
    return new_entries


def quarantine(store: Store, table_name: str, entries: DataFrame) -> None:
    """Append entries and their rejection reasons to a quarantine table, skipping duplicates."""
    store.append_any(
        table_name,
        filter_unseen_entries(store, [table_name], entries).hint("rebalance"),
    )


class ValidationResult(NamedTuple):
    """New entries split into accepted and rejected rows, ready to write, with their counts."""

    tally: LoadCounts
    accepted: DataFrame
    rejected: DataFrame


class FeedLoader:
    """Loads one feed into its target table in the store."""

    def __init__(self, shop: Shop, table: Table):
        self.shop = shop
        self.store = shop.store
        self.table = table
        self.feed = FEED_BY_TABLE[table]
        self.accepted_name = accepted_table_name(self.feed)
        self.rejected_name = rejected_table_name(self.feed)
        lineage_columns = (
            ["entry_id", "order_entry_id"] if table == ORDER_ITEMS else ["entry_id"]
        )
        self.accepted_schema = StructType(
            [
                *(StructField(name, ID) for name in lineage_columns),
                *table.schema,
                self.feed.schema["received_at"],
            ]
        )
        self.rejected_schema = self.feed.schema.add(REASON_COLUMN, TEXT)
        self.store.attach(self.accepted_name, self.accepted_schema)
        self.store.attach(self.rejected_name, self.rejected_schema)

    @property
    def accepted(self) -> DataFrame:
        """Every entry accepted so far, as stored, with its ``entry_id`` and ``received_at``."""
        return self.store.read(self.accepted_name)

    @property
    def rejected(self) -> DataFrame:
        """Every entry rejected so far, as received, with its ``reason``."""
        return self.store.read(self.rejected_name)

    @property
    def is_new(self) -> bool:
        table_names = (self.accepted_name, self.rejected_name)
        return not any(self.store.listing(name).paths for name in table_names)

    def admit(
        self, batch: DataFrame, parents: Mapping[Table, DataFrame] | None = None
    ) -> LoadCounts:
        """Append the batch's valid entries and quarantine the rest. The caller must commit.

        ``parents`` overrides the ids used for foreign key checks, by default those now in the store.
        """
        with temporary_tables(self.shop.spark):
            if self.table == PRODUCTS:
                register_new_entries(
                    self.store,
                    SKIPPED_PRODUCTS_TABLE,
                    batch.filter(F.isnotnull("product_id")),
                )
                batch = batch.filter(F.isnull("product_id"))
            result = self.decide(batch, parents=parents)
            self.attach(result.tally, *self.stage(result))
        return result.tally

    def retry(self) -> LoadCounts:
        """Revalidate quarantined entries and append those that now pass. The caller must commit.

        They are distinct and were never accepted, so the scan of processed entries is skipped.
        """
        if not self.store.listing(self.rejected_name).paths:
            return LoadCounts()
        entries = self.rejected.select(*self.feed.columns)
        self.store.drop(self.rejected_name)
        self.store.attach(self.rejected_name, self.rejected_schema)
        with temporary_tables(self.shop.spark):
            result = self._judge(entries, keys_like=entries)
            self.attach(result.tally, *self.stage(result))
        return result.tally

    def decide(
        self,
        batch: DataFrame,
        order_by: Sequence[Column | str] = ("entry_id",),
        parents: Mapping[Table, DataFrame] | None = None,
    ) -> ValidationResult:
        """Validate the batch's new entries, and assign ids to the valid ones in the given order."""
        tracking_tables = [self.accepted_name, self.rejected_name]
        tracking_tables += [SKIPPED_PRODUCTS_TABLE] if self.table == PRODUCTS else []
        entries = filter_unseen_entries(self.store, tracking_tables, batch)
        return self._judge(entries, order_by, parents, keys_like=batch)

    def _judge(
        self,
        entries: DataFrame,
        order_by: Sequence[Column | str] = ("entry_id",),
        parents: Mapping[Table, DataFrame] | None = None,
        *,
        keys_like: DataFrame,
    ) -> ValidationResult:
        parents = {**self.shop.parent_ids(self.feed), **(parents or {})}
        if self.table == ORDER_ITEMS:
            orders = FeedLoader(self.shop, ORDERS).accepted
            parents[INCOMING_ORDERS] = orders.select("entry_id", "order_id")

        entries = validate_rows(
            self.shop.to_open_accounts(entries), self.feed, parents, keys_like
        )
        if self.feed.unique:
            entries = materialize(entries, "screened")
            entries = reject_duplicates(
                entries, self.feed.unique, self._rivals(entries)
            )
        entries = materialize(entries, "entries")

        stored_values = {
            field.name: to_stored_value(field) for field in self.feed.payload
        }
        valid_df = entries.filter(is_valid()).withColumns(stored_values)
        invalid_df = entries.filter(~is_valid())

        def assign_ids() -> NumberedRows:
            if not self.table.has_id:
                return NumberedRows(valid_df, valid_df.count())
            first_id = self.shop.next_id(self.table)
            return number_rows(valid_df, order_by, self.table.id_column, first=first_id)

        (accepted_df, added_count), rejected_count = run_concurrently(
            self.shop.spark, assign_ids, invalid_df.count
        )
        return ValidationResult(
            LoadCounts(added_count, rejected_count),
            accepted_df.select(*self.accepted_schema.names),
            invalid_df.select(*self.rejected_schema.names),
        )

    def stage(self, result: ValidationResult) -> list[list[str]]:
        """Write the accepted and rejected entries, and return the staged directories for each."""

        def stage_if_nonempty(
            table_name: str, df: DataFrame, row_count: int
        ) -> list[str]:
            return [self.store.stage(table_name, df)] if row_count else []

        counts, accepted_df, rejected_df = result
        return run_concurrently(
            self.shop.spark,
            lambda: stage_if_nonempty(self.table.name, accepted_df, counts.added),
            lambda: stage_if_nonempty(
                self.rejected_name, rejected_df.hint("rebalance"), counts.rejected
            ),
        )

    def attach(
        self,
        counts: LoadCounts,
        accepted_paths: Sequence[str],
        rejected_paths: Sequence[str],
    ) -> None:
        """Register the staged directories of accepted and rejected entries with the store."""
        if self.table.has_id:
            self.shop.claim_ids(self.table, counts.added)
        self.store.attach(self.table.name, self.table.schema, *accepted_paths)
        self.store.attach(self.accepted_name, self.accepted_schema, *accepted_paths)
        self.store.attach(self.rejected_name, self.rejected_schema, *rejected_paths)

    def _rivals(self, entries: DataFrame) -> DataFrame:
        """Return the stored rows that could conflict with these entries on a unique key."""
        if self.table != ORDER_ITEMS:
            return self.shop.read(self.table)
        if self.is_new:
            return self.accepted
        return filter_to_batch_range(
            self.accepted, entries.filter(is_valid()), "order_entry_id"
        )
