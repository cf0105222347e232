"""Exact product co-occurrence counts for baskets of any size.

A basket is the set of products under one ``order_id``. Pair generation is quadratic in basket
size, so only baskets of a bounded size are expanded directly.

Bulk baskets go through a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). Two products that
share at least t baskets must co-occur in one that is not among the t - 1 largest of either. Each
product's largest baskets are therefore skipped during candidate generation and probed afterwards,
at the cost of one lookup per candidate pair and skipped basket.
"""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.operators.frames import (
    is_large,
    materialize,
    partition_by,
    get_partition_count,
)
from cartmill.operators.grouping import aggregate_by
from cartmill.operators.joins import SALT_COLUMN, HotKeys, join_parent
from cartmill.operators.ordering import top_n_per_group
from cartmill.session import get_shuffle_partitions, run_concurrently

PAIR_KEYS = ["product_a", "product_b"]

# Baskets with more products than this are bulk baskets.
MAX_REGULAR_BASKET_SIZE = 400

# Maximum number of bulk baskets per product that are probed instead of expanded into pairs.
MAX_LOOKUPS = 8


class Baskets:
    """Order lines grouped into baskets. Lines must be unique on ``order_id`` and ``product_id``.

    Attributes:
        count: the number of baskets.
        products: each ``product_id`` with the number of ``baskets`` that contain it.
    """

    def __init__(
        self, lines: DataFrame, max_ordinary_size: int = MAX_REGULAR_BASKET_SIZE
    ):
        self.lines = lines.select("order_id", "product_id")
        self._block_size = max_ordinary_size
        order_ids = self.lines.select("order_id")
        size = F.col("size")
        sizes = aggregate_by(
            order_ids, ["order_id"], {"size": (F.sum, F.lit(1))}, keys_like=order_ids
        )
        # Aggregate to one row per bulk basket, plus one with a null id for all regular baskets.
        bulk_id = F.when(size > max_ordinary_size, F.col("order_id")).alias("order_id")
        pair_count = F.when(size <= max_ordinary_size, F.floor(size * (size - 1) / 2))
        basket_stats = sizes.groupBy(bulk_id).agg(
            F.max("size").alias("size"),
            F.count("*").alias("n"),
            F.sum(F.greatest(pair_count, size)).alias("work"),
        )
        products = self.lines.groupBy("product_id").agg(F.count("*").alias("baskets"))
        basket_stats, self.products = run_concurrently(
            lines.sparkSession,
            lambda: materialize(basket_stats, "baskets"),
            lambda: materialize(products, "products"),
        )
        totals = basket_stats.agg(F.sum("n"), F.count("order_id"), F.sum("work"))
        count, self._bulk_count, estimated_rows = totals.first()
        self.count: int = count or 0
        # Row estimate for expanding regular baskets: each one's pair or line count, if larger.
        self._work: int = estimated_rows or 0
        self._bulk = basket_stats.dropna().select("order_id", "size")

    def only_common(self, lines: DataFrame, min_baskets: int) -> DataFrame:
        """Filter ``lines`` to products that appear in at least ``min_baskets`` baskets."""
        frequent = self.products.filter(F.col("baskets") >= min_baskets).select(
            "product_id"
        )
        frequent = materialize(frequent, "common")
        return join_parent(
            lines, frequent, "product_id", spread_by="order_id", keys_like=self.lines
        )

    def pairs(
        self,
        min_shared: int,
        lines: DataFrame | None = None,
        *,
        min_ratio: Fraction | None = None,
    ) -> DataFrame:
        """Return pairs (``product_a`` < ``product_b``) with ``shared_orders`` >= ``min_shared``.

        ``lines`` restricts the search to a subset of the lines. With ``min_ratio``, lines must
        include their product's ``baskets`` count. Pairs whose ratio of smaller to larger count is
        below ``min_ratio`` may be undercounted or omitted.
        """
        lines = self.lines if lines is None else lines
        if self._bulk_count:
            counts = self._count_with_bulk(lines, min_shared, min_ratio)
        else:
            counts = self._count(
                self._ordinary_meetings(lines, min_ratio), self._work, min_shared
            )
        return counts.filter(F.col("shared_orders") >= min_shared)

    def _count_with_bulk(
        self, lines: DataFrame, min_shared: int, min_ratio: Fraction | None
    ) -> DataFrame:
        regular_lines = join_parent(
            lines, self._bulk, "order_id", "left_anti", spread_by="product_id"
        )
        bulk_lines = join_parent(lines, self._bulk, "order_id", spread_by="product_id")
        bulk_lines = materialize(self.only_common(bulk_lines, min_shared), "bulk-lines")

        num_lookups = min(min_shared - 1, self._bulk_count, MAX_LOOKUPS)
        largest = top_n_per_group(
            bulk_lines, ["product_id"], [F.desc("size"), "order_id"], num_lookups
        )
        skipped = largest.groupBy("product_id").agg(
            F.collect_list("order_id").alias("skipped")
        )
        skipped = materialize(skipped, "skipped")

        cooccurrences = self._ordinary_meetings(regular_lines, min_ratio)
        row_count = self._work
        if num_lookups < self._bulk_count:
            joined = join_parent(
                bulk_lines, skipped, "product_id", "left", spread_by="order_id"
            )
            is_skipped = F.array_contains("skipped", F.col("order_id")).eqNullSafe(True)
            tiled, tiled_count = self._tiled_meetings(joined.filter(~is_skipped))
            cooccurrences = cooccurrences.unionByName(tiled)
            row_count = row_count + tiled_count
        # All products use the same basket ranking, so a pair misses at most num_lookups baskets.
        candidates = self._count(cooccurrences, row_count, min_shared - num_lookups)
        return _add_skipped_counts(
            materialize(candidates, "pairs"), skipped, bulk_lines, min_shared
        )

    def _ordinary_meetings(
        self, lines: DataFrame, min_ratio: Fraction | None
    ) -> DataFrame:
        """Generate one row per product pair per basket. Baskets must be of bounded size."""
        item = F.struct("product_id", "baskets") if min_ratio else F.col("product_id")
        suffix = F.slice("basket", F.col("position") + 2, F.size("basket"))
        pairs = (
            partition_by(lines, ["order_id"], self._work)
            .groupBy("order_id")
            .agg(F.sort_array(F.collect_list(item)).alias("basket"))
            .select("order_id", "basket", F.posexplode("basket").alias("position", "a"))
            .select("order_id", "a", F.explode(suffix).alias("b"))
        )
        if min_ratio:
            smaller = F.least("a.baskets", "b.baskets")
            larger = F.greatest("a.baskets", "b.baskets")
            within_ratio = pairs.filter(
                smaller * min_ratio.denominator >= larger * min_ratio.numerator
            )
            pairs = within_ratio.select("order_id", "a.product_id", "b.product_id")
        return pairs.toDF("order_id", *PAIR_KEYS)

    def _count(
        self, cooccurrences: DataFrame, row_count: int, min_shared: int
    ) -> DataFrame:
        """Count co-occurrences per pair, keeping pairs with at least ``min_shared``.

        ``row_count`` is the estimated input size. Most pairs occur once, so large inputs are
        shuffled before aggregation. Only pairs of two hot products can overload a task, so those
        are salted and aggregated in two stages.
        """
        spark = cooccurrences.sparkSession
        is_frequent = F.col("shared_orders") >= min_shared
        shared_orders = F.count("*").alias("shared_orders")
        if not is_large(row_count):
            return (
                cooccurrences.groupBy(*PAIR_KEYS).agg(shared_orders).filter(is_frequent)
            )
        hot_keys = HotKeys.of(self.lines, ["product_id"])
        is_hot_a, is_hot_b = (
            replace(hot_keys, columns=[side]).is_hot for side in PAIR_KEYS
        )
        salt = F.when(
            is_hot_a & is_hot_b,
            F.pmod(F.xxhash64("order_id"), get_shuffle_partitions(spark)),
        )
        return (
            partition_by(
                cooccurrences.select(*PAIR_KEYS, salt.alias(SALT_COLUMN)),
                [*PAIR_KEYS, SALT_COLUMN],
                row_count,
            )
            .groupBy(*PAIR_KEYS, SALT_COLUMN)
            .agg(shared_orders)
            .filter(is_frequent | F.isnotnull(SALT_COLUMN))
            .groupBy(*PAIR_KEYS)
            .agg(F.sum("shared_orders").alias("shared_orders"))
            .filter(is_frequent)
        )

    def _tiled_meetings(self, lines: DataFrame) -> tuple[DataFrame, int]:
        """Generate pairs from the remaining bulk lines, distributing pairs of blocks across tasks.

        Returns the co-occurrence rows and their count.
        """
        size = F.col("count")
        sizes = materialize(lines.groupBy("order_id").count(), "blocks")
        pair_count = (sizes.agg(F.sum(size * (size - 1))).first()[0] or 0) // 2
        block_counts = sizes.select(
            "order_id", F.ceil(size / self._block_size).alias("blocks")
        )
        block = F.pmod(F.xxhash64("product_id"), "blocks").alias("block")
        blocks = (
            join_parent(lines, block_counts, "order_id", spread_by="product_id")
            .groupBy("order_id", "blocks", block)
            .agg(F.collect_list("product_id").alias("products"))
        )
        left = blocks.select(
            "order_id",
            F.col("block").alias("i"),
            F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"),
            F.col("products").alias("left"),
        )
        right = blocks.select(
            "order_id",
            F.explode(F.sequence(F.lit(0), "block")).alias("i"),
            F.col("block").alias("j"),
            F.col("products").alias("right"),
        )
        tile_keys = ["order_id", "i", "j"]
        num_partitions = get_partition_count(lines.sparkSession, pair_count)
        cooccurrences = (
            left.repartition(num_partitions, *tile_keys)
            .join(right.repartition(num_partitions, *tile_keys), tile_keys)
            .withColumn("x", F.explode("left"))
            .withColumn("y", F.explode("right"))
            .filter((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
            .select("order_id", F.least("x", "y"), F.greatest("x", "y"))
        )
        return cooccurrences.toDF("order_id", *PAIR_KEYS), pair_count


class EquivalentProducts(NamedTuple):
    """Groups of products that appear in exactly the same baskets, represented by the smallest id.

    The same bulk order placed three times makes every two of its products a frequent pair.
    Collapsing equivalent products into one representative avoids generating those pairs.

    Attributes:
        members: each ``member`` with its representative ``product_id``.
        sets: each representative ``product_id`` with its group size (``twins``) and ``baskets`` count.
        lines: the order lines of the representatives.
    """

    members: DataFrame
    sets: DataFrame
    lines: DataFrame

    @classmethod
    def of(
        cls, lines: DataFrame, min_baskets: int, among: DataFrame | None = None
    ) -> EquivalentProducts:
        """Group products in at least ``min_baskets`` baskets by a 128-bit hash of their order ids."""
        hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "order_id")) for seed in range(2))
        products = lines.groupBy("product_id").agg(
            F.count("*").alias("baskets"), F.array(*hashes).alias("digest")
        )
        if among is not None:
            products = products.join(among, "product_id", "left_semi")
        products = materialize(
            products.filter(F.col("baskets") >= min_baskets), "products"
        )
        groups = products.groupBy("baskets", "digest").agg(
            F.min("product_id").alias("product_id"), F.count("*").alias("twins")
        )
        groups = materialize(groups, "twins")
        members = products.withColumnRenamed("product_id", "member")
        members = join_parent(
            members, groups, ["baskets", "digest"], spread_by="member"
        )
        counts = groups.select("product_id", "baskets")
        representative_lines = join_parent(
            lines, counts, "product_id", spread_by="order_id"
        )
        return cls(
            materialize(members.select("member", "product_id"), "members"),
            groups.drop("digest"),
            materialize(
                representative_lines.select("order_id", *counts.columns), "lines"
            ),
        )

    def pairs(self, min_shared: int, min_ratio: Fraction | None = None) -> DataFrame:
        """Run :meth:`Baskets.pairs` on the representatives and join both groups' columns."""
        pairs = Baskets(self.lines).pairs(min_shared, self.lines, min_ratio=min_ratio)
        return join_product_columns(materialize(pairs, "pairs"), self.sets)

    def unfold(self, results: DataFrame) -> DataFrame:
        """Expand the results for each representative ``product_id`` to all members of its group."""
        joined = join_parent(self.members, results, "product_id", spread_by="member")
        return joined.drop("product_id").withColumnRenamed("member", "product_id")


def _add_skipped_counts(
    pairs: DataFrame, skipped: DataFrame, bulk_lines: DataFrame, min_shared: int
) -> DataFrame:
    """Complete the pair counts by probing each product's skipped baskets for the other product."""
    empty_array = F.array().cast("array<bigint>")
    skipped_a = F.coalesce("skipped_a", empty_array)
    skipped_b = F.coalesce("skipped_b", empty_array)
    skipped_orders = F.array_union(skipped_a, skipped_b)
    is_skipped_for_a = F.array_contains(skipped_a, F.col("order_id"))
    probe_product = F.when(is_skipped_for_a, F.col("product_b")).otherwise(
        F.col("product_a")
    )
    probes = (
        join_product_columns(pairs, skipped, "left")
        .filter(F.col("shared_orders") + F.size(skipped_orders) >= min_shared)
        .withColumn("order_id", F.explode(skipped_orders))
        .select(
            *PAIR_KEYS,
            "order_id",
            probe_product.alias("product_id"),
            F.hash(*PAIR_KEYS).alias("pair"),
        )
    )
    join_keys = ["order_id", "product_id"]
    probes = materialize(probes, "searches")
    matches = join_parent(
        probes, bulk_lines.select(*join_keys), join_keys, "left_semi", spread_by="pair"
    )
    return (
        pairs.unionByName(matches.select(*PAIR_KEYS, F.lit(1).alias("shared_orders")))
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("shared_orders").alias("shared_orders"))
    )


def join_product_columns(
    pairs: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-product columns to both sides of each pair, with suffixes ``_a`` and ``_b``."""
    columns = [name for name in products.columns if name != "product_id"]
    joined = pairs
    for side, (key, other_key) in (("a", PAIR_KEYS), ("b", reversed(PAIR_KEYS))):
        parent = products.select(
            F.col("product_id").alias(key),
            *(F.col(c).alias(f"{c}_{side}") for c in columns),
        )
        joined = join_parent(
            joined, parent, key, how, spread_by=other_key, keys_like=pairs
        )
    return joined
