"""Market basket analysis: products that are purchased together.

A basket is the set of products with the same order id. All baskets are included, regardless of
size, quantities, or whether the order exists in the orders table.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.operators.baskets import (
    PAIR_KEYS,
    Baskets,
    EquivalentProducts,
    join_product_columns,
)
from cartmill.operators.frames import materialize, use_small_splits, temporary_tables
from cartmill.operators.graphs import connected_components, page_rank
from cartmill.operators.itemsets import find_frequent_itemsets
from cartmill.operators.joins import join_parent
from cartmill.schema import PRODUCTS
from cartmill.sources.shop import Source, open_shop

# Pairs that co-occur in fewer baskets than this are treated as noise.
MIN_SHARED_BASKETS = 3


def products_bought_together(
    spark: SparkSession, source: Source, *, min_shared: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift.

    ``confidence_a`` is the fraction of baskets with product a that also contain b. ``lift`` is
    the ratio of observed co-occurrences to those expected if the products were independent.
    """
    confidence_a = F.col("shared_orders") / F.col("baskets_a")
    with temporary_tables(spark) as persist_result, use_small_splits(spark):
        baskets = Baskets(open_shop(spark, source).order_items)
        pairs = materialize(baskets.pairs(min_shared), "pairs")
        pair_metrics = join_product_columns(pairs, baskets.products).select(
            *PAIR_KEYS,
            "shared_orders",
            confidence_a.alias("confidence_a"),
            (F.col("shared_orders") / F.col("baskets_b")).alias("confidence_b"),
            (confidence_a * baskets.count / F.col("baskets_b")).alias("lift"),
        )
        return persist_result(pair_metrics, "bought-together")


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 5000),
) -> DataFrame:
    """Return all frequent itemsets of two or more products, as candidates for bundles.

    An itemset must appear in at least ``min_orders`` baskets and meet the ``min_support`` fraction.
    """
    with temporary_tables(spark) as persist_result, use_small_splits(spark):
        baskets = Baskets(open_shop(spark, source).order_items)
        min_count = max(min_orders, math.ceil(baskets.count * min_support))
        itemsets = persist_result(find_frequent_itemsets(baskets, min_count), "sets")
    return itemsets.select(
        F.array_join(F.col("members").cast("array<string>"), ",").alias("product_set"),
        F.size("members").alias("set_size"),
        "order_count",
        F.try_divide("order_count", F.lit(baskets.count)).alias("support"),
    )


def product_groups(
    spark: SparkSession,
    source: Source,
    *,
    min_shared: int = MIN_SHARED_BASKETS,
    min_overlap: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Assign each stored product to its connected component in the co-purchase graph.

    Two products are linked if the Jaccard similarity of their baskets is at least ``min_overlap``.
    The group id is the smallest product id in the group. An isolated product forms its own group.
    """
    if min_overlap > 1:
        raise ValueError("no two products can overlap by more than 1")
    shop = open_shop(spark, source)
    intersection_size = F.col("shared_orders")
    union_size = F.col("baskets_a") + F.col("baskets_b") - intersection_size
    is_linked = (
        intersection_size * min_overlap.denominator
        >= union_size * min_overlap.numerator
    )
    with temporary_tables(spark) as persist_result, use_small_splits(spark):
        equivalents = EquivalentProducts.of(
            shop.order_items, min_shared, among=shop.ids(PRODUCTS)
        )
        edges = (
            equivalents.pairs(min_shared, min_overlap)
            .filter(is_linked)
            .select(*PAIR_KEYS)
            .toDF("a", "b")
        )
        components = connected_components(edges).withColumnRenamed("node", "product_id")
        component = F.coalesce("component", "product_id").alias("component")
        classes = equivalents.sets.join(components, "product_id", "left").select(
            "product_id", "twins", component
        )
        classes = materialize(classes, "sets")
        sizes = classes.groupBy("component").agg(F.sum("twins").alias("size"))
        classes_with_size = join_parent(
            classes, sizes, "component", spread_by="product_id"
        )
        groups = persist_result(equivalents.unfold(classes_with_size), "groups")
    return shop.products.join(groups, "product_id", "left").select(
        "product_id",
        F.coalesce("component", "product_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def product_rank(
    spark: SparkSession,
    source: Source,
    *,
    min_shared: int = MIN_SHARED_BASKETS,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run PageRank on the co-purchase graph to find the most central products.

    Each edge is weighted by the number of baskets containing both products. Scores sum to 1.
    """
    with temporary_tables(spark) as persist_result, use_small_splits(spark):
        equivalents = EquivalentProducts.of(
            open_shop(spark, source).order_items, min_shared
        )
        inter_class_edges = equivalents.pairs(min_shared).select(
            *PAIR_KEYS, "shared_orders", "twins_a", "twins_b"
        )
        multi_product_classes = equivalents.sets.filter(F.col("twins") > 1)
        self_loops = multi_product_classes.select(
            "product_id", "product_id", "baskets", "twins", "twins"
        )
        edges = inter_class_edges.union(self_loops).toDF(
            "a", "b", "weight", "twins_a", "twins_b"
        )
        ranks = page_rank(edges, iterations, damping)
        return persist_result(
            equivalents.unfold(ranks.withColumnRenamed("node", "product_id")), "ranks"
        )
