"""Frequent itemset mining with exact support counts and no limit on itemset size.

MLlib's ``FPGrowth`` needs each basket in one row and recurses once per product in it, so a single
bulk order can overflow its stack. This module uses the same approach, pattern growth on projected
baskets (Han, Pei and Yin, 2000), but implements it with joins and aggregations.

Each itemset is grown from its least frequent product, the anchor. A basket's projection for an
anchor keeps only the more frequent products that form a frequent pair with it. These short lists
repeat often and are merged into weighted rows, so larger itemsets need no rescan of the lines.

List lengths do not grow with data volume. Lists contain only frequent products, and at a minimum
support of 1/n there are at most n times the average basket size of those.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.operators.baskets import PAIR_KEYS, Baskets, join_product_columns
from cartmill.operators.frames import materialize, union_all
from cartmill.operators.joins import join_parent


def find_frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return ``members`` (ascending) and ``order_count`` for frequent itemsets of size two or more."""
    lines = materialize(baskets.only_common(baskets.lines, min_count), "lines")
    pairs = materialize(baskets.pairs(min_count, lines), "pairs")
    itemsets = [
        pairs.select(
            F.array(*PAIR_KEYS).alias("members"),
            F.col("shared_orders").alias("order_count"),
        ),
        *_grow_itemsets(
            _project_baskets(lines, join_product_columns(pairs, baskets.products)),
            min_count,
        ),
    ]
    return union_all(itemsets).withColumn("members", F.sort_array("members"))


def _project_baskets(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Project baskets per anchor, as ``members`` (the anchor) and ``tail`` (its extensions)."""
    a, b = (
        F.struct(
            F.col(f"baskets_{side}").alias("baskets"),
            F.col(f"product_{side}").alias("id"),
        )
        for side in "ab"
    )
    extensions = (
        pairs.groupBy(F.least(a, b)["id"].alias("product_id"))
        .agg(F.collect_list(F.greatest(a, b)["id"]).alias("partners"))
        .filter(F.size("partners") >= 2)
    )
    return (
        join_parent(
            lines,
            materialize(extensions, "partners"),
            "product_id",
            spread_by="order_id",
        )
        .withColumnRenamed("product_id", "anchor")
        .select("order_id", "anchor", F.explode("partners").alias("product_id"))
        .join(lines, ["order_id", "product_id"], "left_semi")
        .groupBy("order_id", "anchor")
        .agg(F.sort_array(F.collect_list("product_id")).alias("tail"))
        .select(F.array("anchor").alias("members"), "tail", F.lit(1).alias("weight"))
    )


def _grow_itemsets(projections: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield frequent itemsets of increasing size, starting at three, until none remain.

    A row of ``projections`` represents ``weight`` baskets containing all of ``members`` and ``tail``.
    """
    while True:
        expanded = (
            projections.filter(F.size("tail") >= 2)
            .groupBy("members", "tail")
            .agg(F.sum("weight").alias("weight"))
            .select("*", F.posexplode("tail").alias("position", "next"))
            .select(
                F.array_append("members", F.col("next")).alias("members"),
                F.slice("tail", F.col("position") + 2, F.size("tail")).alias("tail"),
                "weight",
            )
        )
        candidates = materialize(expanded.filter(F.size("tail") > 0), "projections")
        if candidates.isEmpty():
            return
        extensions = (
            candidates.select("members", F.explode("tail").alias("next"), "weight")
            .groupBy("members", "next")
            .agg(F.sum("weight").alias("order_count"))
            .filter(F.col("order_count") >= min_count)
        )
        yield extensions.select(
            F.array_append("members", F.col("next")).alias("members"), "order_count"
        )
        frequent_items = extensions.groupBy("members").agg(
            F.collect_list("next").alias("frequent")
        )
        projections = join_parent(
            candidates,
            materialize(frequent_items, "extensions"),
            "members",
            spread_by="tail",
        ).withColumn("tail", F.array_intersect("tail", "frequent"))
