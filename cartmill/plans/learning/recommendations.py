"""Product recommendations based on each customer's category preferences.

The model assumes a customer picks a ranking group (the ``shelf`` column) in proportion to their
purchases from it, then a product in proportion to its buyer count. There is one group per category
and a global group of all products, in which each customer has a prior of a few pseudo-purchases.
A product's score is its probability of being picked.

Customers are never cross joined with the catalog. Within a group, the ranking is the same for all
customers, so for a customer who has bought k of its products, the n best unpurchased ones are in
the top k + n. The cost of the exact top n is therefore proportional to the number of purchases.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartmill.functions.dates import timestamp_literal
from cartmill.operators.frames import (
    explode_range,
    materialize,
    partition_by,
    use_small_splits,
    temporary_tables,
    union_all,
)
from cartmill.operators.grouping import aggregate_by
from cartmill.operators.joins import join_parent
from cartmill.operators.ordering import add_running_aggregates, top_n_per_group
from cartmill.plans.learning.registry import DEFAULT_CUTOFF, publish
from cartmill.plans.sales import filter_dated_orders, join_orders
from cartmill.schema import CUSTOMERS
from cartmill.sources.shop import Shop, Source, open_shop
from cartmill.sources.store import Store

# Smoothing prior: the number of pseudo-purchases each customer has in the global group.
PRIOR_PURCHASE_COUNT = 10

# Number of top ranks tracked per group, limited to what fits in a 64-bit signed bitmask.
FRONT_RANKS = 62

GLOBAL_GROUP = "*"

PURCHASE_KEYS = ["customer_id", "product_id"]
RANK_KEYS = ["shelf", "rank"]


def _ranking_groups() -> Column:
    """Explode each product into its two ranking groups: global and category."""
    category_group = F.coalesce(F.concat(F.lit("="), "category"), F.lit("?"))
    return F.explode(F.array(F.lit(GLOBAL_GROUP), category_group)).alias("shelf")


def get_first_purchases(shop: Shop, cutoff: datetime) -> DataFrame:
    """Return distinct pairs of known customers and products from dated orders.

    ``earlier`` is true if the customer first bought the product before the cutoff.
    """
    customer_ids = shop.ids(CUSTOMERS)
    orders = join_parent(
        filter_dated_orders(shop.orders),
        customer_ids,
        "customer_id",
        spread_by="order_id",
    )
    before_cutoff = (F.col("order_date") < timestamp_literal(cutoff)).alias("earlier")
    pairs = aggregate_by(
        join_orders(shop.order_items, orders, "customer_id", before_cutoff),
        PURCHASE_KEYS,
        {"earlier": (F.bool_or, F.col("earlier"))},
        keys_like=shop.order_items.select("product_id"),
    )
    categories = shop.products.select("product_id", "category")
    return join_parent(
        pairs,
        categories,
        "product_id",
        spread_by="customer_id",
        keys_like=shop.order_items,
    )


def _rank_products(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank each group's products by buyer count, with their group and overall purchase shares."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    group_products = products.join(buyer_counts, "product_id", "left").select(
        _ranking_groups(), "product_id", F.zeroifnull("buyers").alias("buyers")
    )
    ranked = add_running_aggregates(
        group_products,
        group_by=["shelf"],
        order_by=[F.desc("buyers"), "product_id"],
        sums={"rank": F.lit(1)},
        totals={"shelf_buyers": F.col("buyers")},
    )
    return ranked.select(
        "shelf",
        "rank",
        "product_id",
        F.try_divide("buyers", "shelf_buyers").alias("shelf_share"),
        F.try_divide("buyers", F.lit(purchases.count())).alias("overall_share"),
    )


def _compute_customer_preferences(
    purchases: DataFrame, top_products: DataFrame
) -> DataFrame:
    """Count purchases per customer and group, with a bitmask of purchased top ranks (``owned``)."""
    group_purchases = purchases.select(*PURCHASE_KEYS, _ranking_groups())
    ranked = join_parent(
        group_purchases,
        top_products,
        ["shelf", "product_id"],
        "left",
        spread_by="customer_id",
    )
    rank_bit = F.zeroifnull(F.expr("shiftleft(1L, int(rank))"))
    preferences = aggregate_by(
        ranked,
        ["customer_id"],
        {"bought": (F.sum, F.lit(1)), "owned": (F.bit_or, rank_bit)},
        keys_like=group_purchases.select("customer_id"),
        within=["shelf"],
    )
    return preferences.withColumn(
        "all_bought", F.max("bought").over(Window.partitionBy("customer_id"))
    )


def _find_top_unpurchased(
    preferences: DataFrame, rankings: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each given customer and group."""
    preferences = materialize(preferences, "deep-tastes")
    depth = F.col("bought") + count
    row_count = preferences.agg(F.sum(depth)).first()[0] or 0
    ranks = explode_range(preferences, depth, "rank")
    candidates = join_parent(
        materialize(ranks, "spots"), rankings, RANK_KEYS, spread_by="customer_id"
    )
    customers = preferences.select("customer_id").distinct()
    purchased = join_parent(
        purchases, customers, "customer_id", "left_semi", spread_by="product_id"
    )
    candidates, purchased = (
        partition_by(df, PURCHASE_KEYS, row_count) for df in (candidates, purchased)
    )
    unpurchased = candidates.join(purchased, PURCHASE_KEYS, "left_anti")
    top_unpurchased = top_n_per_group(
        unpurchased, ["customer_id", "shelf"], ["rank"], count
    )
    return materialize(top_unpurchased.drop("place"), "far-offers")


def generate_candidates(
    products: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Score at least the top ``count`` unpurchased products in each of a customer's groups.

    For most customers these are within the top ``FRONT_RANKS``, where a bitmask tracks purchases.
    Only customers who bought most of those, such as the guest account, need a deeper search.
    """
    rankings = materialize(_rank_products(products, purchases), "rankings")
    top_products = materialize(rankings.filter(F.col("rank") <= FRONT_RANKS), "fronts")
    preferences = materialize(
        _compute_customer_preferences(purchases, top_products), "tastes"
    )

    depth = F.bit_count("owned") + count
    # Size partitions for the candidates they generate and sort, not for their input rows.
    candidate_count = preferences.count() * count
    shallow_candidates = (
        partition_by(
            preferences.filter(depth <= FRONT_RANKS), ["customer_id"], candidate_count
        )
        .withColumn("rank", F.explode(F.sequence(F.lit(1), depth.cast("long"))))
        .filter(F.bit_get("owned", F.col("rank").cast("int")) == 0)
    )
    shallow_candidates = join_parent(
        shallow_candidates, top_products, RANK_KEYS, spread_by="customer_id"
    )

    # Co-partition both sets so a customer's candidates can be ranked without another shuffle.
    deep_candidates = _find_top_unpurchased(
        preferences.filter(depth > FRONT_RANKS), rankings, purchases, count
    )
    deep_candidates = partition_by(deep_candidates, ["customer_id"], candidate_count)

    category_weight = F.when(
        F.col("shelf") != GLOBAL_GROUP, F.col("bought") * F.col("shelf_share")
    )
    weight = F.zeroifnull(category_weight) + PRIOR_PURCHASE_COUNT * F.col(
        "overall_share"
    )
    score = (weight / (F.col("all_bought") + PRIOR_PURCHASE_COUNT)).alias("score")
    return shallow_candidates.unionByName(deep_candidates).select(
        *PURCHASE_KEYS, *RANK_KEYS, score
    )


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Deduplicate candidates and return the top ``count`` per customer by score.

    A product may appear in both of its groups; the category candidate has the full score.
    """
    by_score = [F.desc("score"), "product_id"]
    shortlist = top_n_per_group(candidates, ["customer_id"], by_score, 2 * count)
    # Deduplicating against preceding rows uses the same order, so all three steps share one sort.
    window = Window.partitionBy("customer_id").orderBy(*by_score)
    preceding_ids = F.collect_list("product_id").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = shortlist.withColumn(
        "again", F.array_contains(preceding_ids, F.col("product_id"))
    )
    deduplicated = flagged.filter(~F.col("again"))
    top_candidates = top_n_per_group(deduplicated, ["customer_id"], by_score, count)
    return top_candidates.select("customer_id", "place", "product_id", "score")


def count_hits(
    recommendations: Mapping[str, DataFrame], bought: DataFrame, list_size: int
) -> DataFrame:
    """Return one row with the number of purchased recommendations in each named list.

    ``list_size`` is the approximate row count of each list, used to size partitions.
    """
    tagged_dfs = (
        df.select(*PURCHASE_KEYS, F.lit(name).alias("list"))
        for name, df in recommendations.items()
    )
    row_count = len(recommendations) * list_size + bought.count()
    # Use an inner join: Spark would push a semi join below the shuffles, bypassing their sizing.
    return (
        partition_by(union_all(tagged_dfs), PURCHASE_KEYS, row_count)
        .join(
            partition_by(
                bought.select(*PURCHASE_KEYS), PURCHASE_KEYS, row_count
            ).distinct(),
            PURCHASE_KEYS,
        )
        .agg(
            *(F.count_if(F.col("list") == name).alias(name) for name in recommendations)
        )
    )


def recommend_products(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend the top unpurchased products to each customer with purchases before the cutoff.

    The metric is the number of recommendations bought later, compared with a best-seller baseline.
    """
    shop = open_shop(spark, source)
    store = Store(spark, out_dir)
    with temporary_tables(spark), use_small_splits(spark):
        purchases = materialize(get_first_purchases(shop, cutoff), "purchases")
        candidates = generate_candidates(
            shop.products, purchases.filter("earlier"), count
        )
        top_candidates = store.replace(
            "recommendations", _select_top_candidates(candidates, count)
        )

        global_candidates = candidates.filter(F.col("shelf") == GLOBAL_GROUP)
        best_sellers = top_n_per_group(
            global_candidates, ["customer_id"], ["rank"], count
        )
        recommendations = {"hits": top_candidates, "hits_of_best_sellers": best_sellers}
        metrics = count_hits(
            recommendations, purchases.filter(~F.col("earlier")), top_candidates.count()
        )
        publish(store, "recommend_products", metrics)
    return top_candidates
