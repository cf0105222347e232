"""Test the operators against brute-force implementations on skewed data."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartmill import session
from cartmill.errors import MissingSettingError
from cartmill.functions.literals import create_literal_df
from cartmill.operators import frames, graphs
from cartmill.operators.baskets import Baskets
from cartmill.operators.itemsets import find_frequent_itemsets
from cartmill.operators.joins import HotKeys, join_parent
from cartmill.operators.ordering import (
    exact_quantiles,
    number_rows,
    add_running_aggregates,
)
from tests.support.plans import get_query_plan
from tests.support.results import rows_of, settings, collect_values

pytestmark = pytest.mark.usefixtures("as_if_huge")

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 50% of the rows have key 7 and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 10 != 1, F.col("id") % 500)
    value = F.pmod(F.xxhash64("id"), F.lit(900))
    return spark.range(NUM_ROWS, numPartitions=5).withColumns(
        {"key": key, "value": value}
    )


def max_partition_fraction(df):
    partition_sizes = collect_values(
        df.groupBy(F.spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


class TestJoinParent:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(self, spark, skewed, how):
        parent_df = spark.range(300).select(
            F.col("id").alias("key"), (-F.col("id")).alias("extra")
        )
        salted_df = join_parent(skewed, parent_df, "key", how, spread_by="id")
        assert rows_of(salted_df) == rows_of(skewed.join(parent_df, "key", how))

    def test_hot_key_is_distributed_across_partitions(self, spark, skewed):
        parent_df = spark.range(300).toDF("key")
        assert max_partition_fraction(skewed.join(parent_df, "key", "left")) > 0.5
        assert (
            max_partition_fraction(
                join_parent(skewed, parent_df, "key", "left", spread_by="id")
            )
            < 0.25
        )

    def test_salts_only_hot_keys_in_proportion_to_frequency(self, skewed):
        null_key_salts, top_key_salts = sorted(
            HotKeys.of(skewed, ["key"]).salts.values()
        )
        assert top_key_salts / null_key_salts == pytest.approx(5, rel=0.2)

    def test_hot_key_count_per_column_is_not_capped(self, spark):
        df = spark.range(150_000).selectExpr(
            "id", "id % 1500 AS key", "id % 3 AS other"
        )
        with settings(spark, {"spark.sql.shuffle.partitions": "800"}):
            hot_keys_per_column = HotKeys.of_each(
                df.coalesce(1), [["key"], ["id"], ["other"]]
            )
        assert [len(hot_keys.salts) for hot_keys in hot_keys_per_column] == [1500, 0, 3]

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_small_batch_prefilters_large_parent_with_broadcast_semi_join(
        self, spark, skewed, how
    ):
        parent_df = spark.range(0, 3_000_000, 3).toDF("key")
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
            joined_df = join_parent(skewed, parent_df, "key", how, spread_by="id")
            assert "BroadcastHashJoin LeftSemi" in get_query_plan(joined_df)
            assert rows_of(joined_df) == rows_of(skewed.join(parent_df, "key", how))


class TestOrdering:
    def test_row_numbers_are_consecutive_and_ordered(self, skewed):
        numbered = number_rows(skewed, [F.desc("value"), "id"], "number", first=2**40)
        rows = rows_of(numbered.rows, "number", "value", "id")
        assert numbered.size == NUM_ROWS
        assert [row[0] for row in rows] == list(range(2**40, 2**40 + NUM_ROWS))
        assert rows == sorted(rows, key=lambda row: (-row[1], row[2]))
        assert max_partition_fraction(numbered.rows) < 0.3

    @pytest.mark.parametrize("group_by", [["key"], []])
    def test_running_aggregates_match_window_functions(self, skewed, group_by):
        key = F.col("key")
        value = F.col("value")
        order_by = ["value", "id"]
        aggs = {
            "sums": {"s": value},
            "maxima": {"m": F.col("id")},
            "totals": {"t": value},
        }
        result_df = add_running_aggregates(
            skewed, group_by, order_by, **aggs, previous={"p": key}
        )
        window = Window.partitionBy(*group_by)
        expected_df = skewed.select(
            "*",
            F.sum(value).over(window.orderBy(*order_by)),
            F.max("id").over(window.orderBy(*order_by)),
            F.sum(value).over(window),
            F.lag("key").over(window.orderBy(*order_by)),
        )
        assert rows_of(result_df) == rows_of(expected_df)

    def test_quantiles_are_exact(self, skewed):
        quantiles = {
            "low": Fraction(1, 100),
            "median": Fraction(1, 2),
            "top": Fraction(1),
        }
        groups = rows_of(
            skewed.groupBy("key").agg(F.sort_array(F.collect_list("value")))
        )
        assert rows_of(exact_quantiles(skewed, ["key"], "value", quantiles)) == [
            (key, *(values[-(-len(values) * q // 1) - 1] for q in quantiles.values()))
            for key, values in groups
        ]


class TestFrames:
    def test_explode_range_distributes_long_ranges_across_partitions(self, spark):
        upper_bounds = [1, frames.RUN_LENGTH, frames.RUN_LENGTH + 1, 60_000]
        df = create_literal_df(spark, [[n] for n in upper_bounds], "n bigint")
        exploded_df = frames.explode_range(df, F.col("n"), "i")
        assert rows_of(exploded_df) == [
            (n, i) for n in upper_bounds for i in range(1, n + 1)
        ]
        assert max_partition_fraction(exploded_df) < 0.3

    def test_only_tables_created_inside_context_are_removed(self, spark):
        def make_table():
            file_uri = frames.materialize(spark.range(1), "t").inputFiles()[0]
            return Path(urlparse(file_uri).path)

        existing_file = make_table()
        with frames.temporary_tables(spark):
            temp_files = [make_table(), *session.run_concurrently(spark, make_table)]
        assert existing_file.exists() and make_table().exists()
        assert existing_file.is_relative_to(spark.conf.get(session.CHECKPOINT_DIR))
        assert not any(file.exists() for file in temp_files)

    def test_cluster_requires_checkpoint_dir(self, spark):
        with (
            patch.object(spark.sparkContext, "master", "yarn"),
            patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
            patch.object(spark.conf, "get", return_value=None),
            pytest.raises(MissingSettingError, match=session.CHECKPOINT_DIR),
        ):
            session.get_shared_dir(spark)


def baskets_to_lines(spark, baskets):
    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    return create_literal_df(spark, lines, "order_id bigint, product_id bigint")


class TestBaskets:
    @pytest.mark.parametrize("min_shared", [1, 2, 3, 12])
    def test_pair_counts_are_exact_with_many_bulk_baskets(self, spark, min_shared):
        rng = random.Random(min_shared)
        baskets = [
            rng.sample(range(60), rng.choice([1, 2, 3, 5, 6, 20, 45]))
            for _ in range(70)
        ]
        baskets += [[100, 101, *range(size)] for size in range(10, 10 + min_shared)]
        counts = Counter(
            pair for basket in baskets for pair in combinations(sorted(basket), 2)
        )
        pairs_df = Baskets(baskets_to_lines(spark, baskets), max_ordinary_size=5).pairs(
            min_shared
        )
        assert rows_of(pairs_df) == sorted(
            (*pair, n) for pair, n in counts.items() if n >= min_shared
        )

    def test_huge_baskets_are_counted_without_pair_explosion(self, spark):
        bulk_lines_df = spark.range(400_000).select(
            (-1 - F.col("id") % 2).alias("order_id"),
            F.floor(F.col("id") / 2).alias("product_id"),
        )
        lines_df = bulk_lines_df.unionByName(
            baskets_to_lines(spark, [[1, 2, 3], [2, 3], [4, 300_000]])
        )
        assert rows_of(Baskets(lines_df).pairs(3)) == [(1, 2, 3), (1, 3, 3), (2, 3, 4)]

    def test_finds_frequent_itemsets_of_every_size(self, spark):
        rng = random.Random(0)
        baskets = [rng.sample(range(12), rng.randint(1, 8)) for _ in range(80)] + [
            range(3, 10)
        ] * 4
        counts = Counter(
            itemset
            for basket in baskets
            for size in range(2, len(basket) + 1)
            for itemset in combinations(sorted(basket), size)
        )
        actual = rows_of(
            find_frequent_itemsets(Baskets(baskets_to_lines(spark, baskets)), 4)
        )
        assert actual == sorted(
            (list(itemset), n) for itemset, n in counts.items() if n >= 4
        )
        assert max(len(itemset) for itemset, _ in actual) == 7


class TestGraphs:
    def test_connected_components_converges_quickly_on_chain_and_star(self, spark):
        chain, star = range(1000), range(2000, 3000)
        edges = [
            *pairwise(chain),
            *((2500, leaf) for leaf in star if leaf != 2500),
            (-1, -2),
        ]
        with patch.object(
            graphs, "materialize", wraps=frames.materialize
        ) as materialize_spy:
            result_df = graphs.connected_components(
                create_literal_df(spark, edges, "a bigint, b bigint")
            )
        components = (range(-2, 0), chain, star)
        assert rows_of(result_df) == [
            (n, nodes[0], len(nodes)) for nodes in components for n in nodes
        ]
        assert materialize_spy.call_count < 40

    def test_page_rank_uses_edge_weights(self, spark):
        edges_df = create_literal_df(
            spark, [(1, 2, 3), (2, 3, 1)], "a bigint, b bigint, weight bigint"
        )
        ranks = rows_of(graphs.page_rank(edges_df, iterations=1, damping=0.5))
        assert [row[:2] for row in ranks] == [(1, 1), (2, 2), (3, 1)]
        assert [row[2] for row in ranks] == pytest.approx([7 / 24, 12 / 24, 5 / 24])
