import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartmill.llm.best_fit import (
    BinTree,
    best_fit_decreasing,
    compute_balanced_capacity,
)
from cartmill.llm.sharding import assign_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.results import rows_of


@settings(deadline=None)
@given(st.lists(st.integers(0, 35), max_size=80))
def test_best_fit_decreasing_matches_linear_scan(sizes):
    free_space, expected = [], [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidates = [
            (free, bin_id)
            for bin_id, free in enumerate(free_space)
            if free >= sizes[item]
        ]
        expected[item] = min(candidates)[1] if candidates else len(free_space)
        free_space += [] if candidates else [30]
        free_space[expected[item]] -= sizes[item]
    assert best_fit_decreasing(sizes, 30) == expected


def test_bin_tree_stays_balanced_on_sorted_input():
    tree = BinTree()
    for i in range(2000):
        tree.add((i, i))
    for i in range(1000):
        tree.remove((i, i))
    assert tree.height <= 12


def test_oversized_item_does_not_increase_capacity_of_other_bins():
    assert compute_balanced_capacity([100, 3, 3, 2, 2], 3) == 5
    assert best_fit_decreasing([100, 3, 3, 2, 2, 1], 5, most_bins=3) == [
        0,
        1,
        2,
        1,
        2,
        2,
    ]


def check_and_measure_shards(spark, texts, **options):
    """Assert the shard assignment invariants and return the sorted shard sizes in bytes."""
    rows = rows_of(assign_shards(documents(spark, enumerate(texts)), **options))
    shard_sizes = Counter()
    row_counts = Counter()
    shards_by_text = defaultdict(set)
    for (_, size, checksum, shard, slot, offset), text in zip(rows, texts, strict=True):
        content = (text or "").encode()
        assert (size, checksum) == (len(content) + 8, zlib.crc32(content))
        assert (slot, offset) == (row_counts[shard], shard_sizes[shard])
        row_counts[shard] += 1
        shard_sizes[shard] += size
        shards_by_text[text].add(shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    return sorted(shard_sizes.values())


def test_shards_are_balanced_except_for_oversized_group(spark, as_if_huge):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *["hot " * 10] * 10_000,
        *(generate_text(rng, 3) for _ in range(20_000)),
    ]
    *shard_sizes, largest_size = check_and_measure_shards(
        spark, texts, shards=4, items_per_task=3000
    )
    assert (
        len(shard_sizes) == 3
        and shard_sizes[-1] - shard_sizes[0] <= shard_sizes[0] / 1000
    )
    assert largest_size == 48 * 10_000


def test_fixed_capacity_shards_are_nearly_full(spark):
    rng = random.Random(3)
    texts = [
        "long " * 100_000,
        *(generate_text(rng, rng.randrange(1, 150)) for _ in range(900)),
    ]
    *shard_sizes, largest_size = check_and_measure_shards(
        spark, texts, capacity=3000, items_per_task=300
    )
    assert largest_size == 500_008 and max(shard_sizes) <= 3000
    assert len(shard_sizes) <= sum(shard_sizes) / 3000 + 4


def test_assigns_slots_to_duplicate_rows_and_drops_null_ids(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "b"), (2, "c")])
    assignments = rows_of(assign_shards(docs, shards=24), "doc_id", "shard", "slot")
    assert assignments == [(1, 0, 0), (1, 0, 1), (2, 1, 0)]
    assert assign_shards(documents(spark, []), shards=24).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(docs, shards=2, capacity=100)
