import math

import numpy as np
import pytest

from cartmill.llm.embedding_dedup import LshHasher, find_embedding_duplicates
from cartmill.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    compute_recall,
    search_index,
)
from cartmill.llm.pruned_graph import NO_NEIGHBOUR, robust_prune
from cartmill.operators.frames import materialize
from tests.llm.support import components, embeddings
from tests.support.results import assert_same_rows, rows_of

DEGENERATE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def pairwise_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def test_relaxed_pruning_keeps_edge_dropped_by_strict_pruning():
    angles = np.radians([0, 5, 6, 60, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 1, 0, NO_NEIGHBOUR]])
    assert robust_prune(points, node, candidates, 4, 1.0).tolist() == [
        [1, 4, NO_NEIGHBOUR, NO_NEIGHBOUR]
    ]
    assert robust_prune(points, node, candidates, 4, 1.2).tolist() == [
        [1, 4, 3, NO_NEIGHBOUR]
    ]


def test_recall_against_brute_force_with_dense_cluster_and_duplicates(spark):
    vectors = np.random.default_rng(5).standard_normal((6000, 32))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    vectors[1::60] = vectors[1]
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index_df = materialize(build_index(vectors_df, shard_size=3000), "index")
    assert sorted(
        i for (ids,) in index_df.select("vec_ids").collect() for i in ids
    ) == [*range(6000)]

    queries_df = vectors_df.filter("vec_id % 20 < 2")
    results = rows_of(search_index(index_df, queries_df, 5))
    exact_scores = pairwise_cosine_similarities(vectors)
    top5_cutoffs = np.partition(exact_scores, -5)[:, -5]
    assert [row[:2] for row in results] == [
        (query, rank) for query in range(6000) if query % 20 < 2 for rank in range(1, 6)
    ]
    assert all(
        abs(score - exact_scores[query, neighbour]) < 1e-12
        for query, _, neighbour, score in results
    )
    recall = np.mean(
        [score >= top5_cutoffs[query] - 1e-12 for query, _, _, score in results]
    )
    assert recall >= 0.97
    assert compute_recall(index_df, queries_df, 5) == pytest.approx(recall, abs=0.005)
    assert compute_recall(index_df, queries_df, 5, width=6) < recall
    assert [neighbour for query, _, neighbour, _ in results if query == 121] == [
        1,
        61,
        181,
        241,
        301,
    ]


def test_neighbour_search_handles_edge_case_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (3, [0.0, 1e300]), (2, [0.0, -1e-300])]
    rows += [
        (None, [1.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
        *enumerate(DEGENERATE_VECTORS, 10),
    ]
    vectors_df = embeddings(spark, rows)
    empty_df = embeddings(spark, [])
    assert_same_rows(
        rows_of(
            find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id != 3"), 5)
        ),
        [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (2, 1, 1, 0.0), (2, 2, 3, -1.0)],
    )
    assert find_nearest_neighbours(empty_df, vectors_df, 5).isEmpty()
    assert find_nearest_neighbours(vectors_df, empty_df, 5).isEmpty()


def test_deduplication_matches_brute_force_with_tiled_buckets(spark, as_if_huge):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((900, 24))
    vectors[:300] = vectors[0] + rng.uniform(0, 0.5, (300, 1)) * vectors[:300]
    for i in range(301, 360):
        vectors[i] = vectors[i - 1] + 0.35 * vectors[i]
    vectors[400:440] = vectors[5]
    adjacency = pairwise_cosine_similarities(vectors) >= 0.95
    min_ids = components(range(900), np.argwhere(adjacency).tolist())
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_embedding_duplicates(vectors_df, miss_rate=1e-6, tile_size=100)
    assert rows_of(result_df) == [
        (n, adjacency[n].sum(), min_ids[n], min_ids[n] == n) for n in range(900)
    ]


def test_deduplication_handles_edge_case_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, -0.0]), (3, [1.0, 0.0, 0.0])]
    rows += [
        (4, [1.0, -0.0]),
        (None, [1.0, 0.0]),
        *enumerate(2 * DEGENERATE_VECTORS, 10),
    ]
    expected_valid = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 0, 3, True),
        (4, 2, 1, False),
    ]
    actual = rows_of(find_embedding_duplicates(embeddings(spark, rows)))
    assert actual == expected_valid + [(n, 0, n, True) for n in range(10, 22)]
    assert find_embedding_duplicates(embeddings(spark, [])).isEmpty()


@pytest.mark.parametrize("vectors", [10, 10**6, 10**10])
def test_lsh_meets_target_miss_rate_across_dataset_sizes(vectors):
    hasher = LshHasher.plan(vectors, 0.95, 1e-4, seed=0)
    bit_collision_prob = 1 - math.acos(0.95) / math.pi
    assert (1 - bit_collision_prob**hasher.bits) ** hasher.tables <= 1e-4
    assert vectors / 2**hasher.bits <= 256
