import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cartmill.llm import jaccard_join
from cartmill.llm.jaccard_join import find_near_duplicates, find_similar_pairs
from cartmill.llm.pigeonhole import allocate_units
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    mutate_text,
    generate_text,
)
from tests.support.results import rows_of

LETTERS = "abcdefghijklmnopqr"


def brute_force_jaccard(texts, words, threshold):
    def build_shingles(tokens):
        starts = range(max(len(tokens) - words + 1, bool(tokens)))
        return {tuple(tokens[start : start + words]) for start in starts}

    shingle_sets = [
        build_shingles((text or "").encode().lower().split()) for text in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, x), (j, y) in pairs if x and len(x & y) >= threshold * len(x | y)
    ]
    component_ids = components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_allocates_units_to_shortest_lists():
    exact_counts = np.array([0, 900, 2, 0])
    near_counts = np.array([1, 0, 50, 700])
    assert allocate_units(exact_counts, near_counts, 4).tolist() == [2, 0, 1, 1]
    assert allocate_units(exact_counts, near_counts, 7).tolist() == [2, 1, 2, 2]


@pytest.mark.parametrize(
    ("words", "threshold"), [(4, Fraction(85, 100)), (1, Fraction(3, 5))]
)
def test_components_match_brute_force(spark, as_if_huge, monkeypatch, words, threshold):
    monkeypatch.setattr(jaccard_join, "TILE_SIZE", 30)
    rng = random.Random(8)
    original = generate_text(rng, 150)
    long_text = generate_text(rng, 20_000)
    footer = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        mutate_text(rng, long_text, 200),
        "again " * 500,
        "again " * 9,
    ]
    texts += [mutate_text(rng, original, rng.randrange(9)) for _ in range(150)]
    texts += [f"{generate_text(rng, rng.randrange(30))} {footer}" for _ in range(60)]
    texts += [" ".join(rng.sample(LETTERS, rng.randint(1, 9))) for _ in range(150)]
    for length in range(5, 200, 4):
        texts.append(generate_text(rng, length))
        for _ in range(3):
            texts.append(mutate_text(rng, texts[-1], 1 + length // (3 * words**2)))
    rng.shuffle(texts)
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), words=words, threshold=threshold
    )
    assert rows_of(result) == brute_force_jaccard(texts, words, threshold)


def test_pairs_at_exact_threshold_match_in_every_band(spark):
    rows = [(0, "twice"), (0, "twice"), (None, "twice")]
    expected = [(0, 1, 0)]
    for scale in range(1, 60):
        for doc_id, num_dropped in ((4 * scale, scale), (4 * scale + 2, scale + 1)):
            words = [f"w{doc_id}x{n}" for n in range(5 * scale + 4)]
            rows += [
                (doc_id, " ".join(words)),
                (doc_id + 1, " ".join(words[num_dropped:])),
            ]
            below_threshold = num_dropped > scale
            expected += [
                (doc_id, 5 * scale, doc_id),
                (doc_id + 1, 5 * scale - num_dropped, doc_id + below_threshold),
            ]
    assert rows_of(find_near_duplicates(documents(spark, rows))) == expected


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rng = random.Random(22)
    token_sets = list(
        {frozenset(rng.sample(LETTERS, rng.randint(1, 16))) for _ in range(400)}
    )
    texts = [*map(" ".join, token_sets), " ".join(token_sets[0]), "", ""]
    pairs = [
        (i, j, len(x & y) / len(x | y))
        for (i, x), (j, y) in combinations(enumerate(token_sets), 2)
    ]
    expected = sorted(
        [(0, len(token_sets), 1.0), *(pair for pair in pairs if pair[2] >= 0.75)]
    )
    result = find_similar_pairs(
        documents(spark, enumerate(texts)), words=1, threshold=0.75
    )
    assert rows_of(result) == expected


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
