import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartmill.llm.lm_scoring import context_tree_scores, unigram_scores
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.results import assert_same_rows, rows_of


def split_words(text):
    return (text or "").encode().lower().split()


class SequentialTree:
    """Reference context tree weighting (CTW) model that updates block probabilities bit by bit."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def code(self, text, learn):
        data = b"\n" * self.depth + b" ".join(split_words(text)) + b"\n"
        nats = 0.0
        for pos in range(self.depth, len(data)):
            for bit_index, bit in enumerate(map(int, f"{data[pos]:08b}")):
                delta = None
                for depth in range(self.depth, -1, -1):
                    context = data[pos - depth : pos], f"{data[pos]:08b}"[:bit_index]
                    counts, log_estimate, log_children, log_weighted = self.nodes[
                        context
                    ]
                    log_estimate += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
                    log_children += delta or 0
                    new_log_weighted = (
                        log_estimate
                        if delta is None
                        else np.logaddexp(log_estimate, log_children) - math.log(2)
                    )
                    delta = new_log_weighted - log_weighted
                    if learn:
                        counts = counts[0] + 1 - bit, counts[1] + bit
                        self.nodes[context] = (
                            counts,
                            log_estimate,
                            log_children,
                            new_log_weighted,
                        )
                nats -= delta
        return nats / math.log(2)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    return [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 25) for _ in range(20)),
        "w" * 300 + " " + "w" * 300,
    ]


@pytest.mark.parametrize(("depth", "broadcast"), [(2, 0), (4, 100)])
def test_code_lengths_match_sequential_algorithm(spark, texts, depth, broadcast):
    tree = SequentialTree(depth)
    for doc_id, text in enumerate(texts):
        tree.code(text, learn=doc_id % 4 != 0)
    docs = documents(spark, enumerate(texts))
    held_out = F.col("doc_id") % 4 == 0
    scores = context_tree_scores(docs, held_out, depth=depth, frequent_tokens=broadcast)
    lengths = [tree.code(text, learn=False) for text in texts]
    expected = [
        (doc_id, bits, -bits * math.log10(2)) for doc_id, bits in enumerate(lengths)
    ]
    assert_same_rows(rows_of(scores, "doc_id", "bits", "score"), expected)


def test_unigram_scores_match_brute_force(spark, as_if_huge, texts):
    tokenized_docs = [[*split_words(text), "end"] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized_docs)
        if doc_id % 4
        for token in tokens
    )
    total = counts.total()

    def build_expected_row(doc_id, tokens):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score,
        )

    docs = documents(spark, enumerate(texts))
    scores = unigram_scores(docs, F.col("doc_id") % 4 == 0, frequent_tokens=20)
    assert_same_rows(
        rows_of(scores), [build_expected_row(*doc) for doc in enumerate(tokenized_docs)]
    )


def test_held_out_text_compresses_better_than_noise(spark):
    rng = random.Random(10)
    noise = "".join(rng.choices("abdefghik ", k=2000))
    docs = documents(
        spark, enumerate([generate_text(rng, 800_000), generate_text(rng, 300), noise])
    )
    bits = dict(
        rows_of(
            context_tree_scores(docs, F.col("doc_id") > 0), "doc_id", "bits_per_byte"
        )
    )
    assert bits[1] < 2 and bits[2] > 8


def test_untrained_model_uses_eight_bits_per_byte_and_sums_duplicate_rows(spark):
    docs = documents(spark, [(1, "ab"), (1, "ab"), (2, None), (None, "c")])
    scores = context_tree_scores(docs, F.lit(True))
    assert_same_rows(rows_of(scores, "doc_id", "bits"), [(1, 48.0), (2, 8.0)])
    assert rows_of(unigram_scores(docs, F.lit(True))) == [
        (1, 4, 0, 0, 0.0),
        (2, 1, 0, 0, 0.0),
    ]


@pytest.mark.parametrize("scores", [context_tree_scores, unigram_scores])
def test_handles_empty_input(spark, scores):
    assert scores(documents(spark, [])).isEmpty()
