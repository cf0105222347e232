"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) with binary decomposition of bytes.

Each byte is decomposed into eight binary decisions. Each decision is identified by the preceding
bits in its byte and has a context tree of order 0, 1, 2 and so on, measured in bytes. A node mixes
the Krichevsky-Trofimov (KT) estimate from its own counts with its child's prediction, weighted by
the likelihood each assigns to the training text.

The KT estimate depends only on counts, not on observation order, so the model can be built from a
table of n-gram counts. Each n-gram is packed into an integer whose lowest byte is the prediction
target. The higher bytes hold the context, with the most recent byte most significant, so a right
shift shortens the context.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Subtrees are partitioned by the last two context bytes. The levels above have a fixed size.
SUBTREE_DEPTH = 2
MAX_DEPTH = 6

# Small subtrees are batched into hash buckets of roughly this many n-grams.
GRAMS_PER_BATCH = 1 << 14


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma using Stirling's series at ``x + 8``, where it is accurate to 12 digits."""
    rising_factorial = (
        x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6) * (x + 7)
    )
    x = x + 8
    inv_square = 1 / (x * x)
    series = (
        1 / 12 - inv_square * (1 / 360 - inv_square * (1 / 1260 - inv_square / 1680))
    ) / x
    return (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )


class Nodes(NamedTuple):
    """Nodes at one tree depth, with the log weighted probability of each node's observed bits."""

    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def weigh(cls, counts: np.ndarray, log_children: np.ndarray | None) -> Nodes:
        """Build weighted nodes from counts of zero bits (row 0) and one bits (row 1).

        ``log_children`` is the sum of the children's log weighted probabilities, or None at leaves.
        """
        log_kt = _log_gamma(counts + 0.5).sum(axis=0) - _log_gamma(
            counts.sum(axis=0) + 1
        )
        log_kt -= math.log(math.pi)
        if log_children is None:
            return cls(counts, log_kt, np.ones_like(log_kt))
        log_total = np.logaddexp(log_kt, log_children)
        return cls(counts, log_total - math.log(2), np.exp(log_kt - log_total))

    def predict(
        self, node: np.ndarray, bit: np.ndarray, p_child: np.ndarray | float
    ) -> np.ndarray:
        kt_estimates = (self.counts + 0.5) / (self.counts.sum(axis=0) + 1)
        return p_child + self.own_share[node] * (kt_estimates[bit, node] - p_child)


def _get_bit_decisions(
    ngrams: np.ndarray, bit_pos: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decision ID (1 to 255) and bit value at ``bit_pos`` of each target byte."""
    prefix = (ngrams & 0xFF | 0x100) >> (7 - bit_pos)
    return prefix >> 1, prefix & 1


def _evaluate_subtrees(
    subtrees: pa.Table, depth: int, bit_pos: int
) -> tuple[np.ndarray, Nodes, np.ndarray]:
    """Return the subtree roots' keys and nodes, and their probability for each n-gram's bit."""
    ngrams = subtrees["token"].to_numpy()
    counts = subtrees["count"].to_numpy()
    decision_id, bit = _get_bit_decisions(ngrams, bit_pos)
    nodes, child_rows, probs = None, None, 0.0
    for dropped_bytes in range(depth - SUBTREE_DEPTH + 1):
        keys = ngrams >> 8 * (dropped_bytes + 1) << 8 | decision_id
        keys, first_rows, node = np.unique(keys, return_index=True, return_inverse=True)
        bit_counts = np.bincount(bit * len(keys) + node, counts, 2 * len(keys)).reshape(
            2, -1
        )
        nodes = Nodes.weigh(
            bit_counts, nodes and np.bincount(node[child_rows], nodes.log_weighted)
        )
        child_rows = first_rows
        probs = nodes.predict(node, bit, probs)
    return keys, nodes, probs


def _build_upper_levels(subtree_roots: DataFrame) -> tuple[Nodes, Nodes]:
    """Build the 65,536 order-1 nodes (one context byte) and 256 order-0 nodes (no context)."""
    sums = (
        subtree_roots.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow()
    )
    parent_keys, *columns = (column.to_numpy() for column in sums.columns)
    dense = np.zeros((3, 256 * 256))
    dense[:, parent_keys] = columns
    order1 = Nodes.weigh(dense[:2], dense[2])
    counts = dense[:2].reshape(2, 256, 256)
    log_children = order1.log_weighted.reshape(256, 256)
    return order1, Nodes.weigh(counts.sum(axis=1), log_children.sum(axis=0))


def code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``bits``, the code length of each n-gram's last byte, to (``token``, ``count``) rows.

    N-grams with a zero count do not affect the model but are still scored.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must lie between {SUBTREE_DEPTH} and {MAX_DEPTH}")
    subtree_key = F.shiftright("token", 8 * (depth - SUBTREE_DEPTH + 1))
    bucket_id = F.pmod(
        F.xxhash64(subtree_key), F.lit(ngrams.count() // GRAMS_PER_BATCH + 1)
    )
    buckets = ngrams.select("token", "count", bucket_id.alias("lot")).groupBy("lot")

    def compute_subtree_roots(subtrees: pa.Table) -> pa.Table:
        root_stats = []
        for bit_pos in range(8):
            keys, nodes, _ = _evaluate_subtrees(subtrees, depth, bit_pos)
            root_stats.append(
                [keys >> 16 << 8 | keys & 0xFF, *nodes.counts, nodes.log_weighted]
            )
        columns = [np.concatenate(chunks) for chunks in zip(*root_stats, strict=True)]
        return pa.table(columns, names=["parent", "zeros", "ones", "log_weighted"])

    schema = "parent long, zeros double, ones double, log_weighted double"
    order1, order0 = _build_upper_levels(
        buckets.applyInArrow(compute_subtree_roots, schema)
    )

    def compute_code_lengths(subtrees: pa.Table) -> pa.Table:
        tokens, bits = subtrees["token"].to_numpy(), 0.0
        for bit_pos in range(8):
            decision_id, bit = _get_bit_decisions(tokens, bit_pos)
            probs = _evaluate_subtrees(subtrees, depth, bit_pos)[2]
            probs = order1.predict(tokens >> 8 * depth << 8 | decision_id, bit, probs)
            bits -= np.log2(order0.predict(decision_id, bit, probs))
        return subtrees.select(["token", "count"]).append_column("bits", pa.array(bits))

    return buckets.applyInArrow(
        compute_code_lengths, "token long, count long, bits double"
    )
