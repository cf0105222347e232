"""Connected components of the near-duplicate graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.llm.arrays import mix64
from cartmill.operators.frames import materialize
from cartmill.operators.graphs import label_components

EDGES_PER_TASK = 1 << 20


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest zero-based index in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_roots(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    """Map each ``node`` to its component's ``root`` within each chunk of edges.

    The root is the node with the lowest seeded hash, and ``lot`` holds that hash.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, edges_per_task):
            endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
            hashes = mix64(mix64(endpoints) + seed).view(np.int64)
            hashes, first_idx, local_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            roots = find_local_components(len(nodes), *local_ids.reshape(2, -1))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "lot": hashes[roots]}
            )

    return edges.mapInArrow(find_roots, "node long, root long, lot long")


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the edges (``a``, ``b``), its ``component`` and component ``size``.

    A component's ID is its smallest node. Each task contracts its own chunk of edges. A node that
    appears in several chunks connects its local roots, and those edges form the smaller graph for
    the next iteration. Edges are never partitioned by node, so high-degree nodes cause no skew.
    Roots are chosen pseudorandomly, so even a path graph shrinks by a third per iteration.
    """
    min_tasks = edges.sparkSession.sparkContext.defaultParallelism
    mappings: list[DataFrame] = []
    while True:
        edges = materialize(edges.select("a", "b"), "edges")
        num_tasks = max(
            math.ceil(edges.count() / edges_per_task), 0 if mappings else min_tasks
        )
        if num_tasks == 0:
            return label_components(mappings)
        roots = _find_local_roots(
            edges.coalesce(num_tasks), edges_per_task, seed=len(mappings)
        )
        if num_tasks == 1:
            final_map = materialize(
                roots.select("node", F.col("root").alias("leader")), "leaders"
            )
            return label_components([*mappings, final_map])
        leaders = roots.groupBy("node").agg(
            F.min_by("root", "lot").alias("leader"),
            F.collect_set("root").alias("roots"),
        )
        leaders = materialize(leaders, "leaders")
        mappings.append(leaders.drop("roots"))
        root_edges = leaders.select(
            F.col("leader").alias("a"), F.explode("roots").alias("b")
        )
        edges = root_edges.filter(F.col("a") != F.col("b")).distinct()
