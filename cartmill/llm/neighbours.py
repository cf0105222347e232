"""Approximate nearest neighbour search by cosine similarity, with a robust-pruned graph per shard.

Vectors are hash-partitioned by id, so dense clusters and duplicates are spread across all shards.
Each block of queries searches every shard, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.llm.arrays import (
    build_list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    mark_run_starts,
    unpack_list_column,
)
from cartmill.llm.pruned_graph import BATCH_SIZE, NO_NEIGHBOUR, beam_search, build_graph
from cartmill.llm.scratch import scratch_space
from cartmill.llm.vectors import (
    cosine_similarity,
    l2_normalize,
    to_matrix,
    select_vectors,
)
from cartmill.operators.frames import materialize
from cartmill.operators.ordering import top_n_per_group
from cartmill.session import get_shuffle_partitions

BEAM_WIDTH = 128
HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = select_vectors(embeddings).filter(F.col("digest").isNotNull())
    return vectors.withColumn("dimensions", F.size("embedding"))


def _deduplicate_by_id(vectors: pa.Table) -> pa.Table:
    vectors = vectors.sort_by([("vec_id", "ascending"), ("digest", "ascending")])
    return vectors.filter(mark_run_starts(vectors["vec_id"].to_numpy()))


def build_index(
    embeddings: DataFrame,
    *,
    shard_size: int = 8192,
    degree: int = 32,
    width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Build a graph index of all valid, non-zero vectors. It can be stored like any other table.

    Args:
        shard_size: approximate number of vectors per task. Larger shards make searches cheaper.
        degree: maximum number of links per point after pruning.
        width: beam width used to find candidate links.
        alpha: pruning relaxation factor. A value of 1 keeps the fewest links.

    Returns:
        One row per graph ``point``, with its ``embedding``, the ``vec_ids`` that share it, and its
        ``links``. There is one graph per combination of ``shard`` and ``dimensions``.
    """
    vectors = _filter_valid_vectors(embeddings)
    num_shards = max(math.ceil(embeddings.count() / shard_size), 1)

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = _deduplicate_by_id(shard)
        ids = shard["vec_id"].to_numpy()
        matrix = to_matrix(shard["embedding"])
        _, unique_rows, inverse = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        permutation = np.argsort(mix64(ids[unique_rows]))
        unique_rows, row_to_point = (
            unique_rows[permutation],
            np.argsort(permutation)[inverse.ravel()],
        )
        graph = build_graph(
            l2_normalize(matrix[unique_rows]).astype(np.float32), degree, width, alpha
        )
        ids_by_point = ids[np.argsort(row_to_point, kind="stable")]
        return pa.table(
            {
                **{
                    name: shard[name].take(unique_rows)
                    for name in ("shard", "dimensions", "embedding")
                },
                "point": np.arange(len(unique_rows), dtype=np.int32),
                "vec_ids": build_list_column(
                    ids_by_point, lengths_to_offsets(np.bincount(row_to_point))
                ),
                "links": build_list_column(
                    graph.ravel(), np.arange(len(graph) + 1) * graph.shape[1]
                ),
            }
        )

    schema = (
        f"shard int, dimensions int, embedding {dict(vectors.dtypes)['embedding']}, point int, "
        "vec_ids array<long>, links array<int>"
    )
    # These partitions are small but compute-heavy, so Spark must not coalesce them by size.
    return (
        vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
        )
        .repartition(
            get_shuffle_partitions(embeddings.sparkSession), "shard", "dimensions"
        )
        .groupBy("shard", "dimensions")
        .applyInArrow(build_shard, schema)
    )


def _exhaustive_search(
    points: np.ndarray, _: np.ndarray, targets: np.ndarray, width: int
) -> np.ndarray:
    """Find the nearest points by brute force, with the same interface as :func:`beam_search`."""
    return np.argsort(-targets @ points.T)[:, :width]


def _search_shard(
    shard: pa.Table,
    queries: pa.Table,
    k: int,
    width: int,
    search_fn: Callable[..., np.ndarray],
) -> pa.Table:
    if not len(shard) or not len(queries):
        return HITS_SCHEMA.empty_table()
    shard = shard.sort_by("point")
    vectors = to_matrix(shard["embedding"])
    graph = to_matrix(shard["links"])
    points = l2_normalize(vectors).astype(np.float32)
    ids, id_offsets = unpack_list_column(shard["vec_ids"])
    # Take up to k + 1 ids per point, since one may be the query itself.
    id_counts = np.minimum(np.diff(id_offsets), k + 1)

    hits = []
    for batch in _deduplicate_by_id(queries).to_batches(BATCH_SIZE):
        query_vectors = to_matrix(batch["embedding"])
        neighbours = search_fn(
            points, graph, l2_normalize(query_vectors).astype(np.float32), width
        )
        scores = np.column_stack(
            [
                cosine_similarity(query_vectors, vectors[column])
                for column in neighbours.T
            ]
        )
        hit_counts = np.where(
            neighbours == NO_NEIGHBOUR, 0, id_counts[neighbours]
        ).ravel()
        flat_idx = lengths_to_row_indices(hit_counts)
        query_idx = flat_idx // neighbours.shape[1]
        score = scores.ravel()[flat_idx]
        vec_id = ids[concat_ranges(id_offsets[neighbours.ravel()], hit_counts)]
        query_id = batch["vec_id"].to_numpy()[query_idx]
        order = np.lexsort((vec_id, -score, query_idx))
        order = order[vec_id[order] != query_id[order]]
        top_k = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
        hits.append(
            pa.record_batch(
                [query_id[top_k], vec_id[top_k], score[top_k]], schema=HITS_SCHEMA
            )
        )
    return pa.Table.from_batches(hits)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    width: int = BEAM_WIDTH,
    block_size: int = 65_536,
    exhaustive: bool = False,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours found by beam search, excluding its own id.

    Scores are exact double-precision cosine similarities of the original vectors, with ties broken
    by the smaller id. Queries only match vectors of the same dimension, and invalid or zero query
    vectors return no rows.

    Args:
        index: output of :func:`build_index`. It is read twice, so it should be materialized.
        width: beam width. A wider beam improves recall but takes longer.
        block_size: approximate number of queries per task.
        exhaustive: use brute-force search instead of traversing the graph.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
    """
    num_partitions = get_shuffle_partitions(index.sparkSession)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    num_blocks = max(math.ceil(queries.count() / block_size), 1)
    group_keys = ["shard", "block", "dimensions"]
    shards = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    query_blocks = (
        _filter_valid_vectors(queries)
        .withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard))))
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        search_fn = _exhaustive_search if exhaustive else beam_search
        return _search_shard(shard, block, k, max(width, k + 1), search_fn)

    left, right = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (shards, query_blocks)
    )
    hits = left.cogroup(right).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    nearest = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return nearest.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def compute_recall(
    index: DataFrame, queries: DataFrame, k: int, *, width: int = BEAM_WIDTH
) -> float:
    """Compute recall@k for the given beam width, using exhaustive search as the ground truth."""
    retrieved = search_index(index, queries, k, width=width).select(
        "query_id", "vec_id", "rank"
    )
    ground_truth = search_index(index, queries, k, exhaustive=True).select(
        "query_id", "vec_id"
    )
    is_hit = F.isnotnull("rank").cast("int")
    recall = (
        ground_truth.join(retrieved, ground_truth.columns, "left")
        .agg(F.avg(is_hit))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Build a temporary index and query it with :func:`search_index`.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are excluded.
    Rows are deduplicated by id, and ties are broken by the smaller id. Null ids and extra columns
    are ignored. If either input is empty, the result is empty.
    """
    with scratch_space(embeddings.sparkSession) as save_result:
        index = materialize(build_index(embeddings), "index")
        return save_result(search_index(index, queries, k), "neighbours")
