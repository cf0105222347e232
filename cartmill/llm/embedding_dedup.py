"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

In each hash table, a vector's bucket is given by the signs of its random projections. Vectors in
a bucket are first compared by short bit sketches from additional projections, so only the few
candidates are shuffled with their full embeddings. These are verified by exact cosine similarity.

Large buckets are split into tiles of bounded size. Each tile emits a link count per vector and one
edge to its local component root, so the full set of pairs is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.llm.arrays import build_list_column, mix64
from cartmill.llm.components import find_connected_components, find_local_components
from cartmill.llm.scratch import scratch_space
from cartmill.llm.vectors import (
    cosine_similarity_matrix,
    l2_normalize,
    to_matrix,
    select_vectors,
)
from cartmill.operators.frames import materialize
from cartmill.operators.joins import join_parent

# Target number of vectors per bucket from random collisions.
BUCKET_SIZE = 256
MIN_BITS = 4

SKETCH_BITS = 256

# Allowed Hamming distance between sketches, in standard deviations above the mean at the threshold.
SKETCH_TOLERANCE = 7


class LshHasher(NamedTuple):
    bits: int
    tables: int
    sketch_distance: float
    seed: int

    @classmethod
    def plan(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> LshHasher:
        """Choose enough bits to keep buckets small and enough tables to meet ``miss_rate``."""
        flip_prob = math.acos(threshold) / math.pi
        bits = max(MIN_BITS, (num_vectors // BUCKET_SIZE).bit_length())
        table_miss_prob = 1 - (1 - flip_prob) ** bits
        tables = (
            math.ceil(math.log(miss_rate, table_miss_prob)) if table_miss_prob else 1
        )
        stddev = math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
        return cls(
            bits,
            tables,
            SKETCH_BITS * flip_prob + SKETCH_TOLERANCE * max(stddev, 1),
            seed,
        )

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket in every hash table, and its bit sketch."""
        dimensions = vectors.shape[1]
        rng = np.random.default_rng([self.seed, dimensions])
        planes = rng.standard_normal(
            (dimensions, SKETCH_BITS + self.tables * self.bits)
        )
        signs = l2_normalize(vectors) @ planes > 0
        codes = signs[:, SKETCH_BITS:].reshape(-1, self.tables, self.bits)
        salts = rng.integers(2**62, size=self.tables)
        buckets = mix64(codes @ (1 << np.arange(self.bits)) + salts)
        return buckets.view(np.int64), np.packbits(signs[:, :SKETCH_BITS], axis=1).view(
            np.int64
        )


def _hash_points(points: DataFrame, hasher: LshHasher) -> DataFrame:
    """Replace the ``embedding`` column with its LSH ``buckets`` and ``sketch``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique():
                rows = batch.filter(pc.equal(lengths, length))
                hashes = hasher.apply(to_matrix(rows["embedding"]))
                for name, values in zip(("buckets", "sketch"), hashes, strict=True):
                    offsets = np.arange(len(values) + 1) * values.shape[1]
                    rows = rows.append_column(
                        name, build_list_column(values.ravel(), offsets)
                    )
                yield rows.drop_columns("embedding")

    base_ddl = points.drop("embedding").schema.toDDL()
    return points.mapInArrow(
        hash_batches, f"{base_ddl}, buckets array<long>, sketch array<long>"
    )


def _compare_in_tiles(
    members: DataFrame, tile_size: int, compare: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` tile by tile, covering each pair within a ``bucket`` exactly once.

    ``compare`` receives the tile's rows, the row indices of its left and right sides, and a mask
    of the pairs to evaluate.
    """
    large_buckets = members.groupBy("bucket").count().filter(F.col("count") > tile_size)
    parts = large_buckets.select(
        "bucket", F.ceil(F.col("count") / tile_size).alias("parts")
    )
    joined = join_parent(
        members, materialize(parts, "parts"), "bucket", "left", spread_by="point"
    )
    num_parts = F.coalesce("parts", F.lit(1))
    tiles = (
        joined.withColumn("part", F.pmod(F.xxhash64("point"), num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("parts", "other")
    )

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        part = tile["part"].to_numpy()
        left, right = (np.flatnonzero(part == side.as_py()) for side in key[1:])
        return compare(tile, left, right, (left[:, None] < right) | (key[1] != key[2]))

    return tiles.groupBy("bucket", "low", "high").applyInArrow(compare_tile, schema)


def _find_candidates(points: DataFrame, hasher: LshHasher, tile_size: int) -> DataFrame:
    """Return each ``point`` with the ``tables`` where it shares a bucket with a similar sketch."""

    def compare(
        tile: pa.Table, left: np.ndarray, right: np.ndarray, mask: np.ndarray
    ) -> pa.Table:
        distances = np.zeros(mask.shape, np.uint16)
        for word in to_matrix(tile["sketch"]).view(np.uint64).T:
            distances += np.bitwise_count(word[left, None] ^ word[right])
        is_close = mask & (distances <= hasher.sketch_distance)
        rows = np.union1d(left[is_close.any(axis=1)], right[is_close.any(axis=0)])
        return tile.select(["point", "table"]).take(rows)

    members = points.select(
        "point", "sketch", F.posexplode("buckets").alias("table", "bucket")
    )
    matches = _compare_in_tiles(members, tile_size, compare, "point long, table int")
    return matches.groupBy("point").agg(F.collect_set("table").alias("tables"))


def _verify_candidates(
    candidates: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return each linked ``point`` with its ``links`` count and component ``root``, per tile."""

    def compare(
        tile: pa.Table, left: np.ndarray, right: np.ndarray, mask: np.ndarray
    ) -> pa.Table:
        # Count a pair only in the first hash table where it collides.
        for prior_buckets in to_matrix(tile["buckets"]).T[: tile["table"][0].as_py()]:
            mask &= prior_buckets[left, None] != prior_buckets[right]
        rows, columns = mask.any(axis=1), mask.any(axis=0)
        left = left[rows]
        right = right[columns]
        mask = mask[rows][:, columns]
        vectors = to_matrix(tile["embedding"])
        a, b = np.nonzero(
            mask
            & (cosine_similarity_matrix(vectors[left], vectors[right]) >= threshold)
        )
        a, b = left[a], right[b]
        ids = tile["point"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
            b, copies[a], len(tile)
        )
        roots = ids[find_local_components(len(tile), a, b)]
        result = pa.table(
            {"point": ids, "links": link_counts.astype(np.int64), "root": roots}
        )
        return result.filter(link_counts > 0)

    members = candidates.select("*", F.explode("tables").alias("table")).drop("tables")
    members = members.withColumn("bucket", F.col("buckets")[F.col("table")])
    return _compare_in_tiles(
        members, tile_size, compare, "point long, links long, root long"
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    miss_rate: float = 1e-4,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates by linking vectors with cosine similarity of at least ``threshold``.

    Similarity is computed in double precision, and pairs below the threshold are never linked.
    Identical vectors are always linked. Vectors that are null, empty or zero, or contain a null or
    non-finite element, are never linked, nor are vectors of different dimensions. Rows are
    deduplicated by id. Null ids and extra columns are ignored. Empty input returns no rows.

    Args:
        miss_rate: false negative probability for a pair exactly at the threshold. It holds for
            any input size and drops sharply for more similar pairs.
        tile_size: approximate number of vectors on each side of a task's pairwise comparison.

    Returns:
        One row per vector: ``vec_id``, ``n_links`` to other vectors, ``component_id`` (the smallest
        id in its connected component), and ``kept`` (true if ``vec_id`` equals ``component_id``).
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    with scratch_space(embeddings.sparkSession) as save_result:
        vectors = select_vectors(embeddings)
        join_keys = ["point", "digest"]
        digests = materialize(
            vectors.groupBy("vec_id").agg(F.min("digest").alias("digest")), "ids"
        )
        canonical_ids = (
            digests.dropna().groupBy("digest").agg(F.min("vec_id"), F.count("*"))
        )
        canonical_ids = canonical_ids.toDF("digest", "point", "copies")
        valid = vectors.filter(F.col("digest").isNotNull()).withColumnRenamed(
            "vec_id", "point"
        )
        hasher = LshHasher.plan(digests.count(), threshold, miss_rate, seed)
        points = (
            _hash_points(valid, hasher)
            .join(canonical_ids, join_keys)
            .dropDuplicates(join_keys)
        )
        points = materialize(points, "points")

        candidates = points.drop("sketch").join(
            _find_candidates(points, hasher, tile_size), "point"
        )
        candidates = materialize(
            valid.join(candidates, join_keys).dropDuplicates(join_keys), "suspects"
        )
        matches = materialize(
            _verify_candidates(candidates, threshold, tile_size), "links"
        )
        components = find_connected_components(
            matches.select("point", "root").toDF("a", "b")
        )
        link_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
        assignments = (
            points.join(link_counts, "point", "left")
            .join(components.withColumnRenamed("node", "point"), "point", "left")
            .select(
                "digest",
                (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "point").alias("component_id"),
            )
        )

        assignments = materialize(assignments, "outcomes")
        component_id = F.coalesce("component_id", "vec_id")
        result = join_parent(
            digests, assignments, "digest", "left", spread_by="vec_id"
        ).select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
        return save_result(result, "duplicates")
