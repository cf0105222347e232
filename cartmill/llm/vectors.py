"""Embedding validation, normalization and cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.llm.arrays import unpack_list_column


def select_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and a 128-bit ``digest`` for rows with a non-null id.

    The digest is null for invalid vectors: those that are null, empty or all zeros, or contain a
    null or non-finite component. Operators resolve duplicate ids by keeping the smallest digest.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    hashes = (F.hex(F.xxhash64(F.lit(salt), "embedding")) for salt in range(2))
    digest = F.when(is_valid, F.concat_ws("-", *hashes)).alias("digest")
    rows_with_id = embeddings.filter(F.col("vec_id").isNotNull())
    return rows_with_id.select(F.col("vec_id").cast("long"), "embedding", digest)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    return unpack_list_column(column)[0].reshape(len(column), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact and prevents overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / _l2_norms(vectors)[..., None]


def cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity. Identical pairs produce identical results."""
    left, right = _rescale(left), _rescale(right)
    return (left * right).sum(axis=-1) / (_l2_norms(left) * _l2_norms(right))


def cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of every row in ``left`` with every row in ``right``."""
    left, right = _rescale(left), _rescale(right)
    return (left @ right.T) / np.outer(_l2_norms(left), _l2_norms(right))
