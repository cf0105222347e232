"""Helpers for handling documents as UTF-8 bytes and splitting them into words."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartmill.llm.arrays import (
    build_binary_column,
    unpack_binary_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slices,
)
from cartmill.operators.ordering import top_n_per_group

WHITESPACE = string.whitespace.encode()

# Bytes of text a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 2 << 20


def as_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes, and any extra columns from rows with a non-null id."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), as_bytes("text").alias("text"), *extra_cols
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the one whose text sorts first."""
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    return top_n_per_group(packed, ["doc_id"], ["row.text"], 1).select(
        *(
            name if name == "doc_id" else F.col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def bottom_k_sample(df: DataFrame, k: int) -> list[Row]:
    """Sample the ``k`` rows with the lowest ``lot``, a uniformly distributed long.

    Prefilters to about ``2 * k`` rows, since each task would otherwise send its own bottom ``k``.
    """
    fraction = min((2 * k + 100) / max(df.count(), 1), 1.0)
    return df.filter(F.col("lot") <= (2 * fraction - 1) * 2**63).orderBy("lot").take(k)


def total_bytes(texts: DataFrame, row_overhead: int = 0) -> int:
    return texts.agg(F.sum(F.octet_length("text") + row_overhead)).first()[0] or 0


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(unpack_binary_column(batch["text"])[1], max_bytes):
            yield batch[row_slice]


class Tokens(NamedTuple):
    """Dictionary-encoded token sequences, where ``codes`` index into the ``distinct`` tokens."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> Tokens:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Tokens:
    """Split texts into non-empty words on separator bytes, lowercasing ASCII letters."""
    data, offsets = unpack_binary_column(texts)
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalized != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = build_binary_column(normalized[in_word], lengths_to_offsets(ends - starts))
    return Tokens.of(words, np.searchsorted(starts, offsets))


def split_at(data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray) -> Tokens:
    """Split texts before each flagged byte. Unlike :func:`split_words`, this drops no bytes."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Tokens.of(
        build_binary_column(data, bounds), np.searchsorted(bounds, offsets)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across tasks."""
    data, offsets = unpack_binary_column(words)
    return row_sums(mix64(concat_ranges(1, np.diff(offsets)) << 8 | data), offsets)
