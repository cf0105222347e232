"""Shuffle billions of small records by batching them into binary messages.

Each Spark row adds about 30 bytes and a microsecond of overhead. To amortise it, the records that a
task sends to one ``target`` are packed into a single row (a message), and Spark groups the messages
by target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartmill.llm.arrays import (
    build_binary_column,
    unpack_binary_column,
    build_list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    mark_run_starts,
)

MESSAGE_SCHEMA = "target long, content binary"
KEYS_PER_TASK = 1 << 20

_OCCURRENCE_DTYPE = np.dtype([("key", "<i4"), ("id", "<i8")])
_ROW_BITS = 14

# The ids of at most 2 ** 14 rows, uniformly distributed 64-bit keys, and each key's row index.
KeyOccurrences = tuple[np.ndarray, np.ndarray, np.ndarray]


def parcels(targets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack each run of consecutive records with the same target into one message."""
    run_starts = mark_run_starts(targets)
    record_bytes = records.itemsize * math.prod(records.shape[1:])
    content = build_binary_column(
        records, lengths_to_offsets(run_lengths(run_starts)) * record_bytes
    )
    return pa.record_batch(
        {"target": targets[run_starts].astype(np.int64), "content": content}
    )


def truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate keys to the 32-bit form returned by :func:`find_shared_keys`."""
    return (keys >> _ROW_BITS).astype(np.int32)


def find_shared_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterator[KeyOccurrences]],
    estimated_key_count: int,
) -> DataFrame:
    """Return each ``id`` that shares keys with another, and those ``keys`` truncated to 32 bits.

    There are no false negatives, and the false positive rate is about 1 in 4000. Hot keys cannot
    cause skew: each batch sends at most three occurrences of a key to that key's target. The
    remaining occurrences are sent together, so they match each other on any target.

    Args:
        df: input rows, with an ``id`` column.
        estimated_key_count: the approximate total number of keys.
    """
    sc = df.sparkSession.sparkContext
    num_targets = max(
        math.ceil(estimated_key_count / KEYS_PER_TASK), sc.defaultParallelism
    )

    def assign_targets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * num_targets >> 32

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys, row_indices in (
            chunk for batch in batches for chunk in extract_keys(batch)
        ):
            keys = np.sort(
                keys >> _ROW_BITS << _ROW_BITS | row_indices.astype(np.uint64)
            )
            keys = keys[mark_run_starts(keys)]
            occurrences = np.empty(len(keys), _OCCURRENCE_DTYPE)
            occurrences["key"], occurrences["id"] = (
                truncate_keys(keys),
                ids[keys % (1 << _ROW_BITS)],
            )
            counts = run_lengths(mark_run_starts(keys >> _ROW_BITS))
            overflow = concat_ranges(
                lengths_to_offsets(counts)[:-1][counts > 3] + 2, counts[counts > 3] - 2
            )
            yield parcels(
                assign_targets(np.delete(keys, overflow)),
                np.delete(occurrences, overflow),
            )
            yield parcels(
                assign_targets(mix64(ids[:1])).repeat(len(overflow)),
                occurrences[overflow],
            )

    def filter_shared_keys(messages: pa.Table) -> pa.Table:
        occurrences = unpack_binary_column(messages["content"])[0].view(
            _OCCURRENCE_DTYPE
        )
        order = np.argsort(occurrences["key"])
        run_starts = mark_run_starts(occurrences["key"][order])
        shared = occurrences.take(order[~(run_starts & np.roll(run_starts, -1))])
        hashes = mix64(shared["id"])
        order = np.argsort(hashes)
        return pa.table(parcels(assign_targets(hashes[order]), shared.take(order)))

    def group_keys_by_id(messages: pa.Table) -> pa.Table:
        occurrences = unpack_binary_column(messages["content"])[0].view(
            _OCCURRENCE_DTYPE
        )
        occurrences = occurrences.take(np.argsort(occurrences["id"]))
        run_starts = mark_run_starts(occurrences["id"])
        keys = build_list_column(
            occurrences["key"].copy(), lengths_to_offsets(run_lengths(run_starts))
        )
        return pa.table({"id": occurrences["id"][run_starts], "keys": keys})

    # Sort for determinism: a retried task must form the same batches and emit the same messages.
    return (
        df.sortWithinPartitions("id")
        .mapInArrow(emit_occurrences, MESSAGE_SCHEMA)
        .groupBy("target")
        .applyInArrow(filter_shared_keys, MESSAGE_SCHEMA)
        .groupBy("target")
        .applyInArrow(group_keys_by_id, "id long, keys array<int>")
    )
