"""A distributed sample sort that computes each item's rank without moving the items.

Items are stored in blocks, one per table row, identified by ``block``. Splitters are chosen from a
sample of the keys. Each block sends its distinct keys to the tasks for their ranges and receives
one result per key, so duplicate keys cost one record per block regardless of their frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.llm.arrays import (
    build_binary_column,
    unpack_binary_column,
    sliding_uint64_view,
    lengths_to_offsets,
    rank_rows,
)
from cartmill.llm.parcels import MESSAGE_SCHEMA, parcels
from cartmill.operators.frames import union_all

KEYS_PER_TASK = 1 << 19
SAMPLES_PER_TASK = 16

# Caps the sample size. Beyond this limit, each task handles more keys.
MAX_TASKS = 1 << 19

# Large sorts process key ranges in sequential waves to reduce peak disk usage.
MOST_WAVES = 2
LEAST_WAVE_BYTES = 128 << 20

Block = dict[str, pa.Scalar]
Columns = list[np.ndarray]

_REPLY_SCHEMA = f"{MESSAGE_SCHEMA}, block long, bound long"


def get_byte_width(bound: int) -> int:
    """Return the number of bytes needed to store unsigned integers below ``bound``."""
    return max(math.ceil((bound - 1).bit_length() / 8), 1)


def _fields(padded: np.ndarray, widths: Sequence[int]) -> Iterator[np.ndarray]:
    return (
        padded[:, offset : offset + 8].view("<u8")[:, 0]
        for offset in lengths_to_offsets(widths)[:-1]
    )


def pack_records(columns: Columns, widths: Sequence[int]) -> np.ndarray:
    """Pack unsigned integer columns into fixed-width records with the given byte widths."""
    padded = np.empty((len(columns[0]), sum(widths) + 7), np.uint8)
    for field, column in zip(_fields(padded, widths), columns, strict=True):
        field[:] = column
    return padded[:, :-7].copy()


def unpack_records(records: np.ndarray, widths: Sequence[int]) -> Columns:
    padded = np.empty((records.size // sum(widths), sum(widths) + 7), np.uint8)
    padded[:, :-7] = records.reshape(-1, sum(widths))
    fields = zip(_fields(padded, widths), widths, strict=True)
    return [field & np.uint64(256**width - 1) for field, width in fields]


class SortKeys(NamedTuple):
    """The input blocks and the definition of their sort keys.

    Attributes:
        blocks: the input table, which must be materialized because it is read several times.
        expected: the estimated number of items.
        read: returns a block's first key column, which must be the most significant, and a
            function that returns all key columns for the given item indices.
        widths: the byte width of each key column.
        rank: returns the number of smaller rows for each row of the key columns.
    """

    blocks: DataFrame
    expected: int
    read: Callable[[Block], tuple[np.ndarray, Callable[[np.ndarray], Columns]]]
    widths: Sequence[int]
    rank: Callable[[Columns], np.ndarray] = rank_rows


class Labels(NamedTuple):
    """An unsigned integer label of ``width`` bytes for each item."""

    read: Callable[[Block], np.ndarray]
    width: int


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield {name: batch[name][row] for name in batch.column_names}


def _to_dense_ranks(ranks: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return dense ranks and the number of distinct ranks below each value up to ``bound``."""
    is_present = np.zeros(bound, bool)
    is_present[ranks] = True
    prefix_counts = lengths_to_offsets(is_present)
    return prefix_counts[ranks], prefix_counts


def _min_label_per_key(
    labels: np.ndarray, key_ids: np.ndarray, count: int
) -> np.ndarray:
    min_labels = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_labels, key_ids, labels)
    return min_labels


def _sample_splitters(keys: SortKeys, num_tasks: int) -> Columns:
    read, widths = keys.read, keys.widths
    fraction = min(num_tasks * SAMPLES_PER_TASK / max(keys.expected, 1), 1)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            leading_column, get_columns = read(block)
            rng = np.random.default_rng(block["block"].as_py())
            indices = rng.choice(
                len(leading_column), rng.binomial(len(leading_column), fraction)
            )
            yield parcels(
                np.zeros(len(indices)), pack_records(get_columns(indices), widths)
            )

    sample = unpack_records(
        unpack_binary_column(
            keys.blocks.mapInArrow(sample_keys, MESSAGE_SCHEMA).toArrow()["content"]
        )[0],
        widths,
    )
    splitter_indices = np.argsort(keys.rank(sample))[SAMPLES_PER_TASK::SAMPLES_PER_TASK]
    return [column[splitter_indices] for column in sample]


def _sort_key_range(
    keys: SortKeys, labels: Labels | None, splitters: Columns, low: int, high: int
) -> DataFrame:
    """Sort the keys whose first column is in ``[low, high)`` and return the replies.

    Each block also sends itself a metadata message with a negative target. It contains a bitmap of
    the included items and the index of each item's key among the keys sent.
    """
    read = keys.read
    rank = keys.rank
    num_key_columns = len(keys.widths)
    widths = [*keys.widths, labels.width] if labels else keys.widths
    in_range = (splitters[0] >= low) & (splitters[0] < high)
    splitters = [column[in_range] for column in splitters]

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            leading_column, get_columns = read(block)
            is_included = (leading_column >= low) & (leading_column < high)
            item_indices = np.flatnonzero(is_included)
            pairs = zip(get_columns(item_indices), splitters, strict=True)
            columns = [
                np.append(key_col, splitter_col.astype(key_col.dtype))
                for key_col, splitter_col in pairs
            ]
            ranks = rank(columns)
            key_ids, prefix_counts = _to_dense_ranks(
                ranks[: len(item_indices)], len(ranks)
            )
            unique_indices = np.empty(prefix_counts[-1], np.int64)
            unique_indices[key_ids] = np.arange(len(item_indices))
            payload = [column[unique_indices] for column in columns]
            if labels:
                item_labels = labels.read(block)[item_indices]
                payload.append(
                    _min_label_per_key(item_labels, key_ids, len(unique_indices))
                )
                is_included[item_indices] = has_min_label = (
                    item_labels == payload[-1][key_ids]
                )
                key_ids = key_ids[has_min_label]

            counts = np.diff(
                prefix_counts[ranks[len(item_indices) :]],
                prepend=0,
                append=len(unique_indices),
            )
            block_id = block["block"].as_py()
            bound = len(leading_column)
            metadata = np.append(
                np.packbits(is_included),
                pack_records([key_ids], [get_byte_width(bound)]),
            )
            for messages in (
                parcels(
                    np.repeat(np.arange(len(counts)), counts),
                    pack_records(payload, widths),
                ),
                parcels(np.array([-1 - block_id]), metadata[None]),
            ):
                messages = messages.append_column(
                    "block", pa.repeat(block_id, len(messages))
                )
                yield messages.append_column("bound", pa.repeat(bound, len(messages)))

    def rank_partition(messages: pa.Table) -> pa.Table:
        if messages["target"][0].as_py() < 0:
            return messages
        records, offsets = unpack_binary_column(messages["content"])
        columns = unpack_records(records, widths)
        results, prefix_counts = _to_dense_ranks(
            rank(columns[:num_key_columns]), len(columns[0])
        )
        bound = int(prefix_counts[-1])
        if labels:
            min_labels = _min_label_per_key(columns[-1], results, bound)
            results = columns[-1] == min_labels[results]
            bound = 2
        width = get_byte_width(bound)
        return pa.table(
            {
                "target": messages["target"],
                "content": build_binary_column(
                    pack_records([results], [width]), offsets // sum(widths) * width
                ),
                "block": messages["block"],
                "bound": pa.repeat(bound, len(messages)),
            }
        )

    return (
        keys.blocks.mapInArrow(partition_keys, _REPLY_SCHEMA)
        .groupBy("target")
        .applyInArrow(rank_partition, _REPLY_SCHEMA)
    )


def _read_replies(
    replies: pa.Table, rank_offsets: dict[tuple[int, int], int]
) -> np.ndarray:
    """Decode and concatenate the replies, converting task-local ranks to global ranks."""
    data, offsets = unpack_binary_column(replies["content"])
    tasks = zip(replies["wave"].to_pylist(), replies["target"].to_pylist(), strict=True)
    base_ranks = np.array([rank_offsets.get(task, 0) for task in tasks], np.uint64)
    widths = np.array(
        [get_byte_width(bound) for bound in replies["bound"].to_pylist()], np.int64
    )
    counts = np.diff(offsets) // widths
    widths = np.repeat(widths, counts)
    raw_values = sliding_uint64_view(np.pad(data, (0, 7)))[
        lengths_to_offsets(widths)[:-1]
    ]
    return (raw_values & ((1 << 8 * widths) - 1).view(np.uint64)) + np.repeat(
        base_ranks, counts
    )


class SortResults(NamedTuple):
    """Per-item results, each less than ``bound``, not yet joined back to their blocks."""

    replies: DataFrame
    first_ranks: dict[tuple[int, int], int]
    bound: int

    def deliver(
        self,
        blocks: DataFrame,
        callback: Callable[[Block, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``callback`` to each row of ``blocks`` and the results for its items."""
        rank_offsets = self.first_ranks

        def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            replies = replies.sort_by([("wave", "ascending"), ("target", "ascending")])
            results = np.zeros(replies["bound"][0].as_py(), np.uint64)
            metadata_rows = np.flatnonzero(replies["target"].to_numpy() < 0)
            for metadata_row, end in pairwise([*metadata_rows, len(replies)]):
                content = np.frombuffer(
                    replies["content"][metadata_row].as_buffer(), np.uint8
                )
                bitmap, key_ids = np.split(content, [math.ceil(len(results) / 8)])
                key_ids = unpack_records(key_ids, [get_byte_width(len(results))])[
                    0
                ].view(np.int64)
                key_results = _read_replies(
                    replies[metadata_row + 1 : end], rank_offsets
                )
                results[np.flatnonzero(np.unpackbits(bitmap).view(bool))] = key_results[
                    key_ids
                ]
            return callback(next(_iter_blocks(block.to_batches())), results)

        cogrouped = blocks.groupBy("block").cogroup(self.replies.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def sort_items(
    keys: SortKeys,
    persist: Callable[[DataFrame, str], DataFrame],
    labels: Labels | None = None,
) -> SortResults:
    """Compute the zero-based dense rank of each item's key.

    With ``labels``, the result is instead 1 if the item has the minimum label for its key, and 0
    otherwise. The replies are materialized with ``persist``.
    """
    parallelism = keys.blocks.sparkSession.sparkContext.defaultParallelism
    num_waves = min(
        keys.expected * sum(keys.widths) // LEAST_WAVE_BYTES + 1, MOST_WAVES
    )
    num_tasks = min(
        max(math.ceil(keys.expected / KEYS_PER_TASK), num_waves * parallelism),
        MAX_TASKS,
    )
    splitters = _sample_splitters(keys, num_tasks)
    wave_boundaries = {
        int(part[0])
        for part in np.array_split(splitters[0], num_waves)[1:]
        if len(part)
    }
    replies = union_all(
        persist(
            _sort_key_range(keys, labels, splitters, *key_range), "replies"
        ).withColumn("wave", F.lit(wave))
        for wave, key_range in enumerate(
            pairwise(sorted({0, *wave_boundaries, 256 ** keys.widths[0]}))
        )
    )
    if labels:
        return SortResults(replies, {}, 2)
    key_counts = (
        replies.filter(F.col("target") >= 0)
        .select("wave", "target", "bound")
        .distinct()
    )
    rank_offsets, bound = {}, 0
    for wave, target, num_distinct in sorted(key_counts.collect()):
        rank_offsets[wave, target], bound = bound, bound + num_distinct
    return SortResults(replies, rank_offsets, bound)
