"""Distributed suffix sorting of many strings using the difference cover modulo 3 (DC3).

This follows Karkkainen, Sanders and Burkhardt (2006), with every sort distributed:

1. Sort the symbol triples at positions not divisible by 3, and replace each with its rank.
2. Recurse on the reduced string to rank the sampled suffixes.
3. Merge in the remaining suffixes. Any two suffixes both reach sampled positions after a shift of
   at most two, so comparing them takes at most two symbols and a rank.

Suffixes are ordered by their first ``depth`` symbols only. This limits the recursion to a few
levels regardless of repeat length, and adjacent suffixes tie if and only if those prefixes are
equal. No hashing is used.

A block stores whole strings as ``symbols`` and ``lengths``. At every level, positions are byte
offsets into the block: level ``k`` uses those whose last ``k`` ternary digits are all nonzero, and
each of its symbols represents ``3 ** k`` bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.llm.arrays import build_list_column, lengths_to_offsets, rank_rows
from cartmill.llm.sample_sort import (
    SortResults,
    Block,
    Columns,
    SortKeys,
    Labels,
    pack_records,
    sort_items,
    unpack_records,
    get_byte_width,
)
from cartmill.llm.scratch import scratch_space
from cartmill.operators.frames import materialize

BLOCKS_PER_FILE = 3

# Prefixes of up to this many symbols are sorted directly, without recursion.
DIRECT_DEPTH = 4


class RecursionLevel(NamedTuple):
    """A DC3 recursion level, with symbols in the range ``[0, alphabet)``.

    If a triple fits in 32 bits, it is packed on read from the previous level (``packed_from``)
    instead of being ranked. Packing preserves order, so no sort is needed.
    """

    number: int
    alphabet: int
    packed_from: RecursionLevel | None = None

    @property
    def stride(self) -> int:
        return 3**self.number

    def positions(self, block: Block, depth: int) -> np.ndarray:
        """Return this level's positions with at least ``depth`` symbols left in their string."""
        lengths = block["lengths"].values.to_numpy()
        tail_lengths = np.minimum(lengths, depth * self.stride - 1)
        run_lengths = np.column_stack([lengths - tail_lengths, tail_lengths]).ravel()
        in_bounds = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
        digits = np.arange(self.stride) // 3 ** np.arange(self.number)[:, None] % 3
        is_sampled = np.tile(digits.all(axis=0), len(in_bounds) // self.stride + 1)
        return np.flatnonzero(in_bounds & is_sampled[: len(in_bounds)])

    def spread(self, block: Block, column: str, depth: int) -> np.ndarray:
        """Scatter a column aligned with :meth:`positions` into an array indexed by position."""
        stored = np.frombuffer(block[column].as_buffer(), np.uint8)
        if self.number == 0:
            return stored
        values = np.zeros(
            block["lengths"].values.sum().as_py(), np.min_scalar_type(self.alphabet)
        )
        values[self.positions(block, depth)] = unpack_records(
            stored, [get_byte_width(self.alphabet)]
        )[0]
        return values

    def symbols(self, block: Block) -> np.ndarray:
        if self.packed_from is None:
            return self.spread(block, "symbols", 1)
        step = self.packed_from.stride
        base = self.packed_from.alphabet
        prev_symbols = self.packed_from.symbols(block).astype(np.uint32)
        return (
            prev_symbols[: -2 * step] * base + prev_symbols[step:-step]
        ) * base + prev_symbols[2 * step :]


def _count(blocks: DataFrame, level: RecursionLevel, depth: int) -> int:
    """Estimate the total number of :meth:`RecursionLevel.positions` across all blocks."""
    num_starts = F.greatest(F.col("length") - (depth * level.stride - 1), F.lit(0))
    total = (
        blocks.select(F.explode("lengths").alias("length"))
        .agg(F.sum(num_starts))
        .first()[0]
    )
    return int((total or 0) * (2 / 3) ** level.number)


def _build_symbol_keys(
    blocks: DataFrame,
    level: RecursionLevel,
    key_length: int,
    start_level: RecursionLevel,
) -> SortKeys:
    """Build a key of ``key_length`` symbols from ``level`` at each position of ``start_level``."""
    depth = key_length * level.stride // start_level.stride

    def read_keys(block: Block) -> tuple[np.ndarray, Callable[[np.ndarray], Columns]]:
        symbols = level.symbols(block)
        positions = start_level.positions(block, depth)

        def get_key_columns(indices: np.ndarray) -> Columns:
            starts = positions[indices]
            return [
                symbols[step * level.stride :][starts] for step in range(key_length)
            ]

        return symbols[positions], get_key_columns

    return SortKeys(
        blocks,
        _count(blocks, start_level, depth),
        read_keys,
        [get_byte_width(level.alphabet)] * key_length,
    )


def _merge_ranks(columns: Columns) -> np.ndarray:
    """Merge the three residue classes, ranking each suffix by the number of smaller suffixes."""
    first, second, residue, near_rank, far_rank, *tail = columns
    sample_ranks = [near_rank, np.where(residue == 0, near_rank, far_rank), far_rank]
    merged_ranks = np.zeros(len(residue), np.int64)
    for shift in range(3):
        # This shift puts two residue classes on sampled positions, where they can be compared.
        rows = np.flatnonzero(residue != -shift % 3)
        key = [*(first, second)[:shift], sample_ranks[shift], *tail[shift:]]
        ranks = rank_rows([column[rows] for column in key])
        # Each residue class is in two such pairs and must count its own suffixes in only one.
        double_counted = np.flatnonzero(residue[rows] == (1 - shift) % 3)
        ranks[double_counted] -= lengths_to_offsets(np.bincount(ranks[double_counted]))[
            ranks[double_counted]
        ]
        merged_ranks[rows] += ranks
    return merged_ranks


def _build_merge_keys(
    blocks: DataFrame, level: RecursionLevel, depth: int, sample_level: RecursionLevel
) -> SortKeys:
    """Build keys from two symbols, the next two sampled suffix ranks, and the trailing symbols."""
    sample_depth = (depth - 2) // 3
    stride = level.stride

    def read_keys(block: Block) -> tuple[np.ndarray, Callable[[np.ndarray], Columns]]:
        symbols = level.symbols(block)
        positions = level.positions(block, depth)

        def get_key_columns(indices: np.ndarray) -> Columns:
            starts = positions[indices]
            ranks = sample_level.spread(block, "sample", sample_depth)
            residue = (starts // stride % 3).astype(np.uint8)
            return [
                *(symbols[step * stride :][starts] for step in range(2)),
                residue,
                ranks[starts + stride * (residue == 0)],
                ranks[starts + stride * (2 - (residue == 1))],
                *(
                    symbols[step * stride :][starts]
                    for step in range(3 * sample_depth, depth)
                ),
            ]

        return symbols[positions], get_key_columns

    symbol_width = get_byte_width(level.alphabet)
    rank_width = get_byte_width(sample_level.alphabet)
    widths = [
        symbol_width,
        symbol_width,
        1,
        rank_width,
        rank_width,
        *[symbol_width] * (depth - 3 * sample_depth),
    ]
    return SortKeys(
        blocks, _count(blocks, level, depth), read_keys, widths, _merge_ranks
    )


def _attach_sort_results(
    blocks: DataFrame, column: str, results: SortResults
) -> DataFrame:
    width = get_byte_width(results.bound)
    schema = f"{blocks.schema.toDDL()}, {column} binary"

    def append_results(block: Block, values: np.ndarray) -> pa.Table:
        passthrough = {
            name: pa.repeat(value, 1)
            for name, value in block.items()
            if name != "lengths"
        }
        lengths = build_list_column(
            block["lengths"].values, np.array([0, len(block["lengths"])])
        )
        return pa.table(
            {
                **passthrough,
                "lengths": lengths,
                column: [pack_records([values], [width]).tobytes()],
            }
        )

    return results.deliver(blocks, append_results, schema)


def _rank_triples(
    blocks: DataFrame, level: RecursionLevel
) -> tuple[DataFrame, RecursionLevel]:
    packed_level = RecursionLevel(level.number + 1, level.alphabet**3, level)
    if packed_level.alphabet <= 1 << 32:
        return blocks, packed_level
    with scratch_space(blocks.sparkSession) as persist_result:
        ranks = sort_items(
            _build_symbol_keys(blocks, level, 3, packed_level), materialize
        )
        ranked = _attach_sort_results(blocks.drop("symbols"), "symbols", ranks)
        ranked = persist_result(ranked, "names", rows_per_file=BLOCKS_PER_FILE)
    return ranked, RecursionLevel(packed_level.number, ranks.bound)


def _build_suffix_keys(
    blocks: DataFrame, level: RecursionLevel, depth: int
) -> SortKeys:
    """Build compact keys that order a level's suffixes by their first ``depth`` symbols."""
    if depth <= DIRECT_DEPTH:
        return _build_symbol_keys(blocks, level, depth, level)
    with scratch_space(blocks.sparkSession) as persist_result:
        with scratch_space(blocks.sparkSession) as persist_ranks:
            reduced = _rank_triples(blocks.select("block", "lengths", "symbols"), level)
            ranks = sort_items(
                _build_suffix_keys(*reduced, (depth - 2) // 3), persist_ranks
            )
        ranked = persist_result(
            _attach_sort_results(blocks, "sample", ranks),
            "ranks",
            rows_per_file=BLOCKS_PER_FILE,
        )
    return _build_merge_keys(
        ranked, level, depth, RecursionLevel(level.number + 1, ranks.bound)
    )


def sort_suffixes(
    blocks: DataFrame, depth: int, labels: Labels | None = None
) -> SortResults:
    """Sort the suffixes of at least ``depth`` bytes and return the :func:`sort_items` results.

    Args:
        blocks: a materialized table with ``block`` (a unique zero-based id), ``symbols`` (the
            concatenated bytes of its strings) and the strings' ``lengths``.
    """
    with scratch_space(blocks.sparkSession) as persist_result:
        return sort_items(
            _build_suffix_keys(blocks, RecursionLevel(0, 256), depth),
            persist_result,
            labels,
        )
