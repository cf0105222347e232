"""The numpy and Arrow idioms that tasks share.

Rows of varying length are held as Arrow holds them: all values in one array, and ``offsets`` such
that row ``i`` runs from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value, the number of its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(len(indexes))
    return indexes


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and every row that differs from the one before it."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_lengths(starts: np.ndarray) -> np.ndarray:
    """The lengths of the runs that :func:`run_starts` has marked."""
    return np.diff(np.flatnonzero(starts), append=len(starts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one, by the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of the little-endian integer that starts at each byte but the last seven."""
    return np.ndarray(
        max(len(data) - 7, 0), "<u8", np.ascontiguousarray(data), strides=(1,)
    )


def rank_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """For each row of non-negative integers, how many rows are lexicographically smaller.

    As many columns as fit are sorted as one 64-bit key, and only rows that tie meet the others.
    """
    ranks = np.zeros(len(columns[0]), np.int64)
    tied, waiting = None, list(columns)
    while waiting and (tied is None or len(tied)):
        rows = slice(None) if tied is None else tied
        keys = ranks[rows].astype(np.uint64)
        free = start_free = 64 - int(keys.max(initial=0)).bit_length()
        while waiting:
            column = waiting[0][rows]
            bits = int(column.max(initial=0)).bit_length()
            if bits > start_free:
                waiting[:1] = [
                    waiting[0] >> start_free,
                    waiting[0] & ((1 << start_free) - 1),
                ]
                continue
            if bits > free:
                break
            keys <<= bits
            keys |= column.astype(np.uint64, copy=False)
            free -= bits
            del waiting[0]
        order = np.argsort(keys)
        starts = mark_run_starts(keys[order])
        smaller = _run_start_indices(starts)
        if tied is None:
            ranks[order] = smaller
        else:
            order = tied[order]
            before = ranks[order]
            ranks[order] = (
                before + smaller - _run_start_indices(mark_run_starts(before))
            )
        tied = order[~(starts & np.roll(starts, -1))]
    return ranks


def _run_start_indices(starts: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(starts)) * starts)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    return column


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a binary column without nulls. The bytes are not copied."""
    array = to_contiguous_array(column)
    if len(array) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = array.buffers()
    kind = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    offsets = np.frombuffer(bounds, kind, array.offset + len(array) + 1)[array.offset :]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values, offsets.astype(np.int64) - offsets[0]


def unpack_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of lists of numbers. A null list counts as empty."""
    array = to_contiguous_array(column)
    lengths = array.value_lengths().fill_null(0).to_numpy()
    return array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    bounds = pa.array(offsets, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(data).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, content])


def build_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices(
    offsets: np.ndarray, most_values: int, most_rows: int = 1 << 14
) -> Iterator[slice]:
    """Cuts rows into slices of bounded size. A row that is longer gets a slice of its own."""
    start = 0
    while start < len(offsets) - 1:
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + most_values, "right")) - 1
        )
        end = min(max(fitting, start + 1), start + most_rows)
        yield slice(start, end)
        start = end
