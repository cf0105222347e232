"""Exact substring deduplication across documents, using a distributed suffix array.

A window is a fixed-length byte substring. It is a duplicate if it also occurs in a document with a
smaller id. Identical windows are adjacent in the suffix array, so comparing adjacent prefixes
identifies the first occurrence of each.

Suffix sorting shuffles many times the input size, so text is sorted only when necessary, and only
once. Neither optimization changes the result:

- Each window has an anchor (minimizer): the minimum hash of its shorter, fixed-length substrings.
  Identical windows have the same anchor, so a window whose anchor is unique to one document cannot
  be a duplicate.
- The remaining windows are grouped into passages by content-defined chunking. Among identical
  passages, only those in the earliest document can contain a first occurrence. These are sorted
  only if they still share an anchor with another passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartmill.llm.arrays import (
    build_binary_column,
    unpack_binary_column,
    sliding_uint64_view,
    build_list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    mark_run_starts,
)
from cartmill.llm.parcels import KeyOccurrences, find_shared_keys, truncate_keys
from cartmill.llm.sample_sort import Block, Labels, get_byte_width
from cartmill.llm.scratch import scratch_space
from cartmill.llm.suffix_array import BLOCKS_PER_FILE, sort_suffixes
from cartmill.llm.texts import (
    as_bytes,
    slice_batches,
    deduplicate_by_id,
    select_texts,
    total_bytes,
)
from cartmill.operators.frames import materialize

ANCHOR_FRACTION = 0.64

# On average, one in this many anchors starts a new passage. The maximum length is in windows.
ANCHORS_PER_PASSAGE = 8
MAX_PASSAGE_LENGTH = 4096

BLOCK_BYTES = 3 << 19
_SENT_BYTES = 8 << 20
_CACHED_BYTES = 1 << 15


class Anchors(NamedTuple):
    """Runs of consecutive windows with the same anchor, as offsets into a text buffer."""

    key: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _doubling_steps(span: int, target_span: int) -> Iterator[int]:
    while span < target_span:
        yield min(span, target_span - span)
        span *= 2


def _sliding_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    anchor_length = max(round(length * ANCHOR_FRACTION), 1)
    prefix_length = min(anchor_length, 8)
    hashes = mix64(
        sliding_uint64_view(np.pad(data, (0, 8 - prefix_length)))
        << 8 * (8 - prefix_length)
    )
    for step in _doubling_steps(prefix_length, anchor_length):
        hashes = hashes[:-step] * (0x9E3779B97F4A7C15 + 2 * step) + hashes[step:]
    for step in _doubling_steps(1, length - anchor_length + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def _find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Anchors:
    keys = [np.zeros(0, np.uint64)]
    starts = [np.zeros(0, np.int64)]
    for pos in range(0, len(data) - length + 1, _CACHED_BYTES):
        hashes = _sliding_min_hashes(
            data[pos : pos + _CACHED_BYTES + length - 1], length
        )
        run_starts = mark_run_starts(hashes)
        run_starts[
            offsets[slice(*np.searchsorted(offsets, [pos, pos + len(hashes)]))] - pos
        ] = True
        run_starts = np.flatnonzero(run_starts)
        keys.append(mix64(hashes[run_starts]))
        starts.append(run_starts + pos)
    key = np.concatenate(keys)
    start = np.concatenate(starts)
    row = lengths_to_row_indices(np.diff(np.searchsorted(start, offsets)))
    end = np.minimum(np.append(start, len(data))[1:], offsets[row + 1] - length + 1)
    in_bounds = start < end
    return Anchors(key[in_bounds], row[in_bounds], start[in_bounds], end[in_bounds])


def _find_shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Given (id, text) rows, return the ids with the anchor ``keys`` they share with other ids."""

    def extract_anchor_occurrences(batch: pa.RecordBatch) -> Iterator[KeyOccurrences]:
        for chunk in slice_batches([batch], _SENT_BYTES):
            anchors = _find_anchors(*unpack_binary_column(chunk["text"]), length)
            yield chunk["id"].to_numpy(), anchors.key, anchors.row

    estimated_anchors = int(
        2 * total_bytes(texts) / (length * (1 - ANCHOR_FRACTION) + 2)
    )
    shared_anchors = find_shared_keys(
        texts.toDF("id", "text"), extract_anchor_occurrences, estimated_anchors
    )
    return materialize(shared_anchors.toDF(texts.columns[0], "keys"), "anchors")


def _extract_passages(
    texts: DataFrame, shared_anchors: DataFrame, length: int
) -> DataFrame:
    """Return each document's ``passages``, whose windows begin in [``starts``, ``ends``)."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = unpack_binary_column(batch["text"])
            anchors = _find_anchors(data, offsets, length)
            row_indices = (
                pc.list_parent_indices(batch["keys"]).to_numpy().astype(np.int64)
            )
            shared_keys = pa.array(
                (row_indices << 32) + batch["keys"].flatten().to_numpy()
            )
            is_shared = pc.is_in(
                (anchors.row << 32) + truncate_keys(anchors.key), shared_keys
            )
            key, row, start, end = (column[np.asarray(is_shared)] for column in anchors)

            is_start = mark_run_starts(row) | (start != np.roll(end, 1))
            is_start |= mark_run_starts(key) & (key % ANCHORS_PER_PASSAGE == 0)
            row, start, end = row[is_start], start[is_start], end[np.roll(is_start, -1)]
            chunk_counts = -((start - end) // MAX_PASSAGE_LENGTH)
            row, start, end = (
                np.repeat(column, chunk_counts) for column in (row, start, end)
            )
            start += concat_ranges(0, chunk_counts) * MAX_PASSAGE_LENGTH
            end = np.minimum(end, start + MAX_PASSAGE_LENGTH)

            sizes = end - start + length - 1
            list_offsets = np.searchsorted(row, np.arange(len(offsets)))
            passages = build_binary_column(
                data[concat_ranges(start, sizes)], lengths_to_offsets(sizes)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "starts": build_list_column(start - offsets[row], list_offsets),
                    "ends": build_list_column(end - offsets[row], list_offsets),
                    "passages": build_list_column(passages, list_offsets),
                }
            )

    schema = "doc_id long, starts array<long>, ends array<long>, passages array<binary>"
    return (
        deduplicate_by_id(texts)
        .join(shared_anchors, "doc_id")
        .mapInArrow(split_into_passages, schema)
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return one row per passage not found in an earlier document, with a unique ``passage`` id."""
    # Each task applies the rank limit before the shuffle, so duplicates cannot cause skew.
    return (
        passages.select("doc_id", F.inline(F.arrays_zip("starts", "passages")))
        .toDF("doc_id", "start", "text")
        .withColumn("rank", F.rank().over(Window.partitionBy("text").orderBy("doc_id")))
        .filter(F.col("rank") == 1)
        .select(
            F.monotonically_increasing_id().alias("passage"), "text", "doc_id", "start"
        )
    )


def _build_blocks(passages: DataFrame) -> DataFrame:
    """Pack passages into blocks with their document ids (``owners``) and offsets (``starts``)."""

    def pack_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BLOCK_BYTES):
            (data, offsets), list_offsets = unpack_binary_column(
                batch["text"]
            ), np.array([0, len(batch)])
            yield pa.record_batch(
                {
                    "symbols": [data.tobytes()],
                    "lengths": build_list_column(np.diff(offsets), list_offsets),
                    "owners": build_list_column(batch["doc_id"], list_offsets),
                    "starts": build_list_column(batch["start"], list_offsets),
                }
            )

    schema = (
        "symbols binary, lengths array<long>, owners array<long>, starts array<long>"
    )
    return passages.mapInArrow(pack_passages, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _find_first_occurrences(blocks: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for runs of windows in no earlier document."""
    id_bounds = (F.min(F.array_min("owners")), F.max(F.array_max("owners")))
    min_doc_id, max_doc_id = (doc_id or 0 for doc_id in blocks.agg(*id_bounds).first())

    def count_windows(block: Block) -> np.ndarray:
        return block["lengths"].values.to_numpy() - length + 1

    def get_window_labels(block: Block) -> np.ndarray:
        labels = (block["owners"].values.to_numpy() - min_doc_id).view(np.uint64)
        return np.repeat(labels, count_windows(block))

    def extract_first_runs(block: Block, is_first: np.ndarray) -> pa.Table:
        offsets = lengths_to_offsets(count_windows(block))
        is_boundary = np.append(mark_run_starts(is_first), True)
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        bounds = np.column_stack([run_offsets[:-1], run_offsets[1:]])[
            is_first[run_offsets[:-1]] == 1
        ]
        passage_indices = np.searchsorted(offsets, bounds[:, 0], "right") - 1
        bounds += (block["starts"].values.to_numpy() - offsets[:-1])[
            passage_indices, None
        ]
        doc_ids = block["owners"].values.take(passage_indices)
        return pa.table({"doc_id": doc_ids, "start": bounds[:, 0], "end": bounds[:, 1]})

    labels = Labels(get_window_labels, get_byte_width(max_doc_id - min_doc_id + 1))
    sort_results = sort_suffixes(blocks.drop("starts"), length, labels)
    return sort_results.deliver(
        blocks.drop("symbols"), extract_first_runs, "doc_id long, start long, end long"
    )


def _compute_covered_spans(bounds: Column, length: int) -> Column:
    """Return the merged byte spans of windows covered by an odd number of the given runs."""

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def build_spans(rows: pa.Array) -> pa.Array:
        row_indices = pc.list_parent_indices(rows).to_numpy().astype(np.int64)
        start, end = (
            np.sort((row_indices << 33) + rows.flatten().to_numpy()).reshape(-1, 2).T
        )
        start, end = start[start < end], end[start < end] + length - 1
        is_start = start > np.append(-1, end)[:-1]
        start = start[is_start]
        end = end[np.roll(is_start, -1)]
        spans = pa.StructArray.from_arrays(
            [start % (1 << 33), end % (1 << 33)], ["start", "end"]
        )
        return build_list_column(
            spans, np.searchsorted(start >> 33, np.arange(len(rows) + 1))
        )

    return build_spans(bounds)


def find_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Find spans of ``length``-byte substrings that also occur in a document with a smaller id.

    Matches never cross document boundaries, and repeats within a single document are not reported.
    Null and short texts have no repeats. For duplicate ``doc_id`` values, the text that sorts first
    is used. Long texts are not truncated. Rows with a null id and all other columns are ignored.

    Returns:
        ``doc_id`` and its sorted, maximal byte ``spans``, each with a ``start`` and an exclusive
        ``end``. Documents without repeats may be omitted, and empty input yields no rows.
    """
    if length < 1:
        raise ValueError("a repeat must have at least one byte")
    spark = docs.sparkSession
    texts = select_texts(docs)
    with scratch_space(spark) as persist_result:
        with scratch_space(spark) as persist:
            passages = _extract_passages(
                texts, _find_shared_anchors(texts, length), length
            )
            passages = materialize(passages, "passages")
            candidate_runs = persist(passages.drop("passages"), "suspect")
            deduplicated = materialize(_deduplicate_passages(passages), "earliest")
            shared_anchors = _find_shared_anchors(
                deduplicated.select("passage", "text"), length
            )
            end = (F.col("start") + F.octet_length("text") - length + 1).alias("end")
            unique_runs = deduplicated.select("passage", "doc_id", "start", end)
            unique_runs = persist(
                unique_runs.join(shared_anchors, "passage", "left_anti").drop(
                    "passage"
                ),
                "alone",
            )
            blocks = _build_blocks(
                deduplicated.join(shared_anchors, "passage", "left_semi")
            )
            blocks = persist(blocks, "blocks", rows_per_file=BLOCKS_PER_FILE)
        run_bounds = F.flatten(F.collect_list(F.array("start", "end"))).alias("first")
        first_runs = (
            _find_first_occurrences(blocks, length)
            .union(unique_runs)
            .groupBy("doc_id")
            .agg(run_bounds)
        )
        # First occurrences are also candidates, so duplicates are the windows in exactly one run.
        bounds = F.concat("starts", "ends", F.coalesce("first", F.array()))
        joined = candidate_runs.join(first_runs, "doc_id", "left")
        spans = joined.select(
            "doc_id", _compute_covered_spans(bounds, length).alias("spans")
        )
        return persist_result(spans, "spans")


def remove_spans(
    text: Column, spans: Column, *, whole_characters: bool = False
) -> Column:
    """Remove byte spans from text. ``whole_characters`` keeps partly covered UTF-8 characters."""

    def strip_spans(data: bytes, row_spans: list[dict[str, int]] | None) -> bytes:
        segments, pos = [], 0
        for start, end in (span.values() for span in row_spans or ()):
            while whole_characters and start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while (
                whole_characters
                and start < end < len(data)
                and data[end] & 0xC0 == 0x80
            ):
                end -= 1
            segments.append(data[pos:start])
            pos = end
        return b"".join([*segments, data[pos:]])

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_spans, texts.to_pylist(), span_lists.to_pylist()), pa.binary()
        )

    return strip_spans_udf(as_bytes(text), spans)


def remove_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Return each document's :func:`find_repeated_spans` result, ``n_bytes`` and ``kept`` bytes."""
    texts = deduplicate_by_id(select_texts(docs)).join(
        find_repeated_spans(docs, length), "doc_id", "left"
    )
    return texts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        remove_spans(F.col("text"), F.col("spans")).alias("kept"),
    )
