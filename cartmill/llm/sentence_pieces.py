"""Shuffle-free SentencePiece encoding and decoding, using suffix-array matching to encode.

The distinct words of a batch are concatenated and indexed by a suffix array. A binary search for
each piece gives the range of its occurrences. These form the edges of a lattice, which are sorted
by position and relaxed from left to right, vectorized across all words.

For a unigram model, relaxation keeps the edge with the best total score (Viterbi). For a BPE model,
it keeps the one edge that does not merge with the preceding piece: a sequence of pieces is the
byte-pair encoding of its text if and only if every adjacent pair is the encoding of its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartmill.llm.arrays import (
    build_binary_column,
    unpack_binary_column,
    build_list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rank_rows,
    mark_run_starts,
    unpack_list_column,
)
from cartmill.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from cartmill.llm.texts import split_at, slice_batches, select_texts

SLICE_BYTES = 4 << 20
PAIR_CACHE_SIZE = 1 << 21
SMALL_EDGE_COUNT = 32


class Edges(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def _find_occurrences(
    data: np.ndarray, pieces: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of all matches, grouped by piece, and the count per piece."""
    piece_bytes, offsets = unpack_binary_column(pieces)
    lengths = np.diff(offsets)
    text = np.pad(data.astype(np.uint16) + 1, (0, lengths.max() + 1))
    prefixes = [text[depth : depth + len(data)] for depth in range(lengths.max())]
    suffixes = np.append(np.argsort(rank_rows(prefixes)), len(data)).astype(np.int32)

    # Each byte narrows the range of suffixes that start with a piece.
    bounds = np.tile([[0], [len(data)]], len(pieces))
    for depth in range(lengths.max()):
        active = np.flatnonzero((lengths > depth) & (bounds[0] < bounds[1]))
        targets = piece_bytes[offsets[active] + depth] + np.array([[1], [2]])
        low, high = bounds[:, None, active].repeat(2, axis=1)
        while (searching := low < high).any():
            middle = (low + high) // 2
            below = searching & (text[suffixes[middle] + depth] < targets)
            low = np.where(below, middle + 1, low)
            high = np.where(below, high, middle)
        bounds[:, active] = low
    return (
        suffixes[concat_ranges(bounds[0], bounds[1] - bounds[0])],
        bounds[1] - bounds[0],
    )


class Codec:
    """Per-task SentencePiece encoder and decoder."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normalize = SentencePieceProcessor(model_proto=model.source).normalize
        self._pieces = model.surfaces.take(model.matchable)
        self._is_character = pc.utf8_length(self._pieces.cast("string")).to_numpy() == 1
        self._verdicts = np.full(PAIR_CACHE_SIZE, -2)

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> Edges:
        """Build edges for matches within words, plus per-byte fallbacks for unknown characters."""
        start, counts = _find_occurrences(data, self._pieces)
        end = start + np.repeat(
            np.diff(unpack_binary_column(self._pieces)[1]).astype(np.int32), counts
        )
        piece = np.repeat(self._model.matchable.astype(np.int32), counts)
        within_word = (
            end <= np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))[start]
        )
        is_char = np.repeat(self._is_character, counts)
        unknown = np.ones(len(data), bool)
        unknown[concat_ranges(start[is_char], end[is_char] - start[is_char])] = False
        unknown = np.flatnonzero(unknown).astype(np.int32)
        return Edges(
            np.append(start[within_word], unknown),
            np.append(end[within_word], unknown + 1),
            np.append(piece[within_word], self._model.fallback[data[unknown]]),
        )

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check which pairs BPE leaves unmerged, caching recent ``merges.stay_apart`` results."""
        pairs = left.astype(np.int64) << 31 | right
        cached = self._verdicts[mix64(pairs).view(np.int64) & PAIR_CACHE_SIZE - 1]
        misses = np.flatnonzero(cached >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            entries = new_pairs << 1 | self._model.merges.stay_apart(
                *np.divmod(new_pairs, 1 << 31)
            )
            self._verdicts[mix64(new_pairs).view(np.int64) & PAIR_CACHE_SIZE - 1] = (
                entries
            )
            cached[misses] = entries[inverse]
        return cached & 1 == 1

    def _relax(
        self, edges: Edges, counts: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return the piece and start position of the best edge ending at each position.

        ``counts`` holds the number of edges ending at each offset within their segments. Once
        these counts are small, as in one very long word, a scalar loop is faster.
        """
        merges = self._model.merges
        scores = self._model.scores
        best_edges = np.zeros((2, len(is_boundary)), np.int32)
        best_scores = np.full(len(is_boundary), -np.inf)
        last_piece, backpointers = best_edges
        bounds = lengths_to_offsets(
            counts[: np.flatnonzero(counts >= SMALL_EDGE_COUNT).max(initial=-1) + 1]
        )
        for low, high in pairwise(bounds):
            start, end, piece = (column[low:high] for column in edges)
            if merges:
                selected = is_boundary[start]
                selected[~selected] = self._stay_apart(
                    last_piece[start[~selected]], piece[~selected]
                )
            else:
                path_score = (
                    np.where(is_boundary[start], 0, best_scores[start]) + scores[piece]
                )
                np.maximum.at(best_scores, end, path_score)
                selected = np.flatnonzero(path_score == best_scores[end])
                selected = selected[np.argsort(-start[selected])]
            last_piece[end[selected]], backpointers[end[selected]] = (
                piece[selected],
                start[selected],
            )

        is_unmerged = cache(lambda *pair: self._stay_apart(*np.array(pair)[:, None])[0])
        for start, end, piece in zip(
            *(column[bounds[-1] :].data for column in edges), strict=True
        ):
            if merges:
                selected = is_boundary[start] or is_unmerged(last_piece[start], piece)
            else:
                path_score = scores[piece] + (
                    0 if is_boundary[start] else best_scores[start]
                )
                selected = (path_score, -start) > (best_scores[end], -backpointers[end])
                best_scores[end] = max(path_score, best_scores[end])
            if selected:
                last_piece[end], backpointers[end] = piece, start
        return best_edges

    def _segment(self, words: pa.Array) -> pa.Array:
        data, offsets = unpack_binary_column(words)
        edges = self._edges(data, offsets)
        # Every path visits the positions no edge spans, so the segments between are independent.
        max_end = np.zeros(len(data) + 1, np.int32)
        np.maximum.at(max_end, edges.start + 1, edges.end)
        is_boundary = np.maximum.accumulate(max_end) <= np.arange(len(max_end))
        boundaries = np.flatnonzero(is_boundary)
        local_offsets = concat_ranges(0, np.diff(boundaries))
        end_offsets = local_offsets.astype(
            np.min_scalar_type(local_offsets.max(initial=0))
        )[edges.end - 1]
        order = np.argsort(end_offsets, kind="stable")
        last_piece, backpointers = self._relax(
            Edges(*(c[order] for c in edges)), np.bincount(end_offsets), is_boundary
        )

        on_path = np.zeros(len(max_end), bool)
        ends = boundaries[1:]
        while len(ends):
            on_path[ends] = True
            ends = backpointers[ends][~is_boundary[backpointers[ends]]]
        return build_list_column(last_piece[on_path], np.cumsum(on_path)[offsets])

    def encode(self, texts: pa.Array) -> pa.Array:
        marker = WORD_BOUNDARY_MARKER.encode()
        normalized = [
            self._normalize(text).replace(marker, b" ") for text in texts.to_pylist()
        ]
        data, offsets = unpack_binary_column(pa.array(normalized, pa.binary()))
        spaces = (data == ord(" ")) & self._model.splits_words
        words = split_at(data, offsets, spaces & ~np.roll(spaces, 1))
        ids, bounds = unpack_list_column(
            self._segment(words.distinct).take(words.codes)
        )
        bounds = bounds[words.offsets]
        # A model without byte fallback emits a single id for a run of unknown characters.
        redundant = np.flatnonzero((ids == self._model.unknown) & ~mark_run_starts(ids))
        redundant = np.setdiff1d(redundant, bounds)
        return build_list_column(
            np.delete(ids, redundant), bounds - np.searchsorted(redundant, bounds)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, bounds = unpack_list_column(id_lists)
        data, offsets = unpack_binary_column(self._model.surfaces.take(ids))
        texts = build_binary_column(data, offsets[bounds]).to_pylist()
        # The leading space added by encoding is a word boundary marker, never a byte piece.
        first_ids = np.append(ids, -1)[
            np.searchsorted(offsets, offsets[bounds[:-1]], "right") - 1
        ]
        is_regular_piece = ~np.isin(
            first_ids, [self._model.unknown, *self._model.fallback]
        )
        prefixes = (
            b" " * added
            for added in (is_regular_piece & self._model.adds_space).tolist()
        )
        return pa.array(
            map(_decode_utf8, map(bytes.removeprefix, texts, prefixes)), pa.string()
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character (U+FFFD) for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return regex.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and a ``lossless`` flag for every row, including duplicates.

    A null or empty text has no ids. Ties between unigram paths go to the one ending in the longer
    piece. ``lossless`` is true if the ids decode back to the original text. It is false if the
    model's normalisation changes the text, or if the text contains the word boundary marker U+2581.
    Long texts and words are never truncated. Rows with a null id and all other columns are ignored.
    Empty input returns no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in slice_batches(batches, SLICE_BYTES):
            ids = codec.encode(batch["text"])
            lossless = pc.equal(
                codec.decode(ids).cast(batch["text"].type), batch["text"]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    return select_texts(docs).mapInArrow(
        encode, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_ids(model: PieceModel, ids: Column | str = "ids") -> Column:
    """Decode token ids to text. Control ids and null lists decode to an empty string."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Codec(model).decode, batches)

    return decode(ids)
