"""Packing tokenised documents into training sequences of one length, with little padding.

Documents are dealt at random into groups of bounded size, and each group is tokenised and packed
on its own by first-fit decreasing. The text is shuffled once, and the much larger ids never.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cartmill.llm.arrays import (
    build_binary_column,
    unpack_binary_column,
    build_list_column,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    slices,
    unpack_list_column,
)
from cartmill.llm.texts import split_at, select_texts, total_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# What a document weighs in its group besides its text, so that empty ones fill groups too.
ROW_BYTES = 64

# The tokenizer needs some hundred times the memory of the text that it is given at once.
TOKENIZER_BYTES = 128 << 10
WORDS_PER_CALL = 256


class TournamentTree:
    """The free room of a row of bins, in which every inner node holds the larger of its two."""

    def __init__(self, bins: int, capacity: int):
        self._leaves = 1 << max(bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def take_first_fit(self, size: int) -> tuple[int, int]:
        """Take room from the leftmost bin that has enough. Returns it, and the room it had."""
        room, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if room[2 * node] >= size else 2 * node + 1
        found = node - self._leaves, room[node]
        room[node] -= size
        while node := node // 2:
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def first_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each item's bin, and its offset in that bin. Items of equal size keep their order."""
    tree = TournamentTree(len(sizes), capacity)
    bins, room = np.empty((2, len(sizes)), np.int64)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bins[item], room[item] = tree.take_first_fit(sizes[item])
    return bins, capacity - room


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether ids spell out the text's bytes and never span the space that follows a word."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(t.content.isascii() and " " not in t.content for t in added)
        and not any(t.lstrip or t.rstrip for t in added)
    )


def _mark_spaces_after_words(data: np.ndarray) -> np.ndarray:
    # Neither printable ASCII nor a two-byte letter can be white space.
    ends_word = (data > 0x20) & (data < 0x7F)
    ends_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return (data == ord(" ")) & np.roll(ends_word, 1)


class Encoder:
    """Gives the ids that a tokenizer gives. Where it can, it asks only once for each word."""

    def __init__(self, definition: str):
        # A task has one core, and each further thread would hold memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._widths = None
        if _splits_at_spaces(self._tokenizer):
            vocabulary = self._tokenizer.get_vocab()
            self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._widths[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, which are valid UTF-8, and the offsets that divide them."""
        data, offsets = unpack_binary_column(texts)
        if self._widths is None:
            return self._encode_each(data, offsets)
        words = split_at(data, offsets, _mark_spaces_after_words(data))
        ids, bounds = unpack_list_column(
            self._encode_words(words.distinct).take(words.codes)
        )
        return ids, bounds[words.offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words go to the tokenizer joined wherever it is sure to split them again."""
        data, offsets = unpack_binary_column(words)
        joined = np.append(_mark_spaces_after_words(data), False)[offsets]
        joined[::WORDS_PER_CALL] = False
        ids, _ = self._encode_each(data, offsets[~joined])
        return build_list_column(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)
        )

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts, rows = build_binary_column(data, offsets).cast(pa.string()), []
        for part in slices(offsets, TOKENIZER_BYTES):
            encoded = self._tokenizer.encode_batch_fast(
                texts[part].to_pylist(), add_special_tokens=False
            )
            rows += [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encoded]
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *rows]), lengths_to_offsets(
            [len(row) for row in rows]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    length: int = 1024,
    end_id: int = 0,
    group_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise the documents and place every id in exactly one sequence of at most ``length``.

    A document is its ids and then ``end_id``. It is cut only if it exceeds a sequence, into full
    sequences and a rest. A null or empty text is the end id alone, a repeated row is packed again,
    and an empty table gives no pieces. Of equally long pieces, the smaller ``doc_id`` goes first.
    Rows without an id and all other columns are ignored.

    Args:
        tokenizer_file: a local JSON file of the ``tokenizers`` library. Executors need not see it.
        group_bytes: the text that is packed together. Each group may waste one sequence.
        seed: decides which documents meet in a group.

    Returns:
        One row per piece: ``doc_id``, its ``start`` and ``length`` among the ``doc_tokens`` of its
        document, its ``sequence_id`` (unique, with gaps) and ``offset`` there, and its ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = select_texts(docs.select("doc_id", F.make_valid_utf8("text").alias("text")))
    groups = max(math.ceil(total_bytes(texts, ROW_BYTES) / group_bytes), 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, offsets = Encoder(definition).encode(group["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        counts = -(-doc_tokens // length)
        doc = lengths_to_row_indices(counts)
        start = concat_ranges(0, counts) * length
        sizes = np.minimum(doc_tokens[doc] - start, length)
        bins, places = first_fit_decreasing(sizes.tolist(), length)
        pieces = {
            "doc_id": group["doc_id"].to_numpy()[doc],
            "start": start,
            "length": sizes,
            "doc_tokens": doc_tokens[doc],
            "sequence_id": bins * groups + group["group"][0].as_py(),
            "offset": places,
            "ids": build_binary_column(
                ids, lengths_to_offsets(sizes) * TOKEN_ID_DTYPE.itemsize
            ),
        }
        yield from pa.table(pieces).to_batches(max_chunksize=1024)

    dealt = texts.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups))
    )
    return dealt.groupBy("group").applyInArrow(pack, PIECES_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, *, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Each ``sequence_id`` with its padded ``ids`` and the ``lengths`` of its pieces, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate(
        F.col("parts.ids"), F.lit(b""), lambda ids, more: F.concat(ids, more)
    )
    padded = F.rpad(
        joined,
        length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id", padded.alias("ids"), F.col("parts.length").alias("lengths")
        )
    )
