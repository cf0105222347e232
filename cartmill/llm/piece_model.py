"""Array-backed SentencePiece model. Pieces are UTF-8, with a space as the word boundary marker."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_BOUNDARY_MARKER = "▁"
NO_MERGE_RANK = np.iinfo(np.int32).max

# Enum values and field numbers from the model file's protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _UNKNOWN_SURFACE = 3, 44
_DUMMY_PREFIX = 3


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = next(i for i in range(offset, len(message)) if message[i] < 0x80) + 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset:end])),
        end,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if (value := {1: 8, 5: 4}.get(tag & 7)) is None:
            value, offset = _read_varint(message, offset)
        if tag & 7:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


class Merges(NamedTuple):
    """The byte-pair encoding (BPE) merges that build each piece from its characters.

    Attributes:
        history: for each piece and step, the next merge's rank and the first and last symbol ids.
        pairs: the mergeable pairs of pieces, sorted, each encoded as a single integer.
        ranks: the merge rank of each pair.
    """

    history: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, vocab: dict[str, int], scores: np.ndarray) -> Merges:
        rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
        rank_by_piece = {
            piece: rank_by_id[piece_id] for piece, piece_id in vocab.items()
        }
        history = np.full(
            (len(scores), max(map(len, vocab)), 3), NO_MERGE_RANK, np.int32
        )
        rank_by_pair = {len(scores) ** 2: NO_MERGE_RANK}
        for piece, piece_id in vocab.items():
            symbols, steps = list(piece), []
            while not steps or steps[-1][0] < NO_MERGE_RANK:
                merge_ranks = [
                    rank_by_piece.get(a + b, NO_MERGE_RANK)
                    for a, b in zip(symbols, symbols[1:], strict=False)
                ]
                steps.append(
                    (
                        min(merge_ranks, default=NO_MERGE_RANK),
                        vocab[symbols[0]],
                        vocab[symbols[-1]],
                    )
                )
                merge_pos = merge_ranks.index(steps[-1][0]) if merge_ranks else 0
                symbols[merge_pos : merge_pos + 2] = [
                    "".join(symbols[merge_pos : merge_pos + 2])
                ]
            history[piece_id] = steps + steps[-1:] * (history.shape[1] - len(steps))
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    rank_by_pair[
                        vocab[piece[:split]] * len(scores) + vocab[piece[split:]]
                    ] = rank_by_piece[piece]
        return cls(history, *np.array(sorted(rank_by_pair.items())).T.copy())

    @property
    def reachable(self) -> np.ndarray:
        """Boolean mask of the pieces whose characters merge back into the piece itself."""
        return self.history[:, -1, 1] == np.arange(len(self.history))

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check if each concatenated pair encodes to the same two pieces, by replaying merges."""
        is_separate = np.ones(len(left), bool)
        active, (left_step, right_step) = np.arange(len(left)), np.zeros(
            (2, len(left)), np.int64
        )
        while len(active):
            left_rank, _, last_symbol = self.history[left[active], left_step].T
            right_rank, first_symbol, _ = self.history[right[active], right_step].T
            pair_keys = last_symbol.astype(np.int64) * len(self.history) + first_symbol
            indices = np.searchsorted(self.pairs, pair_keys)
            boundary_rank = np.where(
                self.pairs[indices] == pair_keys, self.ranks[indices], NO_MERGE_RANK
            )
            # Ties in rank go to the leftmost merge.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_separate[active[is_merged]] = False
            still_active = ~is_merged & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            active = active[still_active]
            left_step = (left_step + (left_rank <= right_rank))[still_active]
            right_step = (right_step + (left_rank > right_rank))[still_active]
        return is_separate


class PieceModel(NamedTuple):
    """The SentencePiece model data needed for encoding and decoding.

    Attributes:
        source: the serialised model, used by the ``sentencepiece`` library for normalisation.
        surfaces: the bytes that each id decodes to.
        matchable: the ids of the pieces that may be matched in text.
        fallback: the fallback id for each byte of an out-of-vocabulary character.
        merges: the BPE merges, or None for a unigram model.
    """

    source: bytes
    surfaces: pa.Array
    scores: np.ndarray
    matchable: np.ndarray
    fallback: np.ndarray
    unknown: int
    adds_space: bool
    splits_words: bool
    merges: Merges | None

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        """Load a unigram or BPE model from a local file. Executors do not need access to it."""
        source = Path(model_file).read_bytes()
        messages = [
            (field_number, dict(_fields(payload)))
            for field_number, payload in _fields(source)
            if field_number <= 3
        ]
        pieces = [
            message for field_number, message in messages if field_number == _PIECE
        ]
        spec = {
            (n, key): value
            for n, message in messages
            if n != _PIECE
            for key, value in message.items()
        }
        piece_types = [piece.get(_TYPE, _NORMAL) for piece in pieces]
        model_type = spec.get((_TRAINER, _MODEL_TYPE), _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "the model must be unigram or BPE, without user-defined pieces"
            )

        unk_id = piece_types.index(_UNKNOWN)
        surfaces = [b""] * len(pieces)
        vocab = {}
        fallback = np.full(256, unk_id, np.int32)
        surfaces[unk_id] = spec.get((_TRAINER, _UNKNOWN_SURFACE), " ⁇ ".encode())
        for piece_id, (piece, piece_type) in enumerate(
            zip(pieces, piece_types, strict=True)
        ):
            text = piece[_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
            if piece_type == _NORMAL:
                surfaces[piece_id], vocab[text] = text.encode(), piece_id
            elif piece_type == _BYTE:
                surfaces[piece_id] = bytes.fromhex(text[3:5])
                fallback[surfaces[piece_id][0]] = piece_id
        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        merges = Merges.of(vocab, scores) if model_type == _BPE else None
        return cls(
            source=source,
            surfaces=pa.array(surfaces, pa.binary()),
            scores=scores,
            matchable=(
                np.flatnonzero(merges.reachable)
                if merges
                else np.array([*vocab.values()])
            ),
            fallback=fallback,
            unknown=unk_id,
            adds_space=bool(spec.get((_NORMALIZER, _DUMMY_PREFIX), True)),
            splits_words=not any(" " in piece.lstrip(" ") for piece in vocab),
            merges=merges,
        )
