"""A text classifier that runs a recurrent network over sliding windows of words.

Each word is encoded by three feature channels: the word itself, and its character n-grams of two
lengths, which generalize to out-of-vocabulary spellings. Each channel outputs the mean of its
features' learned embeddings and the maximum of their evidence scores. Evidence measures how
confidently a feature is associated with positive texts.

Labels apply to whole texts, and a text's score is the maximum over its windows. Training therefore
backpropagates only through the highest-scoring window of each text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartmill.llm.arrays import (
    unpack_binary_column,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    mark_run_starts,
    slices,
)
from cartmill.llm.recurrent import RecurrentNetwork, make_adam_optimizer, sigmoid
from cartmill.llm.texts import SLICE_BYTES, WHITESPACE, Tokens, hash_words, split_words

SEPARATORS = WHITESPACE + string.punctuation.encode()
GRAM_BYTES = (4, 6)
WINDOW, STRIDE = 32, 24
VECTOR, HIDDEN = 4, 16
WINDOW_BATCH_SIZE = 512

# Features below this count map to row 0 of their channel, which stays zero.
MIN_COUNT = 3

FOLDS = 8
TEXTS_PER_STEP = 24
NETWORK_RATE, VECTOR_RATE = 0.03, 0.5

# Fraction of words masked as unknown in training, forcing the model to use character n-grams.
WORD_DROPOUT = 0.15

# Input noise keeps the decision boundary away from negative windows, of which long texts have many.
NOISE = 0.4

# One channel's features for a list of words, as (flat values, per-word offsets).
Features = tuple[np.ndarray, np.ndarray]


def _extract_features(words: pa.Array) -> list[Features]:
    data, offsets = unpack_binary_column(words)
    padded = np.pad(np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" ")), (0, 7))
    lengths = np.diff(offsets) + 2
    channels = [(hash_words(words), np.arange(len(words) + 1))]
    for size in GRAM_BYTES:
        counts = np.maximum(lengths - size + 1, 1)
        ngrams = sliding_uint64_view(padded)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        ]
        ngrams &= np.repeat(256 ** np.minimum(lengths, size) - 1, counts).view(
            np.uint64
        )
        channels.append((ngrams, lengths_to_offsets(counts)))
    return channels


def _gather_word_features(features: Features, words: np.ndarray) -> Features:
    values, offsets = features
    counts = offsets[words + 1] - offsets[words]
    return values[concat_ranges(offsets[words], counts)], lengths_to_offsets(counts)


def _build_windows(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes of all windows, padded with -1, and each text's window offsets."""
    last_starts = np.maximum(np.diff(offsets) - WINDOW, 0)
    counts = -(-last_starts // STRIDE) + 1
    text_ids = lengths_to_row_indices(counts)
    starts = offsets[text_ids] + np.minimum(
        concat_ranges(0, counts) * STRIDE, last_starts[text_ids]
    )
    positions = starts[:, None] + np.arange(WINDOW)
    positions[positions >= offsets[text_ids + 1, None]] = -1
    return np.append(codes, -1)[positions], lengths_to_offsets(counts)


class Channel(NamedTuple):
    known: pa.Array
    vectors: np.ndarray
    evidence: np.ndarray

    def rows_of(self, features: Features) -> Features:
        indices = pc.index_in(features[0], self.known).fill_null(-1).to_numpy()
        return indices + 1, features[1]


class WindowModel(NamedTuple):
    channels: Sequence[Channel]
    network: RecurrentNetwork

    def _inputs(self, features: Sequence[Features]) -> np.ndarray:
        """Build the input matrix, with one row per word and a final padding row."""
        columns = []
        for channel, (rows, offsets) in zip(self.channels, features, strict=True):
            sums = np.add.reduceat(channel.vectors.take(rows, axis=0), offsets[:-1])
            columns.append(sums / np.diff(offsets).astype(np.float32)[:, None])
            columns.append(np.maximum.reduceat(channel.evidence[rows], offsets[:-1]))
        inputs = np.pad(np.column_stack(columns), (0, 1))
        inputs[:, -1] = 1
        return inputs

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows, range(WINDOW_BATCH_SIZE, len(windows), WINDOW_BATCH_SIZE)
        )
        return np.concatenate(
            [self.network.logits(inputs.take(batch.T, axis=0)) for batch in batches]
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 for a text without words."""
        scores = np.zeros(len(texts))
        for batch in slices(unpack_binary_column(texts)[1], 2 * SLICE_BYTES):
            words, codes, offsets = split_words(texts[batch], SEPARATORS)
            inputs = self._inputs(
                [*map(Channel.rows_of, self.channels, _extract_features(words))]
            )
            windows, window_offsets = _build_windows(codes, offsets)
            max_logits = np.maximum.reduceat(
                self._logits(inputs, windows), window_offsets[:-1]
            )
            scores[batch] = sigmoid(max_logits.astype(np.float64)) * (
                np.diff(offsets) > 0
            )
        return scores

    def _learn_vectors(
        self, features: Sequence[Features], words: np.ndarray, gradients: np.ndarray
    ) -> None:
        words, gradients = words[words >= 0], gradients[words >= 0]
        for index, channel in enumerate(self.channels):
            rows, offsets = _gather_word_features(features[index], words)
            counts = np.diff(offsets)
            feature_grads = (
                gradients[:, index * (VECTOR + 1) :][:, :VECTOR] / counts[:, None]
            )
            np.subtract.at(
                channel.vectors, rows, np.repeat(feature_grads, counts, axis=0)
            )
            channel.vectors[0] = 0


def _count_features(
    features: Features, vocab_size: int, tokens: Tokens, groups: np.ndarray
) -> np.ndarray:
    """Count feature occurrences by fold and label, counting each word once per text."""
    counts = np.zeros(2 * FOLDS * vocab_size, np.float32)
    num_words = len(tokens.distinct)
    for batch in slices(tokens.offsets, 1 << 18):
        bounds = tokens.offsets[batch.start : batch.stop + 1]
        pairs = np.sort(
            lengths_to_row_indices(np.diff(bounds)) * num_words
            + tokens.codes[bounds[0] : bounds[-1]]
        )
        text_ids, word_ids = np.divmod(pairs[mark_run_starts(pairs)], num_words)
        feature_ids, offsets = _gather_word_features(features, word_ids)
        group_ids = np.repeat(groups[batch][text_ids], np.diff(offsets))
        np.add.at(counts, group_ids * vocab_size + feature_ids, np.float32(1))
    return counts.reshape(FOLDS, 2, vocab_size)


def _compute_evidence(counts: np.ndarray) -> np.ndarray:
    """Score how far the Wilson lower bound of each feature's positive rate exceeds the base rate."""
    negative, positive = counts
    total = negative + positive
    base_rate = positive.sum() / (total.sum() + 1)
    margin = 2 * np.sqrt(positive * negative / np.maximum(total, 1) + 1)
    evidence = (
        4
        * np.maximum((positive + 2 - margin) / (total + 4) - base_rate, 0)
        / (1 - base_rate)
    )
    evidence[0] = 0
    return evidence


def fit_window_model(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int
) -> WindowModel:
    """Train a window model on a binary array of texts with 0/1 labels.

    Training uses out-of-fold evidence to avoid target leakage. The evidence is then as reliable as
    it will be on unseen texts, so the network learns how much weight to give it.
    """
    rng = np.random.default_rng(seed)
    tokens = split_words(texts, SEPARATORS)
    folds = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
    word_counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))

    channels = []
    features = []
    out_of_fold_channels = []
    for keys, offsets in _extract_features(tokens.distinct):
        distinct, codes, _ = Tokens.of(pa.array(keys), offsets)
        occurrences = np.bincount(codes, np.repeat(word_counts, np.diff(offsets)))
        vocab = distinct.filter(occurrences >= MIN_COUNT)
        channel = Channel(
            vocab, np.zeros((len(vocab) + 1, VECTOR), np.float32), np.zeros(0)
        )
        features.append(channel.rows_of((keys, offsets)))
        counts = _count_features(
            features[-1], len(vocab) + 1, tokens, 2 * folds + labels
        )
        total_counts = counts.sum(axis=0)
        channels.append(channel._replace(evidence=_compute_evidence(total_counts)))
        out_of_fold_channels.append(
            [
                channel._replace(evidence=_compute_evidence(total_counts - c))
                for c in counts
            ]
        )

    network = RecurrentNetwork.random(len(channels) * (VECTOR + 1) + 1, HIDDEN, rng)
    optimizer_step = make_adam_optimizer(network)
    for step in range(steps):
        fold = step % min(FOLDS, len(labels))
        model = WindowModel(
            [channel[fold] for channel in out_of_fold_channels], network
        )
        batch = rng.permutation(np.flatnonzero(folds == fold))[:TEXTS_PER_STEP]
        codes, offsets = _gather_word_features((tokens.codes, tokens.offsets), batch)
        words, codes = np.unique(codes, return_inverse=True)
        batch_features = [_gather_word_features(channel, words) for channel in features]
        word_rows, _ = batch_features[0]
        word_rows[rng.random(len(words)) < WORD_DROPOUT] = 0
        inputs = model._inputs(batch_features)
        inputs[:-1, :-1] += NOISE * rng.standard_normal(
            inputs[:-1, :-1].shape, np.float32
        )
        windows, window_offsets = _build_windows(codes, offsets)
        ranked = np.lexsort(
            (
                -model._logits(inputs, windows),
                lengths_to_row_indices(np.diff(window_offsets)),
            )
        )
        top_windows = windows[ranked[window_offsets[:-1]]].T
        targets = labels[batch].astype(np.float32)
        weight_grads, input_grads = network.gradients(inputs[top_windows], targets)
        lr_scale = 1 - step / steps
        optimizer_step(weight_grads, NETWORK_RATE * lr_scale)
        model._learn_vectors(
            batch_features, top_windows, VECTOR_RATE * lr_scale * input_grads
        )
    return WindowModel(channels, network)
