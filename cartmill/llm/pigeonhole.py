"""Partition-based signatures for set similarity joins (Deng et al., 2015).

Sets are grouped into bands by size, and each band hashes tokens into a fixed number of segments.
The Hamming distance between two similar sets has a known upper bound, and each set allocates that
bound plus one probe units across its segments. A segment's first unit finds sets with an identical
subset in that segment, and its second finds sets that differ there by one token. By the pigeonhole
principle, a set missed by every probe exceeds the bound, so no allocation causes false negatives.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cartmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    mark_run_starts,
)
from cartmill.llm.texts import hash_words, split_words

BAND_RATIO = Fraction(3, 2)

# Extra segments as a fraction of the probe units, so a set can skip its most frequent segments.
SPARE_SEGMENTS = Fraction(1, 4)

BITMAP_BITS_PER_DIFFERENCE = 32
MAX_BITMAP_WORDS = 64

# Flattened 64-bit values and the offsets that delimit each set.
ShingleSets = tuple[np.ndarray, np.ndarray]


def shingles_of(text: bytes, words: int) -> set[tuple[bytes, ...]]:
    """Return the lowercased shingles of ``words`` words. A shorter text forms a single shingle."""
    tokens = text.lower().split()
    return set(zip(*(tokens[i:] for i in range(min(words, len(tokens)))), strict=False))


def hash_shingles(texts: pa.Array, words: int) -> ShingleSets:
    """Hash the distinct shingles of each text, as defined by :func:`shingles_of`."""
    distinct_words, codes, offsets = split_words(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - words + 1, word_counts > 0)
    padded = np.insert(
        hash_words(distinct_words)[codes], np.repeat(offsets[1:], words), 0
    )
    hashes = np.zeros(len(padded) - words + 1, np.uint64)
    for i in range(words):
        hashes *= 0x9E3779B97F4A7C15
        hashes += padded[i : i + len(hashes)]
    hashes = mix64(
        hashes[
            concat_ranges(lengths_to_offsets(word_counts + words)[:-1], shingle_counts)
        ]
    )

    dedup_keys = hashes + np.repeat(
        mix64(np.arange(len(shingle_counts))), shingle_counts
    )
    order = np.argsort(dedup_keys)
    duplicate_indices = np.sort(order[~mark_run_starts(dedup_keys[order])])
    offsets = lengths_to_offsets(shingle_counts)
    return np.delete(hashes, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def select(sets: ShingleSets, row_indices: np.ndarray) -> ShingleSets:
    hashes, offsets = sets
    sizes = np.diff(offsets)[row_indices]
    return hashes[concat_ranges(offsets[row_indices], sizes)], lengths_to_offsets(sizes)


def _assign_buckets(
    sets: ShingleSets, bucket_counts: np.ndarray, shift: int
) -> np.ndarray:
    """Bucket each set's tokens by 32 bits of their hash. Bucket indices are global across sets."""
    hashes, sizes = sets[0], np.diff(sets[1])
    local_buckets = (hashes >> shift & 0xFFFFFFFF).view(np.int64) * np.repeat(
        bucket_counts, sizes
    ) >> 32
    return local_buckets + np.repeat(lengths_to_offsets(bucket_counts)[:-1], sizes)


class PartitionScheme:
    """Size bands and segments for a similarity threshold. A pair uses its smaller set's band."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self._slack = (1 - threshold) / threshold
        band_starts = [1]
        while band_starts[-1] < 1 << 31:
            band_starts.append(
                math.ceil(band_starts[-1] * max(BAND_RATIO, 1 / threshold))
            )
        self._largest = np.array(band_starts[1:]) - 1
        units = self.allowance(self._largest, np.arange(len(self._largest))) + 1
        self.segments = np.array(
            [math.ceil(n * (1 + SPARE_SEGMENTS)) + 1 for n in units.tolist()]
        )
        self._words = np.minimum(
            units * BITMAP_BITS_PER_DIFFERENCE // 64 + 1, MAX_BITMAP_WORDS
        )

    def allowance(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance from each set to a similar set in the given band."""
        capped_sizes = np.minimum(sizes, self._largest[bands])
        return capped_sizes * self._slack.numerator // self._slack.denominator

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and bands: each set's own, and the one below if it may match there."""
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_band, max_band = np.searchsorted(self._largest, [min_match_sizes, sizes])
        band_counts = (max_band - min_band + 1) * (sizes > 0)
        return lengths_to_row_indices(band_counts), concat_ranges(min_band, band_counts)

    def _sums(
        self, sets: ShingleSets, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self.segments[bands]
        sums = mix64(concat_ranges((bands + 1) << 32, counts))
        buckets = _assign_buckets(sets, counts, 32)
        np.add.at(sums, buckets, sets[0])
        return sums, buckets

    def subsets(self, sets: ShingleSets, bands: np.ndarray) -> ShingleSets:
        """Return a signature of each set's tokens in each segment of its band."""
        return mix64(self._sums(sets, bands)[0]), lengths_to_offsets(
            self.segments[bands]
        )

    def deletions(
        self, sets: ShingleSets, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's segment, and that segment's signature with the token removed."""
        sums, buckets = self._sums(sets, bands)
        return concat_ranges(0, self.segments[bands])[buckets], mix64(
            sums[buckets] - sets[0]
        )

    def bitmaps(self, sets: ShingleSets, bands: np.ndarray) -> ShingleSets:
        """Build XOR bitmaps, whose Hamming distance is a lower bound on that of the sets."""
        bitmap_words = self._words[bands]
        flip_counts = np.bincount(
            _assign_buckets(sets, 64 * bitmap_words, 0),
            minlength=64 * bitmap_words.sum(),
        )
        return np.packbits(flip_counts % 2 == 1).view(np.int64), lengths_to_offsets(
            bitmap_words
        )


def allocate_units(
    exact_counts: np.ndarray, near_counts: np.ndarray, num_units: int
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 probe units per segment, adding the fewest candidates each time.

    Args:
        exact_counts: the number of candidates that each segment's first unit would find.
        near_counts: the number of additional candidates that its second unit would find.
    """
    selected = np.argsort(
        np.concatenate([exact_counts, np.maximum(exact_counts, near_counts)]),
        kind="stable",
    )[:num_units]
    return np.bincount(selected % len(exact_counts), minlength=len(exact_counts))
