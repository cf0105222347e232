"""Detect and redact PII, using boosted trees to classify candidate spans.

Email addresses, IP addresses, card numbers and international phone numbers in standard formats are
always detected. The model adds obfuscated, local and mistyped variants, social security numbers and
bank accounts, and distinguishes them from dates, amounts and order numbers. Detection is a column
expression that scans the full text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartmill.llm.boosting import (
    BINS,
    Forest,
    fit_forest,
    fit_platt_scaling,
    find_precision_threshold,
)
from cartmill.llm.pii_candidates import (
    BASE_GENERATORS,
    KINDS,
    LOOSE_GENERATORS,
    CandidateGenerator,
    Span,
    extract_features,
)
from cartmill.llm.pii_examples import Example, generate_synthetic_examples
from cartmill.llm.recurrent import sigmoid
from cartmill.llm.texts import bottom_k_sample, select_texts

CANDIDATE_BATCH_SIZE = 1 << 14

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)


def _generate_candidates(
    texts: pa.Array, generators: Sequence[CandidateGenerator]
) -> Iterator[tuple[int, str, Span]]:
    for trigger, find_spans in generators:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, trigger)
        ).to_pylist():
            text = texts[row].as_py()
            yield from ((row, text, span) for span in find_spans(text))


def _build_feature_matrix(candidates: Sequence[tuple[int, str, Span]]) -> np.ndarray:
    return np.minimum(
        [extract_features(text, span) for _, text, span in candidates], BINS - 1
    )


class PiiDetector(NamedTuple):
    forest: Forest
    slope: float
    intercept: float
    thresholds: Sequence[float]

    def _accepted(self, texts: pa.Array) -> Iterator[tuple[int, float, Span]]:
        candidates = _generate_candidates(texts, LOOSE_GENERATORS)
        while batch := list(islice(candidates, CANDIDATE_BATCH_SIZE)):
            margins = self.forest.margins(_build_feature_matrix(batch))
            probs = sigmoid(self.slope * margins + self.intercept)
            for (row, _, span), prob in zip(batch, probs, strict=True):
                if prob >= self.thresholds[span.kind]:
                    yield row, prob, span

    def find(self, texts: pa.Array) -> list[list[tuple[Span, bool]]]:
        """Return the sorted ``(span, is_base)`` pairs for each text.

        Accepted candidates are added by descending probability, skipping any already fully covered.
        """
        spans_by_row: list[list[tuple[Span, bool]]] = [[] for _ in range(len(texts))]
        ranked = [
            (row, -np.inf, span)
            for row, _, span in _generate_candidates(texts, BASE_GENERATORS)
        ]
        ranked += [(row, -prob, span) for row, prob, span in self._accepted(texts)]
        covered: set[int] = set()
        for row, rank, span in sorted(ranked):
            covered = covered if spans_by_row[row] else set()
            if (is_base := rank == -np.inf) or not covered.issuperset(
                range(span.start, span.end)
            ):
                covered.update(range(span.start, span.end))
                spans_by_row[row].append((span, bool(is_base)))
        return [sorted(spans) for spans in spans_by_row]


def fit_detector(examples: Iterable[Example], precision: float = 0.97) -> PiiDetector:
    """Fit the trees on three quarters of the examples, and calibrate on the rest.

    Args:
        examples: texts with all their ground-truth spans. Only exact matches are labelled positive.
        precision: the precision that each PII kind's threshold must reach on the holdout set.
    """
    texts, true_spans = zip(*examples, strict=True)
    candidates = list(_generate_candidates(pa.array(texts), LOOSE_GENERATORS))
    features = _build_feature_matrix(candidates)
    rows, kinds, labels = np.array(
        [(r, s.kind, s in true_spans[r]) for r, _, s in candidates]
    ).T
    held_out = rows % 4 == 0
    forest = fit_forest(features[~held_out], labels[~held_out])
    margins, kinds, labels = (
        forest.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    kind_masks = (kinds == kind for kind in range(len(KINDS)))
    thresholds = [
        find_precision_threshold(probs[mask], labels[mask], precision)
        for mask in kind_masks
    ]
    return PiiDetector(forest, slope, intercept, thresholds)


def train_detector(
    docs: DataFrame,
    *,
    sample_size: int = 200,
    max_doc_bytes: int = 8192,
    num_examples: int = 10_000,
    seed: int = 0,
) -> PiiDetector:
    """Train a detector on synthetic values inserted into corpus text, or placeholders if empty.

    Args:
        sample_size: the number of documents to sample for context, selected by id hash.
        max_doc_bytes: the maximum size of a sampled document, in bytes.
    """
    short_docs = docs.filter(F.octet_length("text") <= max_doc_bytes)
    sample_key = F.xxhash64("doc_id").alias("lot")
    sample = bottom_k_sample(
        short_docs.select(sample_key, _to_valid_utf8("text")), sample_size
    )
    return fit_detector(
        generate_synthetic_examples(
            [text for _, text in sorted(sample)], num_examples, seed
        )
    )


def _to_valid_utf8(text: Column | str) -> Column:
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def detect_pii_spans(detector: PiiDetector, text: Column | str = "text") -> Column:
    """Return an array of PII spans, each with ``kind``, ``start``, ``end`` and a ``base`` flag.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start and kind, and
    may overlap. Null text produces an empty array.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, base: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [
            [
                (KINDS[span.kind], span.start, span.end, is_base)
                for span, is_base in detections
            ]
            for detections in detector.find(texts)
        ]
        return pa.array(rows, pa.list_(_SPAN_TYPE))

    return spans(_to_valid_utf8(text))


def redact_text(detector: PiiDetector, text: Column | str = "text") -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def replace_spans(
        text: str | None, detections: list[tuple[Span, bool]]
    ) -> str | None:
        parts, offset = [], 0
        for (start, kind, end), _ in detections:
            if start >= offset:
                parts += [text[offset:start], f"[{KINDS[kind].upper()}]"]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]]) if detections else text

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_spans, texts.to_pylist(), detector.find(texts)), pa.string()
        )

    return redact(F.make_valid_utf8(text))


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see :func:`detect_pii_spans`) for each input row.

    Duplicate rows are kept. Long texts are not truncated, and null or empty texts have no spans.
    Ties in probability go to the leftmost candidate. Rows with a null id and all other columns are
    ignored. Empty input returns no rows.
    """
    return select_texts(docs, detect_pii_spans(detector).alias("spans")).drop("text")
