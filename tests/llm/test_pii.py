"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartmill.llm.boosting import (
    fit_forest,
    fit_platt_scaling,
    find_precision_threshold,
)
from cartmill.llm.pii import find_pii, redact_text, train_detector
from cartmill.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.results import rows_of

FRAGMENTS = [
    *"a.@_+- ()é0",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "4111 1111",
    "0000",
    "+49 30",
]


def is_card(match):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", match))]
    luhn_sum = sum(
        d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
    (r"[0-9]([ -]?[0-9])+", is_card),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= sum(map(str.isdigit, match)) <= 15),
]


@pytest.fixture(scope="module")
def detector(spark):
    rng = random.Random(18)
    return train_detector(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 1000)]))
    )


def test_forest_learns_interaction_and_calibration_recovers_true_odds():
    rng = np.random.default_rng(19)
    features = rng.integers(10, size=(3000, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    forest = fit_forest(features[:2000], labels[:2000], trees=10, depth=3)
    assert np.array_equal(forest.margins(features[2000:]) > 0, labels[2000:])

    margins = rng.normal(0, 4, 50_000)
    labels = rng.logistic(size=len(margins)) < 0.5 * margins - 1
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)
    assert find_precision_threshold(
        np.array([0.9, 0.705]), np.array([1, 0]), 0.9
    ) == pytest.approx(0.71)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_rules(detector, text):
    expected = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span for span, is_base in detector.find(pa.array([text]))[0] if is_base
    ] == sorted(expected)


def test_accuracy_on_unseen_examples(detector):
    texts, ground_truth = zip(
        *generate_synthetic_examples([generate_text(random.Random(20), 500)], 2000, 21),
        strict=True,
    )

    def get_covered_positions(spans):
        return {pos for start, _, end in spans for pos in range(start, end)}

    def is_correct(detections, true_spans):
        expected = [*true_spans, *(span for span, is_base in detections if is_base)]
        return get_covered_positions(
            span for span, _ in detections
        ) == get_covered_positions(expected)

    assert (
        np.mean([*map(is_correct, detector.find(pa.array(texts)), ground_truth)]) > 0.99
    )


def test_redaction(spark, detector):
    non_pii_text = (
        "On 2021-03-14 order 5550123456 cost 12345.67, see ISBN 978-3-161-48410-0."
    )
    cases = {
        "🙂 a.b@example.com, 192.0.2.7 and +1 (202) 555-0143.": "🙂 [EMAIL], [IP] and [PHONE].",
        "write to jo.doe [at] example [dot] org today": "write to [EMAIL] today",
        "ask müller@example.de": "ask [EMAIL]",
        "call 5550123456 or (202) 555-0143": "call [PHONE] or [PHONE]",
        "card 4111 1111 1111 1112 expired": "card [CARD] expired",
        "SSN 219-09-9999 at DE89 3704 0044 0532 0130 00": "SSN [SSN] at [IBAN]",
        non_pii_text: non_pii_text,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    result = documents(spark, enumerate(cases)).select("doc_id", redact_text(detector))
    assert rows_of(result) == list(enumerate(cases.values()))


def test_handles_long_texts_and_edge_case_rows(spark, detector):
    long_text = " ".join(
        ["a" * 200_000, "1" * 200_000, "+1" + " " * 100_000, "x@example.com"]
    )
    rows = [(1, long_text), (2, None), (2, None), (None, "x@example.com")]
    email_span = {
        "kind": "email",
        "start": len(long_text) - 13,
        "end": len(long_text),
        "base": True,
    }
    result = rows_of(find_pii(documents(spark, rows), detector))
    assert result == [(1, [email_span]), (2, []), (2, [])]
    assert find_pii(documents(spark, []), detector).isEmpty()
