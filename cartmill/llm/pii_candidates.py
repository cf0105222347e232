"""Candidate span generation and feature extraction for PII detection.

Strict patterns produce the base spans, which are always accepted. Loose patterns produce many more
candidates, which may overlap. All patterns run in time linear in the text length. Offsets are in
code points, and end offsets are exclusive.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")


class Span(NamedTuple):
    """A text span. Spans sort by start offset, then by kind in the order of ``KINDS``."""

    start: int
    kind: int
    end: int


EMAIL, IP, CARD, PHONE, SSN, IBAN = range(len(KINDS))

_NUMBER = regex.compile(r"[0-9]+")
_WORD = regex.compile(r"\p{L}+")


def _extract_digits(text: str) -> str:
    return "".join(_NUMBER.findall(text))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _has_valid_octets(text: str) -> bool:
    return all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in _NUMBER.findall(text)
    )


def _is_card(text: str) -> bool:
    return 12 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    if ":" not in text:
        return _has_valid_octets(text)
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


_VALIDATORS: dict[int, Callable[[str], bool]] = {
    EMAIL: lambda text: "@" in text,
    IP: _is_ip,
    CARD: _is_card,
    PHONE: lambda text: 9 <= len(_extract_digits(text)) <= 15,
    SSN: lambda text: "001" <= _extract_digits(text)[:3] < "900",
    IBAN: lambda text: iban_remainder(text) == 1,
}


class CandidateGenerator(NamedTuple):
    """Generates candidate spans, only for texts that match the RE2 prefilter ``trigger``."""

    trigger: str
    propose: Callable[[str], Iterator[Span]]


def _make_regex_generator(
    kind: int, trigger: str, pattern: str, *, only_valid: bool = False
) -> CandidateGenerator:
    compiled = regex.compile(pattern)

    def find_spans(text: str) -> Iterator[Span]:
        for match in compiled.finditer(text):
            if not only_valid or _VALIDATORS[kind](match[0]):
                yield Span(match.start(), kind, match.end())

    return CandidateGenerator(trigger, find_spans)


# The lookbehinds only skip start positions where a match is known to fail.
BASE_GENERATORS = (
    _make_regex_generator(
        EMAIL,
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _make_regex_generator(
        IP, r"\d\.\d+\.\d", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", only_valid=True
    ),
    _make_regex_generator(
        CARD, r"(\d[ -]?){12}", r"[0-9](?:[ -]?[0-9])++", only_valid=True
    ),
    _make_regex_generator(PHONE, r"\+\d", r"\+[0-9][ ().0-9-]+[0-9]", only_valid=True),
)

_GROUPED_NUMBER = regex.compile(r"\+?\(?[0-9]++(?:[ ()./-]{1,3}[0-9]++)*+")
_DIGIT_COUNTS_BY_KIND = {CARD: range(13, 20), PHONE: range(7, 16), SSN: range(9, 10)}
_MAX_GROUPS = 6


def _find_digit_group_spans(text: str) -> Iterator[Span]:
    """Yield spans of adjacent digit groups whose digit count fits a card, phone number or SSN."""
    for match in _GROUPED_NUMBER.finditer(text):
        groups = [group.span() for group in _NUMBER.finditer(text, *match.span())]
        for i, (start, _) in enumerate(groups):
            start -= text[max(start - 1, 0) : start] in ("+", "(")
            num_digits = 0
            for group_start, end in groups[i : i + _MAX_GROUPS]:
                num_digits += end - group_start
                kinds = (
                    kind
                    for kind, valid_counts in _DIGIT_COUNTS_BY_KIND.items()
                    if num_digits in valid_counts
                )
                yield from (Span(start, kind, end) for kind in kinds)


_AT = r"(?: ?@ ?| ?[\[(](?:at|AT)[\])] ?| (?:at|AT) )"
_DOT = r"(?:\.|\[\.\]| ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) )"

LOOSE_GENERATORS = (
    _make_regex_generator(
        EMAIL,
        rf"{_AT}[^ .,\n]+{_DOT}[^ .,\n]",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
    ),
    _make_regex_generator(
        IP, r"\d\[\.\]\d", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"
    ),
    _make_regex_generator(
        IP, r":[[:xdigit:]]*:", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b"
    ),
    _make_regex_generator(
        IBAN,
        r"[A-Z]{2}\d\d",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
    ),
    CandidateGenerator(r"(\d[ ()./-]{0,3}){7}", _find_digit_group_spans),
)

# Keywords that precede each PII kind, in KINDS order. The last entry indicates non-PII values.
CONTEXT_KEYWORDS = (
    "email mail write contact reach sent",
    "ip address host client login from",
    "card visa mastercard amex credit debit paid",
    "phone tel telephone call mobile cell fax text",
    "ssn social security taxpayer",
    "iban account bank transfer wire",
    "order invoice tracking isbn version serial ref total timestamp date id sku visit see results",
)
_KEYWORD_SETS = [frozenset(words.split()) for words in CONTEXT_KEYWORDS]
_CONTEXT_CHARS = 32


def _character_class(char: str) -> int:
    return (
        0 if not char.strip() else 3 if char.isdigit() else 2 if char.isalpha() else 1
    )


def extract_features(text: str, span: Span) -> list[int]:
    """Return small integer features that describe the span's format and context."""
    start, kind, end = span
    left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
    value = text[start:end]
    right_context = text[end : end + 3]
    group_sizes = [len(group) for group in _NUMBER.findall(value)] or [0]
    words = _WORD.findall(value.lower()) or [""]
    preceding_words = _WORD.findall(left_context.lower())[-3:]
    return [
        *(kind == other for other in range(len(KINDS))),
        _VALIDATORS[kind](value),
        len(value),
        int(_extract_digits(value)[:1] or 10),
        *(
            sum(group_sizes),
            len(group_sizes),
            group_sizes[0],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ),
        *(len(words), len(words[-1]), words.count("dot")),
        *(value.count(char) for char in " -./:+(["),
        value.count("(") != value.count(")"),
        *map(_character_class, (left_context[-1:], right_context[:1])),
        *(
            len(_extract_digits(context))
            for context in (left_context[-3:], right_context)
        ),
        *(not _KEYWORD_SETS[i].isdisjoint(preceding_words) for i in (kind, -1)),
    ]
