"""Generate labelled examples by inserting synthetic values into text from an unlabelled corpus.

Half are PII in standard or obfuscated formats. The rest are hard negatives that resemble PII.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence

from cartmill.llm.pii_candidates import (
    CARD,
    CONTEXT_KEYWORDS,
    EMAIL,
    IBAN,
    IP,
    PHONE,
    SSN,
    Span,
    iban_remainder,
    passes_luhn,
)

Example = tuple[str, list[Span]]

# Template placeholders: # is a digit, % a digit from 2 to 9, & a number up to 255, ~ a hex digit,
# * a word and ^ a top-level domain. A leading ! marks a format that is ambiguous without a context
# keyword.
FORMATS = {
    EMAIL: (
        "*@*.^",
        "*.*@*.^",
        "*.##@*#.*.^",
        "* @ *.^",
        "*.* [at] * [dot] ^",
        "*(at)*.^",
        "*[at]*[.]^",
        "* at * dot ^",
        "*_* AT * DOT * DOT ^",
        "!*.* at *.^",
    ),
    IP: (
        "&[.]&[.]&[.]&",
        "&.&.&[.]&",
        "2~~~:~~~:~~~~::~~",
        "fe80::~~~~:~~~~:~~~:~~~~",
        "2~~~:~~~~:~~~~:~:~~~~:~~~~:~~~:~~~~",
    ),
    CARD: (
        "%###############",
        "4###############",
        "%### #### #### ####",
        "%###-####-####-####",
        "%###.####.####.####",
        "3### ###### #####",
        "!3##############",
        "!4############",
    ),
    PHONE: (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (%##) %##-####",
        "1-%##-%##-####",
        "+%# %## #######",
        "+%##########",
        "+%# % ## ## ## ##",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%##/#######",
        "00%# %## ######",
        "!%##-####",
        "!%#########",
        "!%## ### ###",
    ),
    SSN: ("%##-##-####", "1##-##-####", "!%## ## ####", "!%########"),
    IBAN: (
        "DE00 #### #### #### #### ##",
        "GB00ABCD##############",
        "ES00 #### #### #### #### ####",
        "FR00#######################",
    ),
}
NEGATIVE_FORMATS = (
    "20##-0%-1#",
    "1#/0%/19##",
    "1#.0%.20##",
    "19##-20##",
    "20##-0%-2# 1#:3#:0#",
    "1#:2#:3#",
    "978-#-###-#####-#",
    "% ### ###",
    "%####.##",
    "#.########",
    "16########",
    "17###########",
    "%#######",
    "& & & & & & &",
    "19## 19## 20## 20##",
    "*::~~~",
    "~~:~~:~~:~~:~~:~~",
    "* at *.^",
    "* at www.*.^",
    "*@%x.png",
    "*@#.#.#",
    "AB##CDEF####GHIJ",
    "~" * 40,
    "~" * 18,
    "*#########~~",
    "!%###############",
    "!%#########",
    "!%########",
    "!###-#######-#######",
)
DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io")
CONTEXT_WORDS = 8

# Fraction of examples with two adjacent values, whose digits can be mistaken for one number.
ADJACENT_VALUE_RATE = 0.3

# A mistyped card number is still PII.
MISTYPED_CARD_RATE = 0.3


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    choices = {
        "#": range(10),
        "%": range(2, 10),
        "&": range(256),
        "~": "0123456789abcdef",
        "*": words,
        "^": DOMAINS,
    }
    return "".join(
        str(rng.choice(choices.get(char, char))) for char in template.lstrip("!")
    )


def _with_checksum(kind: int | None, value: str, rng: random.Random) -> str:
    if kind == IBAN:
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == CARD and rng.random() > MISTYPED_CARD_RATE:
        numbers = (f"{value[:-1]}{check_digit}" for check_digit in range(10))
        return next(
            number for number in numbers if passes_luhn(re.sub(r"\D", "", number))
        )
    return value


def generate_synthetic_examples(
    texts: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[Example]:
    """Yield labelled snippets with numbers and addresses removed and synthetic values inserted."""
    rng = random.Random(seed)
    clean_words = [
        word
        for text in texts
        for word in text.split()
        if not re.search(r"[\d@]|.{25}", word)
    ]
    clean_words = clean_words or ["word"]
    names = [word.lower() for word in clean_words if word.isalpha()] or ["name"]
    for _ in range(num_examples):
        position = rng.randrange(len(clean_words))
        left_context = clean_words[
            max(position - rng.randrange(CONTEXT_WORDS), 0) : position
        ]
        text, spans = "".join(f"{word} " for word in left_context), []
        for _ in range(1 + (rng.random() < ADJACENT_VALUE_RATE)):
            kind = rng.choice(list(FORMATS)) if spans or rng.random() < 0.5 else None
            template = rng.choice(FORMATS.get(kind, NEGATIVE_FORMATS))
            value = _with_checksum(kind, _fill_template(template, names, rng), rng)
            if template.startswith("!") or rng.random() < 0.3:
                keyword = rng.choice(
                    CONTEXT_KEYWORDS[-1 if kind is None else kind].split()
                )
                text += keyword + rng.choice((" ", ": ", " is ", " no. "))
            spans += (
                [] if kind is None else [Span(len(text), kind, len(text) + len(value))]
            )
            text += value + rng.choice((" ", " ", " ", ", ", ". ", "! "))
        yield text + " ".join(
            clean_words[position : position + rng.randrange(CONTEXT_WORDS)]
        ), spans
