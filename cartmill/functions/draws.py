"""Deterministic pseudorandom column expressions.

Each value is derived from a hash of the seed, a label and the row ID. Unlike ``rand()``, it is
unaffected by partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartmill.functions.dates import SECONDS_PER_DAY, timestamp_literal
from cartmill.functions.literals import array_literal

_RESOLUTION = 2**53


@dataclass(frozen=True)
class RandomDraws:
    """Random value generator keyed on ``id_column``. Different labels give independent values."""

    seed: int
    id_column: str

    def below(self, label: str, upper_bound: Column | int) -> Column:
        """Return a random integer in ``[0, upper_bound)``."""
        salt = F.lit(f"{self.seed}/{self.id_column}/{label}")
        return F.pmod(F.xxhash64(F.col(self.id_column), salt), F.lit(upper_bound))

    def between(self, label: str, low: Column | int, high: Column | int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return (self.below(label, high - low + 1) + low).cast("int")

    def one_of(self, label: str, choices: Sequence[str]) -> Column:
        return F.get(
            array_literal(choices, "string"), self.between(label, 0, len(choices) - 1)
        )

    def chance(self, label: str, probability: float) -> Column:
        return self.below(label, _RESOLUTION) < round(probability * _RESOLUTION)

    def moment(self, label: str, end_time: datetime, days: int) -> Column:
        """Return a random whole-second timestamp up to ``days`` days before ``end_time``."""
        offset_seconds = self.between(label, 1, days * SECONDS_PER_DAY)
        return (
            timestamp_literal(end_time) - F.expr("INTERVAL 1 SECOND") * offset_seconds
        )

    def distinct_below(
        self, label: str, upper_bound: int, num_samples: int
    ) -> list[Column]:
        """Sample ``num_samples`` integers from ``[0, upper_bound)`` without replacement.

        Every ordered sample is equally likely. Draw ``i`` is an index into the ``upper_bound - i``
        remaining values (a Lehmer code), decoded by skipping each earlier index in reverse order.
        """
        lehmer_code = [
            self.below(f"{label}/{i}", upper_bound - i) for i in range(num_samples)
        ]
        samples = []
        for i, value in enumerate(lehmer_code):
            for previous_index in reversed(lehmer_code[:i]):
                value = value + (value >= previous_index).cast("long")
            samples.append(value)
        return samples
