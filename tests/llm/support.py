"""Helpers for building small test corpora and embedding tables."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic edge cases: null, empty, whitespace, control and multi-byte characters, and duplicates.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "ÄÖÜ straße İstanbul 漢字かな 🙂🙂 a  b　 c d",
    "nul\x00byte \x1f\x85 tab\tand   spaces  \n\n end ",
    "Same words here",
    "same  WORDS\nhere",
    "Same words here",
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = "group size score ids bucket block point part start item row spans count key".split()


def _make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: dict[str, pa.DataType]
) -> DataFrame:
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))
    return df.repartition(3).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    return _make_dataframe(spark, rows, {"doc_id": pa.int64(), "text": pa.string()})


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    return _make_dataframe(
        spark, rows, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    )


def generate_text(rng: random.Random, words: int) -> str:
    syllables = "ba de fi go hu ka lé mi no pü ra se ti vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}
