import random

import numpy as np
import pyarrow as pa
import pytest

from cartmill.llm import repeats, sample_sort
from cartmill.llm.repeats import remove_repeated_spans
from cartmill.llm.suffix_array import sort_suffixes
from cartmill.operators.frames import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, mutate_text, generate_text
from tests.support.results import rows_of


def brute_force_dedup(rows, length):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        removed = np.zeros(len(data), bool)
        for pos, window in enumerate(windows):
            removed[pos : pos + length] |= window in seen
        seen.update(windows)
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        spans = [{"start": start, "end": end} for start, end in bounds.tolist()]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~removed].tobytes(),
            )
        )
    return result


@pytest.fixture
def in_waves(monkeypatch):
    monkeypatch.setattr(sample_sort, "LEAST_WAVE_BYTES", 1)
    monkeypatch.setattr(sample_sort, "MOST_WAVES", 3)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5000)


@pytest.mark.parametrize("depth", [3, 60])
def test_suffix_ranks_match_naive_sort(spark, in_waves, depth):
    rng = random.Random(depth)
    fragments = [b"\x00" * 70, b"\xff", b"ab" * 20, b"abc" * 15, b"a"]
    strings = [b"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(32)]
    blocks = [*(strings[i : i + 8] for i in range(0, 32, 8)), [b"a"], [b"\x00" * 60]]
    rows = [
        (block_id, b"".join(texts), [*map(len, texts)])
        for block_id, texts in enumerate(blocks)
    ]
    df = spark.createDataFrame(rows, "block long, symbols binary, lengths array<long>")
    df = materialize(df, "blocks")

    def build_rank_table(block, ranks):
        return pa.table(
            {"block": [block["block"].as_py()], "ranks": [ranks.astype("int64")]}
        )

    result = sort_suffixes(df, depth).deliver(
        df, build_rank_table, "block long, ranks array<long>"
    )
    prefixes = [
        text[pos : pos + depth]
        for texts in blocks
        for text in texts
        for pos in range(len(text) - depth + 1)
    ]
    prefix_ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert [r for _, ranks in rows_of(result) for r in ranks] == [
        prefix_ranks[p] for p in prefixes
    ]


@pytest.mark.parametrize("length", [7, 50])
def test_span_removal_matches_brute_force(spark, in_waves, length):
    rng = random.Random(7)
    shared = generate_text(rng, 60)
    original = generate_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 49,
        "z" * 50,
        "z" * 51,
        "z" * 20_000,
        "漢字" * 40,
        "字漢" * 40,
    ]
    texts += [mutate_text(rng, original, rng.randrange(6)) for _ in range(40)]
    texts += [
        f"{generate_text(rng, 20)} {shared[n:][: 45 + n]} {generate_text(rng, 5)}"
        for n in range(60)
    ]
    texts += [
        *[generate_text(rng, 15_000)] * 2,
        generate_text(rng, 30) * 3,
        "halves " * 5,
        "halves " * 5,
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True))
    assert rows_of(
        remove_repeated_spans(documents(spark, rows), length)
    ) == brute_force_dedup(rows, length)


def test_deduplicates_rows_by_doc_id(spark):
    rows = [
        (1, "abcd"),
        (1, "abcd"),
        (2, "abcx"),
        (2, "zzzzzzzz"),
        (None, "zzz"),
        (3, "zzz"),
    ]
    result = rows_of(remove_repeated_spans(documents(spark, rows), 3), "doc_id", "kept")
    assert result == [(1, b"abcd"), (2, b"x"), (3, b"zzz")]


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
