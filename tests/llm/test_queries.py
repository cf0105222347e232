"""Tests that run the queries against the supplied corpus."""

import hashlib
import re
import zlib
from collections import Counter
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cartmill.definitions import get_reference_sql
from cartmill.llm import __main__ as command_line
from cartmill.llm import queries
from tests.support.results import rows_of, collect_values


@pytest.fixture(scope="module")
def texts(supplied):
    table = pq.read_table(f"{supplied}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.mark.parametrize("query", [queries.shingle_components, queries.removed_repeats])
def test_query_matches_reference_sql(spark, data_dir, query):
    sf_dir = data_dir / "sf0.001"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'")
    result = query(spark, str(sf_dir))
    expected = connection.execute(get_reference_sql(query))
    assert result.columns == [column[0] for column in expected.description]
    assert rows_of(result) == sorted(expected.fetchall())


def test_packed_pieces_have_correct_checksums_and_little_padding(
    spark, supplied, texts
):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    ids = {doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()}
    token_counts = Counter()
    pieces = queries.packed_pieces(spark, supplied)
    for doc_id, start, length, crc, _, sequence_id, _ in rows_of(pieces):
        assert crc == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4").tobytes()
        )
        token_counts[sequence_id] += length
    assert (
        token_counts.total()
        == sum(map(len, ids.values()))
        > 0.98 * 1024 * len(token_counts)
    )


def test_toxicity_model_trains_without_held_out_labels(spark, supplied, tmp_path):
    labels = pq.read_table(f"{supplied}/labels.parquet").to_pylist()
    true_labels = {row["doc_id"]: row["toxic"] for row in labels}
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{supplied}/documents.parquet")
    scored = rows_of(queries.toxicity_scores(spark, str(tmp_path)).filter("held_out"))
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, *_ in scored)
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, *_, predicted in scored
                if doc_id in true_labels
            ]
        )
        >= 0.92
    )


def test_language_models_score_every_document(spark, supplied, texts):
    scores = queries.language_model_scores(spark, supplied)
    assert rows_of(scores, "doc_id", "held_out", "n_tokens") == [
        (
            doc_id,
            zlib.crc32(str(doc_id).encode()) % 7 == 2,
            len(text.encode().split()) + 1,
        )
        for doc_id, text in sorted(texts.items())
    ]
    assert np.median(collect_values(scores.filter("held_out"), "bits_per_byte")) < 2.5


def test_pii_digest_and_counts_use_only_base_spans(spark, tmp_path):
    # Synthetic PII. The last phone number has no country code, so only the model detects it.
    text = "é a@b.example 192.0.2.7, +4111111111119, call (202) 555-0143"
    docs = pa.table({"doc_id": [1, 2], "text": [text, None]})
    pq.write_table(docs, tmp_path / "documents.parquet")
    base_spans = "email:2:13,ip:14:23,phone:25:39,card:26:39"
    assert rows_of(queries.personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},phone:46:60",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_only_documents_with_pii_have_spans(spark, supplied, texts):
    pii_pattern = re.compile(r"@|\+1 \(|\b\d{16}\b|\d+(\.\d+){3}")
    flagged_ids = collect_values(
        queries.personal_data(spark, supplied).filter("spans != ''"), "doc_id"
    )
    assert flagged_ids == sorted(
        doc_id for doc_id, text in texts.items() if pii_pattern.search(text)
    )


def test_cli_saves_24_balanced_shards(spark, supplied, out):
    with patch.object(command_line, "build_session", return_value=spark):
        command_line.main(["even_shards", supplied, "--save", out])
    shards, sizes = zip(
        *rows_of(spark.read.parquet(out).groupBy("shard").sum("size")), strict=True
    )
    assert shards == tuple(range(24)) and max(sizes) < 1.005 * min(sizes)
