"""Pipeline tests on a corpus with injected cases. The toxic terms and email address are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cartmill.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from tests.llm.support import documents, mutate_text, generate_text
from tests.support.results import rows_of

_rng = random.Random(23)
CLEAN_TEXTS = [generate_text(_rng, 120) for _ in range(160)]
REPEATED_PASSAGE = " ".join(CLEAN_TEXTS[2].split()[10:70])
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[0],
    201: mutate_text(_rng, CLEAN_TEXTS[1], 1),
    202: f"Own start:{REPEATED_PASSAGE};own end",
    203: "Write to jo@example.com today",
    204: None,
}
TOXIC_TEXTS = {
    doc_id: f"{generate_text(_rng, 40)} zorblak {generate_text(_rng, 40)} quenxor"
    for doc_id in range(300, 340)
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = dict(enumerate(CLEAN_TEXTS)) | INJECTED_TEXTS | TOXIC_TEXTS
    rows = [
        {"doc_id": doc_id, "text": text, "lang": None, "n_chars": 0}
        for doc_id, text in texts.items()
    ]
    schema = {"doc_id": "int64", "text": "string", "lang": "string", "n_chars": "int64"}
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(schema)), corpus_dir / "documents.parquet"
    )
    labels = pa.table(
        {"doc_id": [*texts], "toxic": [int(doc_id in TOXIC_TEXTS) for doc_id in texts]}
    )
    pq.write_table(labels, corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    pieces = rows_of(corpus_pipeline.run(spark, folder), "doc_id", "ids")
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in pieces
    }
    modified_texts = {202: "Own start:;own end", 203: "Write to [EMAIL] today", 204: ""}
    assert decoded_texts == dict(enumerate(CLEAN_TEXTS)) | modified_texts


# The byte span shared by these two texts starts and ends inside multi-byte UTF-8 characters.
FIRST = f"Ä{'x' * 60}é"
SECOND = f"Ą{'x' * 60}è"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, FIRST),
    (3, FIRST),
    (4, SECOND),
    (5, generate_text(_rng, 40_000)),
]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", EDGE_CASE_ROWS),
        ("jaccard_join", [*dict(EDGE_CASE_ROWS).items()]),
        ("suffix_array_dedup", [*(dict(EDGE_CASE_ROWS) | {4: "Ąè"}).items()]),
        ("pii", EDGE_CASE_ROWS),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, folder, name, expected):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, "no id")])
    docs = docs.selectExpr("*", "CAST(length(text) AS BIGINT) AS n_chars")
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes
    assert rows_of(result, "doc_id", "text", "n_chars", "spans", "row") == [
        (doc_id, text, None if text is None else len(text), "clash", "clash")
        for doc_id, text in expected
    ]


def test_empty_corpus_produces_no_sequences(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}").slice(0, 0), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
