"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first, so deduplication never keeps a toxic document as the canonical copy.
Near-duplicate removal runs next, so the suffix array only handles passages shared by distinct
documents. PII is redacted afterwards, as its placeholders would make unrelated passages look alike.

Each stage takes a session, the output of the previous stage, and the input table directory. Each
result is written to Parquet and read back, so losing an executor only reruns that executor's tasks.
For the handling of nulls, duplicate rows and other edge cases, see :mod:`cartmill.llm.stages` and
:func:`cartmill.llm.packing.pack_documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill.llm import stages
from cartmill.llm.packing import pack_documents
from cartmill.llm.pii import train_detector
from cartmill.llm.queries import (
    PACKING_TOKENIZER,
    read_table,
    get_tokenizer_path,
    build_toxicity_model,
)
from cartmill.llm.scratch import scratch_space
from cartmill.operators.frames import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return stages.drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return stages.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 50-byte substring that also occurs in an earlier document."""
    return stages.remove_duplicate_passages(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII, such as email addresses and phone numbers, with placeholders."""
    return stages.redact_pii(docs, train_detector(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 token IDs."""
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces with token IDs."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_space(spark) as persist_result:
        for name, stage in STAGES:
            write = persist_result if stage is STAGES[-1][1] else materialize
            docs = write(stage(spark, docs, sf_dir), name)
    return docs
