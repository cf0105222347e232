"""Cleaning stages that take and return a DataFrame of documents.

Each stage preserves the input columns, whatever their names, and keeps ``n_chars`` up to date if
present. Rows with a null ``doc_id`` are dropped, null or empty texts are left unchanged, long texts
are processed in full, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartmill.llm.jaccard_join import find_near_duplicates
from cartmill.llm.pii import PiiDetector, redact_text
from cartmill.llm.repeats import find_repeated_spans, remove_spans
from cartmill.llm.texts import deduplicate_by_id
from cartmill.llm.toxicity import THRESHOLD, toxicity_score
from cartmill.llm.window_model import WindowModel


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull())


def _replace_text(df: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """Select the ``docs`` columns from ``df``, replacing ``text`` and updating any ``n_chars``."""
    columns = {name: docs[name] for name in docs.columns} | {"text": text.alias("text")}
    df = df.select(*columns.values())
    if "n_chars" not in docs.columns:
        return df
    return df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_toxic(docs: DataFrame, model: WindowModel | None) -> DataFrame:
    """Keep rows that score below the toxicity threshold. Duplicate rows are preserved."""
    return _drop_null_ids(docs).filter(toxicity_score(model) < THRESHOLD)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id``."""
    representatives = find_near_duplicates(docs).filter(
        F.col("doc_id") == F.col("component_id")
    )
    return (
        deduplicate_by_id(_drop_null_ids(docs))
        .join(representatives, "doc_id", "left_semi")
        .select(docs.columns)
    )


def remove_duplicate_passages(docs: DataFrame) -> DataFrame:
    """Remove passages that appear in an earlier document, respecting character boundaries.

    Rows are deduplicated by id. A fully duplicated document is kept with an empty text.
    """
    spans = find_repeated_spans(docs)
    docs = deduplicate_by_id(_drop_null_ids(docs))
    remaining_text = remove_spans(
        docs["text"], spans["spans"], whole_characters=True
    ).cast("string")
    text = F.when(docs["text"].isNotNull(), remaining_text)
    return _replace_text(docs.join(spans, "doc_id", "left"), docs, text)


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII with placeholders. Duplicate rows are preserved."""
    return _replace_text(_drop_null_ids(docs), docs, redact_text(detector))
