"""Document-level toxicity scoring with a bidirectional recurrent network.

The network (see :mod:`cartmill.llm.window_model`) is trained on a bounded sample. Scoring is a
column expression that evaluates every window of every text and requires no shuffle.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartmill.functions.literals import create_literal_df
from cartmill.llm.arrays import to_contiguous_array
from cartmill.llm.scratch import scratch_space
from cartmill.llm.texts import as_bytes, bottom_k_sample, select_texts
from cartmill.llm.window_model import WindowModel, fit_window_model
from cartmill.operators.frames import materialize

THRESHOLD = 0.5


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Sample distinct texts by hash, stratified by label. Only sampled texts are shuffled."""
    texts = select_texts(docs).withColumn("lot", F.xxhash64("text"))
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int")
    ).dropna()
    labelled = (
        texts.select("doc_id", "lot", F.octet_length("text").alias("bytes"))
        .join(valid_labels, "doc_id")
        .groupBy("lot", "bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    selected, bytes_by_label = [], Counter()
    with scratch_space(docs.sparkSession):
        labelled = materialize(labelled, "labelled")
        for label, weight in ((1, 1), (0, 2)):
            candidates = bottom_k_sample(
                labelled.filter(F.col("toxic") == label), max_texts * weight // 3
            )
            for text_hash, size, _ in candidates:
                if bytes_by_label[label] + size <= max_bytes * weight // 3:
                    bytes_by_label[label] += size
                    selected.append((text_hash, label))
    sample_keys = F.broadcast(
        create_literal_df(docs.sparkSession, selected, "lot long, toxic int")
    )
    return (
        texts.join(sample_keys, "lot")
        .drop("doc_id")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_texts: int = 6000,
    sample_bytes: int = 20 << 20,
    steps: int = 500,
    seed: int = 0,
) -> WindowModel | None:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored. Duplicate texts count once, as toxic if any copy is. Returns ``None``
    unless the sample contains both toxic and non-toxic texts.

    Args:
        sample_texts: maximum number of training texts, with a third reserved for toxic ones.
        sample_bytes: maximum total size of the training texts. Texts are never truncated.
    """
    sample = _sample_labelled_texts(docs, labels, sample_texts, sample_bytes)
    toxic = sample["toxic"].to_numpy()
    if toxic.all() or not toxic.any():
        return None
    model = fit_window_model(to_contiguous_array(sample["text"]), toxic, steps, seed)
    # Arrow would otherwise retain the training memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return model


def toxicity_score(model: WindowModel | None, text: Column | str = "text") -> Column:
    """Return the toxicity probability (0 to 1) of the text's highest-scoring window.

    Null texts and texts without words score 0. If ``model`` is ``None``, every text scores 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(as_bytes(text))


def score_toxicity(docs: DataFrame, model: WindowModel | None) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row, including duplicates.

    ``predicted`` is 1 if the score is at least 0.5. Every window is scored regardless of text
    length, and a null or empty text scores 0. Rows with a null id and all other columns are
    ignored. Empty input returns no rows.
    """
    scored = select_texts(docs, toxicity_score(model).alias("score")).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
