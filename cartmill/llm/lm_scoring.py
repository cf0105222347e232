"""Document quality scoring by likelihood under a language model trained on the corpus.

Both models split text into words, lowercase A-Z and append an end marker. The context tree model
operates on bytes, with words joined by single spaces. The unigram baseline counts whole words.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartmill.llm.arrays import sliding_uint64_view, lengths_to_offsets
from cartmill.llm.context_tree import code_lengths
from cartmill.llm.scratch import scratch_space
from cartmill.llm.texts import Tokens, split_words, select_texts
from cartmill.llm.token_tables import MAX_FREQUENT_TOKENS, count_tokens, sum_over_tokens
from cartmill.operators.frames import materialize

# This byte never occurs in a word. It terminates each text and pads its initial context.
END_MARKER = b"\n"


def _words(texts: pa.Array) -> Tokens:
    vocabulary, token_ids, offsets = split_words(texts)
    return Tokens(
        pa.concat_arrays([vocabulary, pa.array([END_MARKER])]),
        np.insert(token_ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> Tokens:
    lines = [b" ".join(text.lower().split()) + END_MARKER for text in texts.to_pylist()]
    padded = (
        np.frombuffer(END_MARKER * depth + line + bytes(7 - depth), np.uint8)
        for line in lines
    )
    ngrams = np.concatenate([sliding_uint64_view(line) for line in padded]).view(
        np.int64
    )
    ngrams &= 256**depth - 1
    ngrams <<= 8
    ngrams |= np.frombuffer(b"".join(lines), np.uint8)
    return Tokens.of(
        pa.array(ngrams), lengths_to_offsets([len(line) for line in lines])
    )


def _mark_held_out(docs: DataFrame, held_out: Column | None) -> DataFrame:
    return select_texts(docs, F.lit(held_out).eqNullSafe(True).alias("held_out"))


def context_tree_scores(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    depth: int = 4,
    frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> DataFrame:
    """Train a context tree on the documents that are not held out, then score all documents.

    A null or empty text is scored as just the end marker. Without training data, each byte costs
    eight bits. Rows with the same ``doc_id`` are summed as parts of one document. Empty input
    returns no rows. Long texts are not truncated, and identical texts get identical scores. Null
    ids are ignored, as are extra columns that ``held_out`` does not reference.

    Args:
        held_out: true for documents to exclude from training.
        depth: maximum context length in bytes. A task holds all n-grams whose contexts end in the
            same two bytes, which is at most 256 ** 3 at the default depth for any corpus.
        frequent_tokens: maximum number of code lengths to broadcast. Does not affect the result.

    Returns:
        ``doc_id``, its code length in ``bits``, ``bits_per_byte``, and log10 probability ``score``.
    """
    texts = _mark_held_out(docs, held_out)
    tokenize = partial(_extract_ngrams, depth=depth)
    with scratch_space(docs.sparkSession) as save_result:
        ngram_counts = materialize(count_tokens(texts, tokenize, "long"), "grams")
        model = materialize(code_lengths(ngram_counts, depth), "code-lengths")
        doc_totals = sum_over_tokens(texts, tokenize, model, ["bits"], frequent_tokens)
        bits_per_byte = (F.col("bits") / F.col("tokens")).alias("bits_per_byte")
        score = (-F.col("bits") * math.log10(2)).alias("score")
        return save_result(
            doc_totals.select("doc_id", "bits", bits_per_byte, score), "scores"
        )


def unigram_scores(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> DataFrame:
    """Score documents with a baseline unigram model using add-one smoothing.

    Edge cases are handled as in :func:`context_tree_scores`.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total
        tokens in the training set), and the log10 probability ``base_score``.
    """
    texts = _mark_held_out(docs, held_out)
    count = F.col("count")
    with scratch_space(docs.sparkSession) as save_result:
        word_counts = materialize(count_tokens(texts, _words, "binary"), "words")
        train_tokens, vocab_size = word_counts.agg(
            F.coalesce(F.sum(count), F.lit(0)), F.count_if(count > 0)
        ).first()
        value_cols = {"weight": F.log10(count + 1), "known": (count > 0).cast("double")}
        doc_totals = sum_over_tokens(
            texts,
            _words,
            word_counts.withColumns(value_cols),
            [*value_cols],
            frequent_tokens,
        )
        scores = doc_totals.select(
            "doc_id",
            F.col("tokens").alias("n_tokens"),
            F.col("known").cast("long").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("weight")
                - F.col("tokens") * math.log10(train_tokens + vocab_size + 1)
            ).alias("base_score"),
        )
        return save_result(scores, "scores")
