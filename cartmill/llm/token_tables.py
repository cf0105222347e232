"""Count corpus tokens, and sum values from a token lookup table of any size per document.

Neither operation shuffles document text, or shuffles a frequent token more than once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.llm.arrays import build_list_column, row_sums
from cartmill.llm.texts import Tokens, slice_batches
from cartmill.operators.frames import materialize
from cartmill.operators.joins import join_parent

Tokenize = Callable[[pa.Array], Tokens]

# Limits on the number and byte length of broadcast tokens.
MAX_FREQUENT_TOKENS = 1 << 19
MAX_FREQUENT_TOKEN_LENGTH = 32


def count_tokens(texts: DataFrame, tokenize: Tokenize, token_type: str) -> DataFrame:
    """Return every distinct ``token`` with its ``count`` in the texts that are not ``held_out``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = tokenize(batch["text"])
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            train_codes = tokens.codes[np.repeat(~held_out, np.diff(tokens.offsets))]
            counts = np.bincount(train_codes, minlength=len(tokens.distinct))
            yield pa.record_batch({"token": tokens.distinct, "count": counts})

    partial_counts = texts.mapInArrow(count, f"token {token_type}, count long")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _select_most_frequent(table: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short tokens, in whole log2 count buckets."""
    short_tokens = table.filter(
        F.octet_length(F.col("token").cast("string")) <= MAX_FREQUENT_TOKEN_LENGTH
    )
    bucket_col = F.floor(F.log2(F.col("count") + 1))
    for bucket, num_tokens in sorted(
        short_tokens.groupBy(bucket_col).count().collect(), reverse=True
    ):
        limit -= num_tokens
        if limit < 0:
            return short_tokens.filter(bucket_col > bucket)
    return short_tokens


def sum_over_tokens(
    texts: DataFrame,
    tokenize: Tokenize,
    table: DataFrame,
    value_cols: Sequence[str],
    max_frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> DataFrame:
    """Return the number of ``tokens`` and the sums of ``value_cols`` (doubles) per ``doc_id``.

    ``table`` must have a row with a ``count`` for every ``token`` in the texts. A bounded number of
    the most frequent tokens are looked up in a broadcast table, and the rest through a join.
    """
    frequent = (
        _select_most_frequent(table, max_frequent_tokens)
        .select("token", *value_cols)
        .toArrow()
    )
    broadcast_table = texts.sparkSession.sparkContext.broadcast(
        frequent.combine_chunks()
    )

    def sum_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = {
            name: np.append(broadcast_table.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in slice_batches(batches):
            distinct, codes, offsets = tokenize(batch["text"])
            indices = (
                pc.index_in(distinct, broadcast_table.value["token"])
                .fill_null(-1)
                .to_numpy()
            )
            rare_positions = np.flatnonzero((indices < 0)[codes])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tokens": np.diff(offsets),
                    "rare": build_list_column(
                        distinct.take(codes[rare_positions]),
                        np.searchsorted(rare_positions, offsets),
                    ),
                    **{
                        name: row_sums(lookup[name][indices][codes], offsets)
                        for name in value_cols
                    },
                }
            )

    columns = [
        f"rare array<{dict(table.dtypes)['token']}>",
        *(f"{name} double" for name in value_cols),
    ]
    schema = ", ".join(["doc_id long", "tokens long", *columns])
    partial_sums = materialize(
        texts.select("doc_id", "text").mapInArrow(sum_frequent_tokens, schema), "sums"
    )
    rare_tokens = partial_sums.select("doc_id", F.explode("rare").alias("token"))
    rare_values = join_parent(
        rare_tokens, table.select("token", *value_cols), "token", spread_by="doc_id"
    )
    return (
        partial_sums.unionByName(rare_values, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ("tokens", *value_cols)))
    )
