"""Assign documents to shards by best-fit decreasing bin packing, without splitting any group.

A single task cannot sort all groups, so packing runs in two passes. Groups are hash-partitioned and
packed into chunks, each a small fraction of a shard, and the chunks are then packed into shards. An
oversized group gets its own chunk, so the groups that are hardest to fit are placed individually.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartmill.functions.literals import array_literal
from cartmill.llm.best_fit import best_fit_decreasing, compute_balanced_capacity
from cartmill.llm.scratch import scratch_space
from cartmill.llm.texts import select_texts
from cartmill.operators.frames import materialize
from cartmill.operators.joins import join_parent
from cartmill.operators.ordering import add_running_aggregates

CHUNKS_PER_SHARD = 1024

# Size of the length prefix written before each text in a shard.
HEADER_BYTES = 8


def _pack_by_partition(
    items: DataFrame,
    num_partitions: int,
    assign_bins: Callable[[Sequence[int]], list[int]],
) -> DataFrame:
    """Hash each ``item`` to a partition (``lot``) and assign it a ``bin`` there by ``size``."""

    def pack(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        return partition.append_column(
            "bin", pa.array(assign_bins(partition["size"].to_pylist()), pa.int64())
        )

    partitioned = items.select(
        "item", "size", F.pmod(F.xxhash64("item"), F.lit(num_partitions)).alias("lot")
    )
    schema = f"item {dict(items.dtypes)['item']}, size long, lot long, bin long"
    return materialize(partitioned.groupBy("lot").applyInArrow(pack, schema), "bins")


def _pack_by_capacity(
    chunks: DataFrame, capacity: int, items_per_task: int
) -> DataFrame:
    num_partitions = max(math.ceil(chunks.count() / items_per_task), 1)
    packed = _pack_by_partition(
        chunks, num_partitions, lambda sizes: best_fit_decreasing(sizes, capacity)
    )
    bin_counts = dict(packed.groupBy("lot").agg(F.max("bin") + 1).collect())
    bin_offsets = list(
        accumulate((bin_counts.get(i, 0) for i in range(num_partitions)), initial=0)
    )
    bin_offset = F.get(array_literal(bin_offsets, "long"), F.col("lot").cast("int"))
    return packed.withColumn("bin", bin_offset + F.col("bin"))


def _pack_by_shard_count(chunks: DataFrame, shards: int) -> DataFrame:
    # All but one chunk per partition are over half full, which bounds this single task's input.
    return _pack_by_partition(
        chunks,
        1,
        lambda sizes: best_fit_decreasing(
            sizes, compute_balanced_capacity(sizes, shards), shards
        ),
    )


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group_by: Column | str = "text",
    items_per_task: int = 50_000,
) -> DataFrame:
    """Assign every document to a shard, keeping each group in a single shard.

    A document's size is its text length in bytes plus an eight-byte header. A null text has zero
    length, and rows with a null ``group_by`` form one group. Duplicate rows each get a slot. Ties
    are broken by a hash of the group key, so the result depends only on the rows. Empty input
    returns no rows. Rows with a null id are ignored, as are extra columns not used by ``group_by``.

    Args:
        capacity: shard size limit in bytes; as few shards as possible are used. A group or a
            single text that exceeds the limit gets its own shard.
        shards: number of shards to fill evenly, as an alternative to ``capacity``. Their sizes
            differ by at most roughly the largest group or a thousandth of a shard.
        items_per_task: approximate number of groups or chunks packed by each task.

    Returns:
        Per row: ``doc_id``, ``size``, the text's CRC-32 ``checksum``, the zero-based ``shard``, and
        the ``slot`` and byte ``offset`` within the shard, both contiguous from 0 in id order.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    key = F.col(group_by) if isinstance(group_by, str) else group_by
    digest = F.coalesce(F.unhex(F.sha2(key.cast("string"), 256)), F.lit(b""))
    size = (F.octet_length("text").cast("long") + HEADER_BYTES).alias("size")

    with scratch_space(docs.sparkSession) as persist_result:
        rows = select_texts(docs, digest.alias("item"))
        rows = rows.select("doc_id", "item", size, F.crc32("text").alias("checksum"))
        rows = materialize(rows, "sizes")
        groups = materialize(
            rows.groupBy("item").agg(F.sum("size").alias("size")), "groups"
        )
        num_groups, total_size = groups.agg(
            F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
        ).first()

        num_partitions = max(math.ceil(num_groups / items_per_task), 1)
        chunk_capacity = (capacity or total_size // shards) // CHUNKS_PER_SHARD
        packed_groups = _pack_by_partition(
            groups,
            num_partitions,
            lambda sizes: best_fit_decreasing(sizes, chunk_capacity),
        )
        chunk_id = F.col("bin") * num_partitions + F.col("lot")
        chunks = packed_groups.groupBy(chunk_id.alias("item")).agg(
            F.sum("size").alias("size")
        )
        if shards:
            packed_chunks = _pack_by_shard_count(chunks, shards)
        else:
            packed_chunks = _pack_by_capacity(chunks, capacity, items_per_task)

        chunk_shards = packed_chunks.select("item", F.col("bin").cast("int")).toDF(
            "crate", "shard"
        )
        group_shards = join_parent(
            packed_groups.select("item", chunk_id.alias("crate")),
            chunk_shards,
            "crate",
            spread_by="item",
        )
        group_shards = materialize(group_shards.drop("crate"), "homes")
        assigned = join_parent(rows, group_shards, "item", spread_by="doc_id").drop(
            "item"
        )
        sums = {"slot": F.lit(1), "offset": F.col("size")}
        running_totals = add_running_aggregates(
            materialize(assigned, "placed"), ["shard"], ["doc_id", "size"], sums=sums
        )
        exclusive_sums = {
            name: F.col(name) - increment for name, increment in sums.items()
        }
        return persist_result(running_totals.withColumns(exclusive_sums), "shards")
