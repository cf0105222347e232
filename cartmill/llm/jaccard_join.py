"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

Candidates are generated from the signatures in :mod:`cartmill.llm.pigeonhole`:

1. Deduplicate identical texts, keeping the smallest id as the canonical document.
2. Prune texts that can allocate all their probe units to segments no other text shares. These are
   the majority and cannot have a match. Index the rest by their subsets and one-deletion
   neighbourhoods, and allocate their units to the shortest posting lists.
3. Verify each text against the most frequent representative of its posting lists. This connects
   most of a large near-duplicate cluster with one comparison per member.
4. Generate only the candidate pairs that are still in different components, and verify those that
   pass the bitmap filter. No link that could change a component is skipped.

Verification compares the shingles themselves, not hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartmill.llm.arrays import (
    build_binary_column,
    unpack_binary_column,
    build_list_column,
    lengths_to_row_indices,
    slices,
    unpack_list_column,
)
from cartmill.llm.components import find_connected_components
from cartmill.llm.parcels import KEYS_PER_TASK, KeyOccurrences, find_shared_keys
from cartmill.llm.pigeonhole import (
    PartitionScheme,
    allocate_units,
    select,
    hash_shingles,
    shingles_of,
)
from cartmill.llm.scratch import scratch_space
from cartmill.llm.texts import slice_batches, select_texts
from cartmill.operators.frames import materialize
from cartmill.operators.joins import SALT_COLUMN, HotKeys, join_parent
from cartmill.session import default_settings

# Long posting lists are probed in tiles of roughly TILE_SIZE x TILE_SIZE texts.
TILE_SIZE = 256

# Few texts are candidates. Spark's size-capped Bloom filter drops most others during the scan.
_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "2g",
}

_TEXT_KEYS = ["doc_id", "digest"]
_POSTING_COLUMNS = [
    "segment",
    "signature",
    "deleted",
    "subsets",
    "deletions",
    "typical",
]


def _join_texts(doc_keys: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(doc_keys, _TEXT_KEYS).dropDuplicates(_TEXT_KEYS)


def _build_band_entries(
    unique_texts: DataFrame, scheme: PartitionScheme, words: int
) -> DataFrame:
    """Build one entry per text and band. A match requires more than ``spare`` shared subsets."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = hash_shingles(batch["text"], words)
            rows, bands = scheme.bands(np.diff(shingle_sets[1]))
            shingle_sets = select(shingle_sets, rows)
            sizes, (subsets, offsets) = np.diff(shingle_sets[1]), scheme.subsets(
                shingle_sets, bands
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in _TEXT_KEYS},
                    "size": sizes,
                    "band": bands,
                    "segments": scheme.segments[bands],
                    "spare": scheme.segments[bands]
                    - scheme.allowance(sizes, bands)
                    - 1,
                    "subsets": build_binary_column(subsets, offsets * subsets.itemsize),
                }
            )

    schema = (
        "doc_id long, digest binary, size long, band long, segments long, spare long, "
    )
    entries = unique_texts.mapInArrow(compute_signatures, schema + "subsets binary")
    return entries.withColumn("id", F.monotonically_increasing_id())


def _find_candidate_texts(entries: DataFrame) -> DataFrame:
    """Return texts with their candidate ``bands`` and highest shared-subset ratio (``common``)."""

    def extract_keys(batch: pa.RecordBatch) -> Iterator[KeyOccurrences]:
        for rows in slices(
            unpack_binary_column(batch["subsets"])[1], 8 * KEYS_PER_TASK
        ):
            data, offsets = unpack_binary_column(batch["subsets"][rows])
            yield batch["id"][rows].to_numpy(), data.view(
                "<u8"
            ), lengths_to_row_indices(np.diff(offsets) // 8)

    num_keys = entries.agg(F.sum("segments")).first()[0] or 0
    shared_keys = find_shared_keys(
        entries.select("id", "subsets"), extract_keys, num_keys
    )
    bands = F.collect_list(F.when(F.col("shared") > F.col("spare"), F.col("band")))
    shared_ratio = F.max(F.col("shared") / F.col("segments"))
    return (
        entries.join(shared_keys.select("id", F.size("keys").alias("shared")), "id")
        .groupBy(*_TEXT_KEYS)
        .agg(bands.alias("bands"), shared_ratio.alias("common"))
    )


def _build_index(
    candidates: DataFrame, scheme: PartitionScheme, words: int
) -> DataFrame:
    """Compute the ``subsets``, ``deletions`` and ``bitmap`` for each candidate text and band."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bands, offsets = unpack_list_column(batch["bands"])
            rows = lengths_to_row_indices(np.diff(offsets))
            shingle_sets = select(hash_shingles(batch["text"], words), rows)
            subsets, offsets = scheme.subsets(shingle_sets, bands)
            segments, deletions = scheme.deletions(shingle_sets, bands)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in ("doc_id", "common")},
                    "size": np.diff(shingle_sets[1]),
                    "band": bands,
                    "subsets": build_list_column(subsets.view(np.int64), offsets),
                    "segments": build_list_column(
                        segments.astype(np.int32), shingle_sets[1]
                    ),
                    "deletions": build_list_column(
                        deletions.view(np.int64), shingle_sets[1]
                    ),
                    "bitmap": build_list_column(*scheme.bitmaps(shingle_sets, bands)),
                }
            )

    schema = (
        "doc_id long, common double, size long, band long, subsets array<long>, "
        "segments array<int>, deletions array<long>, bitmap array<long>"
    )
    return candidates.mapInArrow(compute_signatures, schema).withColumn(
        "entry", F.monotonically_increasing_id()
    )


def _build_postings(index: DataFrame) -> DataFrame:
    """Collect the shared signatures of each ``entry``, with their posting list lengths."""
    subsets = index.select("*", F.posexplode("subsets").alias("segment", "signature"))
    list_stats = subsets.groupBy("signature").agg(
        F.count("*").alias("subsets"), F.max_by("doc_id", "common").alias("typical")
    )
    list_stats = materialize(list_stats, "lists")

    # A deletion signature only matters if it matches a full subset signature.
    deletions = index.select("entry", F.inline(F.arrays_zip("segments", "deletions")))
    deletions = deletions.toDF("entry", "segment", "signature")
    deletion_matches = materialize(
        join_parent(deletions, list_stats, "signature", spread_by="entry"), "deletions"
    )
    deletion_counts = deletion_matches.groupBy("signature").agg(
        F.count("*").alias("deletions")
    )
    list_stats = list_stats.join(deletion_counts, "signature", "left").fillna(
        0, "deletions"
    )
    list_stats = list_stats.filter(F.col("subsets") + F.col("deletions") > 1)

    subset_matches = join_parent(
        subsets.select(*deletions.columns), list_stats, "signature", spread_by="entry"
    )
    return (
        subset_matches.withColumn("deleted", F.lit(0))
        .unionByName(
            deletion_matches.withColumns({"deleted": F.lit(1), "deletions": F.lit(0)})
        )
        .groupBy("entry")
        .agg(F.collect_list(F.struct(*_POSTING_COLUMNS)).alias("postings"))
    )


def _plan_probes(postings: pa.StructArray, segments: int, units: int) -> tuple:
    """Return an entry's index keys, its probe keys, and the document to verify against first.

    A signature is the key of its subset posting list. Flipping its lowest bit gives the key of its
    deletion posting list.
    """
    segment, signature, deleted, subsets, deletions, representatives = map(
        np.asarray, postings.flatten()
    )
    exact_costs = np.bincount(segment, np.where(deleted, 0, subsets - 1), segments)
    deletion_costs = np.bincount(
        segment, np.where(deleted, subsets, deletions), segments
    )
    allocation = allocate_units(exact_costs, deletion_costs, units)[segment]
    probe_keys = np.append(
        signature[(allocation > deleted) & (subsets + deleted > 1)],
        signature[(allocation == 2) & (deletions > 0)] ^ 1,
    )
    doc_ids, counts = np.unique(representatives, return_counts=True)
    return (
        signature ^ deleted,
        probe_keys,
        doc_ids[counts.argmax()] if len(probe_keys) else None,
    )


def _build_probe_plans(index: DataFrame, scheme: PartitionScheme) -> DataFrame:
    def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch["band"].to_numpy()
            units = scheme.allowance(batch["size"].to_numpy(), bands) + 1
            postings = (row.values for row in batch["postings"])
            plans = map(_plan_probes, postings, scheme.segments[bands], units)
            index_keys, probe_keys, first_candidates = zip(*plans, strict=True)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in ("entry", "doc_id", "size", "bitmap")
                    },
                    "listed": pa.array(index_keys, pa.list_(pa.int64())),
                    "searched": pa.array(probe_keys, pa.list_(pa.int64())),
                    "first": pa.array(first_candidates, pa.int64()),
                }
            )

    schema = (
        "entry long, doc_id long, size long, bitmap array<long>, listed array<long>, "
        "searched array<long>, first long"
    )
    entries = index.select("entry", "doc_id", "size", "band", "bitmap")
    return entries.join(_build_postings(index), "entry").mapInArrow(
        plan_batches, schema
    )


def _rank_by_component(plans: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each text its component's rank (``standing``), ranking larger components higher."""
    log_size = F.floor(F.log2(F.coalesce(components["size"], F.lit(1))))
    tiebreaker = F.shiftrightunsigned(F.xxhash64(F.coalesce("component", "doc_id")), 7)
    ranked = plans.join(
        components, plans["doc_id"] == components["node"], "left"
    ).select(plans["*"], (F.shiftleft(log_size, 57) + tiebreaker).alias("standing"))
    return materialize(ranked, "standings")


def _find_candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs that differ in rank (``standing``) and pass the bitmap filter.

    Probing from either side finds a similar pair, so only the lower-ranked text probes.
    """
    probes, postings = (
        ranked.select("entry", "standing", F.explode(keys_col).alias("list"))
        for keys_col in ("searched", "listed")
    )
    num_parts = F.ceil(F.count("*") / TILE_SIZE)
    min_ranks = probes.groupBy("list").agg(
        F.min("standing").alias("low"), num_parts.alias("rows")
    )
    max_ranks = postings.groupBy("list").agg(
        F.max("standing").alias("top"), num_parts.alias("columns")
    )
    candidate_lists = materialize(
        min_ranks.join(max_ranks, "list").filter(F.col("low") < F.col("top")), "mixed"
    )

    def assign_tiles(
        df: DataFrame, condition: Column, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            join_parent(df, candidate_lists, "list", spread_by="entry")
            .filter(condition)
            .join(ranked.select("entry", "doc_id", "size", "bitmap"), "entry")
            .withColumn(salt_col, F.pmod(F.xxhash64("entry"), salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
        )

    a = assign_tiles(probes, F.col("standing") < F.col("top"), "rows", "columns").alias(
        "a"
    )
    b = assign_tiles(
        postings, F.col("standing") > F.col("low"), "columns", "rows"
    ).alias("b")
    bit_diffs = F.zip_with(
        "a.bitmap", "b.bitmap", lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    hamming_distance = F.aggregate(
        bit_diffs, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    tolerance = (1 - threshold) / (1 + threshold)
    is_close = (
        hamming_distance * tolerance.denominator
        <= (F.col("a.size") + F.col("b.size")) * tolerance.numerator
    )
    return (
        a.join(b, ["list", "rows", "columns"])
        .filter((F.col("a.standing") < F.col("b.standing")) & is_close)
        .select("a.doc_id", "b.doc_id")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction, words: int
) -> DataFrame:
    """Return the id pairs that meet the similarity threshold, as ``a``, ``b`` and ``jaccard``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=2)(partial(shingles_of, words=words))

        def count_overlap(left: pa.Scalar, right: pa.Scalar) -> tuple[int, int]:
            x = get_shingles(left.as_py())
            y = get_shingles(right.as_py())
            intersection = len(x & y)
            return intersection, len(x) + len(y) - intersection

        for batch in batches:
            intersection, union = np.array(
                [*map(count_overlap, batch["text_a"], batch["text_b"])]
            ).T
            scored = batch.select(["a", "b"]).append_column(
                "jaccard", pa.array(intersection / union)
            )
            yield scored.filter(
                intersection * threshold.denominator >= union * threshold.numerator
            )

    pairs = materialize(
        pairs.toDF("a", "b").filter(F.col("a") != F.col("b")).distinct(), "pairs"
    )
    joined = pairs
    for side, other_side in ("ab", "ba"):
        side_texts = texts.select("doc_id", "text").toDF(side, f"text_{side}")
        hot_keys = HotKeys.of(pairs, [side])
        joined = (
            hot_keys.spread(joined, other_side)
            .join(hot_keys.replicate(side_texts), hot_keys.join_columns)
            .drop(SALT_COLUMN)
        )
    return materialize(
        joined.mapInArrow(verify, "a long, b long, jaccard double"), "links"
    )


class _JaccardJoin:
    """Materialized results of the deduplication and indexing stages (steps 1 and 2).

    Attributes:
        digests: each ``doc_id`` with the ``digest`` of its text.
        originals: the digest, smallest ``doc_id`` and ``n_shingles`` of each non-blank text.
        plans: candidate entries, with the posting lists they belong to and those they probe.
    """

    def __init__(self, docs: DataFrame, words: int, threshold: Fraction | float):
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        if words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie between 0 and 1"
            )
        spark = docs.sparkSession
        scheme = PartitionScheme(self.threshold)
        texts = select_texts(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
        digests = texts.groupBy("doc_id").agg(F.min("digest").alias("digest"))
        self.digests = materialize(digests, "digests")
        canonical_ids = self.digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        with scratch_space(spark) as save_result:
            entries = materialize(
                _build_band_entries(_join_texts(canonical_ids, texts), scheme, words),
                "entries",
            )
            sizes = entries.select(*_TEXT_KEYS, F.col("size").alias("n_shingles"))
            self.originals = save_result(sizes, "sizes").distinct()
            candidate_keys = save_result(
                _find_candidate_texts(entries), "wanted"
            ).filter(F.size("bands") > 0)
        with default_settings(spark, _BLOOM_FILTER_CONF):
            candidates = materialize(_join_texts(candidate_keys, texts), "suspects")
        with scratch_space(spark) as save_result:
            index = materialize(_build_index(candidates, scheme, words), "index")
            self.plans = save_result(_build_probe_plans(index, scheme), "plans")
        self.verified = partial(
            _verify_pairs, texts=candidates, threshold=self.threshold, words=words
        )


def find_near_duplicates(
    docs: DataFrame, *, words: int = 5, threshold: Fraction | float = Fraction(4, 5)
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size is
    a single shingle. Null or blank texts are never linked, even to identical texts. Rows are
    deduplicated by ``doc_id``, keeping the text with the smallest SHA-256. Long texts are not
    truncated. Null ids and extra columns are ignored. Empty input returns no rows.

    Args:
        threshold: minimum similarity required to link two documents (inclusive).

    Returns:
        One row per document: ``doc_id``, ``n_shingles`` (the number of distinct 64-bit shingle
        hashes), and ``component_id`` (the smallest id in its connected component).
    """
    with scratch_space(docs.sparkSession) as save_result:
        join = _JaccardJoin(docs, words, threshold)
        links = join.verified(join.plans.select("doc_id", "first"))
        ranked = _rank_by_component(join.plans, find_connected_components(links))
        components = find_connected_components(
            links.union(join.verified(_find_candidate_pairs(ranked, join.threshold)))
        )

        assignments = join.originals.join(
            components, F.col("doc_id") == F.col("node"), "left"
        )
        component_id = F.coalesce("component", "doc_id").alias("component")
        assignments = assignments.select("digest", "n_shingles", component_id)
        result = join_parent(
            join.digests, assignments, "digest", "left", spread_by="doc_id"
        )
        result = result.select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )
        return save_result(result.fillna(0, "n_shingles"), "components")


def find_similar_pairs(
    docs: DataFrame, *, words: int = 5, threshold: Fraction | float = Fraction(4, 5)
) -> DataFrame:
    """Return all similar pairs as ``doc_a`` < ``doc_b``, with their ``jaccard`` similarity.

    Uses the same matching rules as :func:`find_near_duplicates`. An exact duplicate is paired only
    with the canonical (smallest id) document for its text, which represents it in all other pairs.
    The number of pairs can still be quadratic in the size of a near-duplicate cluster.
    """
    with scratch_space(docs.sparkSession) as save_result:
        join = _JaccardJoin(docs, words, threshold)
        ranked = join.plans.withColumn("standing", F.col("doc_id"))
        links = join.verified(_find_candidate_pairs(ranked, join.threshold))
        canonical_ids = join.originals.select("digest", F.col("doc_id").alias("first"))
        duplicates = join_parent(
            join.digests, canonical_ids, "digest", spread_by="doc_id"
        )
        duplicates = duplicates.filter("first < doc_id").select(
            "first", "doc_id", F.lit(1.0)
        )
        pairs = links.select(F.least("a", "b"), F.greatest("a", "b"), "jaccard").union(
            duplicates
        )
        return save_result(pairs.toDF("doc_a", "doc_b", "jaccard"), "pairs")
