"""Queries that run each operator with production settings on the full tables in a folder.

The folder contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Where an
operator returns texts or ids, its query reports their checksum so that runs are cheap to compare.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.errors import MissingSettingError
from cartmill.llm.embedding_dedup import find_embedding_duplicates
from cartmill.llm.jaccard_join import find_near_duplicates
from cartmill.llm.lm_scoring import context_tree_scores, unigram_scores
from cartmill.llm.neighbours import find_nearest_neighbours
from cartmill.llm.packing import pack_documents
from cartmill.llm.piece_model import PieceModel
from cartmill.llm.pii import find_pii, train_detector
from cartmill.llm.repeats import remove_repeated_spans
from cartmill.llm.sentence_pieces import encode_documents
from cartmill.llm.sharding import assign_shards
from cartmill.llm.toxicity import score_toxicity, train_toxicity_model
from cartmill.llm.window_model import WindowModel

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingSettingError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def build_toxicity_model(spark: SparkSession, folder: str) -> WindowModel | None:
    """Train a toxicity model on the folder's labels, holding out one of five folds."""
    train_labels = read_table(spark, folder, "labels").filter(~_in_fold(0, of=5))
    return train_toxicity_model(read_table(spark, folder, "documents"), train_labels)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each chunk."""
    docs = read_table(spark, folder, "documents")
    chunks = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), length=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), build_toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents with context-tree and unigram models, holding out one of seven folds."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    scores = unigram_scores(docs, held_out).join(
        context_tree_scores(docs, held_out), "doc_id"
    )
    baseline_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scores.select(
        "doc_id", held_out.alias("held_out"), *baseline_cols, "score", "bits_per_byte"
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicates(docs, words=4, threshold=Fraction(85, 100))


def five_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of those with an id divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), 5
    )


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, folder, "documents"), shards=24).select(
        "doc_id",
        "size",
        F.col("checksum").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and report per-document statistics."""
    zero = F.lit(0).cast("long")
    removed_bytes = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeated_spans(read_table(spark, folder, "documents"), 50).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"), 0.95)


def sentence_piece_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = encode_documents(read_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    docs = read_table(spark, folder, "documents")
    base_spans = F.filter("spans", lambda s: s["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_pii(docs, train_detector(docs)).select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
