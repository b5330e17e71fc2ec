"""Queries that run the operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.llm.chunk_dedup import find_repeated_chunks
from postveil.llm.decontamination import find_contamination
from postveil.llm.documents import checkpoint_and_release, text_bytes
from postveil.llm.jaccard import similarity_groups
from postveil.llm.language import identify_language, train_dictionaries
from postveil.llm.packing import pack_documents
from postveil.llm.sharding import assign_shards
from postveil.llm.spans import kept_bytes, kept_text, removed_bytes
from postveil.llm.suffix_dedup import find_repeated_passages
from postveil.llm.toxicity import score_categories, train_chain
from postveil.sources.tables import load_table

N_SHARDS = 16


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal metrics and a hash of the remainder."""
    spans_df = find_repeated_passages(_texts(spark, data_dir))
    return spans_df.select(
        "doc_id", *_removal_metrics(), F.sha2(kept_bytes(), 256).alias("kept_sha256")
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of chunks seen in earlier documents; return removal metrics, spans and the remaining text."""
    spans_df = find_repeated_chunks(_texts(spark, data_dir))
    return spans_df.select(
        "doc_id", *_removal_metrics(), "spans", kept_text().alias("text")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and link count."""
    return similarity_groups(_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_language(
        docs.drop("lang"), train_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and size.

    Adding a shard moves every shard boundary, so ``grown_shard`` is always null.
    """
    metadata = load_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(
        checkpoint_and_release(metadata), ["lang", "source", "size"], N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching ``benchmark`` item IDs and maximum similarity."""
    return find_contamination(
        _texts(spark, data_dir), load_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "contaminated",
        "matches.item_id AS item_ids",
        "nvl(array_max(matches.similarity), 0) AS similarity",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plan for packing the documents into training sequences of 256 to 8,192 tokens."""
    return pack_documents(_texts(spark, data_dir))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier chain trained on the two ``labels`` categories: junk, then toxic."""
    docs = _texts(spark, data_dir)
    labels = load_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    scores = score_categories(docs, train_chain(docs, labels, ["junk", "toxic"]))
    return scores.selectExpr("doc_id", "p_junk", "p_toxic", "p_toxic > 0.5 AS toxic")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _removal_metrics() -> list[Column]:
    return [
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        removed_bytes().alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
    ]
