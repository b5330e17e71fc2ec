"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages but the last preserve their input columns, including
any extra ones. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.llm.decontamination import find_contamination
from postveil.llm.documents import apply_preserving_columns
from postveil.llm.jaccard import deduplicate_similar
from postveil.llm.language import identify_language, train_dictionaries
from postveil.llm.packing import pack_documents
from postveil.llm.suffix_dedup import remove_repeated_passages
from postveil.session import new_scratch_dir
from postveil.sources.tables import load_table


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages present in the ``lang`` column.

    A document's own ``lang`` may be null or wrong, and is not modified. Texts that are null or have no
    letters are dropped; if no row has a language, only those are dropped. Duplicate rows are all kept
    or all dropped.
    """
    dictionaries = train_dictionaries(docs)
    return apply_preserving_columns(
        docs, lambda df: identify_language(df, dictionaries).filter("NOT rejected")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words are never clustered."""
    return deduplicate_similar(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Rows with a null text or id are unchanged.
    """
    deduped_df = apply_preserving_columns(
        docs,
        lambda df: remove_repeated_passages(df).filter("size(spans) = 0 OR text != ''"),
    )
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    benchmark_df = load_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into training sequences. A null or empty text counts as one token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", drop_unknown_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch directory."""
    docs = load_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
