"""Merge byte ranges and remove them from text.

A span is a ``struct<start, end>`` of zero-based offsets into the text's UTF-8 bytes, with ``end`` exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postveil.functions.arrays import empty_array
from postveil.functions.sql import let_expr
from postveil.llm.documents import attach, document_key_columns, text_bytes

_OUTSIDE_SPANS_SQL = """
    array_join(transform(sequence(0, size(spans)), i -> cast(substring(
        data,
        coalesce(get(spans, i - 1).end, 0) + 1,
        coalesce(get(spans, i).start, length(data)) - coalesce(get(spans, i - 1).end, 0)) AS string)), '')"""


def with_spans(
    docs: DataFrame, byte_ranges: DataFrame, min_bytes: int = 1
) -> DataFrame:
    """Add ``spans``: each document's ``byte_ranges``, merged and sorted, keeping spans of at least ``min_bytes``.

    ``byte_ranges`` has columns (doc_id, text_key, start, end); ranges may be adjacent, overlapping or duplicated.
    """
    key_cols = ["doc_id", "text_key"]
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    merged_df = (
        byte_ranges.withColumn("opens", new_span_start)
        .select(*key_cols, F.max("opens").over(window).alias("start"), "end")
        .groupBy(*key_cols, "start")
        .agg(F.max("end").alias("end"))
        .filter(F.col("end") - F.col("start") >= min_bytes)
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    empty_spans = empty_array("struct<start: int, end: int>")
    return attach(docs, merged_df, *document_key_columns()).withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )


def removed_bytes() -> Column:
    """Return the total number of bytes in ``spans``."""
    return F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def kept_bytes() -> Column:
    """Return the exact bytes of the text outside ``spans``, even if a span splits a multi-byte character."""
    return let_expr(
        data=text_bytes(), spans=F.col("spans"), result=_OUTSIDE_SPANS_SQL
    ).cast("binary")


def kept_text() -> Column:
    """Return the text outside ``spans``. Partially covered characters are kept, and null text stays null."""
    aligned_spans = f"""
        transform(given, span -> struct({_align_to_char_boundary_sql("span.start", "+")} AS start,
                                        {_align_to_char_boundary_sql("span.end", "-")} AS end))"""
    remaining_text = let_expr(
        data=text_bytes(),
        given=F.col("spans"),
        spans=aligned_spans,
        result=_OUTSIDE_SPANS_SQL,
    )
    return F.when(F.size("spans") > 0, remaining_text).otherwise(F.col("text"))


def _align_to_char_boundary_sql(offset: str, sign: str) -> str:
    """Build SQL that moves an offset past UTF-8 continuation bytes (at most three per character)."""
    when_clauses = " ".join(
        f"WHEN substring(data, {offset} {sign} {step} + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {step}"
        for step in range(3)
    )
    return f"{offset} {sign} CASE {when_clauses} ELSE 3 END"
