"""Streaming jobs for newline-delimited files that land in a directory tree."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postveil.functions.pseudonyms import require_key
from postveil.layout import SEQ, TEXT
from postveil.operators.deidentify import deidentify
from postveil.operators.frames import cached
from postveil.operators.identities import list_identities
from postveil.operators.redaction import Policy
from postveil.plans.file_jobs import declared_records, quarantined, sort_out_declared
from postveil.sources import ndjson
from postveil.sources.text_files import announce_hidden, stream_text
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import Batch, VersionedTable, require_disjoint_paths
from postveil.streaming.batches import Schedule, for_each_batch


def deidentify_arriving_files(
    spark: SparkSession,
    source: str,
    schedule: Schedule,
    *,
    schema_file: str,
    vault: str,
    output: str,
    quarantine: str,
    key: str,
    policy: Policy,
    fields: Sequence[str] = (TEXT,),
    patterns: Sequence[str] = (),
) -> StreamingQuery:
    """Append the de-identified records of each new file to ``output``, with their ``file_name``.

    Lines are parsed with the declared schema, and any that are not JSON objects are quarantined. New
    names are committed to the vault before their records become visible.
    """
    require_key(key)
    require_disjoint_paths(spark, output, vault, quarantine)
    schema = ndjson.read_schema(spark, schema_file)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        session = batch_df.sparkSession
        with cached(sort_out_declared(ndjson.number_lines(batch_df), schema)) as lines:
            VersionedTable(session, quarantine).append(
                quarantined(lines), batch=batch
            ).compact()
            records = declared_records(lines)
            vault_store = Vault(session, vault).register(list_identities(records), key)
            deidentified = deidentify(records, policy, key, vault_store, fields)
            output_df = deidentified.withColumn(
                "file_name", F.col(SEQ)["file_name"]
            ).drop(SEQ)
            VersionedTable(session, output).append(
                output_df, file_format="json", batch=batch
            ).compact()

    return _watch_files(spark, source, patterns, schedule, process_batch)


def ingest_files(
    spark: SparkSession,
    source: str,
    schedule: Schedule,
    *,
    schema_file: str,
    table: str,
    ledger: str,
    quarantine: str,
) -> StreamingQuery:
    """Incrementally load new files into a typed ``table``, with each record's ``file_name``.

    Python literals are recovered and rejected lines are quarantined. The ``ledger`` audit table
    accounts for every input line, with the columns (file_name, status, n_lines).
    """
    schema = ndjson.read_schema(spark, schema_file)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(ndjson.parse_lines(batch_df)) as lines:
            outputs = {
                quarantine: lines.filter(F.col("status") == ndjson.REJECTED).select(
                    "file_name", "line"
                ),
                table: ndjson.apply_schema(
                    lines.filter(F.isnotnull("record")), schema, "file_name"
                ),
                ledger: ndjson.count_lines(lines),
            }
            for path, df in outputs.items():
                VersionedTable(batch_df.sparkSession, path).append(
                    df, batch=batch
                ).compact()

    return _watch_files(spark, source, (), schedule, process_batch)


def ingest_report(table: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return per-file line counts from ``ledger`` with record, distinct ID and repost counts from ``table``."""
    record_counts = table.groupBy("file_name").agg(
        F.count("*").alias("n_records"),
        F.countDistinct("id").alias("n_ids"),
        F.count_if(F.isnotnull("retweeted_status")).alias("n_reposts"),
    )
    return (
        ndjson.summarize_line_counts(ledger)
        .drop("n_records")
        .join(record_counts, "file_name", "left")
        .fillna(0)
    )


def _watch_files(
    spark: SparkSession,
    source: str,
    patterns: Sequence[str],
    schedule: Schedule,
    handler: Callable[[DataFrame, Batch], None],
) -> StreamingQuery:
    """Pass the lines of each new file to ``handler``, checking for hidden files at startup and after each batch."""
    notices_path = f"{schedule.checkpoint}/hidden-files"

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        handler(lines, batch)
        announce_hidden(lines.sparkSession, source, patterns, notices_path)

    lines = stream_text(spark, source, patterns, notices_path, schedule.batch_bytes)
    return for_each_batch(lines, schedule, process_batch)
