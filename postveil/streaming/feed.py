"""Streaming jobs for a live feed of typed records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postveil.functions.findings import counts_by_type
from postveil.functions.posts import event_time_ms, root_post_slot
from postveil.functions.pseudonyms import require_key
from postveil.layout import SEQ, TEXT
from postveil.operators.deidentify import deidentify
from postveil.operators.detection import Finder, with_findings
from postveil.operators.frames import cached, unnest
from postveil.operators.identities import list_names
from postveil.operators.joins import covering_ranges, lookup_join
from postveil.operators.redaction import Policy
from postveil.session import cut_lineage
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import Batch, VersionedTable, require_disjoint_paths
from postveil.streaming.batches import Schedule, for_each_batch

HOUR_MS = 3_600_000

_log = logging.getLogger(__name__)


def publish_first_deliveries(
    records: DataFrame,
    schedule: Schedule,
    *,
    vault: str,
    output: str,
    key: str,
    policy: Policy,
    fields: Sequence[str] = (TEXT,),
) -> StreamingQuery:
    """Deduplicate posts by ID with no time limit, de-identify them and append them to ``output``.

    Records without an ID are always published. The output table itself serves as the deduplication
    state, so there is no separate state to expire or drift out of sync.
    """
    require_key(key)
    require_disjoint_paths(records.sparkSession, output, vault)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = VersionedTable(batch_df.sparkSession, output)
        if table.has_batch(batch):
            return
        with cached(batch_df):
            first_seqs = cut_lineage(_first_delivery_seqs(batch_df, table))
            names = cut_lineage(list_names(batch_df).join(first_seqs, SEQ, "semi"))
            vault_store = Vault(batch_df.sparkSession, vault).register(names, key)
            deidentified = deidentify(
                batch_df.join(first_seqs, SEQ, "semi"),
                policy,
                key,
                vault_store,
                fields,
                names,
            )
            table.append(deidentified, batch=batch).compact("id")

    return for_each_batch(records, schedule, process_batch)


def monitor_hourly(
    records: DataFrame, schedule: Schedule, *, output: str, finders: Sequence[Finder]
) -> StreamingQuery:
    """Maintain counts of findings, records and late records by event-time hour and entity type at ``output``.

    There is no watermark, so late data is always counted. A record is late if it arrives more than an hour
    after its event time. Records with no event time are counted separately; see ``records_without_event_time``.
    """
    since_epoch = F.col("received_at") - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    received_ms = since_epoch.cast("decimal(20,6)") * 1000
    texts = records.select(
        SEQ,
        root_post_slot(records.schema).expanded_text().alias(TEXT),
        (event_time_ms() - event_time_ms() % HOUR_MS).alias("hour_ms"),
        (received_ms > event_time_ms() + HOUR_MS).alias("is_late"),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = VersionedTable(batch_df.sparkSession, output)
        if table.has_batch(batch):
            return
        with cached(batch_df):
            n_missing_time = (
                table.version.notes.get("n_untimed", 0)
                + batch_df.filter(F.isnull("hour_ms")).count()
            )
            findings_df = with_findings(
                batch_df.filter(F.isnotnull("hour_ms")), finders
            )
            new_counts = unnest(
                findings_df, counts_by_type(F.col("findings")), "hour_ms", "is_late"
            ).select(
                "hour_ms",
                "entity_type",
                "n_findings",
                F.lit(1).alias("n_records"),
                F.col("is_late").cast("int").alias("n_late"),
            )
            sums = [
                F.sum(name).alias(name)
                for name in ("n_findings", "n_records", "n_late")
            ]
            totals = (
                table.read_or(new_counts)
                .unionByName(new_counts)
                .groupBy("hour_ms", "entity_type")
                .agg(*sums)
            )
            table.replace(totals, batch=batch, notes={"n_untimed": n_missing_time})
        _log.info("%s records so far had no event time", n_missing_time)

    return for_each_batch(texts, schedule, process_batch)


def records_without_event_time(spark: SparkSession, output: str) -> int:
    """Return how many records ``monitor_hourly`` excluded from ``output`` for having no event time."""
    return VersionedTable(spark, output).version.notes.get("n_untimed", 0)


def _first_delivery_seqs(
    batch_df: DataFrame, output_table: VersionedTable
) -> DataFrame:
    """Return the ``seq`` of each record that has no ID or is the first occurrence of its ID."""
    first_seqs = cut_lineage(
        batch_df.filter(F.isnotnull("id")).groupBy("id").agg(F.min(SEQ).alias(SEQ))
    )
    if output_table.exists:
        # IDs increase over time and compacted files are sorted by ID, so the scan skips files outside the ranges.
        published_ids = (
            output_table.read().select("id").filter(covering_ranges(first_seqs, "id"))
        )
        first_seqs = first_seqs.join(
            lookup_join(published_ids, first_seqs.select("id"), "id", "semi"),
            "id",
            "anti",
        )
    return first_seqs.select(SEQ).union(batch_df.filter(F.isnull("id")).select(SEQ))
