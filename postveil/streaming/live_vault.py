"""Streaming vault updates that track when and how often each name was seen.

New names get regular vault entries, so all other jobs can use the vault. Each batch also appends
one observation row per name, and those rows are aggregated on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postveil.functions.pseudonyms import require_key
from postveil.layout import SEQ
from postveil.operators.frames import cached
from postveil.operators.identities import list_identities
from postveil.operators.vault import build_entries
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import Batch
from postveil.streaming.batches import Schedule, for_each_batch

_OBSERVATION_SCHEMA = "name string, screen_name string, last_seq bigint, n_seen bigint"


def keep_vault_current(
    records: DataFrame, schedule: Schedule, *, vault: str, key: str
) -> StreamingQuery:
    """Register a stream's names in ``vault`` and count their occurrences. Existing entries never change."""
    require_key(key)
    initial_vault = Vault(records.sparkSession, vault)
    if not initial_vault.sightings().exists:
        empty_df = records.sparkSession.createDataFrame([], _OBSERVATION_SCHEMA)
        initial_vault.sightings().append(
            empty_df, notes={"runs_before": initial_vault.last_run}
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        vault_store = Vault(batch_df.sparkSession, vault)
        sightings = vault_store.sightings()
        if sightings.has_batch(batch):
            return
        with cached(batch_df):
            vault_store.register(batch_df, key)
            sightings.append(
                build_entries(batch_df, key).drop("pseudonym"), batch=batch
            ).compact(fold=_aggregate_observations)

    identities = list_identities(records).select(
        F.col(SEQ).cast("bigint"), "pos", "name", "screen_name"
    )
    return for_each_batch(identities, schedule, process_batch)


def read_live_vault(spark: SparkSession, vault: str) -> DataFrame:
    """Return one (name, pseudonym, screen_name, last_seq, n_seen) row per name, regardless of batch boundaries.

    Names that were imported, or stored before the stream started, keep their stored screen name. All
    others use the latest screen name seen in the stream.
    """
    sightings = Vault(spark, vault).sightings()
    name_stats = _aggregate_observations(
        sightings.read_or(spark.createDataFrame([], _OBSERVATION_SCHEMA))
    )
    name_stats = name_stats.withColumnRenamed("screen_name", "last_handle")
    is_streamed = (
        F.col("added_in") > sightings.version.notes.get("runs_before", 0)
    ) & F.isnotnull("n_seen")
    screen_name = (
        F.when(is_streamed, F.col("last_handle"))
        .otherwise(F.col("screen_name"))
        .alias("screen_name")
    )
    entries = Vault(spark, vault).current().join(name_stats, "name", "left")
    return entries.select(
        "name",
        "pseudonym",
        screen_name,
        "last_seq",
        F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
    )


def _aggregate_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("name").agg(
        F.max_by("screen_name", "last_seq").alias("screen_name"),
        F.max("last_seq").alias("last_seq"),
        F.sum("n_seen").alias("n_seen"),
    )
