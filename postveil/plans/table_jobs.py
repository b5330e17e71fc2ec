"""Jobs that de-identify a table of typed records.

Each job publishes the vault before the records, so every visible pseudonym can be reversed.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postveil.functions.pseudonyms import require_key
from postveil.layout import SEQ, TEXT
from postveil.operators.deidentify import deidentify
from postveil.operators.frames import repartition_if_skewed
from postveil.operators.identities import list_identities, list_names, pseudonymize
from postveil.operators.joins import covering_ranges, lookup_join
from postveil.operators.ordering import sort_for_write
from postveil.operators.redaction import Policy
from postveil.operators.vault import build_entries_by
from postveil.session import (
    cut_lineage_and_observe,
    cut_lineage,
    get_shuffle_partitions,
)
from postveil.sources.plain_folder import publish_plain
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import (
    WRITE_ID,
    WRITES_PER_MERGE,
    VersionedTable,
    publish,
    require_disjoint_paths,
)

# Approximate size of a record in Parquet. Only used to choose the number of ranges for new ids.
_TYPICAL_RECORD_BYTES = 256
_PARTS_PER_TASK = 4

_log = logging.getLogger(__name__)


def deidentify_table(
    records: DataFrame,
    *,
    vault: str,
    output: str,
    key: str,
    policy: Policy,
    fields: Sequence[str] = (TEXT,),
    run: int | None = None,
) -> int:
    """Add new names to ``vault``, publish the de-identified records to ``output`` and return the row count.

    Pseudonyms are stable across runs that share a vault. Use a separate ``output`` for each run.
    """
    spark = records.sparkSession
    require_key(key)
    require_disjoint_paths(spark, output, vault)
    names, metrics = cut_lineage_and_observe(
        list_names(records), n_without_seq=F.count_if(F.isnull(SEQ))
    )
    vault_entries = Vault(spark, vault).register(names, key, run)
    # The extracted names are joined back on seq, so they can only be reused if it is never null.
    reusable_names = None if metrics["n_without_seq"] else names
    return publish_and_count(
        deidentify(
            repartition_if_skewed(records),
            policy,
            key,
            vault_entries,
            fields,
            reusable_names,
        ),
        output,
    )


def publish_and_count(
    df: DataFrame, output: str, file_format: str = "parquet", plain: bool = False
) -> int:
    """Publish ``df`` as a table version or a ``plain`` folder and return the row count observed during the write."""
    observation = Observation()
    write = publish_plain if plain else publish
    write(
        df.observe(observation, F.count("*").alias("n")),
        output,
        file_format=file_format,
    )
    _log.info("published %s records at %s", observation.get["n"], output)
    return observation.get["n"]


def backfill(
    records: DataFrame,
    *,
    vault: str,
    output: str,
    key: str,
    policy: Policy,
    fields: Sequence[str] = (TEXT,),
    days_per_step: int = 1,
    max_steps: int | None = None,
) -> list[datetime.date]:
    """De-identify an archive, publish it partitioned by arrival date and return the days still pending.

    Each step commits its data and progress metadata atomically. After a failure or a stop at
    ``max_steps``, a rerun skips completed days and ignores partial writes.
    """
    spark = records.sparkSession
    require_key(key)
    require_disjoint_paths(spark, output, vault)
    table = VersionedTable(spark, output)
    finished_days = set(table.version.notes.get("finished_days", ()))
    day_col = F.to_date("received_at")
    all_days = [day for (day,) in records.select(day_col).distinct().collect()]
    pending_days = sorted(day for day in all_days if str(day) not in finished_days)
    for offset in range(0, len(pending_days), days_per_step)[:max_steps]:
        days = pending_days[offset : offset + days_per_step]
        # The range predicate is pushed down to the scan, which can then skip files for other days.
        batch = records.filter(day_col.between(days[0], days[-1]) & day_col.isin(*days))
        vault_entries = Vault(spark, vault).register(list_identities(batch), key)
        finished_days.update(map(str, days))
        table.append(
            deidentify(batch, policy, key, vault_entries, fields).withColumn(
                "day", day_col
            ),
            partition_by=["day"],
            notes={"finished_days": sorted(finished_days)},
        )
    return [day for day in pending_days if str(day) not in finished_days]


def upsert_release(
    batch: DataFrame,
    *,
    vault: str,
    output: str,
    quarantine: str,
    key: str,
    policy: Policy,
    fields: Sequence[str] = (TEXT,),
    range_bytes: int = 256 << 20,
) -> None:
    """Upsert a batch into a de-identified table with one row per post id.

    The record with the highest ``seq`` is kept and ``first_seq`` tracks the lowest, so batches may be
    replayed or arrive out of order. The latest records are selected using only the key columns, and
    only those records are de-identified.

    New ids are stored in ranges of about ``range_bytes``, one write per range. A batch rewrites only the
    ranges in which it changes a row and keeps them separate. Small ranges are compacted periodically.
    """
    spark = batch.sparkSession
    require_key(key)
    require_disjoint_paths(spark, output, vault, quarantine)
    with_id = batch.filter(F.isnotnull("id"))
    without_id = batch.filter(F.isnull("id"))
    quarantine_table = VersionedTable(spark, quarantine)
    quarantine_table.append(
        without_id.join(quarantine_table.read_or(without_id).select(SEQ), SEQ, "anti")
    ).compact()
    names = cut_lineage(list_names(with_id))
    vault_entries = Vault(spark, vault).register(names, key)

    table = VersionedTable(spark, output)
    empty = with_id.limit(0).withColumns({"first_seq": F.col(SEQ), WRITE_ID: F.lit("")})
    existing = (
        table.read(with_write_id=True) if table.exists else empty
    ).withColumnRenamed(WRITE_ID, "_range")
    changes, metrics = cut_lineage_and_observe(
        _compute_changes(with_id, existing),
        n_new=F.count_if(F.isnull("_range")),
        touched=F.collect_set("_range"),
    )
    affected_ranges = metrics["touched"]
    n_new_ranges = metrics["n_new"] * _TYPICAL_RECORD_BYTES // range_bytes + 1
    inserts = changes.filter(F.isnull("_range")).repartitionByRange(n_new_ranges, "id")
    inserts = cut_lineage(
        inserts.withColumn("_range", F.spark_partition_id().cast("string"))
    )
    changes = changes.filter(F.isnotnull("_range")).unionByName(inserts)

    # Repartition explicitly: masking costs far more per byte than Spark assumes when coalescing join partitions.
    repartitioned = with_id.repartition(spark.sparkContext.defaultParallelism, SEQ)
    upserts = repartitioned.join(
        changes.filter("is_offered").select(SEQ, "first_seq", "_range"), SEQ
    )
    updates = changes.selectExpr(
        "id", "is_offered AS _is_replaced", "first_seq AS _first_seq"
    )
    retained = (
        existing.filter(F.col("_range").isin(affected_ranges))
        .join(updates, "id", "left")
        .filter("_is_replaced IS NOT TRUE")
    )
    retained = retained.withColumn(
        "first_seq", F.least("first_seq", "_first_seq")
    ).select(upserts.columns)
    merged = deidentify(upserts, policy, key, vault_entries, fields, names).unionByName(
        retained
    )
    # There may be far fewer ranges than cores, so salt each across tasks. More buckets than tasks reduces hash skew.
    n_buckets = (
        _PARTS_PER_TASK
        * get_shuffle_partitions(spark)
        // (n_new_ranges + len(affected_ranges))
        + 1
    )
    clustered = merged.repartition(
        "_range", F.pmod(F.xxhash64("id"), F.lit(n_buckets))
    ).sortWithinPartitions("id")
    table.append(clustered, split_by="_range", dropping=set(affected_ranges))
    table.compact("id", below_bytes=range_bytes // WRITES_PER_MERGE)


def pseudonymize_table(
    records: DataFrame, *, by: str, entries: str, output: str, key: str
) -> None:
    """Publish this run's vault ``entries``, then the records pseudonymized on the identifying field ``by``."""
    require_disjoint_paths(records.sparkSession, output, entries)
    publish(build_entries_by(list_identities(records), key, by), entries)
    publish(pseudonymize(records, key, by=by), output)


def export_ndjson(
    records: DataFrame, output: str, order_by: Sequence[str] = ()
) -> VersionedTable:
    """Publish records as NDJSON. With ``order_by``, reading the files in name order yields sorted rows."""
    return publish(
        sort_for_write(records, *order_by) if order_by else records,
        output,
        file_format="json",
    )


def _compute_changes(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return (id, seq, first_seq, is_offered, _range) for each id that the batch inserts or updates.

    ``is_offered`` is true if the incoming record is the latest. ``_range`` is the range that holds the
    existing row, or null for a new id.
    """
    incoming = cut_lineage(
        batch.groupBy("id").agg(F.max(SEQ).alias("newest"), F.min(SEQ).alias("oldest"))
    )
    candidates = existing.filter(covering_ranges(incoming, "id")).select(
        "id", SEQ, "first_seq", "_range"
    )
    is_newer = F.coalesce(F.col("newest") > F.col(SEQ), F.lit(True))
    joined = incoming.join(
        lookup_join(candidates, incoming.select("id"), "id", "semi"), "id", "left"
    )
    return joined.filter(is_newer | (F.col("oldest") < F.col("first_seq"))).select(
        "id",
        F.greatest("newest", SEQ).alias(SEQ),
        F.least("oldest", "first_seq").alias("first_seq"),
        is_newer.alias("is_offered"),
        "_range",
    )
