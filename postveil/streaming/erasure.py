"""Match a stream of erasure requests against the live feed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postveil.functions.posts import identities
from postveil.functions.pseudonyms import keyed_pseudonym
from postveil.layout import SEQ
from postveil.operators.frames import cached
from postveil.operators.joins import lookup_join
from postveil.sources.versioned import Batch, VersionedTable
from postveil.streaming.batches import Schedule, for_each_batch


def match_erase_requests(
    records: DataFrame,
    requests: DataFrame,
    schedule: Schedule,
    *,
    output: str,
    memory: str,
    key: str,
    recall_period: datetime.timedelta = datetime.timedelta(days=7),
) -> StreamingQuery:
    """Append (request_id, seq, action) for each record that names the subject of an erasure request.

    Records received within ``recall_period`` before the request are marked ``recall``, and later ones
    ``withhold``. Requests never expire and may arrive late, so a watermark cannot evict either side of
    the join. Both sides are stored as tables under ``memory`` instead of in a state store, where a
    frequently named person would cause partition skew. The tables hold keyed hashes, not names.
    """
    subject = keyed_pseudonym(F.col("name"), key).alias("subject")
    names = F.array_distinct(F.array_compact(identities(records.schema)["name"]))
    observations = (
        records.select(SEQ, "received_at", names.alias("names"))
        .withColumn("name", F.explode_outer("names"))
        .select(subject, SEQ, "received_at")
    )
    erase_requests = requests.filter(F.col("kind") == "erase").select(
        subject, "request_id", "requested_at"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        observation_table, request_table = (
            VersionedTable(spark, f"{memory}/{name}")
            for name in ("sightings", "requests")
        )
        with cached(batch_df):
            new_observations = batch_df.select(*observations.columns).dropna()
            batch_requests = (
                batch_df.select(*erase_requests.columns).dropna().distinct()
            )
            stored_requests = request_table.read_or(batch_requests)
            new_requests = batch_requests.join(stored_requests, "request_id", "anti")
            matches = lookup_join(
                new_observations,
                stored_requests.unionByName(new_requests),
                "subject",
                "inner",
            )
            min_requested_at = (
                new_requests.agg(F.min("requested_at")).first()[0]
                if observation_table.exists
                else None
            )
            if min_requested_at is not None:
                # A literal lower bound can be pushed down, letting the scan skip older files.
                recall_start = F.lit(str(min_requested_at - recall_period)).cast(
                    "timestamp_ntz"
                )
                recent_observations = observation_table.read().filter(
                    F.col("received_at") >= recall_start
                )
                matches = matches.unionByName(
                    lookup_join(recent_observations, new_requests, "subject", "inner")
                )
            # Commit the matches first: they are only correct until this batch is added to the state tables.
            VersionedTable(spark, output).append(
                _derive_actions(matches, recall_period), batch=batch
            ).compact()
            observation_table.append(new_observations, batch=batch).compact(
                "received_at"
            )
            request_table.append(new_requests, batch=batch).compact()

    return for_each_batch(
        observations.unionByName(erase_requests, allowMissingColumns=True),
        schedule,
        process_batch,
    )


def _derive_actions(matches: DataFrame, recall_period: datetime.timedelta) -> DataFrame:
    received_at = F.col("received_at")
    requested_at = F.col("requested_at")
    action = (
        F.when(received_at < requested_at, "recall")
        .otherwise("withhold")
        .alias("action")
    )
    return matches.filter(received_at >= requested_at - recall_period).select(
        "request_id", SEQ, action
    )
