"""Exactly-once streaming writes to versioned tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postveil.sources.versioned import Batch


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: A checkpoint directory on shared storage. A restarted query resumes from it.
        interval: The trigger interval, such as ``"1 minute"``. If unset, the query processes all
            available input and stops.
        batch_bytes: The input size limit per micro-batch for file sources, which bounds the work lost
            on interruption. A backlog is split into as many batches as needed. Jobs that take a
            streaming DataFrame use that source's own options instead.
    """

    checkpoint: str
    interval: str | None = None
    batch_bytes: int = 64 << 30


def for_each_batch(
    stream: DataFrame,
    schedule: Schedule,
    handler: Callable[[DataFrame, Batch], object],
) -> StreamingQuery:
    """Start ``stream`` and pass each micro-batch to ``handler``.

    On restart, Spark replays the unfinished batch. A handler that passes the ``Batch`` to every
    table write is idempotent: it completes the remaining writes and skips those already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so it has the same lifetime as the batch ID sequence.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Batch(query_id, batch_id))

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", schedule.checkpoint).start()
