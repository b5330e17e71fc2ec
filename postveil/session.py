"""Spark session configuration and the shared directory for checkpoints and intermediate data."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

RECOMMENDED_SETTINGS = {
    # Redact the padded pseudonym keys, which appear in the unoptimized query plan.
    "spark.sql.redaction.string.regex": "[0-9A-F]{128}",
    "spark.ui.enabled": "false",
    # Checkpoints may contain plaintext, so let Spark delete them once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark greatly underestimates narrow projections of very wide tables, so broadcast on runtime statistics only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Masking is expensive per byte, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    # Recording the Python call site of every column triples the time to build the masking plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which ``settings`` may override."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("postveil").config(map=conf).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which all executors must be able to access.

    Only a local session may leave it unset, in which case a temporary directory is used. That directory may
    contain plaintext, so it is deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="postveil-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def cut_lineage_and_observe(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and return it with the values of ``aggregates``, observed in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return cut_lineage(df.observe(observation, *metric_cols)), observation.get


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
