"""Fault injection helpers for recovery tests."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest import mock

from pyspark.sql import SparkSession

from postveil.sources.filesystem import HadoopFileSystem


class Stopped(Exception):
    """Simulates an application crash."""


def fail_before_publish(path: str) -> AbstractContextManager:
    """Fail writes to the table at ``path`` after the data files are written but before the commit."""
    create_text = HadoopFileSystem.create_text

    def create_text_or_fail(fs: HadoopFileSystem, target: str, text: str) -> None:
        if target.startswith(f"{path}/"):
            raise Stopped
        create_text(fs, target, text)

    return mock.patch.object(HadoopFileSystem, "create_text", create_text_or_fail)


def drop_cached_blocks(spark: SparkSession) -> int:
    """Drop all cached blocks to simulate executor loss, and return the number of affected RDDs."""
    jsc = spark.sparkContext._jsc
    rdd_ids = list(jsc.getPersistentRDDs())
    for rdd_id in rdd_ids:
        jsc.env().blockManager().master().removeRdd(rdd_id, True)
    return len(rdd_ids)
