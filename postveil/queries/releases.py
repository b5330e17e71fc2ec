"""Queries for maintaining the previously published releases in ``released_posts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.layout import MENTIONS
from postveil.operators import releases
from postveil.operators.joins import lookup_join
from postveil.operators.releases import RELEASE_KEY
from postveil.plans import release_jobs
from postveil.queries.common import (
    NEXT_EXAMPLE_KEY,
    join_with_commas,
    load_finders,
    init_vault,
)
from postveil.session import new_scratch_dir
from postveil.sources.tables import load_table
from postveil.sources.versioned import publish, read_published


def reidentify_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the names for a release's pseudonyms, leaving ambiguous pseudonyms unresolved."""
    names = releases.reidentify(*_load_release_and_entries(spark, data_dir))
    return publish(names, new_scratch_dir(spark, "reidentified")).read()


def release_vault_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find released pseudonyms that are missing from the vault and vault entries that no release uses."""
    return releases.reconcile(*_load_release_and_entries(spark, data_dir))


def release_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the release to deterministic pseudonyms under a new key, and count unresolved ones per post."""
    release, entries = _load_release_and_entries(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "rekey")
    mapping_path = f"{scratch_dir}/mapping"
    output_path = f"{scratch_dir}/release"
    release_jobs.rekey_release(
        release,
        entries,
        new_key=NEXT_EXAMPLE_KEY,
        vault=f"{scratch_dir}/vault",
        mapping=mapping_path,
        output=output_path,
    )
    unresolved = (
        read_published(spark, mapping_path)
        .filter("NOT is_resolved")
        .selectExpr("old_pseudonym AS pseudonym")
    )
    unresolved_counts = (
        lookup_join(
            releases.list_pseudonym_usages(release), unresolved, "pseudonym", "semi"
        )
        .groupBy(RELEASE_KEY)
        .count()
    )
    release_with_counts = read_published(spark, output_path).join(
        unresolved_counts, RELEASE_KEY, "left"
    )
    return _names_view(
        release_with_counts,
        F.coalesce("count", F.lit(0)).cast("int").alias("n_unresolved"),
    )


def release_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the release masked with the current detectors, and return the texts that changed."""
    scratch_dir = new_scratch_dir(spark, "rescan")
    return release_jobs.rescan_release(
        load_table(spark, data_dir, "released_posts"),
        load_finders(spark, data_dir),
        output=f"{scratch_dir}/release",
        patches=f"{scratch_dir}/patches",
    )


def subject_access_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each access request, return the released posts that the data subject wrote or is mentioned in."""
    scratch_dir = new_scratch_dir(spark, "access")
    return release_jobs.answer_access_requests(
        load_table(spark, data_dir, "subject_requests"),
        *_load_release_and_entries(spark, data_dir),
        output=f"{scratch_dir}/answers",
        unmatched=f"{scratch_dir}/unmatched",
    )


def subject_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests, and return the remaining posts with the number of mentions removed from each."""
    release = load_table(spark, data_dir, "released_posts")
    scratch_dir = new_scratch_dir(spark, "erasure")
    release_jobs.erase_subjects(
        load_table(spark, data_dir, "subject_requests"),
        release=publish(release, f"{scratch_dir}/release").path,
        vault=init_vault(spark, data_dir, scratch_dir),
    )
    counts_before = release.select(
        RELEASE_KEY, F.array_size(MENTIONS).alias("n_before")
    )
    n_removed = F.coalesce(F.col("n_before") - F.array_size(MENTIONS), F.lit(0)).alias(
        "n_removed"
    )
    return _names_view(
        read_published(spark, f"{scratch_dir}/release").join(
            counts_before, RELEASE_KEY
        ),
        n_removed,
    )


def _load_release_and_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "released_posts"), load_table(
        spark, data_dir, "vault_entries"
    )


def _names_view(release: DataFrame, count_col: Column) -> DataFrame:
    mentions = join_with_commas(F.col(f"{MENTIONS}.name")).alias("mentions")
    return release.select(
        RELEASE_KEY, F.col("user.name").alias("author"), mentions, count_col
    )
