"""Audit reports on PII in ``posts`` and the residual risk after de-identification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postveil.functions.recognizers import ALL_TYPES
from postveil.learning.annotations import evaluate_finders
from postveil.operators import identity_audits, text_audits
from postveil.queries.common import (
    EXAMPLE_KEY,
    load_finders,
    load_policy,
    load_current_entries,
)
from postveil.session import new_scratch_dir
from postveil.sources.tables import load_table
from postveil.sources.versioned import publish


def pii_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PII findings by arrival date, language and entity type."""
    return text_audits.daily_report(
        _load_posts(spark, data_dir), load_finders(spark, data_dir, ALL_TYPES)
    )


def frequent_masked_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allowlist candidates: values that account for at least 1% of their entity type's findings."""
    frequent = text_audits.frequent_values(
        _load_posts(spark, data_dir), load_finders(spark, data_dir)
    )
    return frequent.withColumnRenamed("count", "approx_count")


def masked_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-language quantiles of the fraction of each text that is masked."""
    return text_audits.masked_share_quantiles(
        _load_posts(spark, data_dir), load_finders(spark, data_dir)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 findings per entity type, with context, for manual review."""
    return text_audits.sample_findings(
        _load_posts(spark, data_dir), load_finders(spark, data_dir, ALL_TYPES)
    )


def redaction_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts where masking by position and masking every occurrence give different results."""
    return text_audits.compare_redaction_modes(
        _load_posts(spark, data_dir), load_policy(spark, data_dir)
    )


def residual_identity_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields of de-identified records that still contain one of the record's original names or handles."""
    return text_audits.find_residual_leaks(
        _load_posts(spark, data_dir), load_policy(spark, data_dir)
    )


def link_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target URLs that contain credentials or contact details, by host."""
    return text_audits.find_link_leaks(_load_posts(spark, data_dir))


def unlisted_text_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find handles that are masked in a post's text but missing from its list of mentions."""
    return text_audits.find_unlisted_mentions(
        _load_posts(spark, data_dir), load_finders(spark, data_dir)
    )


def near_miss_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt or differently cased place names that exact matching misses."""
    return text_audits.find_near_miss_places(
        _load_posts(spark, data_dir), load_table(spark, data_dir, "gazetteer")
    )


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the built-in detectors against human annotations."""
    annotated = load_table(spark, data_dir, "annotated_texts")
    return evaluate_finders(annotated, load_finders(spark, data_dir, ALL_TYPES))


def identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's name and handle history. A rename splits an author across two pseudonyms."""
    return identity_audits.name_history(_load_posts(spark, data_dir))


def namesake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find display names that are shared by multiple accounts or have multiple spellings."""
    return identity_audits.name_collisions(_load_posts(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared names and renames."""
    return identity_audits.account_clusters(_load_posts(spark, data_dir))


def quasi_identifier_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's k-anonymity over the profile fields that remain unmasked."""
    return identity_audits.profile_risk(_load_posts(spark, data_dir))


def reply_thread_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each post to its reply thread, so threads with contact or card details can be withheld in full."""
    return identity_audits.thread_exposure(_load_posts(spark, data_dir))


def pseudonymous_interaction_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mention, repost and quote edges between pseudonyms."""
    edges = identity_audits.interaction_graph(
        _load_posts(spark, data_dir), EXAMPLE_KEY, load_current_entries(spark, data_dir)
    )
    return publish(edges, new_scratch_dir(spark, "edges")).read()


def approx_identity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct names and accounts per day, and cumulative distinct names, for sizing the vault."""
    return identity_audits.daily_identity_counts(_load_posts(spark, data_dir))


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "posts")
