"""Operators for releases: published datasets of pseudonymized posts.

A release has the key ``release_no``, a ``text``, the author ``user`` and a list ``user_mentions``.
The ``name`` and ``screen_name`` of those identities hold a pseudonym.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions.arrays import concat_non_null
from postveil.functions.pseudonyms import keyed_pseudonym
from postveil.layout import AUTHOR, MENTIONS, TEXT
from postveil.operators.detection import Finder
from postveil.operators.joins import attach_lookup, lookup_join
from postveil.operators.redaction import Policy, redact_column
from postveil.operators.vault import resolve_owners
from postveil.session import cut_lineage

RELEASE_KEY = "release_no"


def list_pseudonym_usages(release: DataFrame) -> DataFrame:
    """Return one (release_no, pos, pseudonym) row per named identity. The author has position 0."""
    usages_df = release.select(
        RELEASE_KEY, F.posexplode(_pseudonyms()).alias("pos", "pseudonym")
    )
    return usages_df.filter(F.isnotnull("pseudonym"))


def reidentify(release: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each pseudonym usage with its status and, if ``resolved``, the original name."""
    joined_df = lookup_join(
        list_pseudonym_usages(release), resolve_owners(entries), "pseudonym"
    )
    status = F.coalesce("status", F.lit("unknown")).alias("status")
    return joined_df.select(
        RELEASE_KEY, "pos", "pseudonym", status, "name", "screen_name"
    )


def reconcile(release: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the pseudonyms found only in the release (``missing``) or only in the vault (``unused``)."""
    usage_counts_df = (
        list_pseudonym_usages(release)
        .groupBy("pseudonym")
        .agg(F.count("*").alias("n_uses"), F.min(RELEASE_KEY).alias("first_release_no"))
    )
    entry_counts_df = entries.groupBy("pseudonym").agg(F.count("*").alias("n_entries"))
    status = F.when(F.isnull("n_entries"), "missing").when(F.isnull("n_uses"), "unused")
    return (
        usage_counts_df.join(entry_counts_df, "pseudonym", "full")
        .select(
            "pseudonym",
            status.alias("status"),
            "n_uses",
            "n_entries",
            "first_release_no",
        )
        .filter(F.isnotnull("status"))
        .fillna(0, ["n_uses", "n_entries"])
    )


def build_rekey_mapping(
    release: DataFrame, entries: DataFrame, new_key: str
) -> DataFrame:
    """Return one (old_pseudonym, new_pseudonym, is_resolved) row per pseudonym in the release.

    The new pseudonym is derived from the name. If the vault cannot resolve the name, it is derived from
    the old pseudonym, which keeps that person's posts linked without guessing their identity.
    """
    pseudonyms_df = list_pseudonym_usages(release).select("pseudonym").distinct()
    subject = F.coalesce("name", F.concat(F.lit("old:"), "pseudonym"))
    return pseudonyms_df.join(resolve_owners(entries), "pseudonym", "left").select(
        F.col("pseudonym").alias("old_pseudonym"),
        keyed_pseudonym(subject, new_key).alias("new_pseudonym"),
        F.isnotnull("name").alias("is_resolved"),
    )


def rekey(release: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace every pseudonym in the release using a ``mapping`` from ``build_rekey_mapping``."""

    def rekey_identity(identity: Column) -> Column:
        new_pseudonym = F.col("_new")[identity["name"]]
        return identity.withField("name", new_pseudonym).withField(
            "screen_name", new_pseudonym
        )

    lookup_df = mapping.select("old_pseudonym", "new_pseudonym")
    joined_df = attach_lookup(release, _pseudonyms(), lookup_df, "_new")
    updates = {
        AUTHOR: rekey_identity(F.col(AUTHOR)),
        MENTIONS: F.transform(MENTIONS, rekey_identity),
    }
    return joined_df.withColumns(updates).drop("_new")


def rescan(release: DataFrame, finders: Sequence[Finder]) -> DataFrame:
    """Mask the release's texts again, adding ``n_ranges`` and ``entity_types`` for the newly masked ranges."""
    redacted_df = redact_column(release, Policy(finders, urls=None))
    entity_types = F.sort_array(F.array_distinct("targets.entity_type"))
    return redacted_df.select(
        *release.columns,
        F.size("targets").alias("n_ranges"),
        F.array_join(entity_types, ",").alias("entity_types"),
    )


def filter_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return distinct (request_id, requested_at, name) rows for requests of ``kind`` with a non-null name."""
    filtered_df = requests.filter((F.col("kind") == kind) & F.isnotnull("name"))
    return filtered_df.select("request_id", "requested_at", "name").distinct()


def find_subject_posts(
    requests: DataFrame, release: DataFrame, entries: DataFrame
) -> DataFrame:
    """For each access request, return the released posts that the data subject wrote or is mentioned in.

    Matches all of the subject's pseudonyms except shared ones, which could expose someone else.
    """
    access_df = filter_requests_by_kind(requests, "access").select("request_id", "name")
    owners_df = lookup_join(
        resolve_owners(entries), access_df.select("name").distinct(), "name", "semi"
    ).select("pseudonym", "name")
    subject_posts_df = cut_lineage(
        lookup_join(
            list_pseudonym_usages(release), cut_lineage(owners_df), "pseudonym", "inner"
        )
        .groupBy(RELEASE_KEY, "name")
        .agg(
            F.bool_or(F.col("pos") == 0).alias("is_author"),
            F.count_if(F.col("pos") > 0).cast("int").alias("n_mentions"),
        )
        .join(release.select(RELEASE_KEY, TEXT), RELEASE_KEY)
    )
    responses_df = lookup_join(subject_posts_df, access_df, "name", "inner")
    return responses_df.select(
        "request_id", RELEASE_KEY, "is_author", "n_mentions", TEXT
    )


def erase_from_release(
    release: DataFrame, entries: DataFrame, names: DataFrame
) -> DataFrame:
    """Remove posts by, and mentions of, any pseudonym belonging to ``names``."""
    pseudonyms_df = (
        lookup_join(entries, names, "name", "semi").select("pseudonym").distinct()
    )
    lookup_df = cut_lineage(pseudonyms_df).withColumn("is_erased", F.lit(True))
    flagged_df = attach_lookup(release, _pseudonyms(), lookup_df, "_erased")

    def is_retained(identity: Column) -> Column:
        return F.isnull(F.col("_erased")[identity["name"]])

    retained_df = flagged_df.filter(is_retained(F.col(AUTHOR)))
    return retained_df.withColumn(MENTIONS, F.filter(MENTIONS, is_retained)).drop(
        "_erased"
    )


def erase_from_vault(entries: DataFrame, names: DataFrame) -> DataFrame:
    """Remove all entries for ``names``, whether current or superseded."""
    return lookup_join(entries, names, "name", "anti").select(*entries.columns)


def _pseudonyms() -> Column:
    return concat_non_null(F.array(f"{AUTHOR}.name"), F.col(f"{MENTIONS}.name"))
