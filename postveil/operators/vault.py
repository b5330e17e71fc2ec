"""Operators for vault entries: (entry_no, pseudonym, name, screen_name).

The vault is the confidential table that maps pseudonyms to identities. A name may have several
entries. The one with the highest ``entry_no`` is current; the others are retained for older releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postveil.functions.pseudonyms import keyed_pseudonym
from postveil.layout import SEQ
from postveil.operators.frames import unnest
from postveil.operators.graph import resolve_pointers
from postveil.operators.identities import IDENTITY_COLUMN_NAMES, last_seen
from postveil.operators.joins import lookup_join, size_in_bytes
from postveil.session import cut_lineage_and_observe


def get_current_entries(entries: DataFrame) -> DataFrame:
    """Return the current entry for each non-null name, with all its columns."""
    other_columns = [column for column in entries.columns if column != "name"]
    latest_entry = F.max_by(F.struct(*other_columns), "entry_no").alias("entry")
    return (
        entries.filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(latest_entry)
        .select("name", "entry.*")
    )


def with_stored_pseudonym(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``stored``, the current pseudonym or null, to rows that are unique by ``name``.

    The entries are filtered to these names first, so a small lookup needs one scan and no shuffle of the vault.
    """
    df, metrics = cut_lineage_and_observe(df, bytes=size_in_bytes())
    matched_df = lookup_join(
        entries, df.select("name"), "name", "semi", metrics["bytes"]
    )
    return df.join(
        get_current_entries(matched_df).selectExpr("name", "pseudonym AS stored"),
        "name",
        "left",
    )


def get_stored_pseudonyms(identities: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the current (name, pseudonym) for each name in ``identities`` that has a vault entry."""
    names_df = with_stored_pseudonym(identities.select("name").distinct(), entries)
    return names_df.filter(F.isnotnull("stored")).withColumnRenamed(
        "stored", "pseudonym"
    )


def deduplicate_pairs(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each (name, pseudonym) pair, with an ``is_current`` flag."""
    pairs_df = (
        entries.filter(F.isnotnull("name"))
        .groupBy("name", "pseudonym")
        .agg(F.max(F.struct("entry_no", "screen_name")).alias("newest"))
    )
    current_df = pairs_df.groupBy("name").agg(
        F.max_by("pseudonym", "newest").alias("current")
    )
    is_current = (F.col("pseudonym") == F.col("current")).alias("is_current")
    return lookup_join(pairs_df, current_df, "name", "inner").select(
        "name", "pseudonym", "newest.*", is_current
    )


def build_entries(identities: DataFrame, key: str) -> DataFrame:
    """Build one (name, pseudonym, screen_name, last_seq, n_seen) row per name in ``identities``.

    The pseudonym is computed using ``key``, and the handle is the last one seen.
    """
    summary_df = (
        identities.filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(
            last_seen("screen_name").alias("last"),
            F.max(SEQ).alias("last_seq"),
            F.count("*").alias("n_seen"),
        )
    )
    pseudonym = keyed_pseudonym(F.col("name"), key).alias("pseudonym")
    return summary_df.select(
        "name", pseudonym, "last.screen_name", "last_seq", "n_seen"
    )


def build_entries_by(identities: DataFrame, key: str, identity_field: str) -> DataFrame:
    """Build one entry per value of ``identity_field``, with the last seen values of the other fields."""
    column = IDENTITY_COLUMN_NAMES[identity_field]
    summary_df = (
        identities.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(
            last_seen(
                *[other for other in IDENTITY_COLUMN_NAMES.values() if other != column]
            ).alias("last"),
            F.countDistinct("name").alias("n_names"),
            F.count("*").alias("n_seen"),
        )
    )
    pseudonym = keyed_pseudonym(F.col(column), key).alias("pseudonym")
    return summary_df.select(column, pseudonym, "last.*", "n_names", "n_seen")


def lookup_pseudonyms(identities: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Return each distinct name with its computed and effective pseudonyms; a stored one takes precedence."""
    names_df = identities.select("name").filter(F.isnotnull("name")).distinct()
    computed = keyed_pseudonym(F.col("name"), key)
    return names_df.join(get_current_entries(entries), "name", "left").select(
        "name",
        computed.alias("computed"),
        F.isnotnull("entry_no").alias("is_stored"),
        F.coalesce("pseudonym", computed).alias("pseudonym"),
    )


def resolve_owners(entries: DataFrame) -> DataFrame:
    """Resolve each pseudonym to its owner, returning (pseudonym, status, name, screen_name).

    A pseudonym assigned to multiple names is ``ambiguous`` and gets a null name and handle. Any other
    is ``resolved`` to its latest entry.
    """
    summary_df = (
        entries.filter(F.isnotnull("name"))
        .groupBy("pseudonym")
        .agg(
            (F.min("name") == F.max("name")).alias("is_unique"),
            F.max_by(F.struct("name", "screen_name"), "entry_no").alias("newest"),
        )
    )
    is_unique = F.col("is_unique")
    return summary_df.select(
        "pseudonym",
        F.when(is_unique, "resolved").otherwise("ambiguous").alias("status"),
        F.when(is_unique, F.col("newest.name")).alias("name"),
        F.when(is_unique, F.col("newest.screen_name")).alias("screen_name"),
    )


def find_conflicts(entries: DataFrame) -> DataFrame:
    """Find names with multiple pseudonyms (``split``) and pseudonyms with multiple names (``collision``)."""
    conflict_checks = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(key_column).alias("value"),
            F.col(other_column).alias("other"),
        )
        for kind, key_column, other_column in (
            ("split", "name", "pseudonym"),
            ("collision", "pseudonym", "name"),
        )
    ]
    return (
        unnest(
            entries.filter(F.isnotnull("name")), F.array(*conflict_checks), "entry_no"
        )
        .groupBy("kind", "value")
        .agg(
            F.countDistinct("other").alias("n_distinct"),
            F.count("*").alias("n_entries"),
            F.max_by("other", "entry_no").alias("winner"),
        )
        .filter(F.col("n_distinct") > 1)
    )


def resolve_chains(entries: DataFrame) -> DataFrame:
    """Trace each pseudonym to the original name, through names that are pseudonyms themselves."""
    edges_df = (
        entries.filter(F.col("name") != F.col("pseudonym"))
        .groupBy(F.col("pseudonym").alias("source"))
        .agg(F.max_by("name", "entry_no").alias("target"))
    )
    return resolve_pointers(edges_df).toDF("pseudonym", "original_name", "hops")
