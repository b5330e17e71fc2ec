"""Queries for identity extraction, pseudonymization and vault management."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from postveil.functions.pseudonyms import keyed_pseudonym
from postveil.layout import (
    AUTHOR,
    ENTITY_CONTAINERS,
    EMBEDDED_POST_FIELDS,
    MENTIONS,
    SEQ,
)
from postveil.operators import vault
from postveil.operators.identities import (
    IDENTITY_COLUMN_NAMES,
    list_identities,
    pseudonymize,
)
from postveil.plans.table_jobs import pseudonymize_table
from postveil.plans.vault_jobs import export_vault_files, import_vault_files
from postveil.queries.common import EXAMPLE_KEY, load_current_entries, init_vault
from postveil.session import new_scratch_dir
from postveil.sources.tables import load_table
from postveil.sources.vault_files import read_vault_files
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import publish, read_published


def extract_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's authors and mentioned users at every nesting level, in processing order."""
    return list_identities(load_table(spark, data_dir, "posts"))


def pseudonym_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyed pseudonym of each record's author without a vault lookup or a shuffle."""
    pseudonym = keyed_pseudonym(F.col("user.name"), EXAMPLE_KEY).alias("pseudonym")
    return load_table(spark, data_dir, "posts").select(SEQ, "user.name", pseudonym)


def pseudonym_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each display name's pseudonym in the vault, falling back to the computed pseudonym."""
    entries = load_table(spark, data_dir, "vault_entries")
    return vault.lookup_pseudonyms(
        extract_identities(spark, data_dir), entries, EXAMPLE_KEY
    )


def pseudonymize_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize all names and handles, and return the resulting identities."""
    pseudonymized = pseudonymize(
        _load_identity_fields(spark, data_dir),
        EXAMPLE_KEY,
        load_current_entries(spark, data_dir),
    )
    return list_identities(pseudonymized).drop("role")


def pseudonymize_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply computed pseudonyms to authors only, and return all identities."""
    return list_identities(
        pseudonymize(
            _load_identity_fields(spark, data_dir), EXAMPLE_KEY, roles=["author"]
        )
    )


def pseudonymize_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply computed pseudonyms to mentioned users only, and return all identities."""
    return list_identities(
        pseudonymize(
            _load_identity_fields(spark, data_dir), EXAMPLE_KEY, roles=["mention"]
        )
    )


def pseudonymize_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records pseudonymized by account ID, and return the run's vault."""
    scratch_dir = new_scratch_dir(spark, "accounts")
    posts = load_table(spark, data_dir, "posts")
    pseudonymize_table(
        posts,
        by="id",
        entries=f"{scratch_dir}/vault",
        output=f"{scratch_dir}/records",
        key=EXAMPLE_KEY,
    )
    return read_published(spark, f"{scratch_dir}/vault")


def vault_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one vault entry per name in a run, keeping the latest handle."""
    entries = vault.build_entries(
        extract_identities(spark, data_dir), EXAMPLE_KEY
    ).drop("last_seq")
    return publish(entries, new_scratch_dir(spark, "vault")).read()


def vault_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a run's new names into the stored vault, and return each name's entry with its origin."""
    identities = extract_identities(spark, data_dir)
    store = Vault(spark, init_vault(spark, data_dir, new_scratch_dir(spark, "merge")))
    store.register(identities, EXAMPLE_KEY)
    seen_names = identities.select("name").distinct().withColumn("is_seen", F.lit(True))
    origin = (
        F.when(F.col("added_in") > 0, "new")
        .when(F.col("is_seen"), "both")
        .otherwise("stored")
    )
    return (
        store.current()
        .join(seen_names, "name", "left")
        .select("name", "pseudonym", "screen_name", origin.alias("origin"))
    )


def vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load name-pseudonym pairs from the JSON ``vault_files``, flagging the current ones."""
    return import_vault_files(
        load_table(spark, data_dir, "vault_files"), new_scratch_dir(spark, "quarantine")
    )


def vault_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``vault_entries`` as JSON vault files, and return the re-imported name-pseudonym pairs."""
    scratch_dir = new_scratch_dir(spark, "handover")
    exported = export_vault_files(
        load_table(spark, data_dir, "vault_entries"), f"{scratch_dir}/files"
    )
    return import_vault_files(
        read_vault_files(spark, exported), f"{scratch_dir}/quarantine"
    ).drop("file_name")


def vault_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with multiple pseudonyms and pseudonyms shared by multiple names."""
    return vault.find_conflicts(load_table(spark, data_dir, "vault_entries"))


def vault_resolve_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pseudonym to its original name, following chains of repeated pseudonymization."""
    return vault.resolve_chains(load_table(spark, data_dir, "vault_entries"))


def _load_identity_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the identity fields of ``posts``, since Spark cannot prune a struct that is being rebuilt."""
    required_fields = {
        SEQ,
        AUTHOR,
        MENTIONS,
        *ENTITY_CONTAINERS,
        *EMBEDDED_POST_FIELDS,
        *IDENTITY_COLUMN_NAMES,
    }

    def prune_field(field: StructField) -> StructField:
        if not isinstance(field.dataType, StructType):
            return field
        return StructField(
            field.name,
            StructType(
                [
                    prune_field(child)
                    for child in field.dataType
                    if child.name in required_fields
                ]
            ),
        )

    root_field = StructField("record", load_table(spark, data_dir, "posts").schema)
    return load_table(spark, data_dir, "posts", prune_field(root_field).dataType)
