"""Jobs that import and export vaults as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.functions.pseudonyms import require_key
from postveil.operators.frames import cached
from postveil.operators.identities import list_identities
from postveil.operators.vault import build_entries, deduplicate_pairs
from postveil.sources import vault_files
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import publish


def import_vault_files(files: DataFrame, quarantine: str) -> DataFrame:
    """Parse (file_name, body) rows into distinct name-pseudonym pairs and quarantine rejected members."""
    members = vault_files.parse_vault_files(files)
    publish(vault_files.get_rejected_members(members), quarantine)
    return vault_files.extract_pairs(members)


def merge_vault_files(
    spark: SparkSession, *, source: str, vault: str, quarantine: str
) -> Vault:
    """Merge the pairs from JSON vault files into ``vault``, creating it if it does not exist.

    Existing entries take precedence, and the import is idempotent. For names not already in the
    vault, later runs use the pseudonyms that the files mark as current.
    """
    pairs = import_vault_files(vault_files.read_vault_files(spark, source), quarantine)
    return Vault(spark, vault).import_pairs(pairs)


def export_vault_files(entries: DataFrame, output: str) -> str:
    """Publish vault entries, including superseded pairs, as JSON files and return their folder."""
    with cached(deduplicate_pairs(entries)) as pairs:
        return vault_files.write_vault_files(pairs, output)


def update_vault_files(
    records: DataFrame, *, source: str, output: str, quarantine: str, key: str
) -> str:
    """Extend the JSON vault read from ``source`` with the new names in ``records``.

    All existing pairs are kept, including superseded ones. Returns the folder of the new version
    under ``output``, which can be used as the next run's ``source``.
    """
    require_key(key)
    files = vault_files.read_vault_files(records.sparkSession, source)
    existing_pairs = import_vault_files(files, quarantine).drop("file_name")
    known_names = existing_pairs.filter("is_current").select("name")
    new_entries = build_entries(list_identities(records), key).join(
        known_names, "name", "anti"
    )
    new_pairs = new_entries.select(
        "name", "pseudonym", "screen_name", F.lit(True).alias("is_current")
    )
    with cached(existing_pairs.unionByName(new_pairs)) as pairs:
        return vault_files.write_vault_files(pairs, output)
