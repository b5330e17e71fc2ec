"""Maintenance jobs for published releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.functions.pseudonyms import keyed_pseudonym
from postveil.layout import TEXT
from postveil.operators import releases
from postveil.operators.detection import Finder
from postveil.operators.frames import cached, repartition_if_small
from postveil.operators.ordering import sort_for_write
from postveil.operators.releases import RELEASE_KEY
from postveil.operators.vault import get_current_entries
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import (
    VersionedTable,
    publish,
    read_published,
    require_disjoint_paths,
)

EXPORT_SHARDS = 16


def rekey_release(
    release: DataFrame,
    entries: DataFrame,
    *,
    new_key: str,
    vault: str,
    mapping: str,
    output: str,
) -> None:
    """Rotate a release's pseudonyms to ``new_key`` without needing the raw posts.

    The new ``vault`` and the old-to-new ``mapping`` are published first, separately from the release.
    """
    require_disjoint_paths(release.sparkSession, output, vault, mapping)
    new_entries_df = get_current_entries(entries).withColumn(
        "pseudonym", keyed_pseudonym(F.col("name"), new_key)
    )
    Vault(release.sparkSession, vault).replace(
        new_entries_df.withColumn("added_in", F.lit(0))
    )
    mapping_df = publish(
        releases.build_rekey_mapping(release, entries, new_key), mapping
    ).read()
    publish(releases.rekey(release, mapping_df), output)


def rescan_release(
    release: DataFrame, finders: Sequence[Finder], *, output: str, patches: str
) -> DataFrame:
    """Re-mask and publish the full release, then publish the newly masked rows to ``patches`` and return them."""
    with cached(
        releases.rescan(repartition_if_small(release), finders)
    ) as rescanned_df:
        publish(rescanned_df.select(*release.columns), output)
        patched_df = rescanned_df.filter(F.col("n_ranges") > 0)
        return publish(
            patched_df.select(RELEASE_KEY, TEXT, "n_ranges", "entity_types"), patches
        ).read()


def answer_access_requests(
    requests: DataFrame,
    release: DataFrame,
    entries: DataFrame,
    *,
    output: str,
    unmatched: str,
) -> DataFrame:
    """Publish and return the posts for each access request; publish requests with no posts to ``unmatched``.

    The export is sharded and sorted by request ID, so ``fetch_answer`` can skip nearly all unrelated data.
    """
    responses_df = releases.find_subject_posts(requests, release, entries)
    sharded_df = responses_df.withColumn("shard", _shard(F.col("request_id")))
    sorted_df = sort_for_write(sharded_df, "shard", "request_id", RELEASE_KEY)
    export_df = publish(sorted_df, output, partition_by=["shard"]).read().drop("shard")
    matched_ids_df = export_df.select("request_id").distinct()
    access_df = releases.filter_requests_by_kind(requests, "access").select(
        "request_id", "requested_at"
    )
    publish(access_df.join(matched_ids_df, "request_id", "anti"), unmatched)
    return export_df


def fetch_answer(spark: SparkSession, export_path: str, request_id: int) -> DataFrame:
    """Read the rows for one request from the output of ``answer_access_requests``."""
    target_id = F.lit(request_id)
    export_df = read_published(spark, export_path)
    return export_df.filter(
        (F.col("shard") == _shard(target_id)) & (F.col("request_id") == target_id)
    ).drop("shard")


def erase_subjects(requests: DataFrame, *, release: str, vault: str) -> None:
    """Publish new versions of ``release`` and then ``vault``, without the data subjects who requested erasure.

    The vault is updated last because only it maps subjects to their pseudonyms, so an interrupted run
    can be completed by retrying the same call. Earlier versions stay on disk until their owner deletes
    the folders listed by ``unused_folders`` for both the release and the ``Vault``.
    """
    release_table = VersionedTable(requests.sparkSession, release)
    vault_store = Vault(requests.sparkSession, vault)
    if not vault_store.table.exists:
        raise FileNotFoundError(
            f"there is no vault at {vault}, so nobody would be erased"
        )
    names_df = (
        releases.filter_requests_by_kind(requests, "erase").select("name").distinct()
    )
    release_table.replace(
        releases.erase_from_release(
            release_table.read(), vault_store.entries(), names_df
        )
    )
    if (sightings_table := vault_store.sightings()).exists:
        sightings_table.replace(
            releases.erase_from_vault(sightings_table.read(), names_df)
        )
    vault_store.replace(releases.erase_from_vault(vault_store.entries(), names_df))


def _shard(request_id: Column) -> Column:
    return F.pmod(F.xxhash64(request_id.cast("bigint")), F.lit(EXPORT_SHARDS))
