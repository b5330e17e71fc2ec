"""Audit reports on identities, pseudonym ambiguity and re-identification risk."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postveil.functions.findings import find_all
from postveil.functions.posts import event_time_ms, identities, root_post_slot
from postveil.functions.recognizers import CONTACT_AND_CARD
from postveil.layout import SEQ, TEXT
from postveil.operators.frames import unnest
from postveil.operators.graph import connected_components, resolve_pointers
from postveil.operators.identities import list_identities, with_pseudonyms
from postveil.operators.joins import lookup_join
from postveil.operators.ordering import group_consecutive_runs
from postveil.operators.shape import select_top_level_texts
from postveil.session import cut_lineage

# With 2**15 HyperLogLog registers, the standard error of a distinct count is about 0.6%.
_SKETCH_BITS = 15


def name_history(records: DataFrame) -> DataFrame:
    """Return each author's name and handle history as event-time validity intervals (SCD Type 2)."""
    observations = records.select(
        F.col("user.id").alias("user_id"),
        event_time_ms().alias("time"),
        SEQ,
        F.struct("user.name", "user.screen_name").alias("pair"),
    ).dropna(subset=["user_id", "time"])
    return group_consecutive_runs(observations, "user_id", "time", "pair").select(
        "user_id",
        F.col("run").cast("int").alias("version"),
        "pair.*",
        F.col("start").alias("valid_from_ms"),
        F.col("end").alias("valid_to_ms"),
        F.col("n_rows").alias("n_records"),
    )


def name_collisions(records: DataFrame) -> DataFrame:
    """Find names that multiple accounts share, or that differ only in case, surrounding spaces or Unicode form."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    account_names = _accounts_and_names(records).withColumn(
        "folded", F.lower(F.trim(normalize_nfc("name")))
    )
    # Each resulting row represents either one spelling or one account of a normalized name.
    grouped = account_names.groupingSets(
        [["folded", "name"], ["folded", "user_id"]], "folded", "name", "user_id"
    )
    return (
        grouped.count()
        .groupBy("folded")
        .agg(
            F.count("name").alias("n_spellings"),
            F.count("user_id").alias("n_accounts"),
            F.max(F.when(F.isnotnull("name"), F.col("count"))).alias("max_sharing"),
        )
        .where((F.col("n_spellings") > 1) | (F.col("n_accounts") > 1))
    )


def account_clusters(records: DataFrame) -> DataFrame:
    """Cluster accounts transitively linked by shared names, returning (user_id, cluster_id, n_accounts, n_names).

    Each account is linked only to the hub (the minimum account ID) of each of its names, so the
    edge count is linear in the number of accounts sharing a name.
    """
    account_names = cut_lineage(_accounts_and_names(records))
    hubs = account_names.groupBy("name").agg(F.min("user_id").alias("hub"))
    components = connected_components(
        lookup_join(account_names, hubs, "name", "inner").select("user_id", "hub")
    )
    # Count each name only at its hub to avoid double counting.
    hub_name_counts = hubs.groupBy(F.col("hub").alias("user_id")).agg(
        F.count("*").alias("hub_names")
    )
    accounts = (
        account_names.select("user_id")
        .distinct()
        .join(components.toDF("user_id", "component"), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("cluster_id"))
    )
    cluster_sizes = (
        accounts.join(hub_name_counts, "user_id", "left")
        .groupBy("cluster_id")
        .agg(F.count("*").alias("n_accounts"), F.sum("hub_names").alias("n_names"))
    )
    joined = lookup_join(accounts, cut_lineage(cluster_sizes), "cluster_id", "inner")
    return joined.select("user_id", "cluster_id", "n_accounts", "n_names")


def profile_risk(records: DataFrame, min_group_size: int = 5) -> DataFrame:
    """Compute k-anonymity per author: ``k`` is the number of authors sharing the unmasked profile fields."""
    followers = F.col("user.followers_count")
    magnitude = F.when(followers >= 0, F.length(followers.cast("string"))).alias(
        "magnitude"
    )
    quasi_identifiers = F.struct("lang", "user.location", "user.verified", magnitude)
    authors = cut_lineage(
        records.select(
            F.col("user.id").alias("user_id"), quasi_identifiers.alias("profile"), SEQ
        )
        .where(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.max_by("profile", SEQ).alias("profile"))
    )
    group_sizes = authors.groupBy("profile").agg(F.count("*").alias("k"))
    at_risk = (F.col("k") < min_group_size).alias("at_risk")
    return lookup_join(authors, group_sizes, "profile", "inner").select(
        "user_id", "k", at_risk
    )


def thread_exposure(records: DataFrame) -> DataFrame:
    """Resolve each post's reply thread and count the thread's posts that contain contact or card details.

    Returns (id, root_id, depth, thread_size, n_sensitive), with null thread columns if no root is reachable.
    """
    texts = select_top_level_texts(
        records.where(F.isnotnull("id")),
        "id",
        F.col("in_reply_to_status_id").alias("parent"),
    )
    is_sensitive = F.size(find_all(F.col(TEXT), CONTACT_AND_CARD)) > 0
    posts = cut_lineage(
        texts.withColumn("sensitive", is_sensitive)
        .groupBy("id")
        .agg(F.max_by(F.struct("parent", "sensitive"), SEQ).alias("newest"))
        .select("id", "newest.*")
    )
    existing_ids = posts.select(F.col("id").alias("parent"))
    replies = lookup_join(
        posts.where(F.isnotnull("parent")), existing_ids, "parent", "semi"
    )
    root_paths = resolve_pointers(
        replies.select(F.col("id").alias("source"), F.col("parent").alias("target"))
    )
    is_root = F.isnull("source")
    threaded_posts = cut_lineage(
        posts.join(root_paths, F.col("id") == F.col("source"), "left").select(
            "id",
            F.when(is_root, F.col("id")).otherwise(F.col("end")).alias("root_id"),
            F.when(is_root, 0).otherwise(F.col("hops")).alias("depth"),
            "sensitive",
        )
    )
    thread_stats = threaded_posts.groupBy("root_id").agg(
        F.count("*").alias("thread_size"), F.count_if("sensitive").alias("n_sensitive")
    )
    joined = lookup_join(threaded_posts, thread_stats, "root_id")
    return joined.select("id", "root_id", "depth", "thread_size", "n_sensitive")


def interaction_graph(
    records: DataFrame, key: str, vault_entries: DataFrame | None
) -> DataFrame:
    """Return mentions, reposts and quotes as (source, target, kind) edges between pseudonyms."""
    post = root_post_slot(records.schema)
    names = records.select(
        SEQ,
        "id",
        post.get("user.name").alias("author"),
        F.concat(
            F.array(
                post.get("retweeted_status.user.name"),
                post.get("quoted_status.user.name"),
            ),
            post.mentions()["name"],
        ).alias("others"),
    ).where(F.isnotnull("author"))
    enriched = with_pseudonyms(
        names,
        F.array_append("others", F.col("author")),
        key,
        vault_entries,
        "pseudonyms",
    )

    def build_edge(name: Column, index: Column) -> Column:
        kind = (
            F.when(index == 0, "repost").when(index == 1, "quote").otherwise("mention")
        )
        target = F.col("pseudonyms")[name]
        return F.when(
            F.isnotnull(name), F.struct(target.alias("target"), kind.alias("kind"))
        )

    edges = F.array_distinct(F.array_compact(F.transform("others", build_edge)))
    return (
        unnest(
            enriched, edges, "id", F.col("pseudonyms")[F.col("author")].alias("source")
        )
        .groupBy("source", "target", "kind")
        .agg(F.count("*").alias("n_records"), F.countDistinct("id").alias("n_posts"))
    )


def daily_identity_counts(records: DataFrame) -> DataFrame:
    """Return daily identity counts and approximate distinct counts of names and accounts.

    Tasks shuffle only fixed-size daily HyperLogLog sketches; the cumulative count comes from their union.
    """
    dated = records.select(
        F.to_date("received_at").alias("day"), identities(records.schema).alias("all")
    )
    exploded = dated.select("day", F.explode_outer("all").alias("one"))
    # Hash names first because the sketch ignores the empty string, which is a valid name.
    name_hash = F.when(F.isnotnull("one.name"), F.xxhash64("one.name"))
    daily_sketches = exploded.groupBy("day").agg(
        F.count("one").alias("n_identities"),
        F.hll_sketch_agg(name_hash, _SKETCH_BITS).alias("names"),
        F.hll_sketch_agg("one.user_id", _SKETCH_BITS).alias("accounts"),
    )
    cumulative_sketch = F.hll_union_agg("names").over(Window.orderBy("day"))
    return daily_sketches.select(
        "day",
        "n_identities",
        F.hll_sketch_estimate("names").alias("approx_names"),
        F.hll_sketch_estimate("accounts").alias("approx_accounts"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_names_to_date"),
    )


def _accounts_and_names(records: DataFrame) -> DataFrame:
    return list_identities(records).select("user_id", "name").dropna().distinct()
