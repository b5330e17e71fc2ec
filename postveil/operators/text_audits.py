"""Audit reports on personal data in texts, and on under- and over-masking."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postveil.functions import recognizers
from postveil.functions.arrays import count_where
from postveil.functions.findings import counts_by_type, find_all, filter_by_types
from postveil.functions.masking import covered_length, merge_overlaps
from postveil.functions.posts import PostSlot, map_posts, identities, root_post_slot
from postveil.functions.replacements import handle_of
from postveil.functions.strings import WORD_CHAR, common_prefix_length, single_deletions
from postveil.functions.urls import decode_printable, url_component, url_host
from postveil.layout import SEQ, TEXT
from postveil.operators.detection import Finder, list_findings, with_findings
from postveil.operators.frames import filter_computed, repartition_if_small, unnest
from postveil.operators.identities import list_identities
from postveil.operators.joins import lookup_join
from postveil.operators.redaction import Mode, Policy, redact_array
from postveil.operators.shape import list_links, select_top_level_texts

UNDETERMINED_LANGUAGE = "und"

# Fields that the default de-identification leaves unchanged and that often contain a name.
CLEARTEXT_FIELDS = (
    "extended_tweet.full_text",
    "user.description",
    "in_reply_to_screen_name",
    "quoted_status_permalink.expanded",
)


def daily_report(records: DataFrame, finders: Sequence[Finder]) -> DataFrame:
    """Count findings, affected records and affected authors by day, language and entity type."""
    group_columns = [F.to_date("received_at").alias("day"), _language()]
    findings_df = with_findings(
        select_top_level_texts(
            records, *group_columns, F.col("user.id").alias("author")
        ),
        finders,
    )
    counts_df = (
        unnest(findings_df, counts_by_type(F.col("findings")), "day", "lang", "author")
        .groupBy("day", "lang", "entity_type")
        .agg(
            F.sum("n_findings").alias("n_findings"),
            F.count("*").alias("n_records"),
            F.countDistinct("author").alias("n_authors"),
        )
    )
    with_totals_df = counts_df.join(
        records.groupBy(*group_columns).count(), ["day", "lang"]
    )
    return with_totals_df.withColumn(
        "record_share", F.col("n_records") / F.col("count")
    ).drop("count")


def frequent_values(
    records: DataFrame, finders: Sequence[Finder], min_share: float = 0.01
) -> DataFrame:
    """Return the matched strings that make up at least ``min_share`` of the findings of their entity type.

    Counts are partially aggregated before the shuffle, so exact counting scales even with skewed keys.
    """
    counts_df = (
        list_findings(select_top_level_texts(records), finders)
        .groupBy("entity_type", "matched")
        .count()
    )
    totals_df = counts_df.groupBy("entity_type").agg(F.sum("count").alias("n_total"))
    # Safe to broadcast: there is one row per entity type, regardless of input size.
    with_totals_df = counts_df.join(F.broadcast(totals_df), "entity_type")
    return with_totals_df.filter(F.col("count") / F.col("n_total") >= min_share)


def masked_share_quantiles(records: DataFrame, finders: Sequence[Finder]) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of the masked share of each text, by language."""
    texts_df = filter_computed(
        select_top_level_texts(records, _language()), F.col(TEXT) != ""
    )
    masked_share = covered_length(merge_overlaps(F.col("findings"))) / F.length(TEXT)
    shares_df = with_findings(texts_df, finders).select(
        "lang", masked_share.alias("share")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    summary_df = shares_df.groupBy("lang").agg(
        F.count("*").alias("n_records"),
        F.percentile_approx("share", list(quantiles.values())).alias("values"),
    )
    quantile_columns = [
        F.col("values")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary_df.select("lang", "n_records", *quantile_columns)


def sample_findings(
    records: DataFrame, finders: Sequence[Finder], per_type: int = 50, context: int = 20
) -> DataFrame:
    """Return a deterministic sample of findings per entity type, with ``context`` code points on either side.

    Selects the findings with the lowest hashes. Each task emits only its local top-k rows.
    """
    sample_hash = F.sha2(F.concat_ws(":", SEQ, "entity_type", "start_pos"), 256)
    rank = F.row_number().over(Window.partitionBy("entity_type").orderBy("ticket"))
    # Spark prunes before the shuffle only for small samples. Pre-ranking by hash bucket bounds the final window at any size.
    bucket_rank = F.row_number().over(
        Window.partitionBy("entity_type", F.right("ticket", F.lit(2))).orderBy("ticket")
    )
    return (
        list_findings(select_top_level_texts(records), finders)
        .select(
            "entity_type",
            SEQ,
            "start_pos",
            "matched",
            F.right(F.left(TEXT, F.col("start_pos")), F.lit(context)).alias(
                "left_context"
            ),
            F.substr(TEXT, F.col("end_pos") + 1, F.lit(context)).alias("right_context"),
            sample_hash.alias("ticket"),
        )
        .withColumn("rank_in_lane", bucket_rank)
        .filter(F.col("rank_in_lane") <= per_type)
        .select(
            "entity_type",
            rank.alias("rank"),
            SEQ,
            "start_pos",
            "matched",
            "left_context",
            "right_context",
        )
        .filter(F.col("rank") <= per_type)
    )


def compare_redaction_modes(records: DataFrame, policy: Policy) -> DataFrame:
    """Return the records whose masked text differs between ``Mode.SPANS`` and ``Mode.LITERAL``."""
    spans_policy = dataclasses.replace(policy, mode=Mode.SPANS)
    literal_policy = dataclasses.replace(policy, mode=Mode.LITERAL)
    text, findings = F.col(TEXT), F.col("findings")
    comparison_df = (
        with_findings(select_top_level_texts(records), policy.finders)
        .withColumn("ranges", spans_policy.targets(findings))
        .select(
            SEQ,
            spans_policy.rewrite(text, F.col("ranges")).alias("spans_text"),
            literal_policy.rewrite(text, literal_policy.targets(findings)).alias(
                "literal_text"
            ),
            (F.size("ranges") < F.size(findings)).alias("has_overlap"),
        )
    )
    spans_text = F.col("spans_text")
    literal_text = F.col("literal_text")
    return filter_computed(comparison_df, spans_text != literal_text).select(
        SEQ,
        spans_text,
        literal_text,
        common_prefix_length(spans_text, literal_text).alias("first_diff"),
        "has_overlap",
    )


def find_residual_leaks(
    records: DataFrame, policy: Policy, min_term_length: int = 4
) -> DataFrame:
    """Find fields that still contain a name or handle from the same record after de-identification.

    Returns (seq, path, field, n_terms). Matching is case-insensitive, and the matched terms are not returned.
    """

    def select_audited_fields(post: PostSlot) -> dict[str, Column]:
        return {
            TEXT: post.expanded_text(),
            "clear": F.array(*map(post.get, CLEARTEXT_FIELDS)),
        }

    def detect_leak(field: Column, value: Column) -> Column:
        n_terms = count_where(F.col("terms"), lambda term: F.contains(value, term))
        return F.when(
            n_terms > 0, F.struct(field.alias("field"), n_terms.alias("n_terms"))
        )

    def lowercase_all(values: Column) -> Column:
        return F.transform(values, lambda value: F.lower(value))

    projected_df = records.select(
        SEQ,
        identities(records.schema).alias("people"),
        map_posts(records.schema, select_audited_fields).alias("posts"),
    )
    names = F.concat("people.name", "people.screen_name")
    terms = F.array_distinct(
        lowercase_all(F.filter(names, lambda name: F.length(name) >= min_term_length))
    )
    terms_df = repartition_if_small(projected_df).select(
        SEQ, terms.alias("terms"), "posts.path", "posts.text", "posts.clear"
    )
    posts_df = unnest(
        redact_array(terms_df, TEXT, policy),
        F.arrays_zip("path", TEXT, "clear"),
        SEQ,
        "terms",
    )
    values = lowercase_all(F.array_prepend("clear", F.col(TEXT)))
    leaks = F.zip_with(F.lit([TEXT, *CLEARTEXT_FIELDS]), values, detect_leak)
    return unnest(posts_df, F.array_compact(leaks), SEQ, "path")


def find_link_leaks(records: DataFrame) -> DataFrame:
    """Count the expanded URLs per host that contain credentials or contact details, plain or percent-encoded."""

    def has_contact(url: Column) -> Column:
        return (
            F.size(find_all(url, [recognizers.EMAIL_ADDRESS, recognizers.PHONE_NUMBER]))
            > 0
        )

    url = F.col("expanded_url")
    links_df = (
        list_links(records)
        .filter(F.isnotnull(url))
        .withColumn("plain", has_contact(url))
    )
    flagged_df = links_df.select(
        url_host(url).alias("host"),
        url_component(url, "netloc").contains("@").alias("userinfo"),
        "plain",
        (
            ~F.col("plain") & url.contains("%") & has_contact(decode_printable(url))
        ).alias("encoded"),
    )
    return flagged_df.groupBy("host").agg(
        F.count("*").alias("n_links"),
        F.count_if("userinfo").alias("n_userinfo"),
        F.count_if("plain").alias("n_contact"),
        F.count_if("encoded").alias("n_encoded"),
    )


def find_unlisted_mentions(records: DataFrame, finders: Sequence[Finder]) -> DataFrame:
    """Find handles that are masked in a text but missing from that post's mention lists."""
    listed_handles = root_post_slot(records.schema).mentions()["screen_name"]
    findings_df = with_findings(
        select_top_level_texts(records, listed_handles.alias("listed")), finders
    )
    mentions = filter_by_types(merge_overlaps(F.col("findings")), ["MENTION"])[
        "matched"
    ]

    def get_unlisted_handle(mention: Column) -> Column:
        handle = F.lower(handle_of(mention))
        return F.when(
            count_where(
                F.col("listed"), lambda listed_handle: F.lower(listed_handle) == handle
            )
            == 0,
            handle,
        )

    unlisted_df = findings_df.select(
        SEQ,
        F.explode(F.array_compact(F.transform(mentions, get_unlisted_handle))).alias(
            "handle"
        ),
    )
    counts_df = unlisted_df.groupBy("handle").agg(
        F.count("*").alias("n_unlisted"), F.countDistinct(SEQ).alias("n_records")
    )
    known_handles_df = (
        list_identities(records)
        .select(F.lower("screen_name").alias("handle"))
        .distinct()
    )
    flagged_df = known_handles_df.withColumn("known_elsewhere", F.lit(True))
    return counts_df.join(flagged_df, "handle", "left").fillna(
        False, ["known_elsewhere"]
    )


def find_near_miss_places(
    records: DataFrame, gazetteer: DataFrame, min_length: int = 6
) -> DataFrame:
    """Find words that are not in the gazetteer but are within edit distance 1 of a place in it, ignoring case.

    Words and places are equi-joined on their single-character deletion variants, which finds every
    match while computing the distance only for candidate pairs.
    """
    word_pattern = f"{WORD_CHAR}{{{min_length},}}+"
    places_df = (
        gazetteer.filter(F.col("name").rlike(rf"\A{word_pattern}\z"))
        .select(F.col("name").alias("place"))
        .distinct()
    )
    max_place_length = places_df.agg(F.max(F.length(F.lower("place")))).scalar()
    words_df = (
        records.select(
            F.explode(F.regexp_extract_all(TEXT, F.lit(word_pattern), 0)).alias("word")
        )
        .filter(F.length("word") <= max_place_length + 1)
        .groupBy("word")
        .agg(F.count("*").alias("n_uses"))
        .join(places_df.toDF("word"), "word", "anti")
    )

    def explode_deletions(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("rest", F.explode(single_deletions(F.lower(column))))

    pairs_df = lookup_join(
        explode_deletions(words_df, "word"),
        explode_deletions(places_df, "place"),
        "rest",
        "inner",
    )
    distance = F.levenshtein(F.lower("word"), F.lower("place")).alias("distance")
    return (
        pairs_df.select("word", "place", distance, "n_uses")
        .filter(F.col("distance") <= 1)
        .distinct()
    )


def _language() -> Column:
    return F.coalesce("lang", F.lit(UNDETERMINED_LANGUAGE)).alias("lang")
