"""Queries for detecting and masking PII in text."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.functions import recognizers, replacements, urls
from postveil.functions.findings import find_all, filter_by_types
from postveil.functions.masking import merge_overlaps, replace_ranges
from postveil.functions.posts import PostSlot
from postveil.functions.registry import REGISTRY_TYPES
from postveil.layout import SEQ, TEXT
from postveil.operators import redaction
from postveil.operators.custom_recognizers import load_recognizers
from postveil.operators.detection import (
    Finder,
    FullRegistry,
    list_findings,
    with_findings,
)
from postveil.operators.frames import repartition_if_small, unnest
from postveil.operators.identities import list_identities
from postveil.operators.joins import attach_lookup
from postveil.operators.lexicon import known_names_finder
from postveil.operators.redaction import (
    Mode,
    Policy,
    apply_findings,
    redact_column,
    with_full_registry,
)
from postveil.operators.shape import list_links, flatten_posts, select_top_level_texts
from postveil.queries.common import EXAMPLE_KEY, load_finders, load_policy
from postveil.session import cut_lineage
from postveil.sources.tables import load_table

NARROW_POLICIES = {
    "contact": ("EMAIL_ADDRESS", "PHONE_NUMBER"),
    "handles": ("MENTION",),
    "whereabouts": ("DATE_TIME", "LOCATION"),
}
FREE_TEXT_FIELDS = (
    "text",
    "extended_tweet.full_text",
    "user.description",
    "user.location",
)


def expand_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand short URLs in every post's text, and flag whether the text changed."""
    posts = flatten_posts(
        load_table(spark, data_dir, "posts"),
        lambda post: {"short": post.get(TEXT), "links": post.links()},
    )
    expanded = posts.withColumn(TEXT, urls.expand_links(F.col("short"), F.col("links")))
    return expanded.select(
        SEQ, "path", TEXT, (~F.equal_null(TEXT, "short")).alias("changed")
    )


def clean_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct expanded URL with its five components and its cleaned form."""
    expanded_urls = list_links(load_table(spark, data_dir, "posts")).select(
        F.col("expanded_url").alias("url")
    )
    url = F.col("url")
    components = [
        urls.url_component(url, name).alias(name) for name in urls.URL_COMPONENTS
    ]
    return (
        expanded_urls.dropna()
        .distinct()
        .select(url, *components, urls.clean_url(url).alias("cleaned"))
    )


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every detected mention, email address, phone number, card, date, location and URL with its position."""
    finders = load_finders(spark, data_dir, recognizers.ALL_TYPES)
    return list_findings(_load_top_level_texts(spark, data_dir), finders).drop(
        TEXT, "score"
    )


def detect_pii_full_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII with the full registry, including bank and ID numbers, and score the findings by context."""
    return list_findings(_load_top_level_texts(spark, data_dir), [FullRegistry()]).drop(
        TEXT
    )


def redact_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the detected spans in each record's text and clean its URLs."""
    return _mask_top_level_texts(
        spark, data_dir, load_policy(spark, data_dir), "n_ranges"
    )


def redact_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask all occurrences of the detected strings in each record's text and clean its URLs."""
    return _mask_top_level_texts(
        spark, data_dir, load_policy(spark, data_dir, Mode.LITERAL), "n_strings"
    )


def redact_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the URLs in each record's text without masking anything."""
    n_urls = F.coalesce(F.regexp_count(TEXT, F.lit(urls.URL_PATTERN)), F.lit(0)).alias(
        "n_urls"
    )
    return _load_top_level_texts(spark, data_dir).select(
        SEQ, urls.clean_urls(F.col(TEXT)).alias(TEXT), n_urls
    )


def redact_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask only @handles in every post's text."""
    return _mask_post_texts(spark, data_dir, recognizers.MENTION, "n_mentions")


def redact_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask only email addresses in every post's text."""
    return _mask_post_texts(spark, data_dir, recognizers.EMAIL_ADDRESS, "n_emails")


def redact_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask only phone numbers in every post's text."""
    return _mask_post_texts(spark, data_dir, recognizers.PHONE_NUMBER, "n_phones")


def redact_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask only dates and times in every post's text."""
    return _mask_post_texts(spark, data_dir, recognizers.DATE_TIME, "n_dates")


def redact_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask only gazetteer locations in every post's text."""
    [location_finder] = load_finders(spark, data_dir, ["LOCATION"])
    return _mask_post_texts(spark, data_dir, location_finder, "n_places")


def redact_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask card numbers in every post's text, leaving candidates that fail the Luhn check unchanged."""
    candidate_recognizer = dataclasses.replace(recognizers.CREDIT_CARD, validator=None)
    detected = with_findings(
        _load_post_texts(spark, data_dir), [candidate_recognizer], output="candidates"
    )
    valid_cards = F.filter(
        "candidates", lambda candidate: recognizers.passes_luhn(candidate["matched"])
    )
    return apply_findings(
        detected.withColumn("findings", valid_cards), Policy([], urls=None)
    ).select(
        SEQ,
        "path",
        TEXT,
        F.size("candidates").alias("n_candidates"),
        F.size("findings").alias("n_cards"),
    )


def filter_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each record's text under each of the ``NARROW_POLICIES``, using a single detection pass."""
    detected = with_findings(
        _load_top_level_texts(spark, data_dir), load_finders(spark, data_dir)
    )
    policy_findings = [
        F.struct(
            F.lit(name).alias("policy"),
            filter_by_types(F.col("findings"), types).alias("kept"),
        )
        for name, types in NARROW_POLICIES.items()
    ]
    masked = replace_ranges(F.col(TEXT), merge_overlaps(F.col("kept")))
    return unnest(detected, F.array(*policy_findings), SEQ, TEXT).select(
        SEQ, "policy", masked.alias(TEXT), F.size("kept").alias("n_kept")
    )


def redact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the ``FREE_TEXT_FIELDS`` within the nested records, and return them for every post."""

    def select_fields(post: PostSlot) -> dict[str, Column]:
        return {field.rpartition(".")[2]: post.get(field) for field in FREE_TEXT_FIELDS}

    posts = repartition_if_small(load_table(spark, data_dir, "posts"))
    return flatten_posts(
        redaction.redact_fields(posts, load_policy(spark, data_dir), FREE_TEXT_FIELDS),
        select_fields,
    )


def hash_text_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each record's text, replacing handles with deterministic pseudonyms instead of placeholders."""
    hash_replacements = {"MENTION": replacements.hashed_handle(EXAMPLE_KEY)}
    policy = Policy(load_finders(spark, data_dir), replacements=hash_replacements)
    n_hashed = F.size(filter_by_types(F.col("targets"), hash_replacements)).alias(
        "n_hashed"
    )
    return redact_column(_load_top_level_texts(spark, data_dir), policy).select(
        SEQ, TEXT, n_hashed
    )


def custom_recognizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each record's text using the built-in recognizers and the usable patterns in the ``recognizers`` table."""
    custom_recognizers = load_recognizers(
        load_table(spark, data_dir, "recognizers")
    ).usable
    policy = load_policy(spark, data_dir)
    detected = (
        with_findings(
            _load_top_level_texts(spark, data_dir), policy.finders, output="built_in"
        )
        .withColumn("custom", find_all(F.col(TEXT), custom_recognizers))
        .withColumn("findings", F.concat("built_in", "custom"))
    )
    return apply_findings(detected, policy).select(
        SEQ,
        TEXT,
        F.size("custom").alias("n_custom"),
        F.array_max("custom.score").alias("max_score"),
    )


def custom_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partially mask each record's text, keeping the last four card digits, phone format, email domain and country."""
    countries = (
        load_table(spark, data_dir, "gazetteer")
        .groupBy("name")
        .agg(F.min_by("country_code", "place_id").alias("country"))
    )
    partial_masks = {
        "CREDIT_CARD": replacements.last_four_digits,
        "PHONE_NUMBER": replacements.crossed_out_digits,
        "EMAIL_ADDRESS": replacements.mail_domain,
        "LOCATION": lambda location: F.concat(
            F.lit("<LOCATION:"), F.col("countries")[location], F.lit(">")
        ),
    }
    policy = Policy(load_finders(spark, data_dir), replacements=partial_masks)
    # The lookup reads the findings twice, and materializing them is cheaper than rerunning detection.
    detected = cut_lineage(
        with_findings(_load_top_level_texts(spark, data_dir), policy.finders)
    )
    locations = filter_by_types(F.col("findings"), ["LOCATION"])["matched"]
    return apply_findings(
        attach_lookup(detected, locations, countries, "countries"), policy
    ).select(SEQ, TEXT)


def redact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and count the email addresses, phone numbers and card numbers in each document."""
    documents = repartition_if_small(
        load_table(spark, data_dir, "documents").select("doc_id", TEXT)
    )
    counts = [
        F.size(filter_by_types(F.col("findings"), [recognizer.entity_type])).alias(name)
        for recognizer, name in zip(
            recognizers.CONTACT_AND_CARD, ("n_emails", "n_phones", "n_cards")
        )
    ]
    return redact_column(
        documents, Policy(recognizers.CONTACT_AND_CARD, urls=None)
    ).select("doc_id", TEXT, *counts)


def redact_known_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask known users' full names in each record's text, since they would allow re-identification."""
    posts = load_table(spark, data_dir, "posts")
    name_finder = known_names_finder(
        load_table(spark, data_dir, "vault_entries"), list_identities(posts)
    )
    masked = redact_column(
        repartition_if_small(posts.select(SEQ, TEXT)), Policy([name_finder], urls=None)
    )
    return masked.select(SEQ, TEXT, F.size("targets").alias("n_names"))


def redact_support_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each support message using all entity types in the full registry, and list the types found."""
    policy = with_full_registry(load_policy(spark, data_dir), REGISTRY_TYPES)
    masked = redact_column(
        repartition_if_small(load_table(spark, data_dir, "support_messages")), policy
    )
    entity_types = F.array_join(
        F.sort_array(F.array_distinct("targets.entity_type")), ","
    )
    return masked.select("message_id", TEXT, entity_types.alias("entity_types"))


def _load_top_level_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_top_level_texts(load_table(spark, data_dir, "posts"))


def _load_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        flatten_posts(
            load_table(spark, data_dir, "posts"), lambda post: {TEXT: post.get(TEXT)}
        )
    )


def _mask_top_level_texts(
    spark: SparkSession, data_dir: str, policy: Policy, count_alias: str
) -> DataFrame:
    masked = redact_column(_load_top_level_texts(spark, data_dir), policy)
    return masked.select(SEQ, TEXT, F.size("targets").alias(count_alias))


def _mask_post_texts(
    spark: SparkSession, data_dir: str, finder: Finder, count_alias: str
) -> DataFrame:
    masked = redact_column(
        _load_post_texts(spark, data_dir), Policy([finder], urls=None)
    )
    return masked.select(SEQ, "path", TEXT, F.size("targets").alias(count_alias))
