"""Edge-case tests for the audit reports. All data is synthetic."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from postveil.functions import recognizers
from postveil.operators import identity_audits, shape, text_audits
from tests import plain
from tests.builders import (
    KEY,
    row_multiset,
    make_df,
    make_mentions,
    person,
    records,
    make_texts_df,
)


def test_daily_identity_counts_include_zero_count_days_and_empty_names(spark):
    posts = [
        {"received_at": "2024-03-01T00:00:00"},
        {
            "received_at": "2024-03-02T00:00:00",
            "user": person("", account=None),
            "entities": make_mentions(person(None)),
        },
        {"received_at": "2024-03-04T00:00:00", "user": person("Ann")},
    ]
    assert sorted(
        identity_audits.daily_identity_counts(records(spark, *posts, depth=0)).collect()
    ) == [
        (datetime.date(2024, 3, 1), 0, 0, 0, 0),
        (datetime.date(2024, 3, 2), 2, 1, 1, 1),
        (datetime.date(2024, 3, 4), 1, 1, 1, 2),
    ]


def test_masked_share_counts_overlaps_once_and_skips_empty_texts(spark, policy):
    texts_df = make_texts_df(spark, ["😀 a@b.co", "", None]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert text_audits.masked_share_quantiles(texts_df, policy.finders).collect() == [
        ("und", 1, 0.75, 0.75, 0.75)
    ]


def test_near_misses_are_within_one_code_point_edit(spark):
    gazetteer_df = make_df(
        spark,
        "name string",
        [("Velmar",), ("Velmar",), ("Velmars",), ("New Velmor",), (None,)],
    )
    texts_df = make_texts_df(spark, ["Velmar VELMAR Vel𝐀ar, Vel𝐀ar Vlemar Velma", None])
    assert row_multiset(
        text_audits.find_near_miss_places(texts_df, gazetteer_df)
    ) == row_multiset(
        [
            ("VELMAR", "Velmar", 0, 1),
            ("VELMAR", "Velmars", 1, 1),
            ("Vel𝐀ar", "Velmar", 1, 2),
        ]
    )


def test_name_collisions_normalize_case_whitespace_and_unicode(spark):
    users = [
        person("José", account=1),
        person(" JOSE\u0301", account=1),
        person("José", account=2),
        person("Ann"),
    ]
    records_df = records(
        spark, {"entities": make_mentions(*users, person("ann", account=None))}, depth=0
    )
    assert identity_audits.name_collisions(records_df).collect() == [("josé", 2, 2, 2)]


def test_daily_report_counts_findings_records_and_authors(spark):
    posts = [
        {"text": "@a @b", "user": person("Ann")},
        {"text": "@c", "user": person("Ann")},
        {"text": "@d"},
        {},
    ]
    records_df = records(spark, *posts, depth=0).withColumn(
        "lang", F.when(F.col("seq") == 1, "und")
    )
    assert text_audits.daily_report(records_df, [recognizers.MENTION]).collect() == [
        (datetime.date(2024, 3, 1), "und", "MENTION", 4, 3, 1, 0.75)
    ]


def test_residual_leaks_report_unmasked_names_within_same_record(spark, policy):
    quoted_post = {"text": "ANNA LEE, annie99 and Bob", "user": person("Bob", "bob")}
    records_df = records(
        spark,
        {
            "text": "@annie99",
            "user": person("Anna Lee", "Annie99"),
            "quoted_status": quoted_post,
        },
        quoted_post,
    )
    assert text_audits.find_residual_leaks(records_df, policy).collect() == [
        (1, "$.quoted_status", "text", 2)
    ]


def test_mention_is_unlisted_when_missing_from_own_post_entities(spark, policy):
    posts = [
        {
            "text": "@Ann @bob @BOB x@cy.example",
            "entities": make_mentions(person("A", "aNN")),
        },
        {
            "text": "@ann",
            "quoted_status": {"entities": make_mentions(person("A", "ann"))},
        },
    ]
    unlisted_df = text_audits.find_unlisted_mentions(
        records(spark, *posts), policy.finders
    )
    assert row_multiset(unlisted_df) == row_multiset(
        [("bob", 2, 1, False), ("ann", 1, 1, True)]
    )


def test_profile_risk_groups_authors_by_latest_profile(spark):
    def make_row(seq, account_id, followers_count, location=None):
        return (
            seq,
            "en",
            {
                "id": account_id,
                "followers_count": followers_count,
                "location": location,
            },
        )

    user_type = "struct<id: bigint, location: string, verified: boolean, followers_count: bigint>"
    rows = [
        make_row(0, 1, 5),
        *(make_row(n, n, 10 * n) for n in range(1, 6)),
        make_row(6, 6, 10, ""),
        make_row(7, 7, -1),
        make_row(8, 8, None),
    ]
    risk_df = identity_audits.profile_risk(
        make_df(
            spark,
            f"seq bigint, lang string, user {user_type}",
            [*rows, make_row(9, None, 1)],
        )
    )
    assert row_multiset(risk_df) == row_multiset(
        [
            *((n, 5, False) for n in range(1, 6)),
            (6, 1, True),
            (7, 2, True),
            (8, 2, True),
        ]
    )


def test_interaction_graph_counts_records_and_distinct_posts(spark):
    post = {
        "id": 1,
        "user": person("Ann"),
        "entities": make_mentions(person("Bob"), person("Bob"), person(None)),
    }
    quoting_post = {"user": person("Ann"), "quoted_status": post}
    pseudonyms_df = make_df(spark, "name string, pseudonym string", [("Ann", "7")])
    edges_df = identity_audits.interaction_graph(
        records(spark, post, post, quoting_post), KEY, pseudonyms_df
    )
    assert row_multiset(edges_df) == row_multiset(
        [("7", plain.pseudonym("Bob"), "mention", 2, 1), ("7", "7", "quote", 1, 0)]
    )


def test_deduplicate_posts_keeps_latest_copy(spark):
    record_with_duplicates = {
        "retweeted_status": {"id": 1, "text": "b"},
        "quoted_status": {"id": 1, "user": person("A", account=9)},
    }
    records_df = records(
        spark, {"id": 1, "text": "a"}, {"id": 1, "text": "a"}, record_with_duplicates
    )
    assert shape.deduplicate_posts(records_df).collect() == [(1, 2, 2, 2, 1, None, 9)]


def test_thread_exposure_includes_pii_from_any_post_in_thread(spark):
    rows = [
        (1, 1, 99, "hi"),
        (2, 2, None, "old"),
        (3, 2, 1, "a@b.co"),
        (4, 3, 2, None),
        (5, 4, 4, "a@b.co"),
    ]
    posts_df = make_df(
        spark, "seq bigint, id bigint, in_reply_to_status_id bigint, text string", rows
    )
    assert row_multiset(identity_audits.thread_exposure(posts_df)) == row_multiset(
        [(1, 1, 0, 3, 1), (2, 1, 1, 3, 1), (3, 1, 2, 3, 1), (4, None, None, None, None)]
    )


def test_accounts_are_clustered_transitively_by_shared_names(spark):
    identities = [
        ("A", 3),
        ("A", 2),
        ("", 2),
        ("", 5),
        ("a", 7),
        (None, 8),
        ("A", None),
    ]
    records_df = records(
        spark,
        *(
            {"user": person(name, account=account_id)}
            for name, account_id in identities
        ),
        depth=0,
    )
    assert row_multiset(identity_audits.account_clusters(records_df)) == row_multiset(
        [(2, 2, 3, 2), (3, 2, 3, 2), (5, 2, 3, 2), (7, 7, 1, 1)]
    )
