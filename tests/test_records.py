"""Tests for pseudonymizing and reshaping typed, nested records. All identities are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postveil.functions.pseudonyms import keyed_pseudonym
from postveil.operators import shape
from postveil.operators.deidentify import deidentify, strict_release
from postveil.operators.identities import list_identities, pseudonymize
from postveil.operators.redaction import redact_fields
from tests import plain
from tests.builders import (
    KEY,
    PLACES,
    row_multiset,
    collect_by_seq,
    make_df,
    make_mentions,
    person,
    records,
    make_texts_df,
)

ANN = person("Ann Lee", "ann", 1)
BOB = person("Bob Ray", "bob", 2)
CY = person("Cy Poe", "cy", 3)


@pytest.mark.parametrize("key", [KEY, "ключ", "k" * 64, "k" * 65])
def test_keyed_pseudonym_matches_reference_hmac(spark, key):
    names = ["Ann Lee", "José", "Jose\u0301", "😀", "", None]
    hashed_df = make_texts_df(spark, names).withColumn(
        "text", keyed_pseudonym(F.col("text"), key)
    )
    assert collect_by_seq(hashed_df, "text") == [
        plain.pseudonym(name, key) for name in names
    ]


@pytest.mark.parametrize("key", ["", None])
def test_keyed_pseudonym_rejects_missing_key(spark, key):
    with pytest.raises(ValueError, match="key"):
        keyed_pseudonym(F.col("name"), key)


def test_deidentify_changes_only_text_and_names_at_every_depth(spark, policy):
    url_entity = {"url": "s/1", "expanded_url": "https://h.example/?to=ann@example.com"}
    quoted_post = {
        "id": 3,
        "text": "s/1 in Paris",
        "user": CY,
        "extended_entities": {"urls": [None, url_entity]},
    }
    posts_df = records(
        spark,
        {
            "id": 1,
            "text": "@bob",
            "user": ANN,
            "retweeted_status": {"user": BOB, "quoted_status": quoted_post},
        },
        {
            "entities": make_mentions(BOB, None, person(None, "secret")),
            "extended_entities": make_mentions(CY),
        },
        {"user": person(""), "entities": make_mentions(), "quoted_status": {}},
        depth=2,
    )
    vault_df = make_df(
        spark, "name string, pseudonym string", [("Ann Lee", "7"), ("ann lee", "8")]
    )
    deidentified_df = deidentify(posts_df, policy, KEY, vault_df)

    def collect_as_dicts(df):
        return [
            row.asDict(recursive=True)
            for row in df.drop("received_at").orderBy("seq").collect()
        ]

    assert deidentified_df.dtypes == posts_df.dtypes
    assert collect_as_dicts(deidentified_df) == [
        plain.deidentify(
            record, lambda text: plain.mask_by_position(text, PLACES), {"Ann Lee": "7"}
        )
        for record in collect_as_dicts(posts_df)
    ]


def test_identities_are_listed_in_processing_order(spark):
    posts_df = records(
        spark,
        {
            "quoted_status": {"user": CY},
            "retweeted_status": {"entities": make_mentions(person(None, None, None))},
            "extended_entities": make_mentions(BOB),
            "entities": make_mentions(None, BOB),
            "user": ANN,
        },
    )
    assert sorted(
        list_identities(posts_df).select("pos", "path", "role", "user_id").collect()
    ) == [
        (0, "$", "author", 1),
        (1, "$", "mention", 2),
        (2, "$", "mention", 2),
        (3, "$.retweeted_status", "mention", None),
        (4, "$.quoted_status", "author", 3),
    ]


def test_pseudonymize_by_user_id_instead_of_name(spark):
    posts_df = records(
        spark,
        {"user": ANN},
        {"user": person("Ann Lee", "ann", 2)},
        {"user": person("X", "x", None)},
    )
    screen_names = collect_by_seq(
        pseudonymize(posts_df, KEY, by="id"), "user.screen_name"
    )
    assert screen_names == [plain.pseudonym("1"), plain.pseudonym("2"), None]


def test_deidentify_skips_fields_missing_from_schema(spark, policy):
    partial_df = make_df(
        spark,
        "seq int, entities struct<user_mentions: array<struct<name: string, indices: array<int>>>>",
        [(1, make_mentions({"name": "Ann Lee", "indices": [0, 4]}))],
    )
    [row] = deidentify(
        partial_df, policy, KEY, fields=["text", "user.description"]
    ).collect()
    assert row.entities.user_mentions == [(plain.pseudonym("Ann Lee"), [0, 4])]


@pytest.mark.parametrize(
    "column",
    ["quoted_status string", "user string", "entities struct<user_mentions: string>"],
)
def test_deidentify_rejects_nested_fields_typed_as_strings(spark, policy, column):
    with pytest.raises(TypeError):
        deidentify(make_df(spark, f"seq int, text string, {column}", []), policy, KEY)


def test_redact_fields_supports_arbitrary_schemas(spark, policy):
    rows = [("@a", {"bio": "York", "age": 3}), ("", None)]
    notes_df = make_df(spark, "body string, author struct<bio: string, age: int>", rows)
    assert row_multiset(
        redact_fields(notes_df, policy, ["body", "author.bio"])
    ) == row_multiset([("<MENTION>", ("<LOCATION>", 3)), ("", None)])


def test_strict_release_preserves_reply_join_keys(spark, policy):
    rows = [(1, 5, None, "www.a.b/c."), (2, 6, 5, None)]
    posts_df = make_df(
        spark, "seq int, id bigint, in_reply_to_status_id bigint, text string", rows
    )
    parent, reply = sorted(strict_release(posts_df, policy, KEY).collect())
    assert reply.reply_post_key == parent.post_key == plain.pseudonym("post:5")
    assert (parent.text, parent.reply_post_key, parent.author_key, reply.text) == (
        "<URL>.",
        None,
        None,
        None,
    )


def test_extended_entities_take_precedence_per_array_and_are_pseudonymized(spark):
    merged_df = shape.merge_entity_structs(
        records(
            spark,
            {
                "entities": {**make_mentions(ANN), "urls": [{"url": "a"}]},
                "extended_entities": make_mentions(BOB),
            },
            {"entities": make_mentions(ANN), "extended_entities": make_mentions()},
            {},
        )
    )
    assert not {"entities", "extended_entities"} & set(merged_df.columns)
    assert collect_by_seq(merged_df, "new_full_entities.urls.url") == [
        ["a"],
        None,
        None,
    ]
    names = collect_by_seq(
        pseudonymize(merged_df, KEY), "new_full_entities.user_mentions.name"
    )
    assert names == [[plain.pseudonym("Bob Ray")], [], None]


def test_entity_structs_with_different_schemas_are_merged_by_field_name(spark):
    mismatched_df = make_df(
        spark,
        "seq int, entities struct<media: array<struct<a: string>>, tags: array<string>>,"
        "extended_entities struct<media: array<struct<b: string>>>",
        [
            (1, {"media": [{"a": "1"}], "tags": ["t"]}, None),
            (2, None, {"media": [{"b": "2"}]}),
        ],
    )
    assert collect_by_seq(
        shape.merge_entity_structs(mismatched_df), "new_full_entities"
    ) == [([("1", None)], ["t"]), ([(None, "2")], None)]


def test_fill_nulls_uses_type_defaults_and_preserves_types(spark):
    nulls_df = make_df(
        spark,
        "a string, b bigint, c double, d array<int>, e boolean, f struct<g: string>",
        [{"f": {}}],
    )
    filled_df = shape.fill_nulls(nulls_df)
    assert filled_df.dtypes == nulls_df.dtypes
    assert (
        filled_df.collect()
        == shape.fill_nulls(filled_df).collect()
        == [("", 0, 0.0, [], None, (None,))]
    )


def test_project_groups_also_drops_fields_from_embedded_posts(spark):
    posts_df = records(spark, {"id": 1, "quoted_status": {"id": 2, "text": "kept"}})
    assert (
        "quoted_status" not in shape.project_groups(posts_df, ["core", "reply"]).columns
    )
    [row] = shape.project_groups(posts_df, ["core", "repost"]).collect()
    assert "id" not in row and "id" not in row.quoted_status
    assert (row.quoted_status.text, row.retweeted_status) == ("kept", None)
