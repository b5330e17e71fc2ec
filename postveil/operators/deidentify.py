"""End-to-end de-identification of typed records, in default and strict modes."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions.posts import PostSlot
from postveil.functions.pseudonyms import keyed_pseudonym
from postveil.functions.urls import LINK, expand_links, hide_urls
from postveil.layout import TEXT
from postveil.operators.frames import repartition_if_small
from postveil.operators.identities import replace_identities
from postveil.operators.redaction import Policy, mask_fields, redact_column
from postveil.operators.revision import Revision
from postveil.operators.shape import flatten_posts

# Maps each key column of a strict release to its source id field and hash prefix.
_STRICT_KEYS = {
    "post_key": ("id", "post:"),
    "author_key": ("user.id", "user:"),
    "reply_post_key": ("in_reply_to_status_id", "post:"),
    "reply_user_key": ("in_reply_to_user_id", "user:"),
}


def deidentify(
    records: DataFrame,
    policy: Policy,
    key: str,
    vault_entries: DataFrame | None = None,
    fields: Sequence[str] = (TEXT,),
    user_names: DataFrame | None = None,
) -> DataFrame:
    """Expand links, mask the text ``fields`` and replace identities in every post.

    ``vault_entries`` holds the current vault entries. All other fields and the schema are unchanged.
    Pass ``user_names``, a ``list_names`` result covering at least these records, to look up their entries
    without scanning the records, regardless of vault size. This requires a non-null ``seq`` on every record.
    """
    pseudonymized = replace_identities(
        Revision.of(records), key, vault_entries, people=user_names
    )
    return mask_fields(pseudonymized, policy, fields, expand=True).apply()


def strict_release(records: DataFrame, policy: Policy, key: str) -> DataFrame:
    """Return one row per post with only pseudonymized ids, the masked full text and the language.

    Columns come from an allowlist, so new input fields cannot leak into the output. URLs are
    redacted rather than sanitized. Replies can still be joined to their parent posts.
    """

    def select_fields(post: PostSlot) -> dict[str, Column]:
        full_links = post.get("extended_tweet.entities.urls", f"array<{LINK}>")
        full_text = expand_links(post.get("extended_tweet.full_text"), full_links)
        return {
            **{
                name: post.get(field, "bigint")
                for name, (field, _) in _STRICT_KEYS.items()
            },
            TEXT: F.coalesce(full_text, post.expanded_text()),
            "lang": post.get("lang"),
        }

    posts = repartition_if_small(flatten_posts(records, select_fields))
    masked = redact_column(posts, dataclasses.replace(policy, urls=hide_urls))
    key_columns = {
        name: keyed_pseudonym(F.concat(F.lit(prefix), F.col(name).cast("string")), key)
        for name, (_, prefix) in _STRICT_KEYS.items()
    }
    return masked.withColumns(key_columns).select(*posts.columns)
