"""Field names in the post schema.

A *record* is one row or line of input. Its *posts* are the record itself and every repost and quote
embedded in it. A post's *identities* are its author and the users that it mentions.
"""

# The column that identifies a record and orders records by arrival. It is unique and never null.
SEQ = "seq"

TOP_PATH = "$"
TEXT = "text"
AUTHOR = "user"
EMBEDDED_POST_FIELDS = ("retweeted_status", "quoted_status")

# Entity containers hold lists of the entities a text references. When merged, the later one takes precedence.
ENTITY_CONTAINERS = ("entities", "extended_entities")
MERGED_ENTITY_CONTAINER = "new_full_entities"
LINKS = "urls"
MENTIONS = "user_mentions"

# Identity fields that are replaced with the identity's pseudonym.
NAME_FIELDS = ("name", "screen_name")

# Groups of post fields that a recipient can be granted access to.
FIELD_GROUPS = {
    "core": (
        "created_at",
        "id_str",
        "text",
        "truncated",
        "user",
        "geo",
        "coordinates",
        "place",
        "contributors",
        "is_quote_status",
        "quote_count",
        "reply_count",
        "retweet_count",
        "favorite_count",
        "entities",
        "favorited",
        "retweeted",
        "possibly_sensitive",
        "filter_level",
        "lang",
        "timestamp_ms",
        "display_text_range",
        "extended_tweet",
        "extended_entities",
        "withheld_in_countries",
    ),
    "reply": (
        "in_reply_to_status_id",
        "in_reply_to_status_id_str",
        "in_reply_to_user_id",
        "in_reply_to_user_id_str",
        "in_reply_to_screen_name",
    ),
    "repost": (
        "retweeted_status",
        "quoted_status_id",
        "quoted_status_id_str",
        "quoted_status",
        "quoted_status_permalink",
    ),
}
