"""DuckDB reference SQL for the queries in ``jobs``."""

from __future__ import annotations

from postveil.queries.common import SECOND_DELIVERY_START
from postveil.queries.common_sql import (
    ALL_POSTS,
    DEIDENTIFIED,
    FINDINGS,
    PSEUDONYMS,
    cleaned,
    expanded,
    hmac_sql,
    masked,
)

DEIDENTIFY_POSTS_SQL = f"""
    WITH {DEIDENTIFIED}
    SELECT seq, path, id, text, author, author AS author_screen_name, mentions FROM deidentified"""

APPLY_NESTED_SQL = f"""
    WITH vault_entries AS (SELECT * FROM main.vault_entries WHERE false)
    SELECT * FROM ({DEIDENTIFY_POSTS_SQL})"""

LIMIT_RECORDS_SQL = f"""
    WITH {DEIDENTIFIED}
    SELECT seq, id, text, author FROM deidentified WHERE path = '$' ORDER BY seq LIMIT 10"""

DEIDENTIFY_INCREMENTAL_RUNS_SQL = f"""
    WITH {ALL_POSTS}, {PSEUDONYMS},
    runs AS (SELECT seq, if(received_at < '{SECOND_DELIVERY_START}', 1, 2) AS run FROM posts)
    SELECT name, pseudonym, screen_name, 0 AS added_in FROM stored
    UNION ALL
    SELECT name, {hmac_sql("name")}, last(screen_name ORDER BY run DESC, seq, pos), min(run)
    FROM identities JOIN runs USING (seq) ANTI JOIN stored USING (name)
    WHERE name IS NOT NULL GROUP BY name"""

DEIDENTIFY_RESUME_AFTER_STOP_SQL = f"""
    WITH {DEIDENTIFIED}, days AS (SELECT seq, received_at::DATE AS day FROM posts)
    SELECT seq, day, id, text, author FROM deidentified JOIN days USING (seq) WHERE path = '$'"""

RELEASE_UPSERT_SQL = f"""
    WITH {DEIDENTIFIED},
    winners AS (
        SELECT max(seq) AS seq, last(favorite_count ORDER BY seq) AS favorite_count, min(seq) AS first_seq
        FROM posts WHERE id IS NOT NULL GROUP BY id)
    SELECT id, seq, text, author, favorite_count, first_seq
    FROM deidentified JOIN winners USING (seq) WHERE path = '$'"""

DEIDENTIFY_STRICT_SQL = f"""
    WITH {ALL_POSTS},
    texts AS (
        SELECT * REPLACE (coalesce(
            {expanded("extended_tweet.full_text", "extended_tweet.entities.urls")}, expanded) AS text)
        FROM all_posts),
    {FINDINGS}, {masked("masked", "maskable")}, {cleaned("masked", "'<URL>'")}
    SELECT seq, path,
        {hmac_sql("'post:' || id")} AS post_key,
        {hmac_sql("'user:' || author.id")} AS author_key,
        {hmac_sql("'post:' || in_reply_to_status_id")} AS reply_post_key,
        {hmac_sql("'user:' || in_reply_to_user_id")} AS reply_user_key,
        result AS text, lang
    FROM texts LEFT JOIN masked_cleaned USING (text)"""
