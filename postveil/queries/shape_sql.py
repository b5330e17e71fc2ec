"""DuckDB reference SQL for the queries in ``shape``."""

from __future__ import annotations

from postveil.queries.common_sql import ALL_POSTS, POST_PATHS, join_names_sql


def _merged_list_sql(list_name: str, field: str) -> str:
    merged = f"coalesce(extended_entities.{list_name}, entities.{list_name})"
    joined_values = (
        f"coalesce(array_to_string([one.{field} FOR one IN {merged}], ','), '')"
    )
    return f"if({merged} IS NULL, NULL, {joined_values})"


MERGE_ENTITIES_SQL = f"""
    SELECT seq,
        {_merged_list_sql("hashtags", "text")} AS hashtags,
        {_merged_list_sql("urls", "url")} AS urls,
        {_merged_list_sql("user_mentions", "screen_name")} AS mentions,
        {_merged_list_sql("media", "media_url")} AS media
    FROM posts"""

FILL_NULLS_BY_TYPE_SQL = """
    SELECT seq, coalesce(id, 0) AS id, coalesce(text, '') AS text, coalesce(lang, '') AS lang,
        coalesce(in_reply_to_screen_name, '') AS in_reply_to_screen_name,
        coalesce(reply_count, 0) AS reply_count, possibly_sensitive,
        coalesce(len(withheld_in_countries), 0) AS n_withheld, "user".location AS user_location
    FROM posts"""

PROJECT_FIELD_GROUPS_SQL = f"""
    WITH objects AS (
        SELECT path, json_extract(record, path) AS post
        FROM (SELECT to_json(posts) AS record, unnest({list(POST_PATHS)}) AS path FROM posts)),
    filled AS (
        SELECT path, field, count(*) AS n_filled,
            CASE WHEN starts_with(field, 'in_reply_to_') THEN 'reply'
                 WHEN field = 'retweeted_status' OR starts_with(field, 'quoted_status') THEN 'repost'
                 WHEN field NOT IN ('id', 'seq', 'received_at') THEN 'core' END AS field_group
        FROM (SELECT path, unnest(json_keys(post)) AS field, unnest(json_type(post, '$.*')) AS kind
              FROM objects)
        WHERE kind != 'NULL' GROUP BY ALL)
    SELECT 'core' AS projection, path, field, n_filled FROM filled
    WHERE path = '$' AND field_group = 'core'
    UNION ALL SELECT 'core_reply', path, field, n_filled FROM filled
    WHERE path = '$' AND field_group IN ('core', 'reply')
    UNION ALL SELECT 'core_repost', path, field, n_filled FROM filled
    WHERE field_group IN ('core', 'repost')"""

FLATTEN_EMBEDDED_POSTS_SQL = f"""
    WITH {ALL_POSTS}
    SELECT id, count(*) FILTER (path = '$') AS n_delivered, count(*) FILTER (path != '$') AS n_embedded,
        count(DISTINCT text) AS n_texts, min(seq) AS first_seq,
        first(text ORDER BY seq DESC, path) AS text, first(author.id ORDER BY seq DESC, path) AS user_id
    FROM all_posts WHERE id IS NOT NULL GROUP BY id"""

ORDERED_OUTPUT_SQL = """
    SELECT row_number() OVER (ORDER BY seq) AS position, seq, id, text,
        retweeted_status.text AS repost_text
    FROM posts"""

SINK_NDJSON_SQL = f"""
    WITH {ALL_POSTS}
    SELECT seq, path, id, text, author.name AS author, {join_names_sql("mentions")} AS mentions
    FROM all_posts"""
