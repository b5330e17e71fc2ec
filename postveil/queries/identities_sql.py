"""DuckDB reference SQL for the queries in ``identities``."""

from __future__ import annotations

from postveil.queries.common_sql import (
    ALL_POSTS,
    IDENTITIES,
    PSEUDONYMS,
    CURRENT_ENTRIES,
    hmac_sql,
)


def _pseudonymize_role_sql(role: str) -> str:
    return f"""
        WITH {ALL_POSTS}, {IDENTITIES}
        SELECT * REPLACE (if(role = '{role}', {hmac_sql("name")}, name) AS name,
                          if(role = '{role}', {hmac_sql("name")}, screen_name) AS screen_name)
        FROM identities"""


EXTRACT_IDENTITIES_SQL = f"WITH {ALL_POSTS}, {IDENTITIES} SELECT * FROM identities"

PSEUDONYM_HASH_SQL = f"""
    SELECT seq, name, {hmac_sql("name")} AS pseudonym FROM (SELECT seq, "user".name AS name FROM posts)"""

PSEUDONYM_LOOKUP_SQL = f"""
    WITH {ALL_POSTS}, {PSEUDONYMS}
    SELECT name, {hmac_sql("name")} AS computed, name IN (SELECT name FROM stored) AS is_stored, pseudonym
    FROM pseudonyms"""

PSEUDONYMIZE_IDENTITIES_SQL = f"""
    WITH {ALL_POSTS}, {PSEUDONYMS}
    SELECT seq, pos, path, user_id, pseudonym AS name, pseudonym AS screen_name
    FROM identities LEFT JOIN pseudonyms USING (name)"""

PSEUDONYMIZE_AUTHOR_SQL = _pseudonymize_role_sql("author")
PSEUDONYMIZE_MENTIONS_SQL = _pseudonymize_role_sql("mention")

PSEUDONYMIZE_BY_ACCOUNT_SQL = f"""
    WITH {ALL_POSTS}, {IDENTITIES}
    SELECT user_id, {hmac_sql("user_id::VARCHAR")} AS pseudonym,
        last(name ORDER BY seq, pos) AS name, last(screen_name ORDER BY seq, pos) AS screen_name,
        count(DISTINCT name) AS n_names, count(*) AS n_seen
    FROM identities WHERE user_id IS NOT NULL GROUP BY user_id"""

VAULT_BUILD_SQL = (
    f"WITH {ALL_POSTS}, {PSEUDONYMS} SELECT * EXCLUDE (last_seq) FROM seen_names"
)

VAULT_MERGE_SQL = f"""
    WITH {ALL_POSTS}, {PSEUDONYMS}
    SELECT name, pseudonym, screen_name,
        if(name IN (SELECT name FROM seen_names), 'both', 'stored') AS origin
    FROM stored
    UNION ALL SELECT name, pseudonym, screen_name, 'new' FROM seen_names ANTI JOIN stored USING (name)"""

VAULT_WRITE_SQL = f"""
    WITH {CURRENT_ENTRIES}
    SELECT name, pseudonym, last(screen_name ORDER BY entry_no) AS screen_name,
        max(entry_no) IN (SELECT entry_no FROM stored) AS is_current
    FROM vault_entries WHERE name IS NOT NULL GROUP BY name, pseudonym"""

VAULT_CONFLICTS_SQL = """
    SELECT 'split' AS kind, name AS value, count(DISTINCT pseudonym) AS n_distinct,
        count(*) AS n_entries, arg_max(pseudonym, entry_no) AS winner
    FROM vault_entries WHERE name IS NOT NULL GROUP BY name HAVING n_distinct > 1
    UNION ALL
    SELECT 'collision', pseudonym, count(DISTINCT name) AS n_distinct, count(*), arg_max(name, entry_no)
    FROM vault_entries WHERE name IS NOT NULL GROUP BY pseudonym HAVING n_distinct > 1"""

VAULT_RESOLVE_CHAINS_SQL = """
    WITH RECURSIVE pointers AS (
        SELECT pseudonym, arg_max(name, entry_no) AS name
        FROM vault_entries WHERE name != pseudonym GROUP BY pseudonym),
    resolved AS (
        SELECT pseudonym, name AS original_name, 1 AS hops
        FROM pointers WHERE name NOT IN (SELECT pseudonym FROM pointers)
        UNION ALL
        SELECT pointers.pseudonym, original_name, hops + 1
        FROM pointers JOIN resolved ON pointers.name = resolved.pseudonym)
    SELECT pseudonym, original_name, hops FROM pointers LEFT JOIN resolved USING (pseudonym)"""
