"""DuckDB reference SQL for the queries in ``releases``."""

from __future__ import annotations

from postveil.queries.common import NEXT_EXAMPLE_KEY
from postveil.queries.common_sql import FINDINGS, hmac_sql, masked

_PSEUDONYM_USAGES = """
    uses AS (
        SELECT * FROM (
            SELECT release_no, 0 AS pos, "user".name AS pseudonym FROM released_posts
            UNION ALL
            SELECT release_no, generate_subscripts(user_mentions, 1), unnest(user_mentions).name
            FROM released_posts)
        WHERE pseudonym IS NOT NULL)"""

REIDENTIFY_RELEASE_SQL = f"""
    WITH {_PSEUDONYM_USAGES},
    owners AS (
        SELECT pseudonym, count(DISTINCT name) AS n_names, last(name ORDER BY entry_no) AS name,
            last(screen_name ORDER BY entry_no) AS screen_name
        FROM vault_entries WHERE name IS NOT NULL GROUP BY pseudonym)
    SELECT release_no, pos, pseudonym,
        CASE WHEN n_names = 1 THEN 'resolved' WHEN n_names > 1 THEN 'ambiguous' ELSE 'unknown' END AS status,
        if(n_names = 1, name, NULL) AS name, if(n_names = 1, screen_name, NULL) AS screen_name
    FROM uses LEFT JOIN owners USING (pseudonym)"""

RELEASE_VAULT_RECONCILE_SQL = f"""
    WITH {_PSEUDONYM_USAGES}
    SELECT pseudonym, 'missing' AS status, count(*) AS n_uses, 0::BIGINT AS n_entries,
        min(release_no) AS first_release_no
    FROM uses ANTI JOIN vault_entries USING (pseudonym) GROUP BY pseudonym
    UNION ALL
    SELECT pseudonym, 'unused', 0, count(*), NULL
    FROM vault_entries ANTI JOIN uses USING (pseudonym) GROUP BY pseudonym"""

RELEASE_REKEY_SQL = f"""
    WITH renewed AS (
        SELECT *, {hmac_sql("coalesce(name, 'old:' || pseudonym)", NEXT_EXAMPLE_KEY)} AS new_name
        FROM ({REIDENTIFY_RELEASE_SQL}))
    SELECT release_no, max(new_name) FILTER (pos = 0) AS author,
        coalesce(string_agg(new_name, ',' ORDER BY pos) FILTER (pos > 0), '') AS mentions,
        count(*) FILTER (status != 'resolved') AS n_unresolved
    FROM released_posts LEFT JOIN renewed USING (release_no) GROUP BY release_no"""

RELEASE_RESCAN_SQL = f"""
    WITH texts AS (SELECT text FROM released_posts), {FINDINGS}, {masked("masked", "maskable")},
    kinds AS (
        SELECT text, string_agg(DISTINCT entity_type, ',' ORDER BY entity_type) AS entity_types
        FROM masked_ranges GROUP BY text)
    SELECT release_no, result AS text, n AS n_ranges, entity_types
    FROM released_posts JOIN masked USING (text) JOIN kinds USING (text)"""

SUBJECT_ACCESS_EXPORT_SQL = f"""
    WITH {_PSEUDONYM_USAGES},
    theirs AS (
        SELECT DISTINCT request_id, pseudonym
        FROM subject_requests JOIN vault_entries AS entry USING (name)
        WHERE kind = 'access' AND NOT EXISTS (
            FROM vault_entries AS other WHERE other.pseudonym = entry.pseudonym AND other.name != entry.name))
    SELECT request_id, release_no, bool_or(pos = 0) AS is_author,
        count(*) FILTER (pos > 0) AS n_mentions, any_value(text) AS text
    FROM theirs JOIN uses USING (pseudonym) JOIN released_posts USING (release_no)
    GROUP BY request_id, release_no"""

SUBJECT_ERASURE_SQL = f"""
    WITH {_PSEUDONYM_USAGES},
    judged AS (
        SELECT *, pseudonym IN (
            SELECT pseudonym FROM vault_entries JOIN subject_requests USING (name) WHERE kind = 'erase'
        ) AS is_erased FROM uses)
    SELECT release_no, max(pseudonym) FILTER (pos = 0) AS author,
        coalesce(string_agg(pseudonym, ',' ORDER BY pos) FILTER (pos > 0 AND NOT is_erased), '') AS mentions,
        count(*) FILTER (is_erased) AS n_removed
    FROM released_posts LEFT JOIN judged USING (release_no)
    GROUP BY release_no HAVING count(*) FILTER (pos = 0 AND is_erased) = 0"""
