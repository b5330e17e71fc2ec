"""DuckDB SQL equivalents of the queries in ``text``."""

from __future__ import annotations

from postveil.queries.common_sql import (
    ALL_POSTS,
    MASKED_BY_POSITION,
    MASKED_BY_STRING,
    DISTINCT_TEXTS,
    FINDINGS,
    IDENTITIES,
    TOP_LEVEL_FINDINGS,
    PATTERN_FINDINGS,
    PLACEHOLDER,
    cleaned,
    hmac_sql,
    match_spans_sql,
    masked,
    name_matches,
    split_on_matches_sql,
    split_urls_sql,
)


def _filter_by_type_sql(*entity_types: str, source: str = "findings") -> str:
    return f"(SELECT * FROM {source} WHERE entity_type IN {list(entity_types)})"


def _mask_entity_type_sql(entity_type: str, counts_sql: str) -> str:
    return f"""
        WITH {ALL_POSTS}, texts AS (SELECT text FROM all_posts), {FINDINGS},
        {masked("masked", _filter_by_type_sql(entity_type))}
        SELECT seq, path, result AS text, {counts_sql} FROM all_posts LEFT JOIN masked USING (text)"""


EXPAND_URLS_SQL = f"""
    WITH {ALL_POSTS}
    SELECT seq, path, expanded AS text, expanded IS DISTINCT FROM all_posts.text AS changed
    FROM all_posts"""

CLEAN_URL_SQL = f"""
    WITH {ALL_POSTS},
    targets AS (SELECT DISTINCT unnest(links).expanded_url AS url FROM all_posts)
    SELECT url, netloc, url_path, params, query, fragment, cleaned
    FROM ({split_urls_sql("targets")}) WHERE url IS NOT NULL"""

DETECT_PII_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS}
    SELECT seq, entity_type, start_pos, end_pos, matched FROM own JOIN findings USING (text)"""

REDACT_SPANS_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS}, {MASKED_BY_POSITION}
    SELECT seq, by_position_cleaned.result AS text, coalesce(n, 0) AS n_ranges
    FROM own LEFT JOIN by_position USING (text) LEFT JOIN by_position_cleaned USING (text)"""

REDACT_LITERAL_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS}, {MASKED_BY_STRING}
    SELECT seq, by_string_cleaned.result AS text, coalesce(n, 0) AS n_strings
    FROM own LEFT JOIN by_string USING (text) LEFT JOIN by_string_cleaned USING (text)"""

REDACT_URLS_SQL = f"""
    WITH {ALL_POSTS}, unmasked AS (SELECT DISTINCT text, text AS result FROM own), {cleaned("unmasked")}
    SELECT seq, result AS text, coalesce(n_urls, 0) AS n_urls
    FROM own LEFT JOIN unmasked_cleaned USING (text)"""

REDACT_MENTION_SQL = _mask_entity_type_sql("MENTION", "coalesce(n, 0) AS n_mentions")
REDACT_EMAIL_SQL = _mask_entity_type_sql("EMAIL_ADDRESS", "coalesce(n, 0) AS n_emails")
REDACT_PHONE_SQL = _mask_entity_type_sql("PHONE_NUMBER", "coalesce(n, 0) AS n_phones")
REDACT_DATE_TIME_SQL = _mask_entity_type_sql("DATE_TIME", "coalesce(n, 0) AS n_dates")
REDACT_LOCATION_SQL = _mask_entity_type_sql("LOCATION", "coalesce(n, 0) AS n_places")
REDACT_CREDIT_CARD_SQL = _mask_entity_type_sql(
    "CREDIT_CARD",
    """(SELECT count(*) FROM pattern_matches AS candidate
        WHERE candidate.text = all_posts.text AND entity_type = 'CREDIT_CARD') AS n_candidates,
       coalesce(n, 0) AS n_cards""",
)

FILTER_FINDINGS_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS},
    {masked("contact", _filter_by_type_sql("EMAIL_ADDRESS", "PHONE_NUMBER"))},
    {masked("handles", _filter_by_type_sql("MENTION"))},
    {masked("whereabouts", _filter_by_type_sql("DATE_TIME", "LOCATION"))}
    """ + " UNION ALL ".join(
    f"""SELECT seq, '{policy}' AS policy, result AS text, coalesce(n_findings, 0) AS n_kept
        FROM own LEFT JOIN {policy} USING (text)"""
    for policy in ("contact", "handles", "whereabouts")
)

REDACT_FIELDS_SQL = f"""
    WITH {ALL_POSTS},
    texts AS (
        SELECT unnest([text, extended_tweet.full_text, author.description, author.location]) AS text
        FROM all_posts),
    {FINDINGS}, {MASKED_BY_POSITION}
    SELECT seq, path, a.result AS text, b.result AS full_text, c.result AS description,
        d.result AS location
    FROM all_posts
    LEFT JOIN by_position_cleaned AS a ON a.text = all_posts.text
    LEFT JOIN by_position_cleaned AS b ON b.text = extended_tweet.full_text
    LEFT JOIN by_position_cleaned AS c ON c.text = author.description
    LEFT JOIN by_position_cleaned AS d ON d.text = author.location"""

_HANDLE_HASH = f"if(entity_type = 'MENTION', {hmac_sql('matched[2:]')}, {PLACEHOLDER})"

HASH_TEXT_MENTIONS_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS}, {masked("hashed", "maskable", _HANDLE_HASH)}, {cleaned("hashed")},
    counts AS (SELECT text, count(*) AS n FROM hashed_ranges WHERE entity_type = 'MENTION' GROUP BY text)
    SELECT seq, result AS text, coalesce(n, 0) AS n_hashed
    FROM own LEFT JOIN hashed_cleaned USING (text) LEFT JOIN counts USING (text)"""

CUSTOM_RECOGNIZER_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS},
    usable AS MATERIALIZED (
        SELECT entity_type, coalesce(score, 1) AS score,
            if(coalesce(ignore_case, true), '(?i)', '') || pattern AS flagged
        FROM recognizers WHERE entity_type IS NOT NULL AND NOT try(regexp_matches('', pattern))),
    searched AS (
        SELECT text, entity_type, score, {split_on_matches_sql("text", "flagged")} AS pieces
        FROM distinct_texts JOIN usable ON regexp_matches(text, flagged)),
    custom AS ({match_spans_sql("searched")}),
    {masked("masked", "(FROM maskable UNION ALL BY NAME FROM custom)")}, {cleaned("masked")},
    counts AS (SELECT text, count(*) AS n_custom, max(score) AS max_score FROM custom GROUP BY text)
    SELECT seq, result AS text, coalesce(n_custom, 0) AS n_custom, max_score
    FROM own LEFT JOIN masked_cleaned USING (text) LEFT JOIN counts USING (text)"""

_PARTIAL_MASK = f"""
    CASE entity_type
        WHEN 'CREDIT_CARD' THEN '****' || right(matched, 4)
        WHEN 'PHONE_NUMBER' THEN regexp_replace(matched, '[0-9]', 'X', 'g')
        WHEN 'EMAIL_ADDRESS' THEN '***@' || lower(split_part(matched, '@', 2))
        WHEN 'LOCATION' THEN concat('<LOCATION', ':' || (
            SELECT first(country_code ORDER BY place_id) FROM gazetteer WHERE name = matched), '>')
        ELSE {PLACEHOLDER} END"""

CUSTOM_REPLACEMENT_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS}, {masked("traced", "maskable", _PARTIAL_MASK)}, {cleaned("traced")}
    SELECT seq, result AS text FROM own LEFT JOIN traced_cleaned USING (text)"""

REDACT_DOCUMENTS_SQL = f"""
    WITH texts AS (SELECT text FROM documents), {PATTERN_FINDINGS},
    wanted AS {_filter_by_type_sql("EMAIL_ADDRESS", "PHONE_NUMBER", "CREDIT_CARD", source="pattern_findings")},
    {masked("masked", "wanted")}
    SELECT doc_id, any_value(result) AS text,
        count(*) FILTER (entity_type = 'EMAIL_ADDRESS') AS n_emails,
        count(*) FILTER (entity_type = 'PHONE_NUMBER') AS n_phones,
        count(*) FILTER (entity_type = 'CREDIT_CARD') AS n_cards
    FROM documents LEFT JOIN masked USING (text) LEFT JOIN wanted USING (text) GROUP BY doc_id"""

REDACT_KNOWN_NAMES_SQL = rf"""
    WITH {ALL_POSTS}, {IDENTITIES}, texts AS (SELECT text FROM posts), {DISTINCT_TEXTS},
    full_names AS (
        SELECT name FROM (SELECT name FROM identities UNION SELECT name FROM vault_entries)
        WHERE regexp_matches(name, '\pL \pL')),
    {name_matches("FROM full_names")},
    {masked("masked", "(SELECT *, 'PERSON' AS entity_type FROM name_matches)")}
    SELECT seq, result AS text, coalesce(n, 0) AS n_names FROM posts LEFT JOIN masked USING (text)"""
