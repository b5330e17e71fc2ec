"""DuckDB SQL equivalents of the queries in ``audits``."""

from __future__ import annotations

from postveil.queries.common_sql import (
    ALL_POSTS,
    MASKED_BY_POSITION,
    MASKED_BY_STRING,
    DEIDENTIFIED,
    EVENT_TIME,
    FINDINGS,
    IDENTITIES,
    TOP_LEVEL_FINDINGS,
    PATTERN_FINDINGS,
    PATTERNS,
    PSEUDONYMS,
    split_urls_sql,
)

PII_DAILY_REPORT_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS},
    grouped AS (
        SELECT seq, text, author, received_at::DATE AS day, coalesce(lang, 'und') AS lang,
            count(*) OVER (PARTITION BY received_at::DATE, coalesce(lang, 'und')) AS n_all
        FROM own)
    SELECT day, lang, entity_type, count(*) AS n_findings, count(DISTINCT seq) AS n_records,
        count(DISTINCT author.id) AS n_authors, n_records / any_value(n_all) AS record_share
    FROM grouped JOIN findings USING (text) GROUP BY day, lang, entity_type"""

FREQUENT_MASKED_VALUES_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS}
    SELECT entity_type, matched, count(*) AS approx_count,
        (sum(count(*)) OVER (PARTITION BY entity_type))::BIGINT AS n_total
    FROM own JOIN maskable USING (text) GROUP BY entity_type, matched
    QUALIFY 100 * approx_count >= n_total"""

MASKED_SHARES_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS},
    covered AS (
        SELECT text, count(DISTINCT position) AS n_covered
        FROM (SELECT text, unnest(range(start_pos, end_pos)) AS position FROM maskable) GROUP BY text)
    SELECT coalesce(lang, 'und') AS lang, list(coalesce(n_covered, 0) / length(text)) AS shares
    FROM own LEFT JOIN covered USING (text) WHERE text != '' GROUP BY 1"""

REVIEW_SAMPLE_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS}
    SELECT entity_type,
        row_number() OVER (PARTITION BY entity_type
                           ORDER BY sha256(concat_ws(':', seq, entity_type, start_pos))) AS rank,
        seq, start_pos, matched, right(left(text, start_pos), 20) AS left_context,
        substr(text, end_pos + 1, 20) AS right_context
    FROM own JOIN findings USING (text) QUALIFY rank <= 50"""

REDACTION_MODE_DIFF_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS}, {MASKED_BY_POSITION}, {MASKED_BY_STRING},
    differing AS (
        SELECT text, a.result AS spans_text, b.result AS literal_text
        FROM by_position_cleaned AS a JOIN by_string_cleaned AS b USING (text) WHERE a.result != b.result)
    SELECT seq, spans_text, literal_text,
        list_min([i FOR i IN range(length(spans_text) + 1) IF spans_text[i + 1] != literal_text[i + 1]])
            AS first_diff,
        text IN (SELECT text FROM maskable AS a JOIN maskable AS b USING (text)
                 WHERE a.entity_type < b.entity_type AND a.start_pos < b.end_pos AND b.start_pos < a.end_pos)
            AS has_overlap
    FROM own JOIN differing USING (text)"""

RESIDUAL_IDENTITY_LEAKS_SQL = f"""
    WITH {DEIDENTIFIED},
    terms AS (
        SELECT DISTINCT seq, lower(term) AS term
        FROM (SELECT seq, unnest([name, screen_name]) AS term FROM identities) WHERE length(term) >= 4),
    checked AS (
        SELECT seq, path,
            unnest(['text', 'extended_tweet.full_text', 'user.description', 'in_reply_to_screen_name',
                    'quoted_status_permalink.expanded']) AS field,
            unnest([deidentified.text, extended_tweet.full_text, all_posts.author.description,
                    in_reply_to_screen_name, quoted_status_permalink.expanded]) AS value
        FROM all_posts JOIN deidentified USING (seq, path))
    SELECT seq, path, field, count(*) AS n_terms
    FROM checked JOIN terms USING (seq) WHERE contains(lower(value), term) GROUP BY ALL"""

_CONTACT_PATTERN = f"{PATTERNS['EMAIL_ADDRESS']}|{PATTERNS['PHONE_NUMBER']}"

LINK_LEAK_AUDIT_SQL = f"""
    WITH {ALL_POSTS},
    targets AS (SELECT unnest(links).expanded_url AS url FROM all_posts),
    judged AS (
        SELECT netloc, regexp_matches(url, '{_CONTACT_PATTERN}') AS is_plain,
            array_to_string(list_transform(string_split(url, '%'), lambda piece, place: CASE
                WHEN place = 1 THEN piece
                WHEN regexp_matches(piece, '(?i)^([2-6][0-9a-f]|7[0-9a-e])')
                    THEN chr(('0x' || piece[:2])::INT) || piece[3:]
                ELSE '%' || piece END), '') AS decoded
        FROM ({split_urls_sql("targets")}) WHERE url IS NOT NULL)
    SELECT translate(regexp_replace(split_part(netloc, '@', -1), ':[0-9]+$', ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        count(*) AS n_links, count(*) FILTER (contains(netloc, '@')) AS n_userinfo,
        count(*) FILTER (is_plain) AS n_contact,
        count(*) FILTER (NOT is_plain AND regexp_matches(decoded, '{_CONTACT_PATTERN}')) AS n_encoded
    FROM judged GROUP BY host"""

UNLISTED_TEXT_MENTIONS_SQL = f"""
    WITH {TOP_LEVEL_FINDINGS}, {MASKED_BY_POSITION}, {IDENTITIES},
    masked_handles AS (
        SELECT seq, lower(matched[2:]) AS handle
        FROM own JOIN by_position_ranges USING (text) WHERE entity_type = 'MENTION'),
    known AS (SELECT *, lower(screen_name) AS handle FROM identities WHERE screen_name IS NOT NULL)
    SELECT handle, count(*) AS n_unlisted, count(DISTINCT seq) AS n_records,
        handle IN (SELECT handle FROM known) AS known_elsewhere
    FROM masked_handles ANTI JOIN (FROM known WHERE path = '$' AND role = 'mention') USING (seq, handle)
    GROUP BY handle"""

# DuckDB computes edit distance in bytes, so check each possible edit explicitly by code point.
NEAR_MISS_PLACES_SQL = r"""
    WITH words AS (
        SELECT word, lower(word) AS a, count(*) AS n_uses
        FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS word FROM posts)
        ANTI JOIN gazetteer ON word = name WHERE length(word) >= 6 GROUP BY word),
    places AS (
        SELECT DISTINCT name AS place, lower(name) AS b
        FROM gazetteer WHERE regexp_full_match(name, '[\p{L}\p{N}_]{6,}')),
    pairs AS (
        FROM words JOIN places ON left(a, 2) = left(b, 2)
        UNION FROM words JOIN places ON right(a, 2) = right(b, 2))
    SELECT word, place, (a != b)::INT AS distance, n_uses FROM pairs
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND (substr(a, i + 2) IN (substr(b, i + 2), substr(b, i + 1))
                                     OR substr(a, i + 1) = substr(b, i + 2))
        FOR i IN range(length(b) + 1)])"""

DETECTOR_EVALUATION_SQL = f"""
    WITH texts AS (FROM annotated_texts WHERE text IS NOT NULL AND spans IS NOT NULL), {FINDINGS},
    marks AS (
        SELECT DISTINCT text_id, span.*, true AS is_marked FROM (SELECT text_id, unnest(spans) AS span FROM texts)
        WHERE span.entity_type IS NOT NULL AND span.start_pos IS NOT NULL AND span.end_pos IS NOT NULL),
    found AS (SELECT text_id, entity_type, start_pos, end_pos, matched FROM texts JOIN findings USING (text))
    SELECT entity_type, count(matched) AS n_found, count(is_marked) AS n_marked,
        count(matched) FILTER (is_marked) AS n_correct,
        n_correct / nullif(n_found, 0) AS "precision", n_correct / nullif(n_marked, 0) AS recall
    FROM found FULL JOIN marks USING (text_id, entity_type, start_pos, end_pos) GROUP BY entity_type"""

IDENTITY_HISTORY_SQL = f"""
    WITH timed AS (
        SELECT "user".id AS user_id, "user".name AS name, "user".screen_name AS screen_name, seq,
            {EVENT_TIME} AS event_ms
        FROM posts WHERE user_id IS NOT NULL AND event_ms IS NOT NULL),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ms, seq) AS place,
            place - row_number() OVER (PARTITION BY user_id, name, screen_name ORDER BY event_ms, seq) AS island
        FROM timed),
    runs AS (
        SELECT user_id, name, screen_name, min(place) AS place, min(event_ms) AS valid_from_ms,
            count(*) AS n_records
        FROM numbered GROUP BY user_id, name, screen_name, island)
    SELECT user_id, row_number() OVER in_order AS version, name, screen_name, valid_from_ms,
        lead(valid_from_ms) OVER in_order AS valid_to_ms, n_records
    FROM runs WINDOW in_order AS (PARTITION BY user_id ORDER BY place)"""

_ACCOUNT_NAMES = f"""{ALL_POSTS}, {IDENTITIES},
    pairs AS (SELECT DISTINCT user_id, name FROM identities WHERE user_id IS NOT NULL AND name IS NOT NULL)"""

NAMESAKE_AUDIT_SQL = f"""
    WITH {_ACCOUNT_NAMES}
    SELECT lower(trim(nfc_normalize(name), ' ')) AS folded, count(DISTINCT name) AS n_spellings,
        count(DISTINCT user_id) AS n_accounts, max(n_sharing) AS max_sharing
    FROM (SELECT *, count(*) OVER (PARTITION BY name) AS n_sharing FROM pairs)
    GROUP BY folded HAVING n_spellings > 1 OR n_accounts > 1"""

IDENTITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE {_ACCOUNT_NAMES},
    reached AS (
        SELECT DISTINCT user_id, user_id AS origin FROM pairs
        UNION
        SELECT other.user_id, origin
        FROM reached JOIN pairs AS one USING (user_id) JOIN pairs AS other USING (name)
        WHERE origin < other.user_id),
    members AS (SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id),
    sizes AS (
        SELECT cluster_id, count(DISTINCT user_id) AS n_accounts, count(DISTINCT name) AS n_names
        FROM members JOIN pairs USING (user_id) GROUP BY cluster_id)
    SELECT user_id, cluster_id, n_accounts, n_names FROM members JOIN sizes USING (cluster_id)"""

QUASI_IDENTIFIER_RISK_SQL = """
    WITH newest AS MATERIALIZED (
        SELECT "user" AS author, lang FROM posts
        WHERE seq IN (SELECT max(seq) FROM posts GROUP BY "user".id))
    SELECT author.id AS user_id,
        count(*) OVER (PARTITION BY lang, author.location, author.verified,
            if(author.followers_count >= 0, length(author.followers_count::VARCHAR), NULL)) AS k,
        k < 5 AS at_risk
    FROM newest WHERE author.id IS NOT NULL"""

REPLY_THREAD_EXPOSURE_SQL = f"""
    WITH RECURSIVE {ALL_POSTS}, texts AS (SELECT text FROM own), {PATTERN_FINDINGS},
    newest AS (
        SELECT id, in_reply_to_status_id AS parent, text FROM own WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
    placed AS (
        SELECT post.id, post.id AS root_id, 0 AS depth
        FROM newest AS post ANTI JOIN newest AS above ON post.parent = above.id
        UNION ALL
        SELECT newest.id, root_id, depth + 1 FROM newest JOIN placed ON newest.parent = placed.id),
    threads AS (
        SELECT root_id, count(*) AS thread_size, count(*) FILTER (text IN (
            SELECT text FROM pattern_findings
            WHERE entity_type IN ('EMAIL_ADDRESS', 'PHONE_NUMBER', 'CREDIT_CARD'))) AS n_sensitive
        FROM placed JOIN newest USING (id) GROUP BY root_id)
    SELECT id, root_id, depth, thread_size, n_sensitive
    FROM newest LEFT JOIN placed USING (id) LEFT JOIN threads USING (root_id)"""

PSEUDONYMOUS_INTERACTION_GRAPH_SQL = f"""
    WITH {ALL_POSTS}, {PSEUDONYMS},
    named AS (
        SELECT seq, pseudonym, CASE path || ' ' || role
            WHEN '$ author' THEN 'source' WHEN '$ mention' THEN 'mention'
            WHEN '$.retweeted_status author' THEN 'repost' WHEN '$.quoted_status author' THEN 'quote'
            END AS kind
        FROM identities JOIN pseudonyms USING (name))
    SELECT actor.pseudonym AS source, other.pseudonym AS target, other.kind,
        count(DISTINCT seq) AS n_records, count(DISTINCT id) AS n_posts
    FROM named AS actor JOIN named AS other USING (seq) JOIN own USING (seq)
    WHERE actor.kind = 'source' AND other.kind != 'source' GROUP BY ALL"""

EXACT_IDENTITY_COUNTS_SQL = f"""
    WITH {ALL_POSTS}, {IDENTITIES},
    dated AS (SELECT received_at::DATE AS day, pos, name, user_id FROM own LEFT JOIN identities USING (seq))
    SELECT day, count(pos) AS n_identities, count(DISTINCT name) AS n_names,
        count(DISTINCT user_id) AS n_accounts,
        (SELECT count(DISTINCT name) FROM dated AS earlier WHERE earlier.day <= dated.day) AS n_names_to_date
    FROM dated GROUP BY day"""
