"""Shared DuckDB SQL fragments for building the reference queries.

They implement each rule directly from its definition and share no code with the Spark expressions.
Most constants are lists of common table expressions (CTEs). Detection CTEs read from ``texts(text)``.
"""

from __future__ import annotations

from postveil.queries.common import EXAMPLE_KEY

POST_PATHS = (
    "$",
    "$.retweeted_status",
    "$.retweeted_status.retweeted_status",
    "$.retweeted_status.quoted_status",
    "$.quoted_status",
    "$.quoted_status.retweeted_status",
    "$.quoted_status.quoted_status",
)

# The built-in patterns, written for a regex engine in which \b is ASCII-only.
PATTERNS = {
    "MENTION": r"@[\p{L}\p{N}_]+",
    "EMAIL_ADDRESS": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,}",
    "PHONE_NUMBER": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b|\+\d{8,15}\b"
    ),
    "CREDIT_CARD": r"\b(?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|3\d{3}[ -]?\d{6}[ -]?\d{5})\b",
    "DATE_TIME": (
        r"(?i)\b(?:\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2})?Z?)?|\d{1,2}/\d{1,2}/\d{2,4}"
        r"|(?:january|february|march|april|may|june|july|august|september|october|november"
        r"|december) \d{1,2}(?:st|nd|rd|th)?(?:,? \d{4})?|\d{1,2}:\d{2}(?::\d{2})?(?: ?[ap]m)?"
        r"|(?:mon|tues|wednes|thurs|fri|satur|sun|to|yester)day|tomorrow|tonight)\b"
    ),
    "URL": r'(?i)(?:https?://|\bwww\.)[^\s"]*[^\s".,;:!?)]',
}
PLACEHOLDER = "'<' || entity_type || '>'"


def hmac_sql(value: str, key: str = EXAMPLE_KEY) -> str:
    """Build an expression for the HMAC-SHA256 pseudonym of ``value``. The key must be at most 64 bytes."""
    padded_key = key.encode().ljust(64, b"\0")
    inner, outer = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
    )
    digest = f"unhex(sha256(unhex('{inner}') || encode({value})))"
    return f"left(sha256(unhex('{outer}') || {digest}), 32)"


def join_names_sql(identities: str) -> str:
    """Build an expression that joins the non-null names in a list of identities with commas."""
    return f"coalesce(array_to_string([one.name FOR one IN {identities}], ','), '')"


def split_on_matches_sql(text: str, pattern: str) -> str:
    """Build an expression that splits ``text`` on the SQL string ``pattern``, with matches at even 1-based indexes."""
    return rf"string_split(regexp_replace({text}, {pattern}, chr(1) || '\0' || chr(1), 'g'), chr(1))"


def split_urls_sql(source: str) -> str:
    """Build a query that adds the five components and the cleaned form of ``source.url``."""
    return rf"""
        SELECT *,
            regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*:', '') AS no_scheme,
            split_part(no_scheme, '#', 1) AS no_fragment,
            substr(no_scheme, length(no_fragment) + 2) AS fragment,
            split_part(no_fragment, '?', 1) AS no_query,
            substr(no_fragment, length(no_query) + 2) AS query,
            if(no_query LIKE '//%', split_part(no_query, '/', 3), '') AS netloc,
            if(no_query LIKE '//%', substr(no_query, length(netloc) + 3), no_query) AS tail,
            regexp_extract(split_part(tail, '/', -1), '(?s);.*') AS with_semicolon,
            substr(with_semicolon, 2) AS params,
            left(tail, length(tail) - length(with_semicolon)) AS url_path,
            concat_ws(' ', 'cleaned_url:', netloc, url_path, params, query, fragment) AS cleaned
        FROM {source}"""


def cleaned(source: str, url_replacement: str = "cleaned") -> str:
    """Build the CTE ``<source>_cleaned`` from ``source(text, result)``, rewriting each URL in ``result``."""
    return f"""
        {source}_pieces AS (
            SELECT text, unnest(pieces) AS url, generate_subscripts(pieces, 1) AS place
            FROM (SELECT text, {split_on_matches_sql("result", f"'{PATTERNS['URL']}'")} AS pieces FROM {source})),
        {source}_cleaned AS (
            SELECT text, string_agg(if(place % 2 = 0, {url_replacement}, url), '' ORDER BY place) AS result,
                   count(*) // 2 AS n_urls
            FROM ({split_urls_sql(f"{source}_pieces")}) GROUP BY text)"""


def match_spans_sql(source: str) -> str:
    """Build a query that returns (start_pos, end_pos, matched) for each match in ``source.pieces``."""
    return f"""
        SELECT * EXCLUDE (pieces, place),
            length(array_to_string(pieces[:place - 1], '')) AS start_pos,
            start_pos + length(pieces[place]) AS end_pos,
            pieces[place] AS matched
        FROM (SELECT *, unnest(range(2, len(pieces), 2)) AS place FROM {source})"""


def name_matches(names_query: str) -> str:
    """Build the CTE ``name_matches(text, start_pos, end_pos, matched)`` for the ``name`` column of a query."""
    return rf"""
        lexicon AS (SELECT DISTINCT name FROM ({names_query}) WHERE trim(name, ' ') != ''),
        word_starts AS (
            SELECT text, start_pos, substr(text, start_pos + 1, longest + 1) AS ahead
            FROM (SELECT text, unnest(range(length(text))) AS start_pos,
                         (SELECT max(length(name)) FROM lexicon) AS longest FROM distinct_texts)
            WHERE start_pos = 0 OR NOT regexp_matches(text[start_pos], '[\p{{L}}\p{{N}}_]')),
        longest_names AS (
            SELECT text, start_pos, start_pos + max(length(name)) AS end_pos
            FROM word_starts JOIN lexicon ON left(ahead, 1) = left(name, 1)
            WHERE starts_with(ahead, name)
              AND NOT regexp_matches(ahead[length(name) + 1], '[\p{{L}}\p{{N}}_]')
            GROUP BY text, start_pos),
        name_matches AS (
            SELECT text, span[1] AS start_pos, span[2] AS end_pos, text[span[1] + 1:span[2]] AS matched
            FROM (SELECT text, unnest(list_reduce(spans, lambda taken, next:
                             if(next[1][1] >= taken[-1][2], taken || next, taken))) AS span
                  FROM (SELECT text, list([[start_pos, end_pos]] ORDER BY start_pos) AS spans
                        FROM longest_names GROUP BY text)))"""


def masked(name: str, findings: str, replacement: str = PLACEHOLDER) -> str:
    """Build the CTEs ``<name>_ranges`` (merged ``findings``) and ``<name>(text, result, n)`` (masked texts)."""
    return f"""
        {name}_ordered AS (
            SELECT *, row_number() OVER by_start AS place,
                coalesce(start_pos >= max(end_pos) OVER (
                    by_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
            FROM {findings}
            WINDOW by_start AS (PARTITION BY text ORDER BY start_pos, end_pos DESC, entity_type)),
        {name}_ranges AS (
            SELECT text, min(start_pos) AS start_pos, max(end_pos) AS end_pos, count(*) AS n_merged,
                arg_min(entity_type, place) AS entity_type, arg_min(matched, place) AS matched
            FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY text ORDER BY place) AS number
                  FROM {name}_ordered)
            GROUP BY text, number),
        {name} AS (
            SELECT text, count(start_pos) AS n, coalesce(sum(n_merged), 0)::BIGINT AS n_findings,
                concat(string_agg(text[kept_from + 1:start_pos] || {replacement}, '' ORDER BY start_pos),
                       substr(text, coalesce(max(end_pos), 0) + 1)) AS result
            FROM distinct_texts LEFT JOIN (
                SELECT *, lag(end_pos, 1, 0) OVER (PARTITION BY text ORDER BY start_pos) AS kept_from
                FROM {name}_ranges) USING (text)
            GROUP BY text)"""


def expanded(text: str, links: str) -> str:
    """Build an expression that replaces each valid link in ``text`` with its expanded URL, in list order."""
    is_valid = "link.url != '' AND link.expanded_url IS NOT NULL"
    pairs = f"coalesce([[link.url, link.expanded_url] FOR link IN {links} IF {is_valid}], [])"
    return f"list_reduce({pairs}, lambda done, pair: [replace(done[1], pair[1], pair[2])], [{text}])[1]"


_POST_FIELDS = (
    "id",
    "text",
    "lang",
    "user",
    "entities",
    "extended_entities",
    "extended_tweet",
    "in_reply_to_status_id",
    "in_reply_to_user_id",
    "in_reply_to_screen_name",
    "quoted_status_permalink",
)
_POSTS_UNION = " UNION ALL ".join(
    f"SELECT seq, received_at, '{path}' AS path, {slot} AS slot, "
    + ", ".join(f'posts{path[1:]}."{field}" AS "{field}"' for field in _POST_FIELDS)
    + " FROM posts"
    + (f" WHERE posts{path[1:]} IS NOT NULL" if slot else "")
    for slot, path in enumerate(POST_PATHS)
)

ALL_POSTS = f"""
    all_posts AS MATERIALIZED (
        SELECT * EXCLUDE ("user"), "user" AS author,
            list_concat(entities.urls, extended_entities.urls) AS links,
            list_concat(entities.user_mentions, extended_entities.user_mentions) AS mentions,
            {expanded("text", "list_concat(entities.urls, extended_entities.urls)")} AS expanded
        FROM ({_POSTS_UNION})),
    own AS (SELECT * EXCLUDE (text), expanded AS text FROM all_posts WHERE path = '$')"""

IDENTITIES = """
    identities AS (
        SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY slot, place) - 1)::INT AS pos,
            path, if(place = 1, 'author', 'mention') AS role,
            person.id AS user_id, person.name AS name, person.screen_name AS screen_name
        FROM (SELECT seq, path, slot, unnest(people) AS person, generate_subscripts(people, 1) AS place
              FROM (SELECT *, list_concat([{id: author.id, name: author.name,
                                            screen_name: author.screen_name}], mentions) AS people
                    FROM all_posts))
             JOIN (SELECT seq, path, author IS NULL AS no_author FROM all_posts) USING (seq, path)
        WHERE person IS NOT NULL AND NOT (place = 1 AND no_author))"""

CURRENT_ENTRIES = """
    stored AS (
        SELECT * FROM vault_entries WHERE name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY entry_no DESC) = 1)"""

SEEN_NAMES = f"""
    seen_names AS (
        SELECT name, {hmac_sql("name")} AS pseudonym,
            last(screen_name ORDER BY seq, pos) AS screen_name,
            max(seq) AS last_seq, count(*) AS n_seen
        FROM identities WHERE name IS NOT NULL GROUP BY name)"""

PSEUDONYMS = f"""{IDENTITIES}, {CURRENT_ENTRIES}, {SEEN_NAMES},
    pseudonyms AS (
        SELECT name, coalesce(stored.pseudonym, seen_names.pseudonym) AS pseudonym
        FROM seen_names LEFT JOIN stored USING (name))"""

_PATTERNS_UNION = " UNION ALL ".join(
    f"SELECT text, '{entity_type}' AS entity_type, "
    + split_on_matches_sql("text", f"'{pattern}'")
    + " AS pieces FROM distinct_texts"
    for entity_type, pattern in PATTERNS.items()
)

DISTINCT_TEXTS = (
    "distinct_texts AS (SELECT DISTINCT text FROM texts WHERE text IS NOT NULL)"
)

PATTERN_FINDINGS = f"""{DISTINCT_TEXTS},
    pattern_matches AS ({match_spans_sql(f"({_PATTERNS_UNION})")}),
    pattern_findings AS (
        SELECT * FROM pattern_matches
        WHERE entity_type != 'CREDIT_CARD' OR list_sum(list_transform(
            list_reverse(regexp_extract_all(matched, '[0-9]'))::INT[],
            lambda digit, place: if(place % 2 = 1, digit, 2 * digit % 10 + digit // 5))) % 10 = 0)"""

FINDINGS = f"""{PATTERN_FINDINGS}, {name_matches("SELECT name FROM gazetteer")},
    findings AS (
        SELECT * FROM pattern_findings
        UNION ALL BY NAME SELECT *, 'LOCATION' AS entity_type FROM name_matches),
    maskable AS (SELECT * FROM findings WHERE entity_type != 'URL')"""

TOP_LEVEL_FINDINGS = f"{ALL_POSTS}, texts AS (SELECT text FROM own), {FINDINGS}"

MASKED_BY_POSITION = f"{masked('by_position', 'maskable')}, {cleaned('by_position')}"

MASKED_BY_STRING = f"""
    by_string AS (
        SELECT text, len(steps) AS n,
            list_reduce(steps, lambda done, step: [replace(done[1], step[1], step[2])], [text])[1] AS result
        FROM (SELECT text, coalesce(list([matched, {PLACEHOLDER}]
                         ORDER BY length(matched) DESC, start_pos, entity_type)
                         FILTER (matched IS NOT NULL), []) AS steps
              FROM distinct_texts LEFT JOIN (
                  SELECT * FROM maskable QUALIFY row_number() OVER (
                      PARTITION BY text, matched ORDER BY start_pos, entity_type) = 1) USING (text)
              GROUP BY text)),
    {cleaned("by_string")}"""

DEIDENTIFIED = f"""{ALL_POSTS}, {PSEUDONYMS},
    texts AS (SELECT expanded AS text FROM all_posts), {FINDINGS}, {MASKED_BY_POSITION},
    new_names AS (
        SELECT seq, path, max(pseudonym) FILTER (role = 'author') AS author,
            string_agg(pseudonym, ',' ORDER BY pos) FILTER (role = 'mention') AS mentions
        FROM identities JOIN pseudonyms USING (name) GROUP BY ALL),
    deidentified AS (
        SELECT seq, path, id, masked.result AS text, new_names.author,
            coalesce(new_names.mentions, '') AS mentions
        FROM all_posts LEFT JOIN by_position_cleaned AS masked ON masked.text = expanded
                       LEFT JOIN new_names USING (seq, path))"""

EVENT_TIME = "if(regexp_full_match(timestamp_ms, '[0-9]{1,13}'), try_cast(timestamp_ms AS BIGINT), NULL)"
