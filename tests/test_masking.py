"""Tests for PII detection and masking in individual texts. All data is synthetic."""

from __future__ import annotations

import dataclasses
import random
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postveil.functions import recognizers, replacements, urls
from postveil.functions.findings import Recognizer
from postveil.operators.detection import built_in_finders, list_findings
from postveil.operators.redaction import Mode, Policy, redact_column
from tests import plain
from tests.builders import (
    KEY,
    PLACES,
    row_multiset,
    collect_by_seq,
    make_df,
    make_texts_df,
)

MASKING_CASES = {
    "hi @ann and @anna": "hi <MENTION> and <MENTION>",
    "😀 @José": "😀 <MENTION>",
    "write bob@example.com": "write <EMAIL_ADDRESS>",
    "call +1 (212) 555-0100 or 212-555-0101": "call <PHONE_NUMBER> or <PHONE_NUMBER>",
    "pay 4111 1111 1111 1111 not 4111111111111112": "pay <CREDIT_CARD> not 4111111111111112",
    "é4111111111111111": "é<CREDIT_CARD>",
    "on 2020-04-07, April 7, 2020 or tomorrow 9:30 pm": "on <DATE_TIME>, <DATE_TIME> or <DATE_TIME> <DATE_TIME>",
    "from New York to Paris, not Parisian": "from <LOCATION> to <LOCATION>, not Parisian",
    "𝐀Paris 😀Paris": "𝐀Paris 😀<LOCATION>",
    "@New York": "<MENTION>",
    "@a@b": "<MENTION><MENTION>",
    "see https://example.com/a/b;p?x=1#f.": "see cleaned_url: example.com /a/b p x=1 f.",
    "https://example.com/?e=bob@example.com": "cleaned_url: example.com /  e=<EMAIL_ADDRESS> ",
    "Ann Lee at 192.0.2.1": "Ann Lee at 192.0.2.1",
    "": "",
    None: None,
}

# Concatenating these at random produces overlapping, adjacent and truncated findings.
FRAGMENTS = (
    *'@ @ann é 😀 𝐀 _ . , ; : ! ? ) ( / // # - + \\ $1 " x 7 New York Paris today 9:30 pm May'.split(),
    *"http:// HTTPS:// www. h.example a@b.co 212-555-0100 +4912345678 4111111111111111 2024-03-01".split(),
    *(" ", " ", " ", "\n", "\x01", "\u0301", "New York", "<MENTION>"),
)


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def masked(spark, texts, policy) -> list[str | None]:
    return collect_by_seq(redact_column(make_texts_df(spark, texts), policy), "text")


def test_masks_known_cases(spark, policy):
    assert masked(spark, MASKING_CASES, policy) == list(MASKING_CASES.values())


def test_literal_mode_masks_every_occurrence_longest_first(spark, policy):
    literal_policy = dataclasses.replace(policy, mode=Mode.LITERAL)
    result = masked(spark, ["@ann @anna", "Paris, not Parisian", None], literal_policy)
    assert result == ["<MENTION> <MENTION>", "<LOCATION>, not <LOCATION>ian", None]


def test_positions_are_code_point_offsets(spark, policy):
    texts = generate_random_texts(4000)
    findings_df = list_findings(
        make_texts_df(spark, texts), [*policy.finders, recognizers.URL]
    ).drop("text", "score")
    assert row_multiset(findings_df) == row_multiset(
        (seq, entity_type, start, end, text[start:end])
        for seq, text in enumerate(texts)
        for entity_type, start, end in plain.detect_entities(text, PLACES)
    )


@pytest.mark.parametrize(
    ("mode", "mask"),
    [(Mode.SPANS, plain.mask_by_position), (Mode.LITERAL, plain.mask_by_string)],
)
def test_masking_matches_reference_for_short_and_long_texts(spark, policy, mode, mask):
    texts = generate_random_texts(4000)
    texts += [
        " ".join(texts),
        "😀" * 1023 + "@a @b",
        "@a" + " " * 2046 + "@b",
        "é " * 3000 + "@last",
    ]
    assert masked(spark, texts, dataclasses.replace(policy, mode=mode)) == [
        mask(text, PLACES) for text in texts
    ]


def test_custom_replacements_are_applied_and_not_rescanned(spark, policy):
    custom_replacements = {
        "CREDIT_CARD": replacements.last_four_digits,
        "PHONE_NUMBER": replacements.crossed_out_digits,
        "EMAIL_ADDRESS": replacements.mail_domain,
        "MENTION": replacements.hashed_handle(KEY),
        "LOCATION": lambda place: F.when(place == "Paris", "<FRANCE>"),
    }
    text = "4111-1111-1111-1111 212-555-0100 Bob@Mail.Example @Ann Paris York"
    [result] = masked(
        spark, [text], dataclasses.replace(policy, replacements=custom_replacements)
    )
    assert (
        result
        == f"****1111 XXX-XXX-XXXX ***@mail.example {plain.pseudonym('Ann')} <FRANCE> <LOCATION>"
    )


def test_entity_type_outside_policy_does_not_extend_masked_span(spark):
    assert masked(spark, ["bob@mail.example"], Policy([recognizers.MENTION])) == [
        "bob<MENTION>.example"
    ]


def test_allowlist_preserves_only_exact_matches(spark, policy):
    allowlist_policy = dataclasses.replace(policy, allowed={"today", "@help"})
    [result] = masked(spark, ["@help today, ann@help.example Today"], allowlist_policy)
    assert result == "@help today, <EMAIL_ADDRESS> <DATE_TIME>"


def test_patterns_support_groups_quotes_and_empty_matches(spark):
    finders = [
        Recognizer("TWICE", r"(\w)\1"),
        Recognizer("IT'S", r"'\$\{x}|[${]y}"),
        Recognizer("RUN", r"(?<=#)\d*"),
    ]
    assert masked(spark, ["# a #12 book '${x} $y} #"], Policy(finders)) == [
        "# a #<RUN> b<TWICE>k <IT'S> <IT'S> #"
    ]


def test_built_in_finders_reject_missing_gazetteer_and_unknown_type():
    with pytest.raises(ValueError, match="gazetteer"):
        built_in_finders(None)
    with pytest.raises(ValueError, match="no built-in detector"):
        built_in_finders(None, ["SHOE_SIZE"])


def test_expands_links_in_order_and_skips_incomplete_ones(spark):
    def make_links(*pairs):
        return [
            pair and dict(zip(("url", "expanded_url"), pair, strict=True))
            for pair in pairs
        ]

    rows = [
        (
            0,
            "s/1 s/12 s/1",
            make_links(("s/1", "t/$1"), ("s/12", "never"), ("t/", "u/")),
        ),
        (1, "s/1", make_links(None, ("", "x"), (None, "x"), ("s/1", None))),
        (2, "s/1", None),
        (3, None, make_links(("s/1", "x"))),
    ]
    posts_df = make_df(spark, f"seq int, text string, links array<{urls.LINK}>", rows)
    expanded_df = posts_df.withColumn(
        "text", urls.expand_links(F.col("text"), F.col("links"))
    )
    assert collect_by_seq(expanded_df, "text") == [
        "u/$1 u/$12 u/$1",
        "s/1",
        "s/1",
        None,
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab/;?#=@:.é|%", max_size=14), min_size=40, max_size=80))
def test_clean_url_matches_urlparse(spark, suffixes):
    raw_urls = [f"https://{suffix}" for suffix in suffixes]
    cleaned_df = make_texts_df(spark, raw_urls).withColumn(
        "text", urls.clean_url(F.col("text"))
    )
    assert collect_by_seq(cleaned_df, "text") == [
        " ".join(["cleaned_url:", *urlparse(url)[1:]]) for url in raw_urls
    ]


def test_clean_url_handles_malformed_input(spark):
    raw_urls = [
        "",
        "#",
        "//",
        "example.com:8080/a",
        "www.example.org/a?x=1",
        "a\n#b\n",
        *generate_random_texts(1000),
    ]
    cleaned_df = make_texts_df(spark, raw_urls).withColumn(
        "text", urls.clean_url(F.col("text"))
    )
    assert collect_by_seq(cleaned_df, "text") == list(map(plain.clean_url, raw_urls))


def test_extracts_host_and_decodes_printable_escapes(spark):
    url_col = F.col("text")
    urls_df = make_texts_df(
        spark, ["http://u:p@x@HÉ.Example:80/a+b%40%2540%7F%e9%", "//h:8x"]
    )
    assert row_multiset(
        urls_df.select(urls.url_host(url_col), urls.decode_printable(url_col))
    ) == row_multiset(
        [
            ("hÉ.example", "http://u:p@x@HÉ.Example:80/a+b@%40%7F%e9%"),
            ("h:8x", "//h:8x"),
        ]
    )
