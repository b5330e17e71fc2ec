"""An extended registry of predefined recognizers with context-dependent scores.

The formats and check digits are those published by the issuing bodies. Checksum-validated formats
score high; a bare digit sequence scores low unless a nearby context word indicates its type.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postveil.functions import recognizers
from postveil.functions.findings import Recognizer
from postveil.functions.sql import let_expr, literal
from postveil.functions.strings import digits_of
from postveil.functions.urls import URL_OR_DOMAIN

CONTEXT_BOOST = 0.35
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20

# Context words that boost a finding's score, by entity type.
CONTEXT_WORDS = {
    "PHONE_NUMBER": (
        "call",
        "ring",
        "phone",
        "tel",
        "mobile",
        "cell",
        "fax",
        "text",
        "hotline",
    ),
    "CREDIT_CARD": ("card", "credit", "debit", "visa", "mastercard", "amex"),
    "DATE_TIME": ("born", "birthday", "date", "since", "until", "opens"),
    "URL": ("site", "website", "link", "visit", "see", "read"),
    "IP_ADDRESS": ("ip", "ipv4", "ipv6", "server", "host", "router"),
    "IBAN_CODE": ("iban", "bank", "account", "transfer", "send"),
    "BANK_ACCOUNT": (
        "bank",
        "account",
        "acct",
        "checking",
        "savings",
        "transfer",
        "send",
    ),
    "US_ROUTING_NUMBER": ("routing", "aba", "bank", "wire"),
    "CRYPTO_WALLET": ("wallet", "bitcoin", "btc", "eth", "crypto"),
    "US_SSN": ("ssn", "social", "security"),
    "US_ITIN": ("itin", "taxpayer", "tax"),
    "PASSPORT_NUMBER": ("passport", "travel", "visa"),
    "UK_NHS_NUMBER": ("nhs", "patient", "health"),
    "UK_NINO": ("nino", "national", "insurance"),
    "ES_NIF": ("nif", "dni", "documento"),
}
# Words indicating that the following number is not personal data.
NEGATIVE_CONTEXT_WORDS = ("order", "invoice", "parcel", "part", "tracking", "serial")

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _weighted_sum(number: Column, weights: tuple[int, ...]) -> Column:
    return let_expr(
        digits=digits_of(number),
        products=f"transform(array{weights}, (weight, i) -> weight * int(substr(digits, i + 1, 1)))",
        result="aggregate(products, 0, (total, product) -> total + product)",
    )


def is_iban(code: Column) -> Column:
    """Validate the ISO 13616 checksum: with its first four characters moved to the end, the code is 1 modulo 97."""
    return let_expr(
        code=F.replace(code, F.lit(" ")),
        values="transform(split(substr(code, 5) || left(code, 4), ''), c -> int(conv(c, 36, 10)))",
        result="aggregate(values, 0, (rest, v) -> (rest * if(v > 9, 100, 10) + v) % 97) = 1",
    )


def is_routing_number(number: Column) -> Column:
    """Validate the check digit of an ABA routing number."""
    return _weighted_sum(number, (3, 7, 1, 3, 7, 1, 3, 7, 1)) % 10 == 0


def is_nhs_number(number: Column) -> Column:
    """Validate the modulus 11 check digit of an NHS number."""
    return _weighted_sum(number, (10, 9, 8, 7, 6, 5, 4, 3, 2, 1)) % 11 == 0


def is_nif(code: Column) -> Column:
    """Validate the check letter of a Spanish tax number (NIF)."""
    expected = F.substr(
        F.lit("TRWAGMYFPDXBNJZSQVHLCKE"), digits_of(code).cast("int") % 23 + 1, F.lit(1)
    )
    return F.endswith(code, expected)


def _has_phone_length(number: Column) -> Column:
    return F.length(digits_of(number)).between(8, 15)


def _number_recognizer(
    entity_type: str,
    pattern: str,
    score: float,
    validator: Callable[[Column], Column] | None = None,
    hint: str = r"\d(?:[ -]?\d){7}",
) -> Recognizer:
    """Build a recognizer for a standalone code that is not part of a word or decimal number."""
    return Recognizer(
        entity_type,
        rf"(?<![\w+])(?<!\d\.)(?:{pattern})(?!\w|\.\d)",
        score,
        validator,
        hint=hint,
    )


_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_IPV6 = f"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}"
_IBAN = "|".join(
    rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in IBAN_LENGTHS.items()
)
_WALLET = "bc1[02-9ac-hj-np-z]{25,59}|[13][1-9A-HJ-NP-Za-km-z]{25,34}|0x[0-9A-Fa-f]{40}"
_PHONE_PATTERNS = (
    recognizers.PHONE_NUMBER.pattern,
    r"(?:\+|(?<![\w .-]|\d[ .-])00|(?<=\D )00)[1-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}(?!\w)",
    r"(?<![\w/]|\d[ .:-])\(?0[1-9]\d{0,3}\)?[ .-](?:\d[ .-]?){5,8}\d(?!\w|[ .:-]\d)",
    r"(?<![\w+.-])[2-9]\d\d[2-9]\d{6}(?!\w)",
)

REGISTRY = (
    recognizers.MENTION,
    recognizers.EMAIL_ADDRESS,
    dataclasses.replace(recognizers.CREDIT_CARD, score=0.8),
    dataclasses.replace(recognizers.DATE_TIME, score=0.6),
    Recognizer(
        "PHONE_NUMBER",
        "|".join(_PHONE_PATTERNS),
        0.5,
        _has_phone_length,
        hint=r"\d(?:[ .-]?\d){5}",
    ),
    Recognizer("URL", URL_OR_DOMAIN, 0.6, hint=r"[.:]\S"),
    _number_recognizer(
        "IP_ADDRESS", rf"{_OCTET}(?:\.{_OCTET}){{3}}", 0.6, hint=r"\.\d+\.\d"
    ),
    Recognizer(
        "IP_ADDRESS",
        rf"(?<![\w:])(?:{_IPV6})(?![\w:])",
        0.6,
        needle=":",
        hint=":[0-9A-Fa-f]*:",
    ),
    _number_recognizer("IBAN_CODE", _IBAN, 0.9, is_iban, hint=r"[A-Z][A-Z]\d\d"),
    _number_recognizer("BANK_ACCOUNT", r"\d{8,17}", 0.05),
    _number_recognizer("US_ROUTING_NUMBER", r"[0-3678]\d{8}", 0.3, is_routing_number),
    _number_recognizer("CRYPTO_WALLET", _WALLET, 0.5, hint=r"[013]\w{25}"),
    _number_recognizer(
        "US_SSN", r"(?!000|666|9)\d{3}([ -])(?!00)\d\d\1(?!0000)\d{4}", 0.5
    ),
    # Area numbers of 900 and above are other tax IDs, but their holders report them as SSNs.
    _number_recognizer("US_SSN", r"9\d\d([ -])\d\d\1\d{4}", 0.05),
    _number_recognizer(
        "US_ITIN", r"9\d\d([ -])(?:5\d|6[0-5]|7\d|8[0-8]|9[0-24-9])\1\d{4}", 0.5
    ),
    _number_recognizer("PASSPORT_NUMBER", r"[A-Z\d]\d{8}", 0.1),
    _number_recognizer(
        "UK_NHS_NUMBER", r"\d{3}([ -]?)\d{3}\1\d{4}", 0.3, is_nhs_number
    ),
    _number_recognizer(
        "UK_NINO",
        r"[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z](?: ?\d\d){3} ?[A-D]",
        0.5,
        hint=r"\d\d ?[A-D]",
    ),
    _number_recognizer("ES_NIF", r"\d{8}-?[A-Z]", 0.7, is_nif),
)
REGISTRY_TYPES = tuple(dict.fromkeys(recognizer.entity_type for recognizer in REGISTRY))


def score_in_context(text: Column, findings: Column) -> Column:
    """Boost the score of each finding that has one of its type's ``CONTEXT_WORDS`` nearby.

    If one of the ``NEGATIVE_CONTEXT_WORDS`` precedes the finding, only the words between them count.
    If it immediately precedes the finding, the score is halved.
    """
    context_cases_sql = " ".join(
        f"WHEN {literal(entity_type)} THEN nearby.words RLIKE "
        + literal(rf"(?i)(?<!\w)(?:{'|'.join(words)})(?!\w)")
        for entity_type, words in CONTEXT_WORDS.items()
    )
    negative_pattern = literal(
        rf"(?i)(?<!\w)(?:{'|'.join(NEGATIVE_CONTEXT_WORDS)})(?!\w)"
    )
    return let_expr(
        text=text,
        findings=findings,
        leads=f"transform(findings, f -> split(right(left(text, f.start_pos), {CONTEXT_BEFORE}), {negative_pattern}))",
        contexts=f"""
            zip_with(findings, leads, (f, lead) -> struct(
                concat_ws(' ', element_at(lead, -1),
                          if(size(lead) = 1, substr(text, f.end_pos + 1, {CONTEXT_AFTER}), NULL)) AS words,
                size(lead) > 1 AND btrim(element_at(lead, -1), ' :#') = '' AS is_claimed))""",
        result=f"""
            zip_with(findings, contexts, (f, nearby) -> struct(
                f.entity_type AS entity_type,
                f.start_pos AS start_pos,
                f.end_pos AS end_pos,
                f.matched AS matched,
                CASE WHEN nearby.is_claimed THEN f.score / 2
                     WHEN CASE f.entity_type {context_cases_sql} END THEN least(f.score + {CONTEXT_BOOST}, 1)
                     ELSE f.score END AS score))""",
    )
