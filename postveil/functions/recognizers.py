"""Built-in PII recognizers.

Word boundaries are written as ``(?<!\\w)`` and ``(?!\\w)``, because how ``\\b`` treats
non-ASCII letters depends on the Java version.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from postveil.functions.findings import Recognizer
from postveil.functions.strings import WORD_CHAR, digits_of
from postveil.functions.urls import URL_PATTERN

# Entity types masked by default. URLs are also detected, but sanitized rather than masked.
MASKED_TYPES = (
    "PHONE_NUMBER",
    "CREDIT_CARD",
    "DATE_TIME",
    "EMAIL_ADDRESS",
    "MENTION",
    "LOCATION",
)
ALL_TYPES = (*MASKED_TYPES, "URL")

FOUR_DIGITS = r"\d\d\d\d"


def passes_luhn(number: Column) -> Column:
    """Return whether the digits of ``number`` pass the Luhn check."""
    return F.call_function("luhn_check", digits_of(number))


MENTION = Recognizer("MENTION", f"@{WORD_CHAR}+", needle="@", first="@")

EMAIL_ADDRESS = Recognizer(
    "EMAIL_ADDRESS",
    r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,}",
    needle="@",
    hint=r"@[A-Za-z0-9.-]+\.[A-Za-z]",
)

PHONE_NUMBER = Recognizer(
    "PHONE_NUMBER",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|(?<!\w)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
    r"|\+\d{8,15}(?!\w)",
    hint=FOUR_DIGITS,
    first=f"{string.digits}+(",
)

CREDIT_CARD = Recognizer(
    "CREDIT_CARD",
    r"(?<!\w)(?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?!\w)",
    validator=passes_luhn,
    hint=FOUR_DIGITS,
    first=string.digits,
)

DATE_TIME = Recognizer(
    "DATE_TIME",
    r"(?i)(?<!\w)(?:"
    r"\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2})?Z?)?"
    r"|\d{1,2}/\d{1,2}/\d{2,4}"
    r"|(?:january|february|march|april|may|june|july|august|september|october|november|december)"
    r" \d{1,2}(?:st|nd|rd|th)?(?:,? \d{4})?"
    r"|\d{1,2}:\d{2}(?::\d{2})?(?: ?[ap]m)?"
    r"|(?:mon|tues|wednes|thurs|fri|satur|sun|to|yester)day|tomorrow|tonight"
    r")(?!\w)",
    hint=r"[-/: ]\d|[dD][aA][yY]|[tT][oO][mMnN][oOiI]",
    first=f"{string.digits}adfjmnostwyADFJMNOSTWY",
)

URL = Recognizer("URL", URL_PATTERN, first="hHwW")

BUILT_IN = {
    recognizer.entity_type: recognizer
    for recognizer in (
        MENTION,
        EMAIL_ADDRESS,
        PHONE_NUMBER,
        CREDIT_CARD,
        DATE_TIME,
        URL,
    )
}
CONTACT_AND_CARD = (EMAIL_ADDRESS, PHONE_NUMBER, CREDIT_CARD)
