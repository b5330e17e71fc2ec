"""User-defined PII recognizers loaded from a table of regex patterns."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession

from postveil.functions.findings import Recognizer

_log = logging.getLogger(__name__)

# Perl-style constructs that need different syntax in Java or behave differently across Java versions.
_JAVA_TRANSLATIONS = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
    "{": r"\{",
}
_JAVA_CLASS_TRANSLATIONS = {
    "[": r"\[",
    "&": r"\&",
    r"\b": r"\x08",
    "[:word:]": r"\w",
    **{
        f"[:{name.lower()}:]": rf"\p{{{name}}}"
        for name in "Alnum Alpha ASCII Blank Cntrl Digit Graph Lower Print Punct Space Upper XDigit".split()
    },
}
_TOKEN = re.compile(
    r"""
      \\Q.*?\\E | \\[pPxN]\{[^}]*\} | \{\d+(?:,\d*)?\}
    | \{,(?P<at_most>\d+)\}
    | (?P<comment>\(\?\#[^)]*\))
    | \(\?P?[<'](?P<group>\w+)[>']
    | (?:\(\?P=|\\[gk][<{'])(?P<reference>\w+)[)>}']
    | \[(?P<inside>\^?\]?(?:\[:\w+:\]|\\.|[^\]\\])*)\]
    | \\. | \{
    """,
    re.DOTALL | re.VERBOSE,
)
_CLASS_TOKEN = re.compile(r"\[:\w+:\]|\\.|[\[&]", re.S)


@dataclass(frozen=True)
class ValidatedRecognizers:
    """The valid recognizers in a table, plus an error message for each invalid ``recognizer_id``."""

    usable: list[Recognizer]
    problems: dict[int, str]


def load_recognizers(df: DataFrame) -> ValidatedRecognizers:
    """Load and validate (recognizer_id, entity_type, pattern, ignore_case, score) rows before scanning any text.

    Invalid rows are logged and skipped. A null ``ignore_case`` defaults to true and a null score to 1.
    Raises if a valid pattern cannot be translated to Java, since skipping it would leave its matches unmasked.
    """
    recognizers, errors = [], {}
    for row in sorted(df.collect(), key=lambda row: row.recognizer_id):
        try:
            recognizers.append(_build_recognizer(df.sparkSession, row))
        except ValueError as error:
            errors[row.recognizer_id] = str(error)
            _log.warning("recognizer %s is not used: %s", row.recognizer_id, error)
    return ValidatedRecognizers(recognizers, errors)


def to_java_syntax(pattern: str) -> str:
    """Translate a Perl-style regular expression to Java syntax. Word boundaries are ASCII-only."""

    def translate_token(token: re.Match) -> str:
        value = token[token.lastgroup or 0]
        match token.lastgroup:
            case "at_most":
                return f"{{0,{value}}}"
            case "comment":
                return ""
            case "group":
                return f"(?<{_java_group_name(value)}>"
            case "reference":
                return (
                    rf"(?:\{value})"
                    if value.isdigit()
                    else rf"\k<{_java_group_name(value)}>"
                )
            case "inside":
                return f"[{_CLASS_TOKEN.sub(lambda m: _JAVA_CLASS_TRANSLATIONS.get(m[0], m[0]), value)}]"
        return _JAVA_TRANSLATIONS.get(value, value)

    return _TOKEN.sub(translate_token, pattern)


def _java_group_name(name: str) -> str:
    """Hex-encode a group name, since Java allows only ASCII letters and digits."""
    return f"g{name.encode().hex()}"


def _is_valid_pattern(pattern: str) -> bool:
    """Return whether ``pattern`` compiles in Python and does not match the empty string."""
    try:
        return not re.match(pattern, "")
    except (re.error, OverflowError):
        return False


def _build_recognizer(spark: SparkSession, row: Row) -> Recognizer:
    if row.entity_type is None or row.pattern is None:
        raise ValueError("it lacks a type or a pattern")
    pattern = ("" if row.ignore_case is False else "(?i)") + to_java_syntax(row.pattern)
    java_pattern = getattr(spark.sparkContext._jvm, "java.util.regex.Pattern")
    try:
        java_pattern.compile(pattern)
        grouped = java_pattern.compile(f"(?:{pattern})")
    except IllegalArgumentException as error:
        if _is_valid_pattern(row.pattern):
            raise NotImplementedError(
                f"recognizer {row.recognizer_id} cannot be run in Java; respell it"
            ) from error
        raise ValueError(
            f"its pattern is invalid: {str(error).splitlines()[0]}"
        ) from None
    if grouped.matcher("").find():
        raise ValueError("its pattern matches the empty string")
    return Recognizer(row.entity_type, pattern, 1.0 if row.score is None else row.score)
