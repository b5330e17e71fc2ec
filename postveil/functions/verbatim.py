"""Lossless round-tripping of JSON values that the VARIANT type would alter.

VARIANT normalizes ``1.0`` to ``1``, rounds numbers beyond 38 digits and cannot represent lone
surrogates. The rare lines containing such values are rewritten with placeholders in Python before
parsing, and the original values are restored in the output JSON:

- A number becomes an array of a tag and its original literal. No post validation rule accepts such an
  array where it would reject the number.
- A lone surrogate becomes a noncharacter and a private-use character. Like the surrogate, neither is a
  word character.
"""

from __future__ import annotations

import re

from pyspark.sql import Column

from postveil.functions.sql import let_expr, literal

_NUMBER_TAG = "\ufdd1number"
_SURROGATE_TAG = "\ufdd0"
_SURROGATE_OFFSET = 0x10F000 - 0xD800
_MAX_PRECISION = 38
# Spark's JSON readers reject lines with longer numbers, so the output could not be read back.
_MAX_NUMBER_LENGTH = 1000

_LOSSY_NUMBER_PATTERN = rf"[:,\[]\s*+(?:-0|-?(?:\d++\.\d*0|[\d.]++[eE][+-]?\d++|[\d.]{{{_MAX_PRECISION + 1},}}+))\s*+[,}}\]]"
_TAGGED_NUMBER_PATTERN = (
    rf'\["{_NUMBER_TAG}","(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"\]'
)
_TAGGED_SURROGATE_PATTERN = rf"{_SURROGATE_TAG}([\x{{10F000}}-\x{{10F7FF}}])"


def may_have_lossy_number(line: Column) -> Column:
    """Check whether a JSON line may contain a number that would not round-trip through VARIANT."""
    return line.rlike(_LOSSY_NUMBER_PATTERN)


def protect_number(raw_number: str) -> int | list[str]:
    """Parse a JSON number as an int if that is lossless; otherwise return a tagged placeholder."""
    if len(raw_number) > _MAX_NUMBER_LENGTH:
        raise ValueError("the number is too long")
    is_safe = re.fullmatch(rf"0|-?[1-9]\d{{0,{_MAX_PRECISION - 1}}}", raw_number)
    return int(raw_number) if is_safe else [_NUMBER_TAG, raw_number]


def escape_surrogates(text: str) -> str:
    """Replace each lone surrogate in ``text`` with a placeholder."""
    return re.sub(
        "[\ud800-\udfff]",
        lambda match: _SURROGATE_TAG + chr(ord(match[0]) + _SURROGATE_OFFSET),
        text,
    )


def replace_escaped_surrogates_sql(string_sql: str) -> str:
    """Return SQL that replaces each escaped surrogate with ``?``, matching how other readers decode the string."""
    return f"regexp_replace({string_sql}, {literal(_TAGGED_SURROGATE_PATTERN)}, '?')"


def restore_literals(line: Column) -> Column:
    """Replace every placeholder in a JSON line with its original literal."""
    return let_expr(
        line=line,
        numbered=f"if(contains(line, '{_NUMBER_TAG}'), regexp_replace(line, {literal(_TAGGED_NUMBER_PATTERN)}, '$1'), line)",
        halves=f"if(contains(line, '{_SURROGATE_TAG}'), regexp_extract_all(line, {literal(_TAGGED_SURROGATE_PATTERN)}), array())",
        result=rf"""
            aggregate(array_distinct(halves), numbered, (text, half) ->
                replace(text, '{_SURROGATE_TAG}' || half, '\\u' || lower(hex(ascii(half) - {_SURROGATE_OFFSET}))))""",
    )
