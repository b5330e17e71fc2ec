"""Helpers for building string expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{N}_]"

# Java lookbehind operates on whole code points only if the pattern contains one above U+FFFF.
# U+10000 is a letter, so adding it does not change the character class.
NOT_AFTER_WORD = "(?<![\\p{L}\\p{N}_\U00010000])"
NOT_BEFORE_WORD = f"(?!{WORD_CHAR})"


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column | str) -> Column:
    """Return the SHA-256 hash of a text, used as the lookup key for its findings."""
    return F.sha2(text, 256)


def digits_of(value: Column) -> Column:
    """Remove everything but ASCII digits from ``value``."""
    return F.regexp_replace(value, "[^0-9]", "")


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, in code points."""
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = F.array_position(char_matches, False) - 1
    return F.when(left == right, F.length(left)).otherwise(first_mismatch).cast("int")


def single_deletions(word: Column) -> Column:
    """Return ``word`` and every variant formed by deleting one code point.

    Two words within edit distance 1 always have one of these in common.
    """

    def delete_at(index: Column) -> Column:
        return F.concat(F.left(word, index), F.substr(word, index + 2))

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.length(word)), delete_at)
    )
