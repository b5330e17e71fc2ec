"""Fallback parsing in Python for the few lines that Spark's JSON parser rejects."""

from __future__ import annotations

import ast
import json
import re
import string
import warnings

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from postveil.functions.verbatim import escape_surrogates, protect_number

_ALLOWED_NODE_TYPES = (
    ast.Expression,
    ast.Dict,
    ast.List,
    ast.UnaryOp,
    ast.UAdd,
    ast.USub,
    ast.Load,
)
_ALLOWED_VALUE_TYPES = (str, int, float, type(None))
PARSE_ERRORS = (ValueError, TypeError, SyntaxError, RecursionError, MemoryError)


def refuse_constant(name: str) -> None:
    """Reject NaN and Infinity, which ``json.loads`` accepts by default."""
    raise ValueError(f"{name} is not JSON")


def reparse_line(
    line: str | None, verbatim: bool = False
) -> tuple[str | None, str | None]:
    """Return a line's parse status and normalized JSON, or ``(None, None)`` if it contains no record.

    The status is ``json`` for a JSON object, such as one with duplicate keys (the last value is kept),
    and ``recovered`` for a Python dict literal. The input is never executed.
    """
    if line is not None:
        hooks = (
            {"parse_int": protect_number, "parse_float": protect_number}
            if verbatim
            else {}
        )
        for status, to_json in (("json", str), ("recovered", _literal_as_json)):
            try:
                record = json.loads(
                    to_json(line.strip(string.whitespace)),
                    parse_constant=refuse_constant,
                    **hooks,
                )
                if isinstance(record, dict):
                    return status, _sanitize_surrogates(_dumps(record), verbatim)
            except PARSE_ERRORS:
                continue
    return None, None


def reparse_column(line_col: Column, verbatim: bool = False) -> Column:
    """Apply ``reparse_line`` to a column, returning a (status, json) struct. Pass null to skip a line."""

    @F.pandas_udf("status string, json string")
    def reparse_lines(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [reparse_line(line, verbatim) for line in batch], columns=["status", "json"]
        )

    # A line may be truncated mid-character, and Arrow rejects invalid UTF-8.
    return reparse_lines(F.make_valid_utf8(line_col))


def _literal_as_json(line: str) -> str:
    with warnings.catch_warnings(action="ignore"):
        tree = ast.parse(line, mode="eval")
    for node in ast.walk(tree):
        is_json_scalar = isinstance(node, ast.Constant) and isinstance(
            node.value, _ALLOWED_VALUE_TYPES
        )
        if not (is_json_scalar or isinstance(node, _ALLOWED_NODE_TYPES)):
            raise ValueError(f"{type(node).__name__} has no JSON form")
    return _dumps(ast.literal_eval(tree))


def _dumps(value: object) -> str:
    """Serialize to JSON, writing overflowed floats as ``1e999`` so that they remain valid numbers."""
    text = json.dumps(value, ensure_ascii=False)
    if "Infinity" not in text:
        return text
    return re.sub(
        r'("(?:[^"\\]++|\\.)*+")|Infinity', lambda match: match[1] or "1e999", text
    )


def _sanitize_surrogates(text: str, verbatim: bool) -> str:
    """Escape or replace lone surrogates. Replacement can create duplicate keys, so the result is reparsed."""
    return (
        escape_surrogates(text)
        if verbatim
        else _dumps(json.loads(text.encode(errors="replace")))
    )
