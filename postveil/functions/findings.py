"""Regex-based PII detection. A finding is a span of text that contains personal data.

Offsets are zero-based, measured in code points, and end-exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from postveil.functions.arrays import empty_array, cumulative_fold_sql
from postveil.functions.sql import let_expr, literal

FINDING = (
    "struct<entity_type:string,start_pos:int,end_pos:int,matched:string,score:double>"
)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one PII entity type, defined by a Java regular expression.

    Attributes:
        entity_type: The label assigned to its findings.
        pattern: The regex, or a column containing one regex per row.
        score: The confidence of its findings, from 0 to 1.
        validator: An additional check that the matched text must pass, such as a checksum.
        needle: A substring that every match contains.
        hint: A cheaper prefilter regex that matches every text that ``pattern`` matches.
        first: A character class, without brackets, that covers the first character of every match.

    The last three are only performance optimizations.
    """

    entity_type: str
    pattern: str | Column
    score: float = 1.0
    validator: Callable[[Column], Column] | None = None
    needle: str | None = None
    hint: str | None = None
    first: str | None = None


def find_all(text: Column, recognizers: Sequence[Recognizer]) -> Column:
    """Return the findings of all recognizers in ``text``, or an empty array if it is null.

    Each recognizer scans independently, left to right, for non-overlapping matches. Findings from
    different recognizers may overlap. ``text`` is evaluated many times, so pass a plain column.
    """
    if not recognizers:
        return empty_array(FINDING)
    scans = F.array_compact(
        F.array(*[_scan_matches(text, recognizer) for recognizer in recognizers])
    )
    return F.flatten(F.transform(scans, _scan_to_findings))


def filter_by_types(findings: Column, entity_types: Iterable[str]) -> Column:
    """Return the findings whose type is in ``entity_types``."""
    return F.filter(
        findings, lambda finding: finding["entity_type"].isin(*entity_types)
    )


def counts_by_type(findings: Column) -> Column:
    """Return an array of (entity_type, n_findings) with one element per type present."""
    return let_expr(
        types=findings["entity_type"],
        result="""
            transform(array_distinct(types), one -> struct(
                one AS entity_type, size(filter(types, other -> other = one)) AS n_findings))""",
    )


def _scan_matches(text: Column, recognizer: Recognizer) -> Column:
    """Split ``text`` into segments that each end with a match; return null if nothing matches.

    Spark reports match offsets only in UTF-16 code units, so offsets are derived from the segment
    lengths instead.
    """
    skip_pattern = f"[^{recognizer.first}]*" if recognizer.first else ""
    prefix = rf"\G(?>{skip_pattern})(?>(?s:.){skip_pattern})*?("
    suffix = r")(?!\G)"
    bindings = {"text": text}
    if isinstance(recognizer.pattern, str):
        segment_pattern = literal(prefix + _shift_groups(recognizer.pattern) + suffix)
    else:
        bindings["pattern"] = recognizer.pattern
        segment_pattern = f"concat({literal(prefix)}, pattern, {literal(suffix)})"
    prefilters = (
        [f"contains(text, {literal(recognizer.needle)})"] if recognizer.needle else []
    )
    prefilters += [f"text RLIKE {literal(recognizer.hint)}"] if recognizer.hint else []
    prefilter_sql = " AND ".join(prefilters) or "true"
    scan = let_expr(
        **bindings,
        steps=f"if({prefilter_sql}, regexp_extract_all(text, {segment_pattern}, 0), NULL)",
        result=f"""
            if(size(steps) > 0, struct(
                {literal(recognizer.entity_type)} AS entity_type,
                double('{recognizer.score}') AS score,
                transform(steps, step -> length(step)) AS lengths,
                regexp_extract_all(text, {segment_pattern}, 1) AS matches), NULL)""",
    )
    return (
        scan
        if recognizer.validator is None
        else _validate_matches(scan, recognizer.validator)
    )


def _shift_groups(pattern: str) -> str:
    """Increment the backreferences in ``pattern`` to account for one extra leading capture group."""
    return re.sub(
        r"(?s)\\Q.*?\\E|\\([1-9])|\\.",
        lambda escape: f"\\{int(escape[1]) + 1}" if escape[1] else escape[0],
        pattern,
    )


def _validate_matches(scan: Column, validator: Callable[[Column], Column]) -> Column:
    """Null out the matches in ``scan`` that fail ``validator``."""

    def apply_validator(scan_result: Column) -> Column:
        validated_matches = F.transform(
            scan_result["matches"], lambda match: F.when(validator(match), match)
        )
        return scan_result.withField("matches", validated_matches)

    return F.get(F.transform(F.array(scan), apply_validator), 0)


def _scan_to_findings(scan: Column) -> Column:
    """Convert a scan to findings, dropping empty and null matches."""
    return let_expr(
        scan=scan,
        ends=cumulative_fold_sql("scan.lengths", "{0} + {1}"),
        result="""
            filter(
                transform(scan.matches, (matched, i) -> struct(
                    scan.entity_type AS entity_type,
                    ends[i + 1] - length(matched) AS start_pos,
                    ends[i + 1] AS end_pos,
                    matched AS matched,
                    scan.score AS score)),
                finding -> finding.matched != '')""",
    )
