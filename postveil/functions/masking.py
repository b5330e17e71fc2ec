"""Expressions that mask findings in text, by offset or by matched string."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from postveil.functions.arrays import cumulative_fold_sql
from postveil.functions.sql import let_expr, let_sql

# Maps a finding's matched text to its replacement text.
Replacement = Callable[[Column], Column]
Replacements = Mapping[str, Replacement]

_PAGE_SIZE = 1024


def merge_overlaps(findings: Column) -> Column:
    """Merge findings into disjoint ranges, in text order.

    Findings are sorted by start, then length descending, then type. Directly or transitively
    overlapping findings form one range, so no part of a match is left unmasked. Each range is its
    first finding with ``end_pos`` extended. Adjacent findings are not merged.
    """
    merged_sql = let_sql(
        ordered="sort_array(transform(findings, f -> struct(f.start_pos, -f.end_pos, f AS f))).f",
        # reach[i] is the maximum end offset of the findings before index i.
        reach=cumulative_fold_sql("ordered.end_pos", "greatest({0}, {1})"),
        # The index past the last finding is included as a sentinel that closes the last range.
        openers="filter(sequence(0, size(ordered)), i -> coalesce(get(ordered, i).start_pos >= reach[i], true))",
        result="""
            transform(slice(openers, 1, size(openers) - 1), (i, number) -> struct(
                ordered[i].entity_type AS entity_type,
                ordered[i].start_pos AS start_pos,
                reach[openers[number + 1]] AS end_pos,
                ordered[i].matched AS matched,
                ordered[i].score AS score))""",
    )
    return let_expr(
        findings=findings, result=f"if(size(findings) > 1, {merged_sql}, findings)"
    )


def replace_ranges(
    text: Column, ranges: Column, replacements: Replacements | None = None
) -> Column:
    """Replace the disjoint, sorted ``ranges`` in ``text``; return null for null text."""
    # substr scans from the start of the string, so long texts are split into pages to extract the gaps between ranges.
    gap_sql = f"""
        if(pages IS NULL, substr(text, start + 1, width),
           substr(array_join(slice(pages, int(start DIV {_PAGE_SIZE}) + 1, int(width DIV {_PAGE_SIZE}) + 2), ''),
                  start % {_PAGE_SIZE} + 1, width))"""
    prefix_sql = let_sql(
        start="coalesce(get(ranges, i - 1).end_pos, 0)",
        width="one.start_pos - start",
        result=gap_sql,
    )
    replaced_sql = let_sql(
        pages=f"if(octet_length(text) > {_PAGE_SIZE}, regexp_extract_all(text, '(?s).{{1,{_PAGE_SIZE}}}+', 0), NULL)",
        result=f"""
            array_join(transform(ranges, (one, i) -> {prefix_sql} || one.stand_in), '')
            || substr(text, element_at(ranges, -1).end_pos + 1)""",
    )
    return let_expr(
        text=text,
        ranges=_with_replacements(ranges, replacements),
        result=f"if(size(ranges) > 0, {replaced_sql}, text)",
    )


def deduplicate_by_match(findings: Column) -> Column:
    """Keep the first finding per matched string, sorted by length descending, then start and type.

    This order prevents replacing a short string from breaking up a longer match that contains it.
    """
    return let_expr(
        findings=findings,
        ordered="""
            sort_array(transform(findings,
                                 f -> struct(f.start_pos - f.end_pos, f.start_pos, f AS f))).f""",
        strings="ordered.matched",
        result="filter(ordered, (f, i) -> array_position(strings, f.matched) = i + 1)",
    )


def replace_strings(
    text: Column, findings: Column, replacements: Replacements | None = None
) -> Column:
    """For each finding in order, replace every occurrence of its matched string, including within words."""
    return F.aggregate(
        _with_replacements(findings, replacements),
        text,
        lambda acc, finding: F.replace(acc, finding["matched"], finding["stand_in"]),
    )


def covered_length(ranges: Column) -> Column:
    """Return the total number of code points covered by disjoint ranges."""
    lengths = F.transform(ranges, lambda span: span["end_pos"] - span["start_pos"])
    return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)


def _with_replacements(findings: Column, replacements: Replacements | None) -> Column:
    """Add a ``stand_in`` field with the entity type's replacement, or ``<TYPE>`` if that is missing or null."""

    def add_replacement(finding: Column) -> Column:
        entity_type = finding["entity_type"]
        custom_replacements = [
            F.when(entity_type == name, replace(finding["matched"]))
            for name, replace in (replacements or {}).items()
        ]
        placeholder = F.concat(F.lit("<"), entity_type, F.lit(">"))
        return finding.withField(
            "stand_in", F.coalesce(*custom_replacements, placeholder)
        )

    return F.transform(findings, add_replacement)
