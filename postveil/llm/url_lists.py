"""Point-in-time URL filtering against a blocklist that changes over time.

Each capture is checked against the list as of its fetch time. If a domain was cleaned up or changed
owners, only the captures from its blocked period are filtered out.

An *entry* is a host with an optional path: ``example.org`` or ``example.org/forum``. It also matches all
subdomains and subpaths. Entries and URLs are both normalized to ignore scheme, user, port, query,
fragment, percent-encoding, empty path segments, and the host's case and leading or trailing dots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.layout import SEQ
from postveil.llm.documents import attach, checkpoint_and_release
from postveil.llm.ordering import carry_forward
from postveil.operators.joins import lookup_join
from postveil.operators.ordering import group_consecutive_runs

# In ascending priority. Priority breaks ties between changes with the same entry and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert (entry, action, dated_at) to (entry, action, valid_from, valid_to), with ``valid_to`` exclusive.

    ``block`` or ``allow`` applies until the entry's action changes; ``valid_to`` is null for open intervals.
    Undated changes apply with no lower bound. Changes with no host or an unknown action are ignored.
    """
    labels, segments = _split_url(F.col("entry"))
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
    valid_changes = changes.filter((priority > 0) & (F.size(labels) > 0))
    deduplicated = valid_changes.groupBy(
        _format_entry(labels, segments).alias("entry"), _parse_timestamp("dated_at")
    ).agg(F.max_by(F.lower("action"), priority).alias("action"), F.lit(0).alias(SEQ))
    intervals = group_consecutive_runs(
        deduplicated, "entry", "dated_at", "action"
    ).filter("action != 'remove'")
    return intervals.select(
        "entry",
        "action",
        F.col("start").alias("valid_from"),
        F.col("end").alias("valid_to"),
    )


def flag_blocked_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matching ``entry``, ``valid_from`` and ``valid_to`` to (url, fetched_at) rows.

    Uses the most specific matching entry valid at fetch time: longest host first, then longest path.
    Captures with no match or a null URL are not blocked and get a null ``entry``. Captures without
    a timestamp are checked against the latest state of the list. Duplicate captures get the same
    result, other columns are preserved, and either input may be empty.
    """
    intervals = checkpoint_and_release(validity_intervals(changes))
    join_keys = F.col("url"), _parse_timestamp("fetched_at")
    candidates = _covering_entries(captures.select(*join_keys).distinct(), intervals)
    candidates = lookup_join(
        candidates, intervals.select("entry").distinct(), "entry", "left_semi"
    )
    best_matches = (
        _as_of_join(candidates, intervals)
        .groupBy("url", "fetched_at")
        .agg(F.max_by("interval", "reach").alias("by"))
    )
    block_flags = best_matches.selectExpr(
        "url",
        "fetched_at",
        "by.action = 'block' AS blocked",
        "by.entry",
        "by.valid_from",
        "by.valid_to",
    )
    return attach(captures, block_flags, *join_keys).withColumn(
        "blocked", F.coalesce("blocked", F.lit(False))
    )


def _covering_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into candidate entries, limited to the host and path depths present in the list."""
    label_counts, segment_counts = intervals.agg(
        *(F.collect_set(F.size(p)) for p in _split_url(F.col("entry")))
    ).first()
    labels, segments = _split_url(F.col("url"))
    n_labels = F.col("n_labels")
    n_segments = F.col("n_segments")

    def explode_depths(counts: list[int], parts_col: str) -> Column:
        return F.explode(
            F.filter(
                F.lit(counts).cast("array<int>"),
                lambda count: count <= F.size(parts_col),
            )
        )

    return (
        captures.withColumns({"labels": labels, "segments": segments})
        .withColumn("n_labels", explode_depths(label_counts, "labels"))
        .withColumn("n_segments", explode_depths(segment_counts, "segments"))
        .select(
            *captures.columns,
            _format_entry(
                F.slice("labels", -n_labels, n_labels),
                F.slice("segments", 1, n_segments),
            ).alias("entry"),
            F.struct(n_labels, n_segments).alias("reach"),
        )
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the ``interval`` valid for each candidate's entry at ``fetched_at``, dropping unmatched candidates.

    Unions both sides into one sorted timeline and forward-fills the intervals. Each candidate is paired
    with at most one interval, regardless of host skew or the length of the entry's history.
    """
    interval_starts = intervals.select("entry", F.struct("*").alias("interval"))
    timeline = candidates.unionByName(interval_starts, allowMissingColumns=True)
    is_candidate = F.isnotnull("reach")
    sort_keys = [
        "entry",
        is_candidate & F.isnull("fetched_at"),
        F.coalesce("fetched_at", "interval.valid_from"),
        "url",
    ]
    is_valid = F.isnull("interval.valid_to") | (
        F.col("fetched_at") < F.col("interval.valid_to")
    )
    filled = carry_forward(checkpoint_and_release(timeline), sort_keys, "interval")
    return filled.filter(
        is_candidate & (F.col("interval.entry") == F.col("entry")) & is_valid
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""

    def decode_group(group: int) -> Column:
        raw = F.rtrim(F.regexp_extract(url, _URL_PATTERN, group))
        return F.coalesce(
            F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw
        )

    return F.array_remove(F.split(F.lower(decode_group(1)), r"\."), ""), F.array_remove(
        F.split(decode_group(2), "/"), ""
    )


def _format_entry(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _parse_timestamp(name: str) -> Column:
    return F.col(name).try_cast("timestamp").alias(name)
