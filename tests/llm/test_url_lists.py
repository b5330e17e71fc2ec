"""Compare the temporal URL filter with a replay of the change log. All hosts and dates are synthetic."""

from __future__ import annotations

import random
from datetime import datetime

from postveil.llm.url_lists import ACTIONS, flag_blocked_captures, validity_intervals
from tests.llm.corpora import (
    bag,
    conflicting_columns_preserved,
    with_conflicting_columns,
)

CHANGES_SCHEMA = "entry string, action string, dated_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def day(number: int) -> datetime:
    return datetime(2024, 1, number)


def replay_changes(changes, url, as_of):
    """Return (blocked, deciding entry) for ``url`` after applying every change up to ``as_of``."""
    state = {}
    for entry, action, dated_at in sorted(
        changes, key=lambda c: (c[2] or datetime.min, ACTIONS.index(c[1]))
    ):
        if (dated_at or datetime.min) <= (as_of or datetime.max):
            state[entry] = action
    host, _, path = f"{url}/".partition("/")
    matches = []
    for entry, action in state.items():
        entry_host, _, entry_path = f"{entry}/".partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{entry_host}")
            and path.startswith(entry_path)
        ):
            matches.append((len(entry_host), len(entry_path), action == "block", entry))
    return max(matches)[2:] if matches else (False, None)


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        ("a.example", "remove", day(1)),
        ("A.example.", "block", day(2)),
        ("http://a.example/", "BLOCK", day(3)),
        ("a.example", "remove", day(5)),
        ("a.example", "remove", day(7)),
        ("a.example", "allow", day(7)),
        ("b.example//x/", "block", None),
        ("c.example", "unknown", day(1)),
        ("c.example", None, day(1)),
        ("/no/host", "block", day(1)),
        (None, "block", day(1)),
    ]
    assert bag(
        validity_intervals(
            with_conflicting_columns(spark.createDataFrame(changes, CHANGES_SCHEMA))
        ).collect()
    ) == bag(
        [
            ("a.example", "block", day(2), day(5)),
            ("a.example", "allow", day(7), None),
            ("b.example/x", "block", None, None),
        ]
    )


def test_blocked_flags_match_change_log_replay(spark, as_if_large):
    rng = random.Random(0)
    hosts = ["hot.example"] * 4 + ["a.hot.example", "b.a.hot.example", "shot.example"]
    timestamps = [None, *map(day, range(1, 25))]

    def random_url():
        return rng.choice(hosts) + rng.choice(["", "", "/x", "/xy", "/x/y"])

    changes = [
        (random_url(), rng.choice([*ACTIONS, "remove"]), rng.choice(timestamps))
        for _ in range(120)
    ]
    captures = [(random_url(), rng.choice(timestamps)) for _ in range(600)]
    captures_df = with_conflicting_columns(
        spark.createDataFrame(captures, CAPTURES_SCHEMA)
    )
    rows = flag_blocked_captures(
        captures_df, spark.createDataFrame(changes, CHANGES_SCHEMA)
    ).collect()
    expected = [(*capture, *replay_changes(changes, *capture)) for capture in captures]
    assert bag(rows, "url", "fetched_at", "blocked", "entry") == bag(expected)
    assert conflicting_columns_preserved(rows) and {row.blocked for row in rows} == {
        True,
        False,
    }


def test_url_variants_do_not_bypass_blocklist(spark):
    expected = {
        "HTTPS://user:pw@WWW.Bad.Example.:8080//%61ds/x?y=1#z": True,
        " bad.example/ads ": True,
        "//bad.example/ads/100%": True,
        f"http://{'a.' * 3000}bad.example/ads{'/p' * 30_000}": True,
        "http://[::1]:80/": True,
        "http://bad.example/ADS": False,
        "http://bad.example@good.example/ads": False,
        "http://good.example/?to=bad.example/ads": False,
        "": False,
        None: False,
    }
    entries = "bad.example/ads", "[::1]", f"bad.example/ads{'/p' * 30_000}"
    changes_df = spark.createDataFrame(
        [(entry, "block", None) for entry in entries], CHANGES_SCHEMA
    )
    rows = flag_blocked_captures(
        spark.createDataFrame([(url, day(1)) for url in expected], CAPTURES_SCHEMA),
        changes_df,
    ).collect()
    assert {row.url: row.blocked for row in rows} == expected


def test_handles_empty_captures_or_changes(spark):
    captures_df = spark.createDataFrame([("a.example", day(1))], CAPTURES_SCHEMA)
    changes_df = spark.createDataFrame([("a.example", "block", None)], CHANGES_SCHEMA)
    assert [
        row.blocked
        for row in flag_blocked_captures(captures_df, changes_df.limit(0)).collect()
    ] == [False]
    assert flag_blocked_captures(captures_df.limit(0), changes_df).collect() == []
