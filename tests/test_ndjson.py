"""Tests for reading and parsing raw NDJSON. The posts are synthetic, and many lines are intentionally malformed."""

from __future__ import annotations

import datetime
import gzip
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from postveil.sources import ndjson
from tests.builders import row_multiset, collect_by_seq, make_df, write_tree

PARSE_CASES = {
    '{"id": 9223372036854775807, "text": "\\ud83d\\ude00"}': (
        "json",
        {"id": 2**63 - 1, "text": "😀"},
    ),
    ' \f{"a": 1, "a": {"b": 2, "b": 3}}\r': ("json", {"a": {"b": 3}}),
    "{}": ("json", {}),
    '{"\\ud800": 1, "\\uDC00": "cut \\ud83d"}': ("json", {"?": "cut ?"}),
    "{'id': -2, 'text': None, 'cut': True}": (
        "recovered",
        {"id": -2, "text": None, "cut": True},
    ),
    "{'text': \"None of it's True\", 1: [0.5,]}": (
        "recovered",
        {"text": "None of it's True", "1": [0.5]},
    ),
    "{'a': 1e400, 'b': 'Infinity'}": ("recovered", {"a": "Infinity", "b": "Infinity"}),
    "": ("blank", None),
    " \t\v": ("blank", None),
}
REJECTED_LINES = [
    "\u00a0",
    "{broken",
    '{"a": 1}{"b": 2}',
    '{"a": 1}, 5',
    '{"a": 1}]',
    '{"a": NaN}',
    "{'a': true}",
    "{'a': (1, 2)}",
    "{'a': b'x'}",
    "{'a': 1 + 2j}",
    "{'a': len('ab')}",
    "{1, 2}",
    "[1, 2]",
    "null",
    "[" * 5000,
]


def make_lines_df(spark, values):
    lines = [value if isinstance(value, str) else json.dumps(value) for value in values]
    return make_df(spark, "seq int, line string", enumerate(lines)).withColumn(
        "file_name", F.lit("a")
    )


def test_parse_lines_assigns_status_to_every_line_without_raising(spark):
    parsed_df = ndjson.parse_lines(
        make_lines_df(spark, [*PARSE_CASES, *REJECTED_LINES])
    )
    actual = collect_by_seq(
        parsed_df.withColumn("both", F.struct("status", F.to_json("record"))), "both"
    )
    assert [(status, text and json.loads(text)) for status, text in actual] == [
        *PARSE_CASES.values(),
        *[("rejected", None)] * len(REJECTED_LINES),
    ]


def test_apply_schema_nulls_only_fields_with_mismatched_types(spark):
    users_type = "array<struct<name: string, n: int>>"
    schema = StructType.fromDDL(
        f"id bigint, text string, ok boolean, x double, users {users_type}"
    )
    values = [
        {
            "id": "5",
            "text": 5,
            "ok": "true",
            "x": 1,
            "users": [{"name": "a", "n": 1.5}, 7, {"name": {}, "n": 2}],
        },
        {
            "id": 5,
            "text": "",
            "ok": 1,
            "x": "NaN",
            "users": {"name": "a"},
            "other": 1,
            "TEXT": "b",
        },
    ]
    parsed_df = ndjson.parse_lines(make_lines_df(spark, values))
    assert sorted(ndjson.apply_schema(parsed_df, schema, "seq").collect()) == [
        (0, None, None, None, 1.0, [("a", None), None, (None, 2)]),
        (1, 5, "", None, None, None),
    ]


def test_apply_schema_nulls_only_array_elements_with_mismatched_types(spark):
    schema = StructType.fromDDL(
        "id bigint, ids array<tinyint>, at map<string, array<double>>, day date"
    )
    line = '{"id": 5.0, "ids": [1, "2", 3, 300], "at": {"a": [1.5, true, 2, 1e2], "b": 1}, "day": "2024-03-01"}'
    assert ndjson.apply_schema(
        ndjson.parse_lines(make_lines_df(spark, [line])), schema
    ).collect() == [
        (
            None,
            [1, None, 3, None],
            {"a": [1.5, None, 2.0, 100.0], "b": None},
            datetime.date(2024, 3, 1),
        )
    ]


@pytest.mark.parametrize(
    ("source", "patterns", "expected"),
    [
        (
            "",
            (),
            {"day=1/a b+c%20.ndjson", "day=1/deep/b.jsonl", "c.ndjson.tmp", "d.NDJSON"},
        ),
        (
            "/",
            ndjson.DEFAULT_FILE_PATTERNS,
            {"day=1/a b+c%20.ndjson", "day=1/deep/b.jsonl"},
        ),
        ("/day*/deep", (), {"day=1/deep/b.jsonl"}),
        ("/day=1/deep/b.jsonl", (), {"b.jsonl"}),
    ],
)
def test_file_names_are_relative_to_the_source(
    spark, tmp_path, source, patterns, expected
):
    file_names = [
        "day=1/a b+c%20.ndjson",
        "day=1/deep/b.jsonl",
        "c.ndjson.tmp",
        "d.NDJSON",
    ]
    root = write_tree(tmp_path / "in put", dict.fromkeys(file_names, ["{}"]))
    assert {
        row.file_name
        for row in ndjson.read_lines(spark, root + source, patterns).collect()
    } == expected


@pytest.mark.parametrize(
    ("source", "patterns"), [("", ()), ("/*", ()), ("", ["*.ndjson"])]
)
def test_reads_hidden_files_once_and_skips_marker_files(
    spark, tmp_path, source, patterns
):
    data_files = [
        "a.ndjson",
        "_b é+%20.ndjson",
        ".c.ndjson",
        "_late/d.ndjson",
        "_late/.x/_e.ndjson",
        "y/_k=1/_f.ndjson",
    ]
    marker_files = [
        "_SUCCESS",
        "y/_versions/1.json",
        "y/_temporary/0/g.ndjson",
        "_late/h.ndjson._COPYING_",
    ]
    root = write_tree(
        tmp_path / "_in",
        {name: [name] for name in [*data_files, *marker_files, "_other.txt"]},
    )
    expected = data_files if patterns else [*data_files, "_other.txt"]
    assert row_multiset(
        ndjson.read_lines(spark, root + source, patterns).drop("seq")
    ) == row_multiset(zip(expected, expected))


def test_line_order_is_preserved_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "300")
    lines = [f"line\r{number}" for number in range(200)]
    (tmp_path / "b.gz").write_bytes(gzip.compress(b"packed\n"))
    assert collect_by_seq(
        ndjson.read_lines(spark, write_tree(tmp_path, {"a": lines})), "line"
    ) == [*lines, "packed"]


def test_line_with_truncated_utf8_is_rejected_unchanged(spark, tmp_path):
    truncated_line = '{"text": "é'.encode()[:-1]
    (tmp_path / "a").write_bytes(truncated_line + b'\n{"text": "whole"}\r\n')
    parsed_df = ndjson.parse_lines(ndjson.read_lines(spark, str(tmp_path)))
    assert row_multiset(
        parsed_df.select("status", F.col("line").cast("binary"))
    ) == row_multiset([("rejected", truncated_line), ("json", b'{"text": "whole"}\r')])
