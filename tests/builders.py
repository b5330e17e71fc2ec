"""Test data builders and helpers. All names, keys, addresses and numbers in the tests are synthetic."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.sources.versioned import VersionedTable

KEY = "test-key"
PLACES = ("New York", "York", "Paris")

IDENTITY_TYPE = "struct<id:bigint,name:string,screen_name:string>"
ENTITIES_TYPE = f"struct<urls:array<struct<url:string,expanded_url:string>>,user_mentions:array<{IDENTITY_TYPE}>>"
ENTRIES_SCHEMA = "entry_no bigint, pseudonym string, name string, screen_name string"


def post_fields(depth: int) -> str:
    """Return the schema fields of a post with ``depth`` levels of nested posts."""
    base_fields = f"id:bigint,text:string,timestamp_ms:string,user:{IDENTITY_TYPE},entities:{ENTITIES_TYPE},extended_entities:{ENTITIES_TYPE}"
    if depth == 0:
        return base_fields
    nested_type = f"struct<{post_fields(depth - 1)}>"
    return f"{base_fields},retweeted_status:{nested_type},quoted_status:{nested_type}"


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. It is built in the JVM, which is much faster for small inputs."""
    row_type = spark.createDataFrame([], schema).schema
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(row_type.names, row, strict=True))
        for row in rows
    ]
    parsed = F.from_json(
        F.lit(json.dumps(row_dicts)),
        f"array<{row_type.simpleString()}>",
        {"mode": "FAILFAST"},
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (seq, text) DataFrame with ``seq`` starting at 0."""
    return make_df(spark, "seq bigint, text string", enumerate(texts))


def records(spark: SparkSession, *posts: dict, depth: int = 1) -> DataFrame:
    """Create typed records. By default, ``seq`` follows argument order and ``received_at`` is fixed."""
    rows = [
        {"seq": seq, "received_at": "2024-03-01T12:00:00", **post}
        for seq, post in enumerate(posts, start=1)
    ]
    return make_df(
        spark,
        f"struct<seq:bigint,received_at:timestamp_ntz,{post_fields(depth)}>",
        rows,
    )


def person(
    name: str | None, screen_name: str | None = "handle", account: int | None = 1
) -> dict:
    return {"id": account, "name": name, "screen_name": screen_name}


def make_mentions(*users: dict | None) -> dict:
    return {"user_mentions": list(users)}


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparisons."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_by_seq(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``seq``."""
    return [
        value
        for _, value in sorted(
            df.select("seq", column).collect(), key=lambda row: row[0]
        )
    ]


def write_tree(root: Path, files: Mapping[str, Sequence[str | dict]]) -> str:
    """Write newline-delimited files under ``root``, serializing dicts as JSON."""
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        serialized = (
            line if isinstance(line, str) else json.dumps(line) for line in lines
        )
        (root / name).write_bytes("".join(f"{line}\n" for line in serialized).encode())
    return str(root)


def read_published_json(spark: SparkSession, path: str | Path) -> list[dict]:
    """Read the published JSON lines at ``path`` in plain Python, in file name order within each write."""
    folders = VersionedTable(spark, str(path)).folders()
    files = [
        file for folder in folders for file in sorted(Path(folder).rglob("part-*"))
    ]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def track_evaluations(
    spark: SparkSession, column: Column | str, data_type: str
) -> tuple[Column, Accumulator]:
    """Wrap ``column`` in an identity UDF of ``data_type`` and return it with an accumulator counting evaluations."""
    eval_count = spark.sparkContext.accumulator(0)

    def count_evaluation(value):
        eval_count.add(1)
        return value

    return F.udf(count_evaluation, data_type)(column), eval_count


def track_passes(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return ``df`` with an accumulator that counts evaluations of its ``user`` column."""
    user_col, eval_count = track_evaluations(df.sparkSession, "user", IDENTITY_TYPE)
    return df.withColumn("user", user_col), eval_count


def physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def lambda_depths(plan: str, substring: str) -> list[int]:
    """Return the number of enclosing ``transform`` lambdas for each occurrence of ``substring`` in ``plan``."""
    call_stack, depths = [], []
    for token in re.finditer(rf"(?={re.escape(substring)})|\\.|(\w*)\(|\)", plan):
        if not token[0]:
            depths.append(
                list(pairwise(call_stack)).count(("transform", "lambdafunction"))
            )
        elif token[1] is not None:
            call_stack.append(token[1])
        elif token[0] == ")":
            call_stack = call_stack[:-1]
    return depths
