"""Reader and writer for the JSON format used to exchange vaults between sites.

Each file is a single JSON object with members ``"pseudonym": [name, screen_name]`` or ``"name": pseudonym``.
All members are read, including those with duplicate keys. The last member for a name is its current entry.
"""

from __future__ import annotations

import itertools
import json
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from postveil.operators.joins import lookup_join, measure_broadcast_bytes
from postveil.operators.vault import deduplicate_pairs
from postveil.session import cut_lineage
from postveil.sources.literals import PARSE_ERRORS, refuse_constant
from postveil.sources.text_files import list_files, read_text
from postveil.sources.versioned import publish

MEMBERS_PER_FILE = 50_000
NOT_AN_OBJECT = "not a JSON object"

_MEMBERS_PER_BATCH = 10_000
_MEMBER_FIELDS = ("name", "pseudonym", "screen_name", "reason", "content")
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_STRUCTURAL_TOKEN = re.compile(rb'(?s)\\.|[][{}",]')
_DEPTH_DELTAS = {b"[": 1, b"{": 1, b"]": -1, b"}": -1}


def read_vault_files(spark: SparkSession, source: str) -> DataFrame:
    """Read a directory tree, including empty files, as (file_name, section, n_sections, piece, body).

    Large files are split at member boundaries into sections that are distributed across tasks. The rows of a
    section are contiguous within one partition. Rows are split on spaces, the only delimiter that cannot
    break any JSON token other than a string.
    """

    def concat_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                pa.table(batch)
                .group_by(["file_name", "block"], use_threads=False)
                .aggregate([("line", "list")])
            )
            bodies = pc.binary_join(
                chunks["line_list"].cast(pa.list_(pa.binary())), b" "
            )
            yield from chunks.select(["file_name", "block"]).append_column(
                "body", bodies
            ).to_batches()

    words_df = read_text(spark, source, separator=" ").withColumn(
        "line", F.col("line").cast("binary")
    )
    chunks_df = words_df.mapInArrow(
        concat_words, "file_name string, block bigint, body binary"
    ).selectExpr(
        "file_name",
        "string(body) || ' ' AS body",
        "struct(block, monotonically_increasing_id() AS row) AS part",
    )
    files_df = (
        list_files(spark, source)
        .join(chunks_df, "file_name", "full")
        .fillna({"body": ""})
    )
    return _split_into_sections(files_df)


def parse_vault_files(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per member: (file_name, place, name, pseudonym, screen_name, reason, content).

    An invalid member, or a file that is not a JSON object, gets a ``reason`` and its ``content`` instead of
    an entry. Each task holds only one batch of members in memory, regardless of file size.

    ``files_df`` is either the output of ``read_vault_files`` or whole files as (file_name, body). For a
    rejected file with multiple sections, ``place`` is the index of each chunk of its content.
    """
    if "n_sections" not in files_df.columns:
        files_df = files_df.withColumns(
            {"section": F.lit(0), "n_sections": F.lit(1), "piece": F.lit(0)}
        )
    source_fields = {
        "file_name": pa.string(),
        "section": pa.int64(),
        "place": pa.int64(),
    }
    schema = pa.schema({**source_fields, **dict.fromkeys(_MEMBER_FIELDS, pa.string())})

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        sections = itertools.groupby(
            rows, lambda row: (row["file_name"], row["section"], row["n_sections"])
        )
        members = (
            member
            for key, group in sections
            for member in _parse_section(*key, (row["body"] for row in group))
        )
        for member_batch in itertools.batched(members, _MEMBERS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(member_batch), schema)

    utf8_df = files_df.select(
        "file_name", "section", "n_sections", F.make_valid_utf8("body").alias("body")
    )
    members_df = cut_lineage(
        utf8_df.mapInArrow(parse_partition, from_arrow_schema(schema))
    )
    malformed_df = members_df.where(F.col("reason") == NOT_AN_OBJECT).select(
        "file_name", "reason"
    )
    n_bytes = measure_broadcast_bytes(malformed_df)
    well_formed_df = lookup_join(
        _with_file_positions(members_df), malformed_df, "file_name", "anti", n_bytes
    )
    contents_df = files_df.selectExpr(
        "file_name", "if(n_sections > 1, piece, NULL) AS place", "body AS content"
    )
    rejected_df = lookup_join(contents_df, malformed_df, "file_name", "inner", n_bytes)
    return well_formed_df.unionByName(rejected_df, allowMissingColumns=True)


def iter_members(chunks: Iterable[str]) -> Iterator[tuple[str, object]]:
    """Stream the members of a JSON object from chunks split on spaces, failing fast on invalid input.

    Spark's built-in parsers lose duplicate keys or value types, and load the whole object into memory.
    """
    decoder = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=refuse_constant)
    buffer, delimiter = "", "{"

    def consume_token(token: str, pos: int) -> int:
        pos = _WHITESPACE.match(buffer, pos).end()
        if not buffer.startswith(token, pos):
            raise json.JSONDecodeError(f"Expecting {token}", buffer, pos)
        return _WHITESPACE.match(buffer, pos + 1).end()

    for chunk in chunks:
        buffer, consumed = buffer + chunk, 0
        try:
            while True:
                key, pos = decoder.raw_decode(
                    buffer, consume_token(delimiter, consumed)
                )
                value, consumed = decoder.raw_decode(buffer, consume_token(":", pos))
                if not isinstance(key, str):
                    raise ValueError("a key must be a string")
                delimiter = ","
                yield key, value
        except json.JSONDecodeError as error:
            if buffer[error.pos :].strip() not in (
                "",
                "}",
            ) and not error.msg.startswith("Unterminated string"):
                raise
        buffer = buffer[consumed:]
    if consume_token("}", consume_token("{", 0) if delimiter == "{" else 0) < len(
        buffer
    ):
        raise ValueError("there is more after the object")


def get_rejected_members(members_df: DataFrame) -> DataFrame:
    """Return the rejected files and members as (file_name, place, reason, content)."""
    return members_df.where(F.isnotnull("reason")).select(
        "file_name", "place", "reason", "content"
    )


def extract_pairs(members_df: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the last member of each, as (name, pseudonym, screen_name, file_name, is_current)."""
    entries_df = members_df.withColumn("entry_no", F.struct("file_name", "place"))
    return deduplicate_pairs(entries_df).select(
        "name", "pseudonym", "screen_name", "entry_no.file_name", "is_current"
    )


def write_vault_files(
    pairs_df: DataFrame, path: str, members_per_file: int = MEMBERS_PER_FILE
) -> str:
    """Publish (name, pseudonym, screen_name, is_current) as JSON files and return the new directory.

    Pairs are hash-partitioned into files of about ``members_per_file`` each. The directory of current pairs
    sorts after that of superseded pairs, so they remain current when reloaded.
    """
    n_files = max(1, math.ceil(pairs_df.count() / members_per_file))
    pair_json = F.to_json(F.create_map("pseudonym", F.array("name", "screen_name")))
    members_df = pairs_df.select(
        "is_current",
        F.pmod(F.xxhash64("name", "pseudonym"), F.lit(n_files)).alias("file"),
        F.regexp_replace(pair_json, r"\A\{|\}\z", "").alias("member"),
    )
    body = F.concat(
        F.lit("{"),
        F.array_join(F.sort_array(F.collect_list("member")), ",\n"),
        F.lit("}"),
    )
    bodies_df = members_df.groupBy("is_current", "file").agg(body.alias("value"))
    [output_dir] = publish(
        bodies_df, path, file_format="text", partition_by=["is_current", "file"]
    ).folders()
    return output_dir


def _split_into_sections(df: DataFrame) -> DataFrame:
    """Repartition (file_name, part, body) chunks into sections, splitting at each chunk's first top-level comma.

    Only the chunks' structural summaries are shuffled to one task per file, to determine each chunk's starting
    depth and whether it starts inside a string.
    """
    scan_type = pa.struct(
        {
            "ends_quoted": pa.int32(),
            "descent": pa.int64(),
            "commas": pa.map_(pa.int64(), pa.int32()),
        }
    )
    summary_schema = pa.schema({"outline": pa.list_(scan_type)})

    def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [_scan_structure(body) for body in batch["body"].to_pylist()]
            yield batch.append_column(
                "outline", pa.array(summaries, summary_schema[0].type)
            )

    df = df.select(
        "file_name",
        "part",
        F.col("body").cast("binary"),
        F.monotonically_increasing_id().alias("id"),
    )
    df = cut_lineage(
        df.mapInArrow(
            scan_chunks, StructType([*df.schema, *from_arrow_schema(summary_schema)])
        )
    )

    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_string = F.coalesce(
        F.sum(F.expr("outline[0].ends_quoted")).over(preceding_window) % 2, F.lit(0)
    ).cast("int")
    depth = F.coalesce(F.sum("reading.descent").over(preceding_window), F.lit(0))
    splits_df = df.drop("body").withColumn("reading", F.col("outline")[in_string])
    splits_df = splits_df.withColumn(
        "cut", F.try_element_at("reading.commas", 1 - depth)
    ).select(
        "id",
        "cut",
        F.count("id").over(preceding_window).alias("n_earlier"),
        F.count("cut").over(preceding_window).alias("n_cuts"),
        (F.count("cut").over(file_window) + 1).alias("n_sections"),
    )
    split_expr = "if(cut IS NULL, array(body), array(substring(body, 1, cut), substring(body, cut + 1)))"
    index_exprs = [
        "n_cuts + half AS section",
        "n_sections",
        "n_earlier + n_cuts + half AS piece",
    ]
    pieces_df = df.join(splits_df, "id").selectExpr(
        "*", f"posexplode({split_expr}) AS (half, data)"
    )
    pieces_df = pieces_df.selectExpr("file_name", *index_exprs, "string(data) AS body")
    return pieces_df.repartition("file_name", "section").sortWithinPartitions(
        "file_name", "piece"
    )


def _scan_structure(chunk: bytes) -> list[dict[str, object]]:
    """Summarize a chunk for both start states: outside and inside a string. Escapes never span chunks.

    Each summary records whether it ends in a string, the net depth change and the first comma offset per depth.
    """
    depths, commas, unquoted = [0, 0], [{}, {}], 0
    for match in _STRUCTURAL_TOKEN.finditer(chunk):
        if match[0] == b'"':
            unquoted ^= 1
        elif match[0] == b",":
            commas[unquoted].setdefault(depths[unquoted], match.start())
        else:
            depths[unquoted] += _DEPTH_DELTAS.get(match[0], 0)
    return [
        {
            "ends_quoted": unquoted ^ i,
            "descent": depths[i],
            "commas": list(commas[i].items()),
        }
        for i in (0, 1)
    ]


def _with_file_positions(members_df: DataFrame) -> DataFrame:
    """Convert ``place`` from a section-relative to a file-relative position."""
    window = (
        Window.partitionBy("file_name")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes_df = members_df.groupBy("file_name", "section").count()
    offset_df = sizes_df.select(
        "file_name", "section", F.sum("count").over(window).alias("before")
    ).where("before > 0")
    joined_df = members_df.join(offset_df, ["file_name", "section"], "left")
    return joined_df.withColumn("place", F.expr("place + nvl(before, 0)")).drop(
        "section", "before"
    )


def _parse_section(
    file_name: str, section: int, n_sections: int, chunks: Iterator[str]
) -> Iterator[dict[str, object]]:
    """Parse a section into rows as a standalone JSON object, replacing its boundary commas with braces."""
    source_fields = {"file_name": file_name, "section": section}
    position = None
    prefix = ["{" + next(chunks).removeprefix(",")] if section else []
    suffix = ["}"] if section < n_sections - 1 else []
    try:
        for position, (key, value) in enumerate(
            iter_members(itertools.chain(prefix, chunks, suffix))
        ):
            yield {**source_fields, "place": position, **_parse_member(key, value)}
        if position is None and n_sections > 1:
            raise ValueError("a comma must stand between two members")
    except PARSE_ERRORS:
        yield {**source_fields, "reason": NOT_AN_OBJECT}


def _parse_member(key: str, value: object) -> dict[str, str | None]:
    match value:
        case list([str(name), str() | None as screen_name]):
            entry = {"name": name, "pseudonym": key, "screen_name": screen_name}
        case str() | int() if not isinstance(value, bool):
            entry = {"name": key, "pseudonym": str(value)}
        case _:
            return {
                "reason": "not an entry",
                "content": json.dumps({key: _tuples_to_dicts(value)}),
            }
    # JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
    return {
        field: text and text.encode(errors="replace").decode()
        for field, text in entry.items()
    }


def _tuples_to_dicts(value: object) -> object:
    """Recursively convert JSON objects parsed as tuples of key-value pairs to dicts."""
    if isinstance(value, tuple):
        return {key: _tuples_to_dicts(member) for key, member in value}
    return (
        [_tuples_to_dicts(element) for element in value]
        if isinstance(value, list)
        else value
    )
