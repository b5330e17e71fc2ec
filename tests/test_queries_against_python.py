"""Compare the raw JSON queries, which have no SQL equivalent, with a Python reference on the test tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import ArrayType, StructType

from postveil.queries import identities, lines
from postveil.queries.common import declared_schema
from postveil.sources.versioned import read_published
from tests import plain
from tests.builders import row_multiset


@pytest.fixture(scope="module")
def parsed(table_rows):
    return [
        (row["line_id"], row["file_name"], *plain.parse_line(row["line"]))
        for row in table_rows("post_lines")
    ]


@pytest.fixture(scope="module")
def records(parsed):
    return [
        (line_id, file_name, record)
        for line_id, file_name, _, record in parsed
        if record is not None
    ]


def test_scan_ndjson_recover(spark, data_dir, tmp_path, table_rows, parsed):
    def build_expected_row(line_id, _, status, record):
        post_id, text = ((record or {}).get(key) for key in ("id", "text"))
        return (
            line_id,
            status,
            post_id if plain.is_int64(post_id) else None,
            text if type(text) is str else None,
        )

    assert row_multiset(
        lines.scan_ndjson_recover(spark, data_dir, str(tmp_path))
    ) == row_multiset(build_expected_row(*line) for line in parsed)
    rejected_rows = (
        row
        for row, line in zip(table_rows("post_lines"), parsed)
        if line[2] == "rejected"
    )
    assert row_multiset(read_published(spark, str(tmp_path))) == row_multiset(
        (*row.values(), "rejected") for row in rejected_rows
    )


def test_validate_records(spark, data_dir, tmp_path, records):
    def build_expected_row(line_id, _, record):
        bad_field = plain.bad_field(record)
        depth = max(path.count(".") for path, _ in plain.iter_posts(record))
        return line_id, bad_field is None, bad_field, None if bad_field else depth

    expected = [build_expected_row(*record) for record in records]
    assert row_multiset(
        lines.validate_records(spark, data_dir, str(tmp_path))
    ) == row_multiset(expected)
    quarantined_df = read_published(spark, str(tmp_path)).select("line_id", "reason")
    assert row_multiset(quarantined_df) == row_multiset(
        (line_id, reason) for line_id, is_valid, reason, _ in expected if not is_valid
    )


def test_scan_ndjson_schema(spark, data_dir, records):
    schema = declared_schema(spark, data_dir)
    expected = []
    for line_id, _, record in records:
        typed = plain.conform_to_schema(record, schema)
        for (path, post), (_, _, *values) in zip(
            plain.iter_posts(typed), plain.iter_post_rows(typed), strict=True
        ):
            expected.append((line_id, path, post["id"], post["retweet_count"], *values))
    assert row_multiset(lines.scan_ndjson_schema(spark, data_dir)) == row_multiset(
        expected
    )


def test_record_counts(spark, data_dir, parsed):
    counts_by_file = defaultdict(Counter)
    for _, file_name, status, _ in parsed:
        counts_by_file[file_name][status] += 1
    assert row_multiset(lines.record_counts(spark, data_dir)) == row_multiset(
        (
            name,
            n.total(),
            n["blank"],
            n["rejected"],
            n["recovered"],
            n["json"] + n["recovered"],
        )
        for name, n in counts_by_file.items()
    )


def test_schema_drift_report(spark, data_dir, records):
    def iter_undeclared_fields(value, data_type, path=()):
        if isinstance(data_type, ArrayType) and type(value) is list:
            for element in value:
                yield from iter_undeclared_fields(element, data_type.elementType, path)
        elif isinstance(data_type, StructType) and type(value) is dict:
            for key, member in value.items():
                if key in data_type.names:
                    yield from iter_undeclared_fields(
                        member, data_type[key].dataType, (*path, key)
                    )
                else:
                    yield ".".join((*path, key))

    schema = declared_schema(spark, data_dir)
    files_by_field = defaultdict(list)
    for _, file_name, record in records:
        for field in set(iter_undeclared_fields(record, schema)):
            files_by_field[field].append(file_name)
    assert row_multiset(lines.schema_drift_report(spark, data_dir)) == row_multiset(
        (field, len(files), len(set(files)), min(files))
        for field, files in files_by_field.items()
    )


def test_pii_field_discovery(spark, data_dir, table_rows, records):
    place_names = plain.get_place_names(table_rows("gazetteer"))
    string_counts = Counter(
        pair
        for _, _, record in records
        for pair in plain.walk_fields(record)
        if type(pair[1]) is str
    )
    scanned_counts = Counter()
    finding_counts = Counter()
    pii_value_counts = Counter()
    for (field, value), occurrences in string_counts.items():
        scanned_counts[field] += occurrences
        for entity_type, count in Counter(
            finding[0] for finding in plain.detect_entities(value, place_names)
        ).items():
            finding_counts[field, entity_type] += count * occurrences
            pii_value_counts[field, entity_type] += occurrences
    assert row_multiset(lines.pii_field_discovery(spark, data_dir)) == row_multiset(
        (*key, finding_counts[key], pii_value_counts[key], scanned_counts[key[0]])
        for key in finding_counts
    )


def test_vault_load(spark, data_dir, table_rows):
    assert row_multiset(identities.vault_load(spark, data_dir)) == row_multiset(
        plain.parse_vault_pairs(table_rows("vault_files"))
    )
