"""Tests for versioned tables and both vault formats (table and JSON files). All names are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from postveil.operators.identities import list_identities
from postveil.plans.vault_jobs import (
    import_vault_files,
    merge_vault_files,
    update_vault_files,
)
from postveil.sources import versioned
from postveil.sources.vault_files import (
    iter_members,
    parse_vault_files,
    read_vault_files,
    write_vault_files,
)
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import (
    Batch,
    VersionedTable,
    publish,
    read_published,
    require_disjoint_paths,
)
from tests import plain
from tests.builders import (
    ENTRIES_SCHEMA,
    KEY,
    row_multiset,
    make_df,
    person,
    records,
    write_tree,
)
from tests.faults import Stopped, fail_before_publish


def ids(spark, path) -> list[int]:
    return sorted(row.id for row in read_published(spark, str(path)).collect())


def test_table_can_be_overwritten_with_data_read_from_itself(spark, tmp_path):
    old_table = publish(spark.range(2), str(tmp_path))
    new_table = publish(
        old_table.read().select((F.col("id") + 5).alias("id")), str(tmp_path)
    )
    assert ids(spark, tmp_path) == [5, 6]
    assert row_multiset(old_table.read()) == row_multiset([(0,), (1,)])
    assert new_table.unused_folders() == old_table.folders()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stop')) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="stop"):
        publish(failing_df, str(tmp_path))
    assert ids(spark, tmp_path) == [0, 1]


def test_stale_writer_fails_without_overwriting_concurrent_commit(spark, tmp_path):
    stale_table = VersionedTable(spark, str(tmp_path))
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        stale_table.append(spark.range(7, 8))
    assert ids(spark, tmp_path) == [0]


def test_table_is_readable_after_old_versions_are_deleted(spark, tmp_path):
    path = tmp_path / "[odd] {name}*"
    for n_rows in range(3):
        publish(spark.range(n_rows), str(path))
    (path / "_versions" / "00000001.json").unlink()
    assert ids(spark, path) == [0, 1]


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    for batch in (Batch("one", 0), Batch("one", 0), Batch("other", 0), Batch("one", 1)):
        VersionedTable(spark, str(tmp_path)).append(spark.range(1), batch=batch)
    assert ids(spark, tmp_path) == [0, 0, 0]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = publish(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="cannot take"):
        table.append(spark.range(1).toDF("other"))
    assert table.replace(spark.range(1).toDF("other")).read().columns == ["other"]


def test_data_folders_and_version_listing_stay_bounded_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_VERSIONS_PER_FOLDER", 10)
    for batch_id in range(30):
        table = VersionedTable(spark, str(tmp_path))
        table.append(
            spark.range(batch_id, batch_id + 1, 1, 1), batch=Batch("one", batch_id)
        ).compact("id")
        assert len(table.folders()) < versioned.WRITES_PER_MERGE
    assert ids(spark, tmp_path) == list(range(30)) and table.has_batch(Batch("one", 29))
    assert len(list((tmp_path / "_versions").glob("*.json"))) == 9


def test_rejects_cleartext_data_path_inside_output(spark, tmp_path):
    require_disjoint_paths(spark, f"{tmp_path}/out", f"{tmp_path}/out-vault")
    for overlapping_path in (f"{tmp_path}/out", f"file:{tmp_path}/other/../out/vault"):
        with pytest.raises(ValueError, match="outside"):
            require_disjoint_paths(spark, f"{tmp_path}/out/", overlapping_path)


def test_rejects_same_path_for_quarantine_and_vault(spark, tmp_path):
    with pytest.raises(ValueError, match="two tables"):
        require_disjoint_paths(
            spark, f"{tmp_path}/out", f"{tmp_path}/secret", f"{tmp_path}/secret/"
        )


def test_register_prefers_existing_entries_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "WRITES_PER_MERGE", 3)
    existing = [
        (4, "6", "Ann", "older"),
        (9, "7", "Ann", None),
        (2, "8", None, "x"),
        (1, "9", "Unseen", None),
    ]
    Vault.create(str(tmp_path), make_df(spark, ENTRIES_SCHEMA, existing))
    authors = [
        person("Ann", "new"),
        person("Bob", "bob"),
        person("Bob", None),
        person("", "e"),
        person(None),
    ]
    identities_df = list_identities(
        records(spark, *({"user": author} for author in authors), depth=0)
    )
    for _ in range(2):
        assert Vault(spark, str(tmp_path)).register(identities_df, KEY).collect() == [
            ("Ann", "7")
        ]
        entries = Vault(spark, str(tmp_path)).entries().collect()
        added = [entry for entry in entries if entry.added_in]
        assert row_multiset(
            entry[:4] for entry in entries if not entry.added_in
        ) == row_multiset(existing)
        assert row_multiset(entry[1:] for entry in added) == row_multiset(
            [
                (plain.pseudonym("Bob"), "Bob", None, 1),
                (plain.pseudonym(""), "", "e", 1),
            ]
        )
        assert len({entry.entry_no for entry in added if entry.entry_no > 9}) == 2
    assert len(Vault(spark, str(tmp_path)).table.folders()) == 1
    with pytest.raises(FileExistsError):
        Vault.create(str(tmp_path), make_df(spark, ENTRIES_SCHEMA, []))


VAULT_FILES = {
    "a.json": [
        '{"1": ["Ann", "new"], "1": ["Ann", "old"],',
        '"Bob": 123456789012345678901234567890123456789012}',
    ],
    "b.json": [
        '{"2": ["Ann", null], "Cy \\"\\\\ \\ud83d\\ude00": "2", "3": [null, "x"], "4": 1.5, "5": true}'
    ],
    "c.json": ['{"6": {"a": "Ann", "b": "x"}, "7": ["Ann", "x", "y"]}'],
    "cut.json": ['{"8": ["Dee", "dee"]'],
    "glued.json": ['{"9": ["Dee", "dee"]}{}'],
    "empty.json": [],
    "none.json": ["{}"],
}
EXPECTED_VAULT_ROWS = [
    ("Ann", "1", "old", False),
    ("Ann", "2", None, True),
    ("Bob", "123456789012345678901234567890123456789012", None, True),
    ('Cy "\\ 😀', "2", None, True),
]


def load(spark, source, quarantine):
    return row_multiset(
        import_vault_files(read_vault_files(spark, source), str(quarantine)).drop(
            "file_name"
        )
    )


def test_import_loads_both_member_formats_and_quarantines_invalid_data(spark, tmp_path):
    assert load(
        spark, write_tree(tmp_path / "in", VAULT_FILES), tmp_path / "bad"
    ) == row_multiset(EXPECTED_VAULT_ROWS)
    quarantined_files = sorted(
        row.file_name for row in read_published(spark, str(tmp_path / "bad")).collect()
    )
    assert quarantined_files == ["b.json"] * 3 + ["c.json"] * 2 + [
        "cut.json",
        "empty.json",
        "glued.json",
    ]


def test_vault_file_with_truncated_utf8_is_quarantined(spark, tmp_path):
    (tmp_path / "cut.json").write_bytes('{"1": ["José'.encode()[:-1])
    assert not load(spark, f"{tmp_path}/cut.json", tmp_path / "bad")
    assert read_published(spark, f"{tmp_path}/bad").select("file_name").collect() == [
        ("cut.json",)
    ]


def test_merge_initializes_vault_from_files(spark, tmp_path):
    source = write_tree(tmp_path / "in", VAULT_FILES)
    vault = merge_vault_files(
        spark, source=source, vault=f"{tmp_path}/vault", quarantine=f"{tmp_path}/bad"
    )
    assert row_multiset(vault.current().select("name", "pseudonym")) == row_multiset(
        row[:2] for row in EXPECTED_VAULT_ROWS if row[3]
    )
    assert vault.entries().select("entry_no").distinct().count() == len(
        EXPECTED_VAULT_ROWS
    )


def test_merge_prefers_existing_entries_and_is_idempotent(spark, tmp_path):
    existing = [(-3, "1", "Ann", "stored"), (4, "0", None, None)]
    paths = {"vault": f"{tmp_path}/vault", "quarantine": f"{tmp_path}/bad"}
    Vault.create(paths["vault"], make_df(spark, ENTRIES_SCHEMA, existing))
    source = write_tree(
        tmp_path / "in", {f"_{name}": lines for name, lines in VAULT_FILES.items()}
    )
    with pytest.raises(Stopped), fail_before_publish(paths["vault"]):
        merge_vault_files(spark, source=source, **paths)
    for _ in range(2):
        vault = merge_vault_files(spark, source=source, **paths)
        entries = vault.entries().drop("added_in").collect()
        assert len(entries) == len({entry.entry_no for entry in entries}) == 5 and set(
            existing
        ) < set(entries)
    expected_current = [("Ann", "1"), *(row[:2] for row in EXPECTED_VAULT_ROWS[2:])]
    assert row_multiset(vault.current().select("name", "pseudonym")) == row_multiset(
        expected_current
    )


def test_large_file_is_read_and_parsed_in_chunks(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    members = {
        str(number): [f'Ann  "é, {number % 1000}', None] for number in range(3000)
    }
    text = json.dumps(members, ensure_ascii=False)
    source = write_tree(
        tmp_path / "in", {"whole.json": [text], "cut.json": [text[:-1]]}
    )
    assert (
        read_vault_files(spark, source).agg(F.max(F.length("body"))).first()[0] < 1000
    )
    assert load(spark, source, tmp_path / "bad") == row_multiset(
        (name, pseudonym, None, int(pseudonym) >= 2000)
        for pseudonym, (name, _) in members.items()
    )
    assert {
        row.file_name for row in read_published(spark, f"{tmp_path}/bad").collect()
    } == {"cut.json"}


def test_parallel_parsing_of_large_file_matches_whole_file_parsing(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", "5000")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    values = [
        ['é "}, [ \\', None],
        {"a, b": [1, {"c": "] ,"}, *range(20)]},
        12,
        ", " * 20,
    ]
    text = json.dumps(
        {f"{{ {n},": values[n % 4] for n in range(300)}, ensure_ascii=False
    )
    pad = " " * 30
    # These corruption cases are synthetic.
    malformed = {
        "first": f"{{{pad},{text[1:]}",
        "last": f"{text[:-1]}{pad},{pad}}}",
        "glued": f"{text}, {text}",
    }
    files_df = read_vault_files(
        spark,
        write_tree(
            tmp_path, {n: [body] for n, body in {**malformed, "whole": text}.items()}
        ),
    )
    assert (
        files_df.filter("file_name = 'whole'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )
    expected = parse_vault_files(
        make_df(spark, "file_name string, body string", [("whole", text)])
    ).collect()
    rows = sorted(parse_vault_files(files_df).collect(), key=lambda row: row.place)
    assert len(expected) == 300 and row_multiset(
        row for row in rows if row.file_name == "whole"
    ) == row_multiset(expected)
    for name, body in malformed.items():
        assert (
            "".join(row.content for row in rows if row.file_name == name).strip()
            == body
        )


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ['"a b": 12', ' "c" : [ "d \\" e", null ] ', *'{},,,, \n:"1\xa0']
        ),
        max_size=7,
    )
)
def test_chunked_parsing_matches_json_loads(fragments):
    def try_parse(parse):
        try:
            return tuple(parse())
        except ValueError:
            return None

    text = f"{{{''.join(fragments)}}}"
    chunks = [f"{word} " for word in text.split(" ")]
    assert try_parse(lambda: iter_members(chunks)) == try_parse(
        lambda: json.loads(text, object_pairs_hook=tuple)
    )


def test_update_vault_files_preserves_entries_and_is_idempotent(spark, tmp_path):
    posts_df = records(
        spark, {"user": person("Ann")}, {"user": person("Eve", "eve")}, depth=0
    )
    source = write_tree(tmp_path / "in", VAULT_FILES)
    paths = {"output": f"{tmp_path}/out", "quarantine": f"{tmp_path}/bad"}
    for _ in range(2):
        source = update_vault_files(posts_df, source=source, **paths, key=KEY)
    assert load(spark, source, tmp_path / "bad") == row_multiset(
        [*EXPECTED_VAULT_ROWS, ("Eve", plain.pseudonym("Eve"), "eve", True)]
    )


def test_name_with_many_pseudonyms_is_split_across_files(spark, tmp_path):
    rows = [("Ann", str(number), None, number == 17) for number in range(200)]
    vault_df = make_df(
        spark,
        "name string, pseudonym string, screen_name string, is_current boolean",
        rows,
    )
    output_dir = write_vault_files(vault_df, f"{tmp_path}/out", members_per_file=40)
    assert (
        max(
            len(json.loads(file.read_text()))
            for file in Path(output_dir).rglob("part-*")
        )
        < 80
    )
    assert load(spark, output_dir, tmp_path / "bad") == row_multiset(rows)
