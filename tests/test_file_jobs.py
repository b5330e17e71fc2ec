"""Tests for the NDJSON file jobs. The posts are synthetic, and some lines are intentionally malformed."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import StructType

from postveil import cli
from postveil.sources.ndjson import DEFAULT_FILE_PATTERNS
from postveil.sources.vault_store import Vault
from tests import plain
from tests.builders import (
    ENTRIES_SCHEMA,
    KEY,
    make_df,
    make_mentions,
    person,
    read_published_json,
    write_tree,
)

INNERMOST_POST = {
    "text": 'in "Paris"\n',
    "user": person("Cy"),
    "extended_entities": make_mentions(person("Dee"), None),
}
RECORDS = [
    {
        "id": 2**62 + 1,
        "text": "s/1 and s/2 for @bob",
        "user": {
            **person("Ann"),
            "contact": {"kept": [1, "1", None, 2.5, 10**25, True]},
        },
        "entities": {
            "urls": [{"url": "s/1", "expanded_url": "York"}],
            **make_mentions(person("Overruled")),
        },
        "extended_entities": {
            "urls": None,
            **make_mentions({"screen_name": "no_name"}, person("Bob")),
        },
        "quoted_status": {
            "quoted_status": {
                "entities": None,
                "retweeted_status": {"quoted_status": INNERMOST_POST},
            }
        },
        "retweeted_status": None,
    },
    {"limit": {"track": 3}},
    {"text": None, "user": None, "retweet_count": "100+"},
]
UNSAFE_RECORD = {"retweeted_status": '{"user": {"name": "Hidden"}}'}
FILES = {
    "a.ndjson": [*RECORDS, "", "{'text': '@x'}", UNSAFE_RECORD],
    "sub/b.jsonl": ["{cut"],
}


@pytest.fixture
def settings(spark, tmp_path, policy):
    Vault.create(
        f"{tmp_path}/vault", make_df(spark, ENTRIES_SCHEMA, [(1, "7", "Ann", "ann")])
    )
    paths = {name: f"{tmp_path}/{name}" for name in ("vault", "output", "quarantine")}
    return {**paths, "key": KEY, "policy": policy}


def test_cli_creates_vault_and_masks_every_occurrence(spark, tmp_path, capsys):
    write_tree(
        tmp_path,
        {
            "posts.ndjson": [{"text": "today, todays", "user": person("Ann")}],
            "key": [KEY],
        },
    )
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("vault", "output", "quarantine")
    ]
    args = [f"{tmp_path}/posts.ndjson", *path_args, f"--key-file={tmp_path}/key"]
    with pytest.raises(SystemExit):
        cli.main(args)
    assert "needs --gazetteer" in capsys.readouterr().err
    cli.main([*args, "--mask", "DATE_TIME"])
    [record] = read_published_json(spark, tmp_path / "output")
    assert (record["text"], record["user"]["name"]) == (
        "<DATE_TIME>, <DATE_TIME>s",
        plain.pseudonym("Ann"),
    )
    assert "posts.ndjson" in capsys.readouterr().out


@pytest.fixture
def command(tmp_path):
    """Return a function that writes files to a new input directory and runs the CLI on it."""
    write_tree(tmp_path, {"key": [KEY]})
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("vault", "output", "quarantine")
    ]

    def run_cli(dir_name, files, *options):
        input_dir = write_tree(tmp_path / dir_name, files)
        cli.main(
            [
                input_dir,
                *path_args,
                f"--key-file={tmp_path}/key",
                *options,
                "--mask",
                "PHONE_NUMBER",
            ]
        )

    return run_cli


def test_cli_supports_custom_fields_full_registry_and_plain_output(
    spark, tmp_path, command
):
    def make_post(text, name):
        quoted_post = {
            "extended_tweet": {"full_text": text},
            "user": {**person(name, name), "note": 5},
            "text": "as it is",
        }
        return {
            "new_full_entities": {},
            "quoted_status": {"extended_tweet": "none", "quoted_status": quoted_post},
        }

    import_dir = write_tree(tmp_path / "handed-over", {"vault.json": ['{"Ann": 7}']})
    options = [
        "--field=extended_tweet.full_text",
        "--field=user.note",
        "--registry=full",
        "--plain",
    ]
    for run_index, text in enumerate(["earlier", "ring +44 20 7946 0958"]):
        command(
            f"in-{run_index}",
            {"a": [make_post(text, "Ann")]},
            *options,
            f"--import-vault={import_dir}",
        )

    def read_output(pattern):
        return [
            json.loads(line)
            for file in tmp_path.glob(pattern)
            for line in file.read_text().splitlines()
        ]

    assert (
        read_output("output/**/part-*")
        == read_output("output/part-*")
        == [make_post("ring <PHONE_NUMBER>", "7")]
    )
    assert read_output("output.earlier/*/part-*") == [make_post("earlier", "7")]


def test_plain_output_rejects_directory_with_unrelated_files(spark, tmp_path, command):
    write_tree(tmp_path / "output", {"notes.txt": ["mine"]})
    with pytest.raises(ValueError, match="notes.txt"):
        command("in", {"a": [{}]}, "--plain")
    assert not (tmp_path / "vault").exists()


def test_dry_run_lists_every_file(spark, command, capsys):
    command("in", {f"{index:03d}": [{}] for index in range(101)}, "--dry-run")
    file_names = [
        line.partition("\t")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert file_names == ["file_name", *(f"{index:03d}" for index in range(101))]
