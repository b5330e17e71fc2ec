"""Command-line interface for de-identifying newline-delimited posts from a file, directory tree or glob."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postveil.functions.recognizers import MASKED_TYPES
from postveil.functions.registry import REGISTRY_TYPES
from postveil.layout import TEXT
from postveil.learning.tagger import EntityTagger
from postveil.operators.custom_recognizers import load_recognizers
from postveil.operators.detection import built_in_finders
from postveil.operators.redaction import Mode, Policy, with_full_registry
from postveil.plans.file_jobs import deidentify_declared_files, deidentify_files
from postveil.plans.vault_jobs import export_vault_files, merge_vault_files
from postveil.session import build_session
from postveil.sources.filesystem import HadoopFileSystem
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import VersionedTable, require_disjoint_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the de-identification job and print a summary."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    job_kwargs = {
        "vault": args.vault,
        "output": args.output,
        "quarantine": args.quarantine,
        "key": HadoopFileSystem(spark).read_text(args.key_file).strip(),
        "policy": _build_policy(spark, args),
        "fields": args.field or [TEXT],
        "patterns": args.pattern,
        "plain": args.plain,
    }
    if args.export_vault:
        require_disjoint_paths(spark, args.output, args.export_vault)
    if args.import_vault:
        require_disjoint_paths(spark, args.output, args.vault, args.quarantine)
        vault_quarantine_dir = f"{args.quarantine}/vault-files"
        merge_vault_files(
            spark,
            source=args.import_vault,
            vault=args.vault,
            quarantine=vault_quarantine_dir,
        )
    if args.schema:
        record_count = deidentify_declared_files(
            spark, args.source, schema_file=args.schema, **job_kwargs
        )
        print(f"{record_count} records written")
    else:
        report_df = deidentify_files(
            spark,
            args.source,
            per_file=args.per_file,
            dry_run=args.dry_run,
            **job_kwargs,
        )
        _print_rows(report_df.orderBy("file_name"))
    if not args.dry_run:
        print(
            "records:",
            *(
                [args.output]
                if args.plain
                else VersionedTable(spark, args.output).folders()
            ),
        )
    if args.export_vault:
        print(
            "vault files:",
            export_vault_files(Vault(spark, args.vault).entries(), args.export_vault),
        )


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _build_policy(spark: SparkSession, args: argparse.Namespace) -> Policy:
    gazetteer_df = spark.read.parquet(args.gazetteer) if args.gazetteer else None
    finders = built_in_finders(
        gazetteer_df, [name for name in args.mask if name in MASKED_TYPES]
    )
    if args.recognizers:
        finders += load_recognizers(spark.read.parquet(args.recognizers)).usable
    if args.model:
        finders.append(EntityTagger.load(spark, args.model))
    policy = Policy(finders, Mode(args.mode))
    return with_full_registry(policy, args.mask) if args.registry == "full" else policy


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="postveil",
        description="Remove personal data from newline-delimited posts.",
    )
    add = parser.add_argument
    add("source", help="a file, a folder tree or a glob")
    add("--output", required=True, help="where the de-identified records are published")
    add(
        "--vault",
        required=True,
        help="the secret table of pseudonyms; it is started if it does not exist",
    )
    add("--quarantine", required=True, help="where refused lines are kept, in clear")
    add("--key-file", required=True, help="a file that holds the secret pseudonym key")
    add(
        "--import-vault",
        metavar="JSON",
        help="first add this JSON vault file, or folder of them, to the vault",
    )
    add(
        "--export-vault",
        metavar="FOLDER",
        help="afterwards, write the whole vault as JSON files",
    )
    add("--gazetteer", help="a Parquet table with a column 'name' of places")
    add("--recognizers", help="a Parquet table of further patterns to mask")
    add("--model", help="a saved tagger, whose findings are masked too")
    add(
        "--field",
        action="append",
        help=f"mask this dotted field of every post instead of {TEXT}; may be repeated",
    )
    add(
        "--registry",
        choices=["basic", "full"],
        default="basic",
        help="full: also foreign phone numbers, bare domains",
    )
    extra_types = [
        name for name in REGISTRY_TYPES if name not in (*MASKED_TYPES, "URL")
    ]
    mask_help = f"default: {' '.join(MASKED_TYPES)}; the full registry also has {' '.join(extra_types)}"
    add(
        "--mask",
        nargs="+",
        choices=[*MASKED_TYPES, *extra_types],
        default=MASKED_TYPES,
        metavar="TYPE",
        help=mask_help,
    )
    add(
        "--mode",
        choices=[mode.value for mode in Mode],
        default=Mode.LITERAL.value,
        help="default: %(default)s",
    )
    add("--schema", help="a JSON schema file; undeclared fields are then dropped")
    add(
        "--pattern",
        action="append",
        default=[],
        help="read only files with such a name; may be repeated",
    )
    add(
        "--per-file",
        action="store_true",
        help="give each input file its own output, in input order",
    )
    add(
        "--plain",
        action="store_true",
        help="put the records directly into OUTPUT, earlier ones into OUTPUT.earlier",
    )
    add(
        "--dry-run",
        action="store_true",
        help="write nothing and report what would change",
    )
    args = parser.parse_args(argv)
    if args.schema and (args.per_file or args.dry_run):
        parser.error("--per-file and --dry-run work without --schema only")
    if args.dry_run and (args.import_vault or args.export_vault):
        parser.error("a dry run writes no vault")
    if args.registry != "full" and set(args.mask) & set(extra_types):
        parser.error("some of these types need --registry full")
    if "LOCATION" in args.mask and not args.gazetteer:
        parser.error(
            "masking LOCATION needs --gazetteer; to go without, list the other types with --mask"
        )
    return args
