"""Vault storage backed by a versioned table, with one version per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.operators.joins import lookup_join
from postveil.operators.ordering import unique_row_ids
from postveil.operators.vault import (
    build_entries,
    get_current_entries,
    with_stored_pseudonym,
)
from postveil.session import cut_lineage_and_observe, cut_lineage
from postveil.sources.versioned import VersionedTable

ENTRY_TYPES = {
    "entry_no": "bigint",
    "pseudonym": "string",
    "name": "string",
    "screen_name": "string",
    "added_in": "int",
}
OBSERVATIONS = "sightings"


class Vault:
    """A snapshot of the vault at ``path``, taken when it is opened. A vault that was never written is empty.

    In addition to the standard columns, ``added_in`` records the run that added each entry (0 for imports).
    Batch jobs, streams and imports share this format and can write to the same vault, one at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)

    @classmethod
    def create(cls, path: str, entries: DataFrame) -> Vault:
        """Create a vault from ``entries``, or raise ``FileExistsError`` if one already exists at ``path``."""
        vault = cls(entries.sparkSession, path)
        if vault.table.exists:
            raise FileExistsError(f"there is already a vault at {path}")
        return vault.replace(entries.withColumn("added_in", F.lit(0)))

    @property
    def last_run(self) -> int:
        """The number of the latest run that registered names, or 0 if there is none."""
        return self.table.version.notes.get("run", 0)

    def entries(self) -> DataFrame:
        """Return all entries, including superseded ones."""
        if self.table.exists:
            return self.table.read()
        return _cast_entries(
            self.table.spark.range(0).withColumns(
                dict.fromkeys(ENTRY_TYPES, F.lit(None))
            )
        )

    def current(self) -> DataFrame:
        """Return the current entry for each name."""
        return get_current_entries(self.entries())

    def sightings(self) -> VersionedTable:
        """Return the observations table, where streaming jobs record when and how often each name occurred."""
        return VersionedTable(self.table.spark, f"{self.table.path}/{OBSERVATIONS}")

    def unused_folders(self) -> list[str]:
        """List obsolete entry and observation directories for the vault's owner to delete."""
        return self.table.unused_folders() + self.sightings().unused_folders()

    def replace(self, entries: DataFrame) -> Vault:
        """Publish a new version containing only ``entries``."""
        self.table.replace(_cast_entries(entries), notes={"highest_entry_no": None})
        return self

    def register(
        self, identities_df: DataFrame, key: str, run_no: int | None = None
    ) -> DataFrame:
        """Publish a version that appends one entry for each new name in ``identities_df``.

        Returns (name, pseudonym) for the input names whose stored pseudonym differs from the one derived from
        ``key``. The vault is scanned once, and only entries for the input names are passed downstream.

        Stored entries are immutable, so rerunning adds no entries. ``run_no`` defaults to the previous run
        number plus one.
        """
        run_no = self.last_run + 1 if run_no is None else run_no
        max_id = self.table.version.notes.get("highest_entry_no")
        if max_id is None:
            _, max_id = self._entry_numbers()
        is_new = F.isnull("stored")
        entry_no = F.when(is_new, max_id + unique_row_ids(self.table.spark, "name"))
        df = with_stored_pseudonym(
            build_entries(identities_df, key), self.entries()
        ).withColumn("entry_no", entry_no)
        df, metrics = cut_lineage_and_observe(df, highest=F.max("entry_no"))
        notes = {"run": run_no, "highest_entry_no": metrics["highest"] or max_id}
        self.table.append(
            _cast_entries(df.filter(is_new).withColumn("added_in", F.lit(run_no))),
            notes=notes,
        ).compact()
        return df.filter("stored != pseudonym").selectExpr(
            "name", "stored AS pseudonym"
        )

    def import_pairs(self, df: DataFrame) -> Vault:
        """Publish a version that appends the (name, pseudonym, screen_name, is_current) rows whose pair is new.

        Stored entries take precedence: a pair becomes current only if its name had no entry. Other pairs are
        numbered below all stored entries, so data published with their pseudonyms can still be re-identified.
        """
        stored_df, (min_id, max_id) = self.entries(), self._entry_numbers()
        new_df = cut_lineage(
            df.join(
                stored_df.select("name", "pseudonym").distinct(),
                ["name", "pseudonym"],
                "anti",
            )
        )
        known_df = (
            stored_df.select("name").distinct().withColumn("is_known", F.lit(True))
        )
        row_id = unique_row_ids(self.table.spark, "name", "pseudonym")
        entry_no = F.when(
            F.col("is_current") & F.isnull("is_known"), max_id + row_id
        ).otherwise(min_id - row_id)
        inserts_df = lookup_join(new_df, known_df, "name").withColumns(
            {"entry_no": entry_no, "added_in": F.lit(0)}
        )
        self.table.append(
            _cast_entries(inserts_df), notes={"highest_entry_no": None}
        ).compact()
        return self

    def _entry_numbers(self) -> tuple[int, int]:
        """Return the (min, max) range of ``entry_no``, extended to include 0."""
        min_id, max_id = (
            self.entries().agg(F.min("entry_no"), F.max("entry_no")).first()
        )
        return min(min_id or 0, 0), max(max_id or 0, 0)


def _cast_entries(entries: DataFrame) -> DataFrame:
    return entries.select(
        *[F.col(name).cast(data_type) for name, data_type in ENTRY_TYPES.items()]
    )
