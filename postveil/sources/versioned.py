"""Versioned tables with atomic commits.

Spark writes each change to a new directory. The change is then committed by a small version file
that lists the directories in the table. Readers therefore never see a partial write, a job can
replace the table that it is reading, and no file is ever overwritten or deleted::

    <path>/_versions/00000002.json
    <path>/data/write_id=<random>/part-00000-...
"""

from __future__ import annotations

import itertools
import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postveil.functions.sql import identifier
from postveil.sources.filesystem import HadoopFileSystem, escape_glob

WRITE_ID = "write_id"
WRITES_PER_MERGE = 8

# Later version files are grouped into subdirectories of this size, so finding the latest avoids a full listing.
_VERSIONS_PER_FOLDER = 1000
_FILE_BYTES = 128 << 20

# By default Spark truncates JSON timestamps to milliseconds.
FORMAT_OPTIONS = {
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
}


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch of a stream. A table commits each batch only once, even if it is replayed."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """The contents of a version file. Version 0 represents a table with no commits."""

    number: int = 0
    writes: list[str] = field(default_factory=list)
    sizes: dict[str, int] = field(default_factory=dict)
    file_format: str = "parquet"
    schema: dict[str, Any] | None = None
    partition_by: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table snapshot, pinned to the latest version when opened and advanced only by its own commits.

    Designed for a single writer. A commit raises ``FileExistsError`` if another writer committed first.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self.version = self._newest_version()

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version.number > 0

    def folders(self) -> list[str]:
        """Return the data directories of this version, for external readers."""
        return [self._folder(write_id) for write_id in self.version.writes]

    def unused_folders(self) -> list[str]:
        """Return the directories of replaced or uncommitted writes, for the table owner to clean up."""
        all_dirs = (
            f"{self.path}/data/{name}"
            for name in self._files.matches(f"{self.path}/data", f"{WRITE_ID}=*")
        )
        return sorted(set(all_dirs) - set(self.folders()))

    def has_batch(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self.version.batches.get(batch.stream, -1) >= batch.number

    def read(self, with_write_id: bool = False) -> DataFrame:
        """Read this version, optionally including the ``write_id`` that added each row."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(self.version.schema).add(WRITE_ID, "string")
        df = self._load(schema)
        if self.version.partition_by and not self._files.count_inputs(df):
            # Without partition directories, Spark cannot distinguish partition columns from data columns.
            nulls = {
                name: F.lit(None).cast(schema[name].dataType)
                for name in (*self.version.partition_by, WRITE_ID)
            }
            df = self._load(
                StructType([column for column in schema if column.name not in nulls])
            ).withColumns(nulls)
        return df.select(
            *[
                identifier(name)
                for name in schema.names
                if with_write_id or name != WRITE_ID
            ]
        )

    def read_or(self, template_df: DataFrame) -> DataFrame:
        """Read this version or, if there is none, return an empty DataFrame with the schema of ``template_df``."""
        return self.read() if self.exists else template_df.limit(0)

    def replace(self, df: DataFrame, **options: Any) -> VersionedTable:
        """Replace the contents of the table with ``df``. Options are passed to ``append``."""
        return self.append(df, dropping=set(self.version.writes), **options)

    def append(
        self,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        split_by: str | None = None,
        dropping: Collection[str] = (),
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> VersionedTable:
        """Append ``df`` in a new version. Its schema, format and partitioning must match the existing data.

        Args:
            file_format: A Spark file format, such as ``parquet``, ``json`` or ``text``.
            partition_by: Partition columns, with one directory per value.
            split_by: A column that splits the rows into one write per value. The column is not stored.
            dropping: IDs of earlier writes to remove in the same commit.
            batch: The micro-batch that the rows belong to. Replaying a committed batch is a no-op.
            notes: Metadata to commit with the rows. It carries over to later versions.
        """
        if batch is not None and self.has_batch(batch):
            return self
        previous = self.version
        retained = [
            write_id for write_id in previous.writes if write_id not in dropping
        ]
        schema = (df.drop(split_by) if split_by else df).schema
        if retained:
            expected = (
                StructType.fromJson(previous.schema).simpleString(),
                previous.file_format,
                previous.partition_by,
            )
            if (
                actual := (schema.simpleString(), file_format, list(partition_by))
            ) != expected:
                raise ValueError(
                    f"{self.path} holds {expected} and cannot take {actual}"
                )
        added = self._write(df, file_format, partition_by, split_by)
        version = Version(
            number=previous.number + 1,
            writes=retained + added,
            sizes={
                w: previous.sizes.get(w) or self._files.size(self._folder(w))
                for w in retained + added
            },
            file_format=file_format,
            schema=schema.jsonValue(),
            partition_by=list(partition_by),
            batches={
                **previous.batches,
                **({batch.stream: batch.number} if batch else {}),
            },
            notes={**previous.notes, **(notes or {})},
        )
        range_start = version.number - version.number % _VERSIONS_PER_FOLDER
        folder = f"{self.path}/_versions" + (
            f"/from-{range_start:08d}" if range_start else ""
        )
        self._files.create_text(
            f"{folder}/{version.number:08d}.json", json.dumps(asdict(version))
        )
        self.version = version
        return self

    def compact(
        self,
        *sort_cols: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        below_bytes: int = 1 << 40,
    ) -> VersionedTable:
        """Run size-tiered compaction, merging each tier with at least ``WRITES_PER_MERGE`` writes into one.

        When run after every append, both the number of writes and the write amplification grow
        only logarithmically with the number of appends.

        Args:
            sort_cols: Columns to range-partition and sort the merged files by, to enable data skipping.
            fold: Aggregates the merged rows into a smaller, equivalent set.
            below_bytes: Only writes smaller than this are compacted.
        """
        tiers = defaultdict(dict)
        for write_id, size in self.version.sizes.items():
            if size < below_bytes:
                tiers[int(math.log(max(size >> 20, 1), WRITES_PER_MERGE))][
                    write_id
                ] = size
        for tier in (tier for tier in tiers.values() if len(tier) >= WRITES_PER_MERGE):
            df = (
                self.read(with_write_id=True)
                .filter(F.col(WRITE_ID).isin(*tier))
                .drop(WRITE_ID)
            )
            df = fold(df) if fold else df
            n_files = sum(tier.values()) // _FILE_BYTES + 1
            if sort_cols:
                df = df.repartitionByRange(n_files, *sort_cols).sortWithinPartitions(
                    *sort_cols
                )
            layout = {
                "file_format": self.version.file_format,
                "partition_by": self.version.partition_by,
            }
            self.append(df.coalesce(n_files), dropping=tier, **layout)
        return self

    def _newest_version(self) -> Version:
        root = f"{self.path}/_versions"
        for folder in itertools.chain(
            (f"{root}/{name}" for name in self._files.matches(root, "from-*")), [root]
        ):
            if latest_file := next(self._files.matches(folder, "*.json"), None):
                return Version(
                    **json.loads(self._files.read_text(f"{folder}/{latest_file}"))
                )
        return Version()

    def _write(
        self,
        df: DataFrame,
        file_format: str,
        partition_by: Sequence[str],
        split_by: str | None,
    ) -> list[str]:
        base_id = uuid.uuid4().hex
        options = FORMAT_OPTIONS.get(file_format, {})
        data_dir = f"{self.path}/data"
        if split_by:
            write_id = F.concat(F.lit(f"{base_id}-"), F.hex(F.xxhash64(split_by)))
            tagged_df = df.withColumn(WRITE_ID, write_id).drop(split_by)
            tagged_df.write.save(
                data_dir, file_format, "append", [WRITE_ID, *partition_by], **options
            )
            if folders := sorted(
                self._files.matches(data_dir, f"{WRITE_ID}={base_id}-*")
            ):
                return [folder.removeprefix(f"{WRITE_ID}=") for folder in folders]
            df = df.drop(split_by).limit(0)
        df.write.save(
            self._folder(base_id),
            file_format,
            partitionBy=list(partition_by),
            **options,
        )
        return [base_id]

    def _load(self, schema: StructType) -> DataFrame:
        options = {
            "basePath": f"{self.path}/data",
            **FORMAT_OPTIONS.get(self.version.file_format, {}),
        }
        folders = [escape_glob(folder) for folder in self.folders()]
        return self.spark.read.load(
            folders, self.version.file_format, schema, **options
        )

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/data/{WRITE_ID}={write_id}"


def publish(df: DataFrame, path: str, **options: Any) -> VersionedTable:
    """Publish ``df`` as a new version of the table at ``path``, replacing its contents."""
    return VersionedTable(df.sparkSession, path).replace(df, **options)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``."""
    return VersionedTable(spark, path).read()


def require_disjoint_paths(
    spark: SparkSession, output: str, *sensitive_paths: str
) -> None:
    """Reject plaintext data paths that would be exposed under ``output`` or overwrite each other."""
    fs = HadoopFileSystem(spark)
    public_path, *private_paths = (
        fs.qualified(path).rstrip("/") + "/" for path in (output, *sensitive_paths)
    )
    for path in private_paths:
        if path.startswith(public_path):
            raise ValueError(f"{path} holds clear data and must lie outside {output}")
        if private_paths.count(path) > 1:
            raise ValueError(f"{path} cannot hold two tables")
