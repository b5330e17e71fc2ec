"""Small-file I/O and directory listings on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Non-data files written by Spark, Hadoop and versioned tables: markers, checksums and incomplete writes.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_versions|_spark_metadata|_metadata|_common_metadata|_(started|committed)_\d+"
    r"|\..*\.crc|\.spark-staging-.*|.*\._COPYING_"
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem API using the session's configuration. For metadata, not bulk data."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def qualified(self, path: str) -> str:
        """Return ``path`` fully qualified, with its scheme and no relative components."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def depth(self, path: str) -> int:
        """Return the depth of ``path`` below the file system root."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).depth()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file."""
        fs, hadoop_path = self._open(path)
        return fs.isFile(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """List the names directly under ``directory``, or return an empty list if it does not exist."""
        fs, hadoop_path = self._open(directory)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def matches(self, directory: str, pattern: str) -> Iterator[str]:
        """Return the names in ``directory`` that match the glob ``pattern``, in descending order."""
        fs, hadoop_path = self._open(f"{escape_glob(directory)}/{pattern}")
        return (
            status.getPath().getName()
            for status in reversed(fs.globStatus(hadoop_path) or ())
        )

    def size(self, path: str) -> int:
        """Return the total size of ``path`` in bytes, including subdirectories."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def hidden_files(
        self, source: str, patterns: Sequence[str] = ()
    ) -> Iterator[tuple[str, int]]:
        """Yield the URI and size of each data file in a directory tree or glob that Spark's readers would skip.

        If ``patterns`` is given, the file name must match one. Other file names are not fetched from the JVM.
        """
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")
        hidden_filter = glob_filter("[_.]*")
        name_filter = glob_filter("{" + ",".join(patterns or ["*"]) + "}")
        fs, level_glob = self._open(source)

        def walk_files(status: JavaObject) -> Iterator[tuple[str, int]]:
            path = status.getPath()
            if _MARKER_FILE_PATTERN.fullmatch(path.getName()):
                return
            if status.isDirectory():
                for child in fs.listStatus(path):
                    yield from walk_files(child)
            elif name_filter.accept(path):
                yield path.toUri().toASCIIString(), status.getLen()

        visited_dirs, is_root = (), True
        while fs.globStatus(level_glob):
            for status in fs.globStatus(level_glob, hidden_filter) or ():
                path, name = status.getPath().toString(), status.getPath().getName()
                is_scanned = status.isDirectory() and (
                    is_root or name.startswith(("_metadata", "_common_metadata"))
                )
                if not (
                    is_scanned
                    or (name[0] == "_" and "=" in name)
                    or path.startswith(visited_dirs)
                ):
                    visited_dirs += (f"{path}/",) * status.isDirectory()
                    yield from walk_files(status)
            level_glob = self._path(level_glob, "*")
            is_root = False

    def inputs(self, df: DataFrame) -> DataFrame:
        """Return the ``uri`` of each input file of ``df``, built from Spark's file index without leaving the JVM."""
        uris = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(df._jdf.inputFiles())
            .toSeq()
        )
        string_encoder = getattr(self._jvm, "org.apache.spark.sql.Encoders").STRING()
        uri_dataset = df.sparkSession._jsparkSession.createDataset(uris, string_encoder)
        return DataFrame(uri_dataset.toDF(), df.sparkSession).toDF("uri")

    def count_inputs(self, df: DataFrame) -> int:
        """Count the input files of ``df`` without fetching each name from the JVM as ``inputFiles`` does."""
        return len(df._jdf.inputFiles())

    def input_bytes(self, df: DataFrame) -> int:
        """Return the total size in bytes of the input files of ``df``. Makes one file system call per file."""
        parse_uri = getattr(self._jvm, "java.net.URI")
        resolved_paths = (self._open(parse_uri(uri)) for uri in df.inputFiles())
        return sum(
            fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically, or raise ``FileExistsError`` if it already exists."""
        fs, hadoop_path = self._open(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise FileExistsError(path)

    def make_folder(self, path: str) -> None:
        """Create a directory at ``path`` if it does not exist."""
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. ``new_path`` must not exist."""
        (fs, source), target = self._open(path), self._path(new_path)
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"{path} cannot be renamed to {new_path}")

    def _open(self, path: str | JavaObject) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
