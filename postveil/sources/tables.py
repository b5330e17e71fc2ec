"""Reader for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def load_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, limited to the fields in ``schema`` if given."""
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", schema)
