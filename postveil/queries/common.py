"""Shared query parameters, input loaders and helpers for flattening nested results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postveil.functions.posts import PostSlot
from postveil.functions.recognizers import MASKED_TYPES
from postveil.layout import SEQ, TEXT
from postveil.operators.detection import Finder, built_in_finders
from postveil.operators.redaction import Mode, Policy
from postveil.operators.vault import get_current_entries
from postveil.sources.ndjson import write_schema
from postveil.sources.tables import load_table
from postveil.sources.vault_store import Vault

# These keys are public so that results can be compared. Production jobs pass their own secret key.
EXAMPLE_KEY = "test-key"
NEXT_EXAMPLE_KEY = "next-key"

SECOND_DELIVERY_START = "2024-03-08 00:00:00"


def load_finders(
    spark: SparkSession, data_dir: str, entity_types: Iterable[str] = MASKED_TYPES
) -> list[Finder]:
    """Return the built-in detectors, using place names from the ``gazetteer`` table."""
    return built_in_finders(load_table(spark, data_dir, "gazetteer"), entity_types)


def load_policy(spark: SparkSession, data_dir: str, mode: Mode = Mode.SPANS) -> Policy:
    """Return the default policy, which masks six PII entity types and cleans URLs."""
    return Policy(load_finders(spark, data_dir), mode)


def load_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current entry for each name in ``vault_entries``."""
    return get_current_entries(load_table(spark, data_dir, "vault_entries"))


def init_vault(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Create a vault in ``folder``, seeded from ``vault_entries``, and return its path."""
    return Vault.create(
        f"{folder}/vault", load_table(spark, data_dir, "vault_entries")
    ).table.path


def declared_schema(spark: SparkSession, data_dir: str) -> StructType:
    """Return the schema of ``posts`` without the ingestion metadata columns."""
    return load_table(spark, data_dir, "posts").drop(SEQ, "received_at").schema


def write_declared_schema(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write ``declared_schema`` to a file in ``folder`` and return its path."""
    path = f"{folder}/schema.json"
    write_schema(spark, declared_schema(spark, data_dir), path)
    return path


def split_deliveries(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into those received before ``SECOND_DELIVERY_START`` and those received at or after it."""
    is_first_delivery = F.col("received_at") < F.lit(SECOND_DELIVERY_START).cast(
        "timestamp_ntz"
    )
    return posts.filter(is_first_delivery), posts.filter(~is_first_delivery)


def join_with_commas(values: Column) -> Column:
    """Join the non-null values with commas. Return an empty string if there are none or the array is null."""
    return F.concat_ws(",", values)


def text_and_names(post: PostSlot) -> dict[str, Column]:
    """Return columns for a post's text, author name and mentioned names."""
    return {
        TEXT: post.get(TEXT),
        "author": post.get("user.name"),
        "mentions": join_with_commas(post.mentions()["name"]),
    }


def top_post_view(records: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, followed by the top-level post's id, text and author name."""
    return records.select(*leading_cols, "id", TEXT, F.col("user.name").alias("author"))
