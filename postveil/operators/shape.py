"""Reshaping typed records."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType, StructType

from postveil.functions.posts import (
    FieldPath,
    PostSlot,
    column_at,
    map_posts,
    root_post_slot,
)
from postveil.layout import (
    ENTITY_CONTAINERS,
    EMBEDDED_POST_FIELDS,
    FIELD_GROUPS,
    MERGED_ENTITY_CONTAINER,
    SEQ,
    TEXT,
    TOP_PATH,
)
from postveil.operators.frames import repartition_if_small, unnest


def flatten_posts(
    records: DataFrame,
    select_columns: Callable[[PostSlot], Mapping[str, Column]],
    keep: Iterable[str | Column] = (SEQ,),
) -> DataFrame:
    """Return one row per post in each record, with ``keep``, the post's path and the ``select_columns`` output."""
    return unnest(records, map_posts(records.schema, select_columns), *keep)


def select_top_level_texts(records: DataFrame, *keep: str | Column) -> DataFrame:
    """Select ``seq``, ``keep`` and link-expanded top-level ``text``; repartition small inputs for costly searches."""
    return repartition_if_small(
        records.select(
            SEQ, *keep, root_post_slot(records.schema).expanded_text().alias(TEXT)
        )
    )


def list_links(records: DataFrame) -> DataFrame:
    """Return one (url, expanded_url) row per link in each post."""
    posts = map_posts(records.schema, lambda post: {"links": post.links()})
    return unnest(records, F.array_compact(F.flatten(posts["links"])))


def merge_entity_structs(records: DataFrame) -> DataFrame:
    """Merge the top-level post's two entity structs into one; non-null lists in the later struct take precedence."""
    containers = [
        name for name in reversed(ENTITY_CONTAINERS) if name in records.columns
    ]
    if not containers:
        return records
    first_df, last_df = (
        records.select(F.col(name).alias("bag"))
        for name in (containers[-1], containers[0])
    )
    merged_type = (
        first_df.unionByName(last_df, allowMissingColumns=True).schema["bag"].dataType
    )

    def align_field(container: str, name: str) -> Column:
        source_schema = records.schema[container].dataType
        target_type = merged_type[name].dataType
        if name not in source_schema.names:
            return F.lit(None).cast(target_type)
        if (
            isinstance(target_type, (ArrayType, StructType))
            and source_schema[name].dataType != target_type
        ):
            # A cast matches struct fields by position; a JSON round trip matches them by name.
            return F.from_json(F.to_json(column_at((container, name))), target_type)
        return column_at((container, name))

    fields = [
        F.coalesce(*[align_field(container, name) for container in containers]).alias(
            name
        )
        for name in merged_type.names
    ]
    return records.withColumn(MERGED_ENTITY_CONTAINER, F.struct(*fields)).drop(
        *containers
    )


def fill_nulls(records: DataFrame) -> DataFrame:
    """Fill top-level nulls with an empty string, zero or an empty array, by type. Other types are unchanged."""
    defaults = {StringType: F.lit(""), NumericType: F.lit(0), ArrayType: F.array()}
    filled_columns = {
        column.name: F.coalesce(
            column_at((column.name,)), default.cast(column.dataType)
        )
        for column in records.schema
        for data_type, default in defaults.items()
        if isinstance(column.dataType, data_type)
    }
    return records.withColumns(filled_columns)


def project_groups(records: DataFrame, groups: Collection[str]) -> DataFrame:
    """Keep only the fields of the named ``FIELD_GROUPS``, in both top-level and embedded posts."""
    selected_fields = {field for group in groups for field in FIELD_GROUPS[group]}

    def project_fields(schema: StructType, parent: FieldPath) -> list[Column]:
        columns = []
        for field in (
            candidate for candidate in schema if candidate.name in selected_fields
        ):
            path = (*parent, field.name)
            value = column_at(path)
            if field.name in EMBEDDED_POST_FIELDS:
                value = F.when(
                    F.isnotnull(value), F.struct(*project_fields(field.dataType, path))
                )
            columns.append(value.alias(field.name))
        return columns

    return records.select(*project_fields(records.schema, ()))


def count_non_null_fields(records: DataFrame) -> DataFrame:
    """Count the records with a non-null value, for each post path and direct field of that post."""

    def select_non_null_fields(post: PostSlot) -> dict[str, Column]:
        return {"fields": post.filled_fields()}

    fields_df = flatten_posts(records, select_non_null_fields, keep=()).select(
        "path", F.explode("fields").alias("field")
    )
    return fields_df.groupBy("path", "field").agg(F.count("*").alias("n_filled"))


def deduplicate_posts(records: DataFrame) -> DataFrame:
    """Return one row per post id, with occurrence counts and the text and author of its latest occurrence."""

    def select_post_columns(post: PostSlot) -> dict[str, Column]:
        return {
            "id": post.get("id", "bigint"),
            TEXT: post.get(TEXT),
            "user_id": post.get("user.id", "bigint"),
        }

    is_top_level = F.col("path") == TOP_PATH
    newest_first = F.struct(F.bitwise_not(SEQ), "path")
    posts_df = flatten_posts(records, select_post_columns).filter(F.isnotnull("id"))
    summary_df = posts_df.groupBy("id").agg(
        F.count_if(is_top_level).alias("n_delivered"),
        F.count_if(~is_top_level).alias("n_embedded"),
        F.countDistinct(TEXT).alias("n_texts"),
        F.min(SEQ).alias("first_seq"),
        F.min_by(F.struct(TEXT, "user_id"), newest_first).alias("newest"),
    )
    return summary_df.select("*", "newest.*").drop("newest")
