"""Expressions that read and rewrite the posts nested in typed records.

A schema is finite, so every path at which a post can occur is known before any data is read. These
functions traverse the schema and skip any fields it does not define.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructType

from postveil import layout
from postveil.functions.arrays import empty_array
from postveil.functions.sql import let_expr, identifier, literal
from postveil.functions.urls import LINK, expand_links

IDENTITY = "struct<id:bigint,name:string,screen_name:string>"
IDENTITY_FIELDS = ("id", "name", "screen_name")
LINK_FIELDS = ("url", "expanded_url")

FieldPath = tuple[str, ...]


@dataclass(frozen=True)
class PostSlot:
    """A schema location that can contain a post. Its fields are addressed by dotted paths."""

    steps: FieldPath
    schema: StructType

    @property
    def path(self) -> str:
        """The JSON path: ``$`` for the root post, ``$.retweeted_status`` for its repost, and so on."""
        return ".".join((layout.TOP_PATH, *self.steps))

    def is_present(self) -> Column:
        """Return whether a record has a post in this slot."""
        return F.isnotnull(column_at(self.steps)) if self.steps else F.lit(True)

    def locate(self, field: str) -> FieldPath:
        """Return the path of ``field`` from the record root."""
        return (*self.steps, *field.split("."))

    def type_of(self, field: str) -> DataType | None:
        """Return the type of ``field``, or None if it is not in the schema.

        Raise TypeError if a parent is not a struct, since skipping it would leave its content unmasked.
        """
        data_type: DataType = self.schema
        for name in field.split("."):
            if not isinstance(data_type, StructType):
                raise TypeError(
                    f"{self.path}.{field} lies inside a {data_type.simpleString()}"
                )
            if name not in data_type.names or isinstance(
                data_type[name].dataType, NullType
            ):
                return None
            data_type = data_type[name].dataType
        return data_type

    def has(self, field: str) -> bool:
        """Return whether the schema contains ``field``."""
        return self.type_of(field) is not None

    def get(self, field: str, fallback_type: str = "string") -> Column:
        """Return the value of ``field``, or a null of ``fallback_type`` if it is not in the schema."""
        return (
            column_at(self.locate(field))
            if self.has(field)
            else F.lit(None).cast(fallback_type)
        )

    def sql(self, field: str) -> str:
        """Return the SQL equivalent of ``get``."""
        return identifier(*self.locate(field)) if self.has(field) else "NULL"

    def filled_fields(self) -> Column:
        """Return the names of the post's non-null top-level fields."""
        names_sql = ", ".join(
            f"if({identifier(*self.steps, name)} IS NULL, NULL, {literal(name)})"
            for name in self.schema.names
        )
        return F.expr(f"array_compact(cast(array({names_sql}) AS array<string>))")

    def bag_lists(self, name: str) -> dict[str, StructType]:
        """Map the path of each ``name`` array in the post's entity containers to its element type."""
        element_types = {}
        for container in (*layout.ENTITY_CONTAINERS, layout.MERGED_ENTITY_CONTAINER):
            field = f"{container}.{name}"
            data_type = self.type_of(field)
            if data_type is None:
                continue
            if not (
                isinstance(data_type, ArrayType)
                and isinstance(data_type.elementType, StructType)
            ):
                raise TypeError(f"{self.path}.{field} is no list of structs")
            element_types[field] = data_type.elementType
        return element_types

    def author(self) -> Column:
        """Return the author as (id, name, screen_name), or null."""
        values_sql = ", ".join(
            self.sql(f"{layout.AUTHOR}.{name}") for name in IDENTITY_FIELDS
        )
        author_sql = f"try_cast(struct({values_sql}) AS {IDENTITY})"
        return F.expr(f"if({self.sql(layout.AUTHOR)} IS NOT NULL, {author_sql}, NULL)")

    def mentions(self) -> Column:
        """Return mentions from all entity containers as (id, name, screen_name), including null elements."""
        return self._elements(layout.MENTIONS, IDENTITY_FIELDS, IDENTITY)

    def links(self) -> Column:
        """Return links from all entity containers as (url, expanded_url), including null elements."""
        return self._elements(layout.LINKS, LINK_FIELDS, LINK)

    def expanded_text(self) -> Column:
        """Return the post's text with short links replaced by their expanded URLs."""
        return expand_links(self.get(layout.TEXT), self.links())

    def _elements(
        self, name: str, subfields: tuple[str, ...], target_type: str
    ) -> Column:
        """Concatenate the ``name`` arrays from all entity containers, casting elements to ``target_type``."""
        arrays = []
        for field, element_type in self.bag_lists(name).items():
            array_sql = self.sql(field)
            if element_type.simpleString() != target_type:
                values_sql = ", ".join(
                    f"item.{subfield}" if subfield in element_type.names else "NULL"
                    for subfield in subfields
                )
                cast_sql = f"if(item IS NULL, NULL, try_cast(struct({values_sql}) AS {target_type}))"
                array_sql = f"transform({array_sql}, item -> {cast_sql})"
            arrays.append(f"coalesce({array_sql}, array())")
        return (
            F.expr(f"concat({', '.join(arrays)})")
            if arrays
            else empty_array(target_type)
        )


def root_post_slot(schema: StructType) -> PostSlot:
    """Return the slot of the record's root post."""
    return PostSlot((), schema)


def post_slots(schema: StructType, path: FieldPath = ()) -> list[PostSlot]:
    """Return all slots in depth-first processing order: a post, its repost subtree, then its quote subtree."""
    slot = PostSlot(path, schema)
    slots = [slot]
    for name in layout.EMBEDDED_POST_FIELDS:
        embedded_type = slot.type_of(name)
        if isinstance(embedded_type, StructType):
            slots += post_slots(embedded_type, (*path, name))
        elif embedded_type is not None:
            raise TypeError(
                f"{slot.path}.{name} is a {embedded_type.simpleString()}, not a post"
            )
    return slots


def column_at(path: FieldPath) -> Column:
    """Return the column or nested field at ``path``."""
    return F.col(identifier(*path))


def map_posts(
    schema: StructType, extract_fields: Callable[[PostSlot], Mapping[str, Column]]
) -> Column:
    """Return an array with one struct per post in a record: its path and the output of ``extract_fields``."""

    def build_entry(slot: PostSlot) -> Column:
        columns = [value.alias(name) for name, value in extract_fields(slot).items()]
        return F.when(
            slot.is_present(), F.struct(F.lit(slot.path).alias("path"), *columns)
        )

    return F.array_compact(F.array(*[build_entry(slot) for slot in post_slots(schema)]))


def identities(schema: StructType) -> Column:
    """Return a record's identities as (path, role, user_id, name, screen_name), in processing order."""

    def extract_identities(slot: PostSlot) -> dict[str, Column]:
        return {"people": F.concat(F.array(slot.author()), slot.mentions())}

    return let_expr(
        posts=map_posts(schema, extract_identities),
        result="""
            array_compact(flatten(transform(posts, post ->
                transform(post.people, (person, i) -> if(person IS NULL, NULL, struct(
                    post.path AS path,
                    if(i = 0, 'author', 'mention') AS role,
                    person.id AS user_id,
                    person.name AS name,
                    person.screen_name AS screen_name))))))""",
    )


def event_time_ms() -> Column:
    """Return ``timestamp_ms`` as a bigint, or null unless it consists of 1 to 13 ASCII digits."""
    timestamp = F.col("timestamp_ms")
    return F.when(timestamp.rlike(r"\A[0-9]{1,13}\z"), timestamp.try_cast("bigint"))
