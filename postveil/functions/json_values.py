"""Expressions for schemaless JSON stored in variant columns."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from postveil.functions.arrays import flatten_tree_sql
from postveil.functions.sql import let_expr, identifier, literal, let_sql

OBJECT = "map<string,variant>"

# The number of opening brackets is an upper bound on the nesting depth of the variant ``record``.
MAX_DEPTH_SQL = "length(regexp_replace(to_json(record), '[^{\\\\[]+', ''))"
_TYPICAL_DEPTH = 6

_UNICODE_ESCAPE = r"\u"
_LONE_SURROGATE_PATTERN = r"\\u(?i:d[89ab]..(?!\\ud[c-f])|(?<!\\ud[89ab]..\\u)d[c-f])"


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant if it is one strict JSON object with no leading characters or duplicate keys.

    Spark's parser stops after the first value and would accept two concatenated records, so the
    text's hash is appended as a sentinel that must be parsed next. Lone surrogates are also
    rejected: they would be stored as ``?``, which could create duplicate keys after parsing.
    """
    return let_expr(
        text=text,
        is_torn=f"contains(text, {literal(_UNICODE_ESCAPE)}) AND text RLIKE {literal(_LONE_SURROGATE_PATTERN)}",
        pair="""
            if(startswith(text, '{') AND NOT is_torn,
               try_parse_json(concat('[', text, ',', xxhash64(text), ']')), NULL)""",
        result="if(try_variant_get(pair, '$[1]', 'bigint') = xxhash64(text), variant_get(pair, '$[0]'), NULL)",
    )


def json_type_of(value: Column) -> Column:
    """Return ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``; SQL NULL if absent."""
    return let_expr(
        type=F.substring_index(F.schema_of_variant(value), "<", 1),
        result="""
            CASE type WHEN 'VOID' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                      WHEN 'STRING' THEN 'string' WHEN 'ARRAY' THEN 'array'
                      WHEN 'OBJECT' THEN 'object' ELSE nvl2(type, 'number', NULL) END""",
    )


def as_string(value: Column) -> Column:
    """Return the value if it is a string, else null. A plain cast would also stringify other types."""
    return value.try_cast("binary").cast("string")


def as_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit integer, else null. A plain cast would also accept decimals and strings."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def conform_to_schema(record: Column, schema: StructType) -> Column:
    """Cast the record to ``schema``, nulling only the values with a mismatched type.

    Neither of Spark's readers does this: a variant cast accepts a quoted number as a number, and
    ``from_json`` drops an entire array if one element mismatches. So one cast validates the nesting
    and the strings, and every other value is converted individually.
    """
    relaxed_schema = _map_leaf_types(
        schema,
        lambda leaf: BinaryType() if isinstance(leaf, StringType) else VariantType(),
    )
    return let_expr(
        shaped=record.try_cast(relaxed_schema),
        result=_cast_leaves_sql("shaped", schema),
    )


def matches_schema_sql(value: str, data_type: DataType) -> str:
    """Build a SQL predicate that checks a variant against ``data_type``. Nulls, missing values and extra keys pass."""
    is_null = f"{value} IS NULL OR is_variant_null({value})"
    if isinstance(data_type, ArrayType):
        elements_match = f"forall(try_cast({value} AS array<variant>), e -> {matches_schema_sql('e', data_type.elementType)})"
        return f"({is_null} OR coalesce({elements_match}, false))"
    if isinstance(data_type, StructType):
        fields_ddl = ", ".join(
            f"{identifier(name)}: variant" for name in data_type.names
        )
        checks = [
            matches_schema_sql(f"o.{identifier(field.name)}", field.dataType)
            for field in data_type
        ]
        fields_match = " AND ".join(["o IS NOT NULL", *checks])
        return f"({is_null} OR exists(array(try_cast({value} AS struct<{fields_ddl}>)), o -> {fields_match}))"
    return f"coalesce(schema_of_variant({value}) IN ('VOID', '{data_type.simpleString().upper()}'), true)"


def string_values(record: Column) -> Column:
    """Return every string in a record as (field, value), where field is the dotted key path."""
    children_sql = f"""
        coalesce(
            transform(map_entries(try_cast(node.value AS {OBJECT})), member -> struct(
                concat_ws('.', node.field, member.key) AS field, member.value AS value)),
            transform(try_cast(node.value AS array<variant>), element -> struct(
                node.field AS field, element AS value)),
            array())"""
    node_type = "struct<field:string,value:variant>"
    return let_expr(
        record=record,
        nodes=flatten_tree_sql(
            "struct(NULL, record)",
            node_type,
            children_sql,
            _TYPICAL_DEPTH,
            MAX_DEPTH_SQL,
        ),
        result="""
            filter(
                transform(nodes, node -> struct(
                    node.field AS field, string(try_cast(node.value AS binary)) AS value)),
                node -> node.value IS NOT NULL)""",
    )


def undeclared_fields(record: Column, schema: StructType) -> Column:
    """Return the distinct dotted paths of record fields that are not in ``schema``.

    Objects and arrays are traversed only if they match their declared type.
    """
    children_sql = f"""
        coalesce(CASE
            WHEN places[node.place].members IS NOT NULL THEN
                transform(map_entries(try_cast(node.value AS {OBJECT})), member -> struct(
                    concat_ws('.', node.field, member.key) AS field,
                    places[node.place].members[member.key] AS place,
                    member.value AS value))
            WHEN places[node.place].element IS NOT NULL THEN
                transform(try_cast(node.value AS array<variant>), element -> struct(
                    node.field AS field, places[node.place].element AS place, element AS value))
            END, array())"""
    node_type = "struct<field:string,place:int,value:variant>"
    schema_nodes_json = json.dumps(_flatten_schema(schema))
    return let_expr(
        record=record,
        places=F.from_json(
            F.lit(schema_nodes_json),
            "array<struct<members:map<string,int>,element:int>>",
        ),
        nodes=flatten_tree_sql(
            "struct(NULL, 0, record)",
            node_type,
            children_sql,
            _TYPICAL_DEPTH,
            MAX_DEPTH_SQL,
        ),
        result="array_distinct(filter(nodes, node -> node.place IS NULL).field)",
    )


def _cast_leaves_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts each leaf of a relaxed-schema value to its declared type, or null on a type mismatch."""
    match data_type:
        case StructType():
            names = [identifier(name) for name in data_type.names]
            field_exprs = (
                f"{_cast_leaves_sql(f'o.{name}', field.dataType)} AS {name}"
                for name, field in zip(names, data_type)
            )
            return let_sql(
                o=value, result=f"if(o IS NULL, NULL, struct({', '.join(field_exprs)}))"
            )
        case ArrayType():
            return f"transform({value}, e -> {_cast_leaves_sql('e', data_type.elementType)})"
        case MapType():
            return f"transform_values({value}, (k, e) -> {_cast_leaves_sql('e', data_type.valueType)})"
        case StringType():
            return f"string({value})"
        case VariantType():
            return value
        case IntegralType():
            allowed_types = "'BIGINT'"
        case NumericType():
            allowed_types = "'BIGINT', 'DECIMAL', 'DOUBLE'"
        case BooleanType():
            allowed_types = "'BOOLEAN'"
        case _:
            allowed_types = "'STRING'"
    actual_type = f"substring_index(schema_of_variant({value}), '(', 1)"
    return f"if({actual_type} IN ({allowed_types}), try_cast({value} AS {data_type.simpleString()}), NULL)"


def _map_leaf_types(
    data_type: DataType, map_leaf: Callable[[DataType], DataType]
) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _map_leaf_types(field.dataType, map_leaf))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_map_leaf_types(data_type.elementType, map_leaf))
    if isinstance(data_type, MapType):
        return MapType(StringType(), _map_leaf_types(data_type.valueType, map_leaf))
    return map_leaf(data_type)


def _flatten_schema(schema: StructType) -> list[dict]:
    """Flatten the schema into a list of nodes, root first, that reference their children by index."""
    nodes: list[dict] = []

    def add_node(data_type: DataType) -> int:
        index, node = len(nodes), {}
        nodes.append(node)
        if isinstance(data_type, StructType):
            node["members"] = {
                field.name: add_node(field.dataType) for field in data_type
            }
        elif isinstance(data_type, ArrayType):
            node["element"] = add_node(data_type.elementType)
        return index

    add_node(schema)
    return nodes
