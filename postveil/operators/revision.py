"""Batched updates to nested struct fields."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from postveil.functions.posts import FieldPath, column_at
from postveil.functions.sql import identifier


@dataclass(frozen=True)
class Revision:
    """Pending edits to nested fields, batched so that wide records are rebuilt only once.

    Attributes:
        schema: The schema of the records, both before and after the edits.
        rows: The records, plus any helper columns that the edits reference.
        edits: The new value of each changed field, keyed by field path.
    """

    schema: StructType
    rows: DataFrame
    edits: Mapping[FieldPath, Column]

    @classmethod
    def of(cls, records: DataFrame) -> Revision:
        """Create a revision of ``records`` with no edits."""
        return cls(records.schema, records, {})

    def extend(self, df: DataFrame, edits: Mapping[FieldPath, Column]) -> Revision:
        """Return a new revision with ``edits`` added. ``df`` supplies the records and all helper columns."""
        return Revision(self.schema, df, {**self.edits, **edits})

    def apply(self) -> DataFrame:
        """Apply the edits and drop the helper columns. Null structs stay null."""
        return self.rows.withColumns(self._changed_fields(())).select(
            *map(identifier, self.schema.names)
        )

    def _changed_fields(self, parent: FieldPath) -> dict[str, Column]:
        depth = len(parent)
        field_names = dict.fromkeys(
            path[depth] for path in self.edits if path[:depth] == parent
        )
        return {name: self._new_value((*parent, name)) for name in field_names}

    def _new_value(self, path: FieldPath) -> Column:
        if path in self.edits:
            return self.edits[path]
        struct = column_at(path)
        for name, value in self._changed_fields(path).items():
            struct = struct.withField(identifier(name), value)
        return struct
