"""Extract and pseudonymize the authors and mentioned users of typed records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postveil.functions.posts import identities, post_slots
from postveil.functions.pseudonyms import keyed_pseudonym
from postveil.functions.sql import identifier, evaluate_once
from postveil.layout import AUTHOR, MENTIONS, NAME_FIELDS, SEQ
from postveil.operators.frames import unnest
from postveil.operators.joins import attach_lookup
from postveil.operators.revision import Revision

ROLES = ("author", "mention")

# Maps each field that can identify a person to its column in the ``list_identities`` output.
IDENTITY_COLUMN_NAMES = {"id": "user_id", "name": "name", "screen_name": "screen_name"}


def list_identities(records: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Return one row per identity: (seq, pos, path, role, user_id, name, screen_name) and ``keep_cols``.

    ``pos`` is the 0-based index within a record, ordered by author, mentions, identities in the
    repost, then identities in the quote.
    """
    return unnest(records, identities(records.schema), SEQ, *keep_cols, index="pos")


def list_names(records: DataFrame) -> DataFrame:
    """Return (seq, pos, name, screen_name) per identity, as needed by the vault and stored pseudonym lookups."""
    return list_identities(records).select(SEQ, "pos", *NAME_FIELDS)


def last_seen(*fields: str) -> Column:
    """Return an aggregate that selects ``fields``, as a struct, from the latest identity by (seq, pos)."""
    return F.max_by(F.struct(*fields), F.struct(SEQ, "pos"))


def with_pseudonyms(
    records: DataFrame,
    values: Column,
    key: str,
    vault_entries: DataFrame | None,
    output: str,
    people: DataFrame | None = None,
) -> DataFrame:
    """Add the map column ``output``, which maps each of a record's ``values`` to its pseudonym.

    ``vault_entries`` has one row per name with an assigned pseudonym. Only entries that differ from the
    key-derived pseudonym are looked up, and the records are shuffled only if those are too large to
    broadcast. If the values are already exploded, pass ``people`` with one (seq, name) row per value.
    """
    values_col = f"{output}_values"
    with_values = records.withColumn(
        values_col, F.array_distinct(F.array_compact(values))
    )
    if vault_entries is None:
        df = with_values.withColumn(output, F.lit(None).cast("map<string,string>"))
    else:
        overrides = vault_entries.filter(
            F.col("pseudonym") != keyed_pseudonym(F.col("name"), key)
        )
        names = None if people is None else people.select(SEQ, "name")
        df = attach_lookup(
            with_values,
            F.col(values_col),
            overrides.select("name", "pseudonym"),
            output,
            names,
        )

    def resolve(override_map: Column) -> Column:
        return F.transform(
            values_col,
            lambda value: F.coalesce(override_map[value], keyed_pseudonym(value, key)),
        )

    return df.withColumn(
        output, F.map_from_arrays(values_col, evaluate_once(F.col(output), resolve))
    ).drop(values_col)


def pseudonymize(
    records: DataFrame,
    key: str,
    vault_entries: DataFrame | None = None,
    by: str = "name",
    roles: Collection[str] = ROLES,
) -> DataFrame:
    """Replace the name and handle of every identity, at every nesting level, with its pseudonym.

    Args:
        key: The secret from which pseudonyms are derived.
        vault_entries: The current vault entries, whose pseudonyms take precedence over derived ones.
        by: The field that identifies a person: ``name``, ``screen_name`` or ``id``. If its value is
            null, both the name and the handle become null.
        roles: Which of ``author`` and ``mention`` to replace.
    """
    return replace_identities(
        Revision.of(records), key, vault_entries, by, roles
    ).apply()


def replace_identities(
    revision: Revision,
    key: str,
    vault_entries: DataFrame | None,
    by: str = "name",
    roles: Collection[str] = ROLES,
    people: DataFrame | None = None,
) -> Revision:
    """Extend ``revision`` with the edits made by ``pseudonymize``. See ``with_pseudonyms`` for ``people``."""
    values = identities(revision.schema)[IDENTITY_COLUMN_NAMES[by]].cast(
        "array<string>"
    )
    edits = {}
    for post in post_slots(revision.schema):
        if "author" in roles and post.has(AUTHOR):
            edits[post.locate(AUTHOR)] = F.expr(
                _pseudonymize_identity_sql(post.sql(AUTHOR), post.type_of(AUTHOR), by)
            )
        if "mention" in roles:
            for field, element_type in post.bag_lists(MENTIONS).items():
                mention_sql = _pseudonymize_identity_sql("mention", element_type, by)
                edits[post.locate(field)] = F.expr(
                    f"transform({post.sql(field)}, mention -> {mention_sql})"
                )
    return revision.extend(
        with_pseudonyms(
            revision.rows, values, key, vault_entries, "_pseudonyms", people
        ),
        edits,
    )


def _pseudonymize_identity_sql(identity: str, schema: StructType, by: str) -> str:
    """Build SQL that replaces an identity's name fields with its pseudonym from the ``_pseudonyms`` map."""
    field_exprs = {name: f"{identity}.{identifier(name)}" for name in schema.names}
    pseudonym = f"_pseudonyms[string({field_exprs.get(by, 'NULL')})]"
    fields = ", ".join(
        f"{pseudonym if name in NAME_FIELDS else expr} AS {identifier(name)}"
        for name, expr in field_exprs.items()
    )
    return f"if({identity} IS NULL, NULL, struct({fields}))"
