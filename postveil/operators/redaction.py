"""Masking personal data in the text fields of a table."""

from __future__ import annotations

import dataclasses
import enum
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions import masking
from postveil.functions.arrays import empty_array
from postveil.functions.posts import post_slots
from postveil.functions.registry import CONTEXT_BOOST
from postveil.functions.urls import (
    LINK,
    clean_urls,
    clean_urls_and_domains,
    expand_links,
)
from postveil.layout import TEXT
from postveil.operators.detection import (
    Finder,
    FullRegistry,
    TypeFilteredFinder,
    prepare_search,
    with_findings,
)
from postveil.operators.revision import Revision


class Mode(enum.Enum):
    """How findings are replaced."""

    SPANS = "spans"
    """Replace by position, after merging overlapping findings."""

    LITERAL = "literal"
    """Replace every occurrence of a matched string, including inside longer words."""


@dataclass(frozen=True)
class Policy:
    """What to mask in a text, and how.

    Attributes:
        finders: The detectors whose findings are masked.
        mode: Whether findings are replaced by position or by matched string.
        replacements: Functions applied to the matched text, keyed by entity type. Other types become ``<TYPE>``.
        urls: The URL transformation, or None to leave URLs unchanged. It runs last, because a cleaned URL
            keeps its content and would otherwise prevent the personal data inside it from being masked.
        allowed: Allowlist of matched strings that are not personal data, such as a hotline number.
    """

    finders: Sequence[Finder]
    mode: Mode = Mode.SPANS
    replacements: masking.Replacements = field(default_factory=dict)
    urls: Callable[[Column], Column] | None = clean_urls
    allowed: Collection[str] = ()

    def targets(self, findings: Column) -> Column:
        """Return the replacement targets: merged ranges or distinct strings, depending on the mode."""
        if self.allowed:
            findings = F.filter(
                findings, lambda finding: ~finding["matched"].isin(*self.allowed)
            )
        if self.mode is Mode.SPANS:
            return masking.merge_overlaps(findings)
        return masking.deduplicate_by_match(findings)

    def rewrite(self, text: Column, targets: Column) -> Column:
        """Replace ``targets`` in ``text``, then apply the URL transformation, if any."""
        replace = (
            masking.replace_ranges
            if self.mode is Mode.SPANS
            else masking.replace_strings
        )
        masked = replace(text, targets, self.replacements)
        return masked if self.urls is None else self.urls(masked)


def with_full_registry(
    policy: Policy, entity_types: Collection[str], min_score: float = CONTEXT_BOOST
) -> Policy:
    """Return a copy of ``policy`` that also masks registry findings of ``entity_types`` and cleans bare domains.

    At the default ``min_score``, a plain digit sequence is masked only if a context word appears nearby.
    """
    registry = TypeFilteredFinder(
        FullRegistry(min_score), [name for name in entity_types if name != "URL"]
    )
    return dataclasses.replace(
        policy, finders=[*policy.finders, registry], urls=clean_urls_and_domains
    )


def apply_findings(df: DataFrame, policy: Policy, column: str = TEXT) -> DataFrame:
    """Mask ``column`` using the ``findings`` column, and add a ``targets`` column listing what was replaced."""
    targets_df = df.withColumn("targets", policy.targets(F.col("findings")))
    return targets_df.withColumn(
        column, policy.rewrite(F.col(column), F.col("targets"))
    )


def redact_column(df: DataFrame, policy: Policy, column: str = TEXT) -> DataFrame:
    """Mask one text column and add ``findings`` and ``targets``, which list what was detected and replaced.

    Both added columns contain cleartext. Use ``redact_fields`` to get the masked rows without them.
    """
    findings_df = with_findings(df, policy.finders, column)
    return apply_findings(findings_df, policy, column)


def redact_array(df: DataFrame, column: str, policy: Policy) -> DataFrame:
    """Mask every element of an array of texts; null elements stay null."""
    prepared_df, search, helper_columns = prepare_search(
        df, F.col(column), policy.finders
    )

    def mask(text: Column) -> Column:
        return F.when(
            F.isnotnull(text), policy.rewrite(text, policy.targets(search(text)))
        )

    return prepared_df.withColumn(column, F.transform(column, mask)).drop(
        *helper_columns
    )


def redact_fields(
    records: DataFrame, policy: Policy, fields: Sequence[str] = (TEXT,)
) -> DataFrame:
    """Mask ``fields`` (dotted paths) in every post of each record, skipping any missing from the schema."""
    return mask_fields(Revision.of(records), policy, fields).apply()


def mask_fields(
    revision: Revision, policy: Policy, fields: Sequence[str], expand: bool = False
) -> Revision:
    """Add the edits that mask ``fields`` to ``revision``. If ``expand`` is set, expand links in ``text`` first.

    All texts of a record are masked as one array, so the query plan contains a single copy of the
    detectors regardless of the number of fields and nesting levels.
    """
    post_fields = [
        (post, name)
        for post in post_slots(revision.schema)
        for name in fields
        if post.has(name)
    ]
    if not post_fields:
        return revision
    texts = F.array(*[post.get(name) for post, name in post_fields])
    if expand:
        links = [
            post.links() if name == TEXT else empty_array(LINK)
            for post, name in post_fields
        ]
        texts = F.zip_with(texts, F.array(*links), expand_links)
    masked_df = redact_array(
        revision.rows.withColumn("_texts", texts), "_texts", policy
    )
    edits = {
        post.locate(name): F.get("_texts", index)
        for index, (post, name) in enumerate(post_fields)
    }
    return revision.extend(masked_df, edits)
