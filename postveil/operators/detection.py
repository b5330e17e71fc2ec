"""PII detection in DataFrame text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions.arrays import concat_non_null
from postveil.functions.findings import Recognizer, find_all, filter_by_types
from postveil.functions.recognizers import BUILT_IN, MASKED_TYPES
from postveil.functions.registry import REGISTRY, score_in_context
from postveil.layout import TEXT
from postveil.operators.frames import unnest
from postveil.operators.lexicon import lexicon_finder


class TableFinder(Protocol):
    """A detector that needs more than a single regex, such as a model or a large lexicon."""

    def attach(self, df: DataFrame, texts: Column, output: str) -> DataFrame:
        """Add an ``output`` column with the data ``find`` needs for each row's array of texts."""

    def find(self, text: Column, helper_col: Column) -> Column:
        """Return the findings in one of the row's texts. Null is treated as no findings."""


Finder = Recognizer | TableFinder


@dataclass(frozen=True)
class TypeFilteredFinder:
    """A ``TableFinder`` wrapper that filters findings by entity type."""

    finder: TableFinder
    entity_types: Sequence[str]

    def attach(self, df: DataFrame, texts: Column, output: str) -> DataFrame:
        """Delegate to the wrapped finder."""
        return self.finder.attach(df, texts, output)

    def find(self, text: Column, helper_col: Column) -> Column:
        """Return the wrapped finder's findings, filtered to ``entity_types``."""
        return filter_by_types(self.finder.find(text, helper_col), self.entity_types)


@dataclass(frozen=True)
class FullRegistry:
    """Runs the full recognizer registry with context scoring. Findings below ``least_score`` are dropped."""

    least_score: float = 0.0

    def attach(self, df: DataFrame, texts: Column, output: str) -> DataFrame:
        """Return ``df`` unchanged; no helper column is needed."""
        return df

    def find(self, text: Column, helper_col: Column) -> Column:
        """Return the findings in one of the row's texts."""
        scored = score_in_context(text, find_all(text, REGISTRY))
        return F.filter(scored, lambda finding: finding["score"] >= self.least_score)


def built_in_finders(
    gazetteer: DataFrame | None, entity_types: Iterable[str] = MASKED_TYPES
) -> list[Finder]:
    """Return the built-in detectors for ``entity_types``. Locations come from the ``name`` column of ``gazetteer``.

    Raises if ``LOCATION`` is requested without a gazetteer, since locations would silently be left unmasked.
    """
    finders: list[Finder] = []
    for entity_type in entity_types:
        if entity_type in BUILT_IN:
            finders.append(BUILT_IN[entity_type])
        elif entity_type != "LOCATION":
            raise ValueError(f"there is no built-in detector for {entity_type}")
        elif gazetteer is None:
            raise ValueError("finding LOCATION needs a gazetteer")
        else:
            finders.append(lexicon_finder(gazetteer, "LOCATION"))
    return finders


def finders_with_model(model: TableFinder) -> list[Finder]:
    """Return the built-in detectors, with ``model`` replacing the gazetteer and the date patterns."""
    model_types = ("LOCATION", "DATE_TIME")
    return [
        *built_in_finders(None, [t for t in MASKED_TYPES if t not in model_types]),
        TypeFilteredFinder(model, model_types),
    ]


def prepare_search(
    df: DataFrame, texts: Column, finders: Sequence[Finder]
) -> tuple[DataFrame, Callable[[Column], Column], list[str]]:
    """Add the helper columns needed to search each row's array of ``texts``.

    Returns the prepared DataFrame, a function that maps one of those texts to its findings, and the names
    of the helper columns it reads. If every finder is a ``Recognizer``, ``df`` is returned unchanged.
    """
    recognizers = [finder for finder in finders if isinstance(finder, Recognizer)]
    table_finders = {
        f"_finder_{index}": finder
        for index, finder in enumerate(finders)
        if not isinstance(finder, Recognizer)
    }
    for column, finder in table_finders.items():
        df = finder.attach(df, texts, column)

    def search(text: Column) -> Column:
        table_findings = [
            finder.find(text, F.col(column)) for column, finder in table_finders.items()
        ]
        regex_findings = find_all(text, recognizers)
        return (
            concat_non_null(regex_findings, *table_findings)
            if table_findings
            else regex_findings
        )

    return df, search, list(table_finders)


def with_findings(
    df: DataFrame,
    finders: Sequence[Finder],
    column: str = TEXT,
    output: str = "findings",
) -> DataFrame:
    """Add an ``output`` array of the findings in ``column``. It is empty, never null, if there are none."""
    prepared_df, search, helper_cols = prepare_search(df, F.array(column), finders)
    return prepared_df.withColumn(output, search(F.col(column))).drop(*helper_cols)


def list_findings(
    df: DataFrame, finders: Sequence[Finder], column: str = TEXT
) -> DataFrame:
    """Return one row per finding in ``column``, with the input columns followed by the finding's fields."""
    findings_df = with_findings(df, finders, column, "_findings")
    return unnest(findings_df, F.col("_findings"), *df.columns)
