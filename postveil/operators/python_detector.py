"""Adapter for detectors written in Python, such as a pretrained language model."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions.findings import FINDING

# (entity_type, start_pos, end_pos, score); positions are 0-based and end-exclusive, as in Python slices.
Span = tuple[str, int, int, float]
Model = Callable[[Sequence[str]], Iterable[Iterable[Span]]]


@dataclass(frozen=True)
class PythonDetector:
    """Runs batch inference with an expensive model, usable like any other finder in a ``Policy``.

    Attributes:
        load: Called once per task. Returns the model, a function that maps a batch of distinct
            texts to the spans in each text.
    """

    load: Callable[[], Model]

    def attach(self, df: DataFrame, texts: Column, output: str) -> DataFrame:
        """Add a map from each of a row's texts to its findings. Only the texts are sent to Python workers."""
        load_model = self.load

        @F.pandas_udf(f"array<array<{FINDING}>>")
        def detect(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for batch in batches:
                distinct_texts = list(
                    dict.fromkeys(text for row in batch for text in row)
                )
                findings_by_text = {
                    text: [_build_finding(text, *span) for span in spans]
                    for text, spans in zip(
                        distinct_texts, model(distinct_texts), strict=True
                    )
                }
                yield pd.Series(
                    [[findings_by_text[text] for text in row] for row in batch],
                    dtype=object,
                )

        input_texts = F.array_distinct(F.array_compact(F.coalesce(texts, F.array())))
        return df.withColumn(
            output, F.map_from_arrays(input_texts, detect(input_texts))
        )

    def find(self, text: Column, findings_map: Column) -> Column:
        """Return the findings for one of the row's texts."""
        return findings_map[text]


def _build_finding(
    text: str, entity_type: str, start: int, end: int, score: float
) -> dict:
    if not 0 <= start < end <= len(text):
        raise ValueError(
            f"the model gave the span {start}:{end} in a text of length {len(text)}"
        )
    return {
        "entity_type": entity_type,
        "start_pos": start,
        "end_pos": end,
        "matched": text[start:end],
        "score": score,
    }
