"""Evaluate the trained detectors on held-out texts."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from postveil.functions import recognizers
from postveil.learning.places import LikelyPlaces, train_place_filter
from postveil.learning.triage import train_triage, triage
from postveil.operators.lexicon import compile_names
from postveil.operators.redaction import Policy, redact_fields
from tests import plain
from tests.builders import collect_by_seq, make_df, make_texts_df

SPAN_TYPE = "struct<entity_type: string, start_pos: int, end_pos: int>"
ANNOTATED_SCHEMA = f"text_id bigint, fold string, text string, spans array<{SPAN_TYPE}>"


@pytest.fixture(scope="module")
def marks(table_rows):
    """Map each annotated held-out text's ID to its labeled (entity_type, start_pos, end_pos) spans."""
    return {
        row["text_id"]: {
            tuple(span.values())
            for span in row["spans"]
            if span and None not in span.values()
        }
        for row in table_rows("annotated_texts")
        if row["fold"] == "test"
        and row["text"] is not None
        and row["spans"] is not None
    }


def make_span(entity_type, start, end):
    return {"entity_type": entity_type, "start_pos": start, "end_pos": end}


def overlaps(span, other_spans) -> bool:
    return any(
        span[0] == other[0] and span[1] < other[2] and other[1] < span[2]
        for other in other_spans
    )


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def test_place_filter_distinguishes_first_name_from_location(spark):
    examples = [
        ("stuck in Paris again", [make_span("LOCATION", 9, 14)]),
        ("thanks Paris for this", [None]),
    ] * 10
    annotated_df = make_df(
        spark,
        ANNOTATED_SCHEMA,
        [(text_id, "train", *example) for text_id, example in enumerate(examples)],
    )
    place_finder = compile_names(["Paris"], "LOCATION")
    policy = Policy(
        [LikelyPlaces(place_finder, train_place_filter(annotated_df, place_finder))]
    )
    masked_df = redact_fields(
        make_texts_df(spark, ["thanks Paris for being in Paris again", None]), policy
    )
    assert collect_by_seq(masked_df, "text") == [
        "thanks Paris for being in <LOCATION> again",
        None,
    ]


def test_triage_handles_empty_training_set_and_scores_null_or_empty_text_zero(spark):
    classifier = train_triage(make_df(spark, ANNOTATED_SCHEMA, []))
    scored_df = triage(make_texts_df(spark, [None, "", "Ann"]), classifier).withColumn(
        "both", F.struct("score", "flagged")
    )
    assert collect_by_seq(scored_df, "both")[:2] == [(0.0, False), (0.0, False)]
