"""A lightweight classifier for prioritizing texts that are likely to mention a place, date or person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions.findings import filter_by_types
from postveil.functions.sql import let_expr
from postveil.learning.annotations import in_fold, read_by_someone
from postveil.learning.classifier import Classifier
from postveil.learning.tagger import TAGGED_TYPES
from postveil.learning.tokens import tokenize
from postveil.operators.frames import repartition_if_small

THRESHOLD = 0.5


def train_triage(annotated_df: DataFrame) -> Classifier:
    """Fit a classifier on the training fold to predict whether a text has a span of one of the ``TAGGED_TYPES``."""
    train_df = repartition_if_small(
        read_by_someone(in_fold(annotated_df, "train")).select("text", "spans")
    ).select(
        _extract_features(F.col("text")).alias("features"),
        (F.size(filter_by_types(F.col("spans"), TAGGED_TYPES)) > 0)
        .cast("int")
        .alias("label"),
    )
    return Classifier.train(train_df, 2, penalty=1e-3)


def triage(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score``, the probability that ``text`` mentions a place, date or person, and ``flagged``.

    Null and empty texts score 0.
    """
    predictions_df = classifier.with_probabilities(
        df.withColumn("features", _extract_features(F.col("text")))
    )
    score = F.when(F.col("text") != "", F.col("probabilities")[1]).otherwise(0.0)
    scored_df = predictions_df.select(*df.columns, score.alias("score"))
    return scored_df.withColumn("flagged", F.col("score") >= THRESHOLD)


def _extract_features(text: Column) -> Column:
    return let_expr(
        tokens=tokenize(text),
        result="""
            flatten(transform(tokens, (t, i) -> array(
                concat('word|', t.word),
                concat('shape|', t.shape),
                concat_ws('|', 'shapes', get(tokens, i - 1).shape, t.shape),
                concat_ws('|', 'lead', get(tokens, i - 1).word, t.shape))))""",
    )
