"""Context-based disambiguation of gazetteer matches: places versus common nouns or first names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postveil.functions.findings import filter_by_types
from postveil.functions.sql import let_expr
from postveil.learning.annotations import TEXT_KEY, training_texts
from postveil.learning.classifier import Classifier
from postveil.learning.finder import LearnedFinder
from postveil.learning.tokens import tokenize
from postveil.operators.detection import Finder, with_findings
from postveil.operators.frames import unnest


@dataclass(frozen=True)
class LikelyPlaces(LearnedFinder):
    """Finder that keeps the findings of ``places`` that a trained classifier scores at ``least_score`` or above."""

    places: Finder
    classifier: Classifier
    least_score: float = 0.5

    def search(self, texts_df: DataFrame, key: str) -> DataFrame:
        """Return the findings that meet the score threshold, grouped by ``key``."""
        likely_df = score_places(texts_df, self.places, self.classifier, key).filter(
            F.col("score") >= self.least_score
        )
        finding = F.struct(
            F.lit("LOCATION").alias("entity_type"),
            "start_pos",
            "end_pos",
            "matched",
            "score",
        )
        return likely_df.groupBy(key).agg(F.collect_list(finding).alias("findings"))


def train_place_filter(annotated_df: DataFrame, place_finder: Finder) -> Classifier:
    """Fit a classifier on the training fold to predict which ``place_finder`` findings overlap an annotated place."""
    candidates_df = _extract_candidates(
        training_texts(annotated_df), place_finder, TEXT_KEY, "spans"
    )
    is_place = F.exists(
        filter_by_types(F.col("spans"), ["LOCATION"]),
        lambda span: (span["start_pos"] < F.col("end_pos"))
        & (F.col("start_pos") < span["end_pos"]),
    )
    return Classifier.train(
        candidates_df.withColumn("label", is_place.cast("int")), 2, penalty=3e-3
    )


def score_places(
    df: DataFrame, place_finder: Finder, classifier: Classifier, record_key: str
) -> DataFrame:
    """Return a (start_pos, end_pos, matched, score) row per finding, scored by the probability that it is a place."""
    scored_df = classifier.with_probabilities(
        _extract_candidates(df, place_finder, record_key)
    )
    return scored_df.withColumn("score", F.col("probabilities")[1]).drop(
        "probabilities"
    )


def _extract_candidates(
    df: DataFrame, place_finder: Finder, record_key: str, *passthrough_cols: str
) -> DataFrame:
    findings_df = with_findings(df, [place_finder])
    candidates = let_expr(
        findings=F.col("findings"),
        tokens=F.when(F.size("findings") > 0, tokenize(F.col("text"))),
        contexts="""
            transform(findings, f -> struct(
                reverse(filter(tokens, t -> t.end_pos <= f.start_pos)) AS before,
                filter(tokens, t -> t.start_pos >= f.end_pos) AS after))""",
        result="""
            zip_with(findings, contexts, (f, c) -> struct(
                f.start_pos AS start_pos,
                f.end_pos AS end_pos,
                f.matched AS matched,
                array(concat('name|', f.matched),
                      concat('ending|', right(f.matched, 4)),
                      concat_ws('|', 'word before', get(c.before, 0).word),
                      concat_ws('|', 'word after', get(c.after, 0).word),
                      concat_ws('|', 'shape before', get(c.before, 0).shape),
                      concat_ws('|', 'shape after', get(c.after, 0).shape),
                      concat_ws('|', 'words before', get(c.before, 1).word, get(c.before, 0).word),
                      concat_ws('|', 'second after', get(c.after, 1).word)) AS features))""",
    )
    return unnest(findings_df, candidates, record_key, *passthrough_cols)
