"""Expressions that derive the class, label, confidence and confidence band from a model score."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
DISPLAY_DECIMALS = 4
# Exclusive lower bound of each confidence band.
CONFIDENCE_BANDS = {"high": 0.8, "medium": 0.6, "low": 0.0}


class ClassNames(NamedTuple):
    """Labels for classes 0 and 1 in serving responses."""

    negative: str
    positive: str


def logistic_score(features: Column, coefficients: Column, intercept: Column) -> Column:
    """Compute the logistic score using per-row model parameters; null if any feature is null."""
    terms = F.zip_with(coefficients, features, lambda weight, value: weight * value)
    return 1 / (
        1 + F.exp(-(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) + intercept))
    )


def predicted_class(score: Column) -> Column:
    """Return the class written to tables: 1 if the score is strictly above the threshold."""
    return (score > DECISION_THRESHOLD).cast("bigint")


def is_positive(score: Column) -> Column:
    """Return the serving decision. Unlike :func:`predicted_class`, the threshold is inclusive."""
    return score >= DECISION_THRESHOLD


def score_label(score: Column, class_names: ClassNames) -> Column:
    """Return the class label for the serving decision."""
    positive = is_positive(score)
    return F.when(positive, class_names.positive).when(~positive, class_names.negative)


def round_for_display(probability: Column) -> Column:
    """Round a probability to ``DISPLAY_DECIMALS`` places, half to even."""
    scale = 10**DISPLAY_DECIMALS
    return F.rint(probability * scale) / scale


def score_confidence(score: Column) -> Column:
    """Return the rounded probability of the more likely class."""
    return round_for_display(F.greatest(score, 1 - score))


def confidence_band(confidence: Column) -> Column:
    """Return the first of ``CONFIDENCE_BANDS`` whose lower bound the rounded confidence exceeds."""
    return F.coalesce(
        *(
            F.when(confidence > lower_bound, band)
            for band, lower_bound in CONFIDENCE_BANDS.items()
        )
    )


def prediction_columns(score: Column, class_names: ClassNames) -> list[Column]:
    """Return a response's score, prediction and confidence columns; all null for a null score."""
    return [
        round_for_display(score).alias("score"),
        score_label(score, class_names).alias("prediction"),
        score_confidence(score).alias("confidence"),
    ]
