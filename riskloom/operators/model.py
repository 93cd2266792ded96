"""Fitted logistic regression model and DataFrame scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted, require_columns
from riskloom.functions.scores import predicted_class
from riskloom.functions.times import batch_label


@dataclass(frozen=True)
class LogisticModel:
    """Model weights by feature name, inlined as plan literals so scoring needs no join or UDF."""

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    version: int | None = None

    def __post_init__(self) -> None:
        if len(self.features) != len(self.coefficients):
            raise ValueError("a model needs exactly one coefficient per feature")
        if not all(map(math.isfinite, [*self.coefficients, self.intercept])):
            raise ValueError("a model's weights must be finite")

    def score(self) -> Column:
        """Return the probability of class 1, or null if any feature is null or NaN."""
        terms = [
            f"{float(weight)!r}D * {quoted(name)}"
            for name, weight in zip(self.features, self.coefficients)
        ]
        margin = " + ".join([*terms, f"{float(self.intercept)!r}D"])
        return F.expr(f"1 / (1 + exp(-nanvl({margin}, NULL)))")

    def version_column(self) -> Column:
        return F.lit(self.version).cast("bigint")


def score_table(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Append the predicted class, both class probabilities and the model version.

    Rows with missing features get a null prediction and null probabilities.
    """
    require_columns(df, model.features, "model features")
    score = F.col("_score")
    output_columns = {
        "prediction": predicted_class(score),
        "probability_class_0": 1 - score,
        "probability_class_1": score,
        "model_version": model.version_column(),
    }
    return (
        df.withColumn("_score", model.score())
        .withColumns(output_columns)
        .drop("_score")
    )


def with_batch_metadata(scored_df: DataFrame, run_time: Column) -> DataFrame:
    """Add the run's timestamp and batch id to scored rows, matching the prediction history schema."""
    return scored_df.select(
        *(quoted(name) for name in scored_df.columns if name != "model_version"),
        run_time.alias("prediction_timestamp"),
        batch_label(run_time).alias("batch_id"),
        "model_version",
    )
