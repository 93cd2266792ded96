"""Model evaluation against labels, and comparison between models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import scores
from riskloom.functions.columns import quoted, require_columns
from riskloom.operators.as_of import AsOfSource, as_of_join
from riskloom.operators.model import LogisticModel
from riskloom.operators.preparation import filter_labelled_rows, filter_trainable_rows
from riskloom.session import create_small_dataframe

# Each cell of the confusion matrix, as (actual class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
UNKNOWN_VERSION = -1


def accuracy(scored: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, confusion matrix counts and accuracy per group.

    Only rows with both a label and a ``prediction`` are counted.
    """
    confusion_counts = [
        F.expr(
            f"count_if({quoted(label)} = {actual} AND prediction = {predicted}) AS n_{cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return (
        filter_labelled_rows(scored, label)
        .groupBy(*by)
        .agg(F.count("prediction").alias("n_rows"), *confusion_counts)
        .withColumn("accuracy", F.expr("try_divide(n_tn + n_tp, n_rows)"))
    )


def confusion_matrix(scored: DataFrame, label: str) -> DataFrame:
    """Count rows per actual and predicted class. Always returns all four cells, even if empty."""
    stack_args = ", ".join(
        f"{a}L, {p}L, n_{cell}" for cell, (a, p) in CONFUSION_CELLS.items()
    )
    return accuracy(scored, label).selectExpr(
        f"stack(4, {stack_args}) AS (actual_class, predicted_class, n_rows)"
    )


def accuracy_by_model(
    df: DataFrame, label: str, models: Sequence[LogisticModel]
) -> DataFrame:
    """Evaluate all models in one pass, each on the rows where its features are complete."""
    prediction = scores.predicted_class(F.col("score"))
    counts = (
        _explode_model_scores(filter_labelled_rows(df, label), models)
        .groupBy("model_index")
        .agg(
            F.count("score").alias("n_rows"),
            F.count_if(prediction == F.col(quoted(label))).alias("n_correct"),
        )
    )
    return _fill_missing_models(counts, models).withColumn(
        "accuracy", F.expr("try_divide(n_correct, n_rows)")
    )


def model_disagreement(
    df: DataFrame, previous_models: Sequence[LogisticModel], candidate: LogisticModel
) -> DataFrame:
    """Compare the candidate's predicted classes and scores with those of each previous model."""
    require_columns(df, candidate.features, "model features")
    old_score = F.col("score")
    new_score = F.col("new_score")
    class_change = scores.predicted_class(new_score) - scores.predicted_class(old_score)
    abs_change = F.abs(new_score - old_score)
    changes = (
        _explode_model_scores(
            df.withColumn("new_score", candidate.score()), previous_models
        )
        .groupBy("model_index")
        .agg(
            F.count(abs_change).alias("n_rows"),
            F.count_if(class_change == 1).alias("n_to_positive"),
            F.count_if(class_change == -1).alias("n_to_negative"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )
    return _fill_missing_models(changes, previous_models).drop("n_features")


def accuracy_by_confidence(
    df: DataFrame, label: str, model: LogisticModel, class_names: scores.ClassNames
) -> DataFrame:
    """Compute accuracy and mean confidence per predicted label and confidence band."""
    score = F.col("_score")
    is_correct = scores.is_positive(score).cast("int") == F.col(quoted(label))
    metrics = (
        filter_trainable_rows(df, model.features, label)
        .withColumn("_score", model.score())
        .select(
            *scores.prediction_columns(score, class_names),
            is_correct.alias("is_correct"),
        )
        .groupBy(
            "prediction",
            scores.confidence_band(F.col("confidence")).alias("confidence_band"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_correct").alias("n_correct"),
            F.expr("count_if(is_correct) / count(*) AS accuracy"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )
    all_groups = create_small_dataframe(
        df.sparkSession,
        list(product(class_names, scores.CONFIDENCE_BANDS)),
        "prediction string, confidence_band string",
    )
    return all_groups.join(metrics, all_groups.columns, "left").fillna(
        0, ["n_rows", "n_correct"]
    )


def live_accuracy(
    history: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label: str,
) -> DataFrame:
    """Compute accuracy per model version, using the entity's latest prediction as of each label."""
    predictions = history.select(
        *keys, "prediction_timestamp", "batch_id", "prediction", "model_version"
    )
    joined = as_of_join(
        filter_labelled_rows(labels, label).select(*keys, time_col, label),
        keys,
        time_col,
        {"logged": AsOfSource(predictions, "prediction_timestamp", ["batch_id"])},
    )
    labelled_predictions = joined.filter("logged IS NOT NULL").selectExpr(
        quoted(label),
        "logged.prediction",
        f"coalesce(logged.model_version, {UNKNOWN_VERSION}) AS model_version",
    )
    return accuracy(labelled_predictions, label, ["model_version"])


def _explode_model_scores(df: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    require_columns(
        df, {name for model in models for name in model.features}, "model features"
    )
    all_scores = F.array(*(model.score() for model in models)).cast("array<double>")
    return df.select("*", F.posexplode(all_scores).alias("model_index", "score"))


def _fill_missing_models(
    metrics: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Replace ``model_index`` with model metadata, filling zero counts for models with no rows."""
    all_models = create_small_dataframe(
        metrics.sparkSession,
        [
            (index, model.version, len(model.features))
            for index, model in enumerate(models)
        ],
        "model_index int, model_version bigint, n_features int",
    )
    count_cols = [name for name in metrics.columns if name.startswith("n_")]
    return (
        all_models.join(metrics, "model_index", "left")
        .fillna(0, count_cols)
        .drop("model_index")
    )
