"""Backtest a weekly retraining schedule with walk-forward validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted
from riskloom.functions.scores import predicted_class, logistic_score
from riskloom.functions.times import week_start
from riskloom.operators.evaluation import accuracy
from riskloom.operators.logistic import FitResult, fit_logistic_models
from riskloom.operators.preparation import filter_trainable_rows
from riskloom.plans.training import TrainingConfig
from riskloom.session import cached, create_small_dataframe

_MODELS_SCHEMA = """
    week date, n_train bigint, coefficients array<double>, intercept double, objective double"""


def replay_weekly_training(
    df: DataFrame,
    time_col: str,
    config: TrainingConfig = TrainingConfig(),
    first_day: str = "Sunday",
) -> DataFrame:
    """For each week, fit a model on all earlier rows and evaluate it on that week's rows.

    A week is included only if it has rows and the preceding weeks contain both classes. All data
    collected or broadcast here is limited to one row per calendar week.
    """
    features = config.features_of(df)
    label = config.label
    examples = filter_trainable_rows(df, features, label).select(
        week_start(F.col(time_col), first_day).alias("week"),
        *map(quoted, [label, *features]),
    )
    with cached(examples):
        fits = _fit_weekly_models(examples, features, config)
    return _evaluate_weekly_models(examples, features, label, fits)


def _fit_weekly_models(
    examples: DataFrame, features: Sequence[str], config: TrainingConfig
) -> dict[date, FitResult]:
    is_positive = F.col(quoted(config.label)) == 1
    weekly_counts = sorted(
        examples.groupBy("week").agg(F.count("*"), F.count_if(is_positive)).collect()
    )
    train_sizes_by_week = {}
    first_model_indices = []
    cumulative_counts = {0: 0, 1: 0}
    for week, n_rows, n_positive in weekly_counts:
        if all(cumulative_counts.values()):
            train_sizes_by_week[week] = cumulative_counts
        first_model_indices.append((week, len(train_sizes_by_week)))
        cumulative_counts = {
            0: cumulative_counts[0] + n_rows - n_positive,
            1: cumulative_counts[1] + n_positive,
        }

    # Replicate each row for every later week's model. The copies exist only inside the aggregation.
    last_model_index = len(train_sizes_by_week) - 1
    lookup_rows = [
        (week, index)
        for week, index in first_model_indices
        if index <= last_model_index
    ]
    first_model_lookup = create_small_dataframe(
        examples.sparkSession, lookup_rows, "week date, first_model int"
    )
    train_df = examples.join(F.broadcast(first_model_lookup), "week").withColumn(
        "model_index", F.expr(f"explode(sequence(first_model, {last_model_index}))")
    )
    class_sizes = list(train_sizes_by_week.values())
    fits = fit_logistic_models(
        train_df, features, config.label, class_sizes, config.max_iterations
    )
    return dict(zip(train_sizes_by_week, fits))


def _evaluate_weekly_models(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    fits: Mapping[date, FitResult],
) -> DataFrame:
    model_rows = [
        (week, fit.n_rows, fit.model.coefficients, fit.model.intercept, fit.objective)
        for week, fit in fits.items()
    ]
    models = create_small_dataframe(examples.sparkSession, model_rows, _MODELS_SCHEMA)
    feature_values = F.array(*map(quoted, features))
    score = logistic_score(feature_values, F.col("coefficients"), F.col("intercept"))
    predictions = examples.join(F.broadcast(models), "week").withColumn(
        "prediction", predicted_class(score)
    )
    return models.join(accuracy(predictions, label, ["week"]), "week").selectExpr(
        "week AS cutoff_day",
        "n_train",
        "n_rows AS n_test",
        "coefficients",
        "intercept",
        "objective",
        "accuracy AS acc_test",
    )
