"""Fit L2-regularised logistic regression on unscaled features.

The objective is the summed log loss plus half the sum of the squared coefficients. The
intercept isn't penalised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted
from riskloom.operators.model import LogisticModel
from riskloom.operators.preparation import filter_trainable_rows
from riskloom.session import create_small_dataframe

MAX_ITERATIONS = 100
MODELS_PER_PASS = 10_000
# Convergence tolerances relative to the objective: gradient for Spark ML, improvement for Newton's
# method. Both give ten digits of accuracy; tighter values would only waste passes on rounding noise.
_GRADIENT_TOLERANCE = 1e-7
_IMPROVEMENT_TOLERANCE = 1e-11


@dataclass(frozen=True)
class FitResult:
    model: LogisticModel
    class_sizes: Mapping[int, int]
    objective: float
    n_iterations: int

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes.values())


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    class_sizes: Mapping[int, int] | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> FitResult:
    """Fit one model with Spark ML on the labelled, complete rows, with features sorted by name.

    ``class_sizes`` saves a pass if the caller has already counted those rows.
    """
    features = sorted(features)
    feature_array = F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in features)})"
    )
    train_df = filter_trainable_rows(df, features, label).select(
        F.col(quoted(label)).cast("int").alias("label"),
        array_to_vector(feature_array).alias("features"),
    )
    if class_sizes is None:
        class_sizes = dict(train_df.groupBy("label").count().collect())
    _require_both_classes(class_sizes)
    n_rows = sum(class_sizes.values())
    # Spark minimises the mean loss, so divide the penalty by the row count to get the same optimum.
    spark_model = LogisticRegression(
        regParam=1 / n_rows,
        standardization=False,
        maxIter=max_iterations,
        tol=_GRADIENT_TOLERANCE,
    ).fit(train_df)
    summary = spark_model.summary
    model = LogisticModel(
        features, spark_model.coefficients.toArray().tolist(), spark_model.intercept
    )
    return FitResult(
        model,
        class_sizes,
        summary.objectiveHistory[-1] * n_rows,
        summary.totalIterations,
    )


def fit_logistic_models(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    class_sizes: Sequence[Mapping[int, int]],
    max_iterations: int = MAX_ITERATIONS,
) -> list[FitResult]:
    """Fit a model for each ``model_index`` in ``train_df``, which must be labelled and complete.

    Spark ML would make twenty or more passes per model. Newton's method needs about six for all
    models together: each pass aggregates the loss, gradient and Hessian per model, and only those
    sums are collected to the driver. Suitable for up to a few dozen features. Models are processed
    in batches of at most ``MODELS_PER_PASS``.
    """
    features = sorted(features)
    solvers = [_NewtonSolver(sizes, len(features)) for sizes in class_sizes]
    terms = ["1D", *(f"double({quoted(name)})" for name in features)]
    margin = " + ".join(f"_w[{index}] * {term}" for index, term in enumerate(terms))
    summands = [
        f"greatest(_z, 0) + log1p(exp(-abs(_z))) - {quoted(label)} * _z",
        *(f"(_p - {quoted(label)}) * {term}" for term in terms),
        *(
            f"_p * (1 - _p) * {a} * {b}"
            for i, a in enumerate(terms)
            for b in terms[: i + 1]
        ),
    ]
    sums = F.expr(f"array({', '.join(f'sum({summand})' for summand in summands)})")

    for _ in range(max_iterations):
        trial_weights = [
            (i, solver.trial.tolist())
            for i, solver in enumerate(solvers)
            if solver.is_open
        ]
        for batch in batched(trial_weights, MODELS_PER_PASS):
            weights = create_small_dataframe(
                train_df.sparkSession, batch, "model_index int, _w array<double>"
            )
            totals = (
                train_df.join(F.broadcast(weights), "model_index")
                .withColumn("_z", F.expr(margin))
                .withColumn("_p", F.expr("1 / (1 + exp(-_z))"))
                .groupBy("model_index")
                .agg(sums)
            )
            for index, values in totals.collect():
                solvers[index].advance(np.array(values))
    return [solver.result(features) for solver in solvers]


class _NewtonSolver:
    """Newton's method state for one model. Weights are the intercept, then the coefficients."""

    def __init__(self, class_sizes: Mapping[int, int], n_features: int) -> None:
        _require_both_classes(class_sizes)
        self.class_sizes = class_sizes
        self.is_penalised = np.array([0.0] + [1.0] * n_features)
        self.trial = np.array(
            [np.log(class_sizes[1] / class_sizes[0])] + [0.0] * n_features
        )
        self.best, self.objective = self.trial, np.inf
        self.n_iterations, self.is_open = 0, True

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the sums at the trial weights, or halve a step that overshot."""
        self.n_iterations += 1
        n_weights = len(self.trial)
        penalised_weights = self.is_penalised * self.trial
        objective = sums[0] + penalised_weights @ penalised_weights / 2
        if not objective <= self.objective:
            self.trial = (self.best + self.trial) / 2
            return
        gradient = sums[1 : n_weights + 1] + penalised_weights
        hessian = np.zeros((n_weights, n_weights))
        hessian[np.tril_indices(n_weights)] = sums[n_weights + 1 :]
        hessian += np.tril(hessian, -1).T + np.diag(self.is_penalised)
        step = np.linalg.solve(hessian, gradient)
        self.best, self.objective, self.trial = self.trial, objective, self.trial - step
        self.is_open = gradient @ step / 2 > _IMPROVEMENT_TOLERANCE * objective

    def result(self, features: Sequence[str]) -> FitResult:
        model = LogisticModel(features, self.best[1:].tolist(), float(self.best[0]))
        return FitResult(
            model, self.class_sizes, float(self.objective), self.n_iterations
        )


def _require_both_classes(class_sizes: Mapping[int, int]) -> None:
    if not (class_sizes.get(0) and class_sizes.get(1)):
        raise ValueError(
            f"a fit needs rows of both classes, but got {dict(class_sizes)}"
        )
