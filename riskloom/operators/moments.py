"""Merge partial counts, means and variances into pooled statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_partial_stats(
    partial_stats: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``n_values``, mean, sample standard deviation, min, max and ``extra_aggs`` per group.

    Each input row has a count ``n``, a ``mean``, a sum of squared deviations ``squares``, a minimum
    ``least`` and a maximum ``greatest``. Each group's rows must fit in one task. Deviations are
    taken from the pooled mean, because subtracting large sums of squares loses precision.
    """
    group_window = Window.partitionBy(*group_keys)
    n_values = F.sum("n").over(group_window)
    mean = F.try_divide(F.sum(F.expr("n * mean")).over(group_window), n_values)
    # Clamping keeps the pooled mean exact when all partial means are equal, so a constant column
    # has zero standard deviation.
    clamped_mean = F.least(
        F.max("mean").over(group_window),
        F.greatest(F.min("mean").over(group_window), mean),
    )
    variance = "sum(squares + n * pow(mean - mean_value, 2)) / (n_values - 1)"
    return (
        partial_stats.withColumns({"n_values": n_values, "mean_value": clamped_mean})
        .groupBy(*group_keys, "n_values", "mean_value")
        .agg(
            F.expr(f"if(n_values > 1, sqrt({variance}), NULL) AS std_value"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
            *extra_aggs,
        )
    )
