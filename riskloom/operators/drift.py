"""Feature drift of groups of rows, such as batches or weeks, relative to a baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.distribution import (
    HISTOGRAM_BINS,
    Distribution,
    bin_index,
    bin_range,
    melt,
)
from riskloom.session import checkpoint, run_concurrently

# Additive smoothing: added to every bin count so that the logarithm is defined for empty bins.
_SMOOTHING = 0.5


def drift_report(
    df: DataFrame,
    by: Sequence[str],
    baseline: DataFrame,
    features: Sequence[str],
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute the population stability index (PSI) and mean shift per group and feature.

    ``psi`` compares proportions in equal-width bins over the baseline's range; ``mean_shift`` is
    in baseline standard deviations. The broadcast tables have only one row per feature.
    """
    low, high = bin_range(F.min("value"), F.max("value"))
    ranges = checkpoint(
        melt(baseline, features)
        .filter("value IS NOT NULL")
        .groupBy("column_name")
        .agg(
            low.alias("low"),
            high.alias("high"),
            F.expr(
                "if(min(value) < max(value), stddev_samp(value), NULL) AS deviation"
            ),
        )
    )
    baseline_bins = _bin_counts(baseline, [], features, ranges, bins).selectExpr(
        "column_name",
        "n AS n_baseline",
        "mean AS baseline_mean",
        "counts AS baseline_counts",
    )

    def proportion(counts_col: str, total_col: str, index: Column) -> Column:
        count = F.coalesce(F.col(counts_col)[index], F.lit(0))
        return (count + _SMOOTHING) / (F.col(total_col) + bins * _SMOOTHING)

    def add_psi_term(psi: Column, index: Column) -> Column:
        p = proportion("counts", "n", index)
        q = proportion("baseline_counts", "n_baseline", index)
        return psi + (p - q) * F.log(p / q)

    return (
        _bin_counts(df, by, features, ranges, bins)
        .join(F.broadcast(baseline_bins), "column_name")
        .select(
            *by,
            F.col("column_name").alias("feature_name"),
            F.col("n").alias("n_batch"),
            "n_baseline",
            F.aggregate(
                F.expr(f"sequence(0, {bins - 1})"), F.lit(0.0), add_psi_term
            ).alias("psi"),
            F.expr("try_divide(mean - baseline_mean, deviation) AS mean_shift"),
        )
    )


def feature_range_report(
    df: DataFrame, by: Sequence[str], baseline: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare exact medians and count values outside the baseline range, per group and feature.

    Unlike the mean, these metrics are robust to the outliers found in unvalidated input.
    """
    current, baseline_summary = run_concurrently(
        df.sparkSession,
        lambda: Distribution(df, features, by),
        lambda: Distribution(baseline, features).stored_summary,
    )
    bounds = baseline_summary.filter("n_values > 0").selectExpr(
        "column_name", "min_value", "max_value", "median_value AS baseline_median"
    )
    out_of_range = (
        current.counts.filter("value IS NOT NULL")
        .join(F.broadcast(bounds), "column_name")
        .groupBy(*current.group, "baseline_median")
        .agg(
            F.expr(
                "sum(if(value BETWEEN min_value AND max_value, 0, n)) AS n_out_of_range"
            )
        )
    )
    return out_of_range.join(current.summary(), current.group).select(
        *by,
        F.col("column_name").alias("feature_name"),
        "n_values",
        "n_out_of_range",
        "median_value",
        "baseline_median",
    )


def _bin_counts(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    ranges: DataFrame,
    bins: int,
) -> DataFrame:
    """Compute ``n``, ``mean`` and ``counts`` (a map from bin to count) per group and feature."""
    group_cols = [*by, "column_name", "deviation"]
    index = bin_index(F.col("value"), F.col("low"), F.col("high"), bins)
    return (
        melt(df, features, by)
        .filter("value IS NOT NULL")
        .join(F.broadcast(ranges), "column_name")
        .groupBy(*group_cols, index.alias("bin"))
        .agg(F.count("*").alias("in_bin"), F.sum("value").alias("total"))
        .groupBy(*group_cols)
        .agg(
            F.sum("in_bin").alias("n"),
            F.expr("sum(total) / sum(in_bin) AS mean"),
            F.expr("map_from_entries(collect_list(struct(bin, in_bin))) AS counts"),
        )
    )
