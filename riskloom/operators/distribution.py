"""Exact statistics of numeric columns: moments, quantiles, histograms and box plots.

A single scan reduces the table to value counts, from which all statistics are derived. Spark's
``percentile`` would hold all distinct values of a group in one task's memory; here they stay in a
DataFrame, and quantiles are computed from a cumulative count. High-cardinality groups (hot keys)
are split into range slices, and only the slices that contain a quartile are sorted.

Null and NaN are treated as missing; zero is a valid value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import present_double, quoted, require_columns
from riskloom.operators.moments import merge_partial_stats
from riskloom.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    salted_lookup_join,
)
from riskloom.session import checkpoint

HISTOGRAM_BINS = 30
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")
IQR_MULTIPLIER = 1.5
# Values often lie exactly on an IQR fence; floating-point error must not make them outliers.
_FENCE_TOLERANCE = 1e-9


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``id_cols``, ``column_name`` and ``value`` as a double."""
    return _with_column_names(_unpivot(df, columns, id_cols), columns)


class Distribution:
    """Statistics per ``column_name`` and group. Groups with a null in ``by`` are excluded.

    The constructor scans ``df`` and checkpoints ``counts``, which holds the frequency ``n`` of
    each ``value``. Missing values are counted under null.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> None:
        long_df = _unpivot(df.dropna(subset=list(by)) if by else df, columns, by)
        counts = long_df.groupBy(*by, "_position", "value").agg(F.count("*").alias("n"))
        self.group = ["column_name", *by]
        self.counts = checkpoint(_with_column_names(counts, columns))
        self._hot = find_hot_keys(self.counts, self.group, "value")

    def summary(self) -> DataFrame:
        """Compute counts, mean, sample stddev, min, max and linearly interpolated quartiles."""
        partial_stats = self._coarse_parts() if self._hot else self._single_values()
        rank = F.sum("n").over(Window.partitionBy(*self.group).orderBy("least"))
        merged = merge_partial_stats(
            partial_stats.withColumn("rank", rank),
            self.group,
            *(_quantile(share).alias(name) for name, share in QUARTILES.items()),
            F.sum("n_missing").alias("n_missing"),
        )
        return merged.select(*self.group, "n_values", *STATISTICS, "n_missing")

    @cached_property
    def stored_summary(self) -> DataFrame:
        """The checkpointed :meth:`summary`, computed once and reused by downstream reports."""
        return checkpoint(self.summary())

    def histograms(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Count values in equal-width bins over each column's range, including empty bins."""
        low, high = bin_range(F.col("min_value"), F.col("max_value"))
        index = F.col("bin_index")
        bin_counts = (
            self._described_values()
            .groupBy(
                *self.group,
                bin_index(F.col("value"), low, high, bins).alias("bin_index"),
            )
            .agg(F.sum("n").alias("n"))
        )
        return (
            self.stored_summary.filter("n_values > 0")
            .withColumn("bin_index", F.expr(f"explode(sequence(0, {bins - 1}))"))
            .join(bin_counts, [*self.group, "bin_index"], "left")
            .select(
                *self.group,
                index,
                (low + index * (high - low) / bins).alias("bin_low"),
                (low + (index + 1) * (high - low) / bins).alias("bin_high"),
                F.expr("coalesce(n, 0) AS n_values"),
                "mean_value",
                "median_value",
            )
        )

    def box_stats(self) -> DataFrame:
        """Compute quartiles, whiskers (extreme values within the IQR fences) and outlier counts."""
        return (
            self._described_values()
            .withColumn("side", fence_side())
            .groupBy(*self.group, "n_values", *QUARTILES)
            .agg(
                F.expr(
                    "least(q1, min(value) FILTER (WHERE side IS NULL)) AS whisker_low"
                ),
                F.expr(
                    "greatest(q3, max(value) FILTER (WHERE side IS NULL)) AS whisker_high"
                ),
                F.expr("sum(if(side = 'low', n, 0)) AS n_low"),
                F.expr("sum(if(side = 'high', n, 0)) AS n_high"),
            )
        )

    def _described_values(self) -> DataFrame:
        non_null = self.counts.filter("value IS NOT NULL")
        return salted_lookup_join(
            non_null, broadcast_if_small(self.stored_summary), self.group, self._hot
        )

    def _single_values(self) -> DataFrame:
        return self.counts.selectExpr(
            *map(quoted, self.group),
            "if(value IS NULL, 0, n) AS n",
            "if(value IS NULL, n, 0) AS n_missing",
            "0D AS squares",
            *(f"value AS {name}" for name in ("mean", "least", "greatest")),
        )

    def _coarse_parts(self) -> DataFrame:
        """Pre-aggregate hot-key slices that contain no quartile; keep per-value rows elsewhere."""
        sliced = self._single_values().withColumn(
            "_slice", self._hot.slice_number("least")
        )
        slice_id = F.struct(*self.group, "_slice")
        group_window = Window.partitionBy(*self.group)
        contains_quartile = " OR ".join(
            f"rank > floor({position}) AND rank - n <= ceil({position})"
            for position in map(_quantile_position, QUARTILES.values())
        )
        # Safe to broadcast: at most one row per slice, and the number of slices is bounded.
        non_quartile_slices = (
            sliced.filter(self._hot.contains_row())
            .groupBy(*self.group, "_slice")
            .agg(F.sum("n").alias("n"))
            .withColumn("rank", F.sum("n").over(group_window.orderBy("_slice")))
            .withColumn("n_values", F.sum("n").over(group_window))
            .filter(f"NOT ({contains_quartile})")
            .select(slice_id.alias("_passed_over"))
        )
        # Values with the same frequency have equal weight, so unweighted aggregates can merge them.
        value_key = F.expr("if(_passed_over IS NULL, least, NULL) AS _value")
        return (
            sliced.join(
                F.broadcast(non_quartile_slices),
                slice_id == F.col("_passed_over"),
                "left",
            )
            .groupBy(*self.group, "_slice", value_key, F.col("n").alias("_frequency"))
            .agg(
                F.expr("var_pop(mean) * sum(n) AS squares"),
                F.sum("n").alias("n"),
                F.sum("n_missing").alias("n_missing"),
                F.avg("mean").alias("mean"),
                F.min("least").alias("least"),
                F.max("greatest").alias("greatest"),
            )
        )


def find_outliers(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str], summary: DataFrame
) -> DataFrame:
    """Return the values outside their column's IQR fences, deduplicated per ``id_cols``.

    ``summary`` must be ungrouped. It has one row per column, so it can be collected and inlined
    into the query plan as literals.
    """
    rows = {
        row.column_name: row
        for row in summary.select("column_name", "q1", "q3").collect()
    }
    quartiles = {
        q: F.get(
            F.lit([rows[name][q] if name in rows else None for name in columns]),
            "_position",
        )
        for q in ("q1", "q3")
    }
    flagged = (
        _unpivot(df, columns, id_cols)
        .withColumns(quartiles)
        .withColumn("fence_side", fence_side())
    )
    return (
        _with_column_names(flagged.filter("fence_side IS NOT NULL"), columns)
        .selectExpr(
            *map(quoted, id_cols), "column_name", "value AS outlier_value", "fence_side"
        )
        .distinct()
    )


def fence_side() -> Column:
    """Return ``low`` or ``high`` if ``value`` is outside the IQR fences of ``q1`` and ``q3``."""
    margin = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    return F.expr(f"""CASE WHEN value < q1 - {margin} - {_FENCE_TOLERANCE} THEN 'low'
                 WHEN value > q3 + {margin} + {_FENCE_TOLERANCE} THEN 'high' END""")


def bin_range(min_value: Column, max_value: Column) -> tuple[Column, Column]:
    """Return the histogram bounds, padded by 0.5 on each side for a constant column."""
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    return min_value - margin, max_value + margin


def bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return a value's bin index. The last bin is closed, and out-of-range values are clamped."""
    position = F.floor(bins * (value - low) / (high - low))
    return F.greatest(F.lit(0), F.least(F.lit(bins - 1), position)).cast("int")


def _quantile_position(share: float) -> str:
    """Return SQL for the zero-based position of a quantile in the sorted values."""
    return f"{share}D * (n_values - 1)"


def _quantile(share: float) -> Column:
    """Compute a quantile by linear interpolation.

    ``rank`` is a cumulative count, so the value at position p is the first with ``rank > p``.
    """
    position = _quantile_position(share)
    lower, upper = (
        f"min(if(rank > {fn}({position}), least, NULL))" for fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")


def _unpivot(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    require_columns(df, [*columns, *id_cols])
    values = F.array(*map(present_double, columns)).cast("array<double>")
    return df.select(
        *map(quoted, id_cols), F.posexplode(values).alias("_position", "value")
    )


def _with_column_names(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = F.lit(list(columns)).cast("array<string>")
    return long_df.withColumn("column_name", F.get(names, "_position")).drop(
        "_position"
    )
