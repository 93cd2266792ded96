"""Sketch-based statistics for tables with too many distinct values to shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import present_double
from riskloom.operators.distribution import QUARTILES, STATISTICS, fence_side, melt
from riskloom.operators.moments import merge_partial_stats
from riskloom.operators.skew import broadcast_if_small
from riskloom.session import checkpoint

# Roughly the smallest KLL sketch that keeps all rank errors within 0.1% at 99% confidence; the
# confidence for a single quartile is much higher. It is exact up to this many values and stays
# under 75 KB.
SKETCH_SIZE = 3072
_SKETCHES_PER_MERGE = 1000


def approx_summary(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Compute exact moments, min and max, and approximate quartiles. Null groups are excluded.

    Each task builds one sketch per group and column in a single pass. A two-level tree aggregation
    merges them, so that no single task receives the sketches of every partition.
    """
    group_cols = ["column_name", *by]
    column_aggs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            (F.var_pop(value) * F.count(value)).alias("squares"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.kll_sketch_agg_double(value, sketch_size).alias("sketch"),
        )
        for name, value in zip(columns, map(present_double, columns))
    ]
    partial_stats = (
        (df.dropna(subset=list(by)) if by else df)
        .withColumn("_part", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy(*by, "_part")
        .agg(F.array(*column_aggs).alias("_columns"))
        .select(*by, F.inline("_columns"))
    )
    quartiles = {
        name: F.expr(
            f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, {share}D), NULL)"
        )
        for name, share in QUARTILES.items()
    }
    merged = merge_partial_stats(
        partial_stats,
        group_cols,
        F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    return merged.withColumns(quartiles).select(*group_cols, "n_values", *STATISTICS)


def approx_box_stats(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Compute approximate quartiles and the exact outlier count for those quartiles."""
    group_cols = ["column_name", *by]
    summary_cols = [*group_cols, "n_values", *QUARTILES]
    # Checkpoint the estimates so that they can't change through recomputation.
    summary = checkpoint(
        approx_summary(df, columns, by, sketch_size).select(*summary_cols)
    )
    return (
        melt(df, columns, by)
        .filter("value IS NOT NULL")
        .join(broadcast_if_small(summary), group_cols)
        .groupBy(*summary_cols)
        .agg(F.count(fence_side()).alias("n_outliers"))
    )
