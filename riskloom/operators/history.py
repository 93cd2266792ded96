"""Summaries of the prediction history. Rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted
from riskloom.functions.times import timestamp_ntz_lit

# 2**14 HyperLogLog registers give a standard error of 0.8% with 8 KB sketches.
_SKETCH_BITS = 14


def history_summary(history: DataFrame) -> DataFrame:
    """Return one row with prediction and batch counts, time range and class 1 proportion."""
    return history.agg(
        F.count("*").alias("n_predictions"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("prediction_timestamp").alias("first_prediction"),
        F.max("prediction_timestamp").alias("last_prediction"),
        class_1_share().alias("proportion_class_1"),
    )


def batch_totals(
    history: DataFrame, other_batches: DataFrame | None = None
) -> DataFrame:
    """Compute each batch's run time, model version, class counts, mean score and running total.

    ``other_batches`` supplies precomputed ``n_predictions`` for batches that count towards the
    running total of predictions without being scanned.
    """
    totals = history.groupBy("batch_id").agg(
        F.max("prediction_timestamp").alias("run_time"),
        F.max("model_version").alias("model_version"),
        F.count("*").alias("n_predictions"),
        F.expr("count_if(prediction = 0) AS n_class_0"),
        F.expr("count_if(prediction = 1) AS n_class_1"),
        class_1_share().alias("proportion_class_1"),
        F.avg("probability_class_1").alias("avg_probability_class_1"),
    )
    if other_batches is not None:
        batch_sizes = other_batches.select("batch_id", "n_predictions")
        totals = totals.unionByName(batch_sizes, allowMissingColumns=True)
    running_sum = F.sum("n_predictions").over(_cumulative_window())
    return totals.withColumn("total_historical_predictions", running_sum).dropna(
        subset="n_class_0"
    )


def batch_inventory(history: DataFrame, key: str, sum_cols: Sequence[str]) -> DataFrame:
    """Compute reconciliation metrics per batch: counts, control totals and all-null columns."""
    columns = sorted(name for name in history.columns if name != "batch_id")
    all_null_names = [
        F.when(F.expr(f"count({quoted(name)}) = 0"), name) for name in columns
    ]
    return history.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(key).alias("n_entities"),
        *(F.sum(quoted(name)).alias(f"sum_{name}") for name in sum_cols),
        F.array_compact(F.array(*all_null_names)).alias("absent_columns"),
    )


def filter_predictions_since(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the predictions made strictly after ``cutoff``."""
    return history.filter(F.col("prediction_timestamp") > timestamp_ntz_lit(cutoff))


def approx_distinct_entities(history: DataFrame, key: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct entity counts without shuffling ids."""
    sketches = history.groupBy("batch_id").agg(
        F.count("*").alias("n"), F.hll_sketch_agg(key, _SKETCH_BITS).alias("sketch")
    )
    return sketches.select(
        "batch_id",
        F.sum("n").over(_cumulative_window()).alias("total_historical_predictions"),
        _hll_estimate(F.col("sketch")).alias("batch_entities"),
        _hll_estimate(F.hll_union_agg("sketch").over(_cumulative_window())).alias(
            "entities_so_far"
        ),
    )


def class_1_share() -> Column:
    return F.expr("try_divide(count_if(prediction = 1), count(*))")


def _cumulative_window() -> WindowSpec:
    """Return a window over the current batch and all preceding ones.

    It is unpartitioned, so only use it on data already aggregated to one row per batch.
    """
    return Window.orderBy("batch_id")


def _hll_estimate(sketch: Column) -> Column:
    # The self-union forces an estimate from the registers alone, which is independent of row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
