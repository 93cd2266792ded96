"""Audits of stored features: label coverage, late arrivals, serving skew and freshness."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_non_missing, nan_to_null
from riskloom.functions.times import RunSchedule, timestamp_ntz_lit
from riskloom.operators.as_of import AsOfSource, as_of_join
from riskloom.operators.latest import latest_record_spans
from riskloom.operators.views import FeatureView


def label_coverage(labels: DataFrame, time_col: str, view: FeatureView) -> DataFrame:
    """Count labels per day by whether their features are absent, expired, partial or complete."""
    source = AsOfSource(_completeness_flags(view), view.time, view.tiebreak)
    joined = as_of_join(
        labels.select(*view.keys, time_col), view.keys, time_col, {"row": source}
    )
    state = (
        F.when(F.col("row").isNull(), "no_reading")
        .when(_is_expired(view, F.col("row"), F.col(time_col)), "expired")
        .when(F.col("row.is_complete"), "complete")
        .otherwise("incomplete")
    )
    counts = [
        F.count_if(F.col("state") == name).alias(f"n_{name}")
        for name in ("no_reading", "expired", "incomplete", "complete")
    ]
    return (
        joined.select(F.to_date(time_col).alias("label_day"), state.alias("state"))
        .groupBy("label_day")
        .agg(F.count("*").alias("n_labels"), *counts)
        .withColumn("complete_share", F.expr("n_complete / n_labels"))
    )


def training_set_changes(
    labels: DataFrame, time_col: str, view: FeatureView, built_at: datetime
) -> DataFrame:
    """Compare, per day, a training set built now with the one built at ``built_at``.

    Both versions are computed in the same pass, so duplicate labels don't need to be matched
    between them afterwards.
    """
    if view.arrival is None:
        raise ValueError(f"view {view.name} doesn't record when its rows arrived")
    had_arrived = F.coalesce(
        F.col(view.arrival) < timestamp_ntz_lit(built_at), F.lit(False)
    )
    sources = {
        "known": replace(view, source=view.source.filter(had_arrived)).timeline(),
        "late": replace(view, source=view.source.filter(~had_arrived)).timeline(),
    }
    joined = as_of_join(
        labels.select(*view.keys, time_col), view.keys, time_col, sources
    )
    joined = joined.withColumn("best", F.greatest("known", "late"))
    old, new = (
        F.struct(*(F.col(row)[x] for x in view.features)) for row in ("known", "best")
    )
    in_old_set = F.col(time_col) < timestamp_ntz_lit(built_at)
    day_status = (
        F.when(F.col("n_old") == 0, "new")
        .when(F.col("n_changed") > 0, "modified")
        .otherwise("unchanged")
    )
    return (
        joined.groupBy(F.to_date(time_col).alias("label_day"))
        .agg(
            F.count_if(in_old_set).alias("n_old"),
            F.count("*").alias("n_new"),
            F.count_if(in_old_set & ~old.eqNullSafe(new)).alias("n_changed"),
        )
        .withColumn("day_status", day_status)
    )


def serving_skew(history: DataFrame, view: FeatureView) -> DataFrame:
    """Compare, per batch, the logged features with a point-in-time lookup on the current data.

    Features that a run didn't log are skipped. Expired rows are still compared, and are also
    counted separately.
    """
    time_col = "prediction_timestamp"
    logged_features = [nan_to_null(history, name).alias(name) for name in view.features]
    joined = as_of_join(
        history.select(*view.keys, time_col, "batch_id", *logged_features),
        view.keys,
        time_col,
        {"row": replace(view, ttl=None).timeline()},
    )
    row = F.col("row")
    has_mismatch = reduce(
        or_,
        (
            F.col(name).isNotNull() & ~row[name].eqNullSafe(F.col(name))
            for name in view.features
        ),
    )
    return joined.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(row.isNull()).alias("n_no_reading"),
        F.count_if(row.isNotNull() & has_mismatch).alias("n_different"),
        F.count_if(row.isNotNull() & ~has_mismatch).alias("n_same"),
        F.count_if(_is_expired(view, row, F.col(time_col))).alias("n_expired"),
    )


def snapshot_freshness(view: FeatureView, schedule: RunSchedule) -> DataFrame:
    """Count the total, fresh and complete entities in the snapshot at each scheduled run.

    Snapshots are not materialized. Each row emits a +1 delta when it becomes the latest record
    and a -1 delta when it expires or is superseded; cumulative sums give the counts per run.
    """
    event_time = F.col(view.time)
    spans = latest_record_spans(
        _completeness_flags(view),
        view.keys,
        view.order,
        schedule.run_after(event_time),
        schedule.n_runs,
    )
    stale_run = F.col("to_run")
    if view.ttl is not None:
        stale_run = F.least(stale_run, schedule.run_after(event_time + view.ttl))
    deltas = spans.withColumn("stale_run", stale_run).selectExpr(
        "CAST(is_complete AS INT) AS complete",
        "stack(3, from_run, 1, 1, stale_run, 0, -1, to_run, -1, 0) AS (run, held, fresh)",
    )
    all_runs = view.source.sparkSession.range(schedule.n_runs).selectExpr(
        "0 AS complete", "id AS run", "0 AS held", "0 AS fresh"
    )
    metrics = {
        "n_entities": "held",
        "n_fresh": "fresh",
        "n_complete": "held * complete",
        "n_fresh_complete": "fresh * complete",
    }
    run_deltas = (
        deltas.filter(F.col("run") < schedule.n_runs)
        .unionByName(all_runs)
        .groupBy("run")
        .agg(*(F.expr(f"sum({delta}) AS {name}") for name, delta in metrics.items()))
    )
    # An unpartitioned window is safe here: there is one row per run, regardless of entity count.
    cumulative_window = Window.orderBy("run")
    return run_deltas.select(
        schedule.time_of(F.col("run")).alias("run_time"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in metrics),
    )


def _completeness_flags(view: FeatureView) -> DataFrame:
    """Replace the view's feature columns with an ``is_complete`` flag to reduce shuffle size."""
    is_complete = all_non_missing(list(view.features)).alias("is_complete")
    return view.rows().select(*view.keys, *view.order, is_complete)


def _is_expired(view: FeatureView, row: Column, as_of: Column) -> Column:
    return F.lit(False) if view.ttl is None else row[view.time] < as_of - view.ttl
