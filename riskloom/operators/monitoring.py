"""Build monitoring records from scored batches and parse the records logged by other sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import json_values
from riskloom.functions.columns import pushdown_barrier
from riskloom.functions.times import iso_text, parse_iso, week_start
from riskloom.operators.distribution import Distribution, melt
from riskloom.operators.history import class_1_share
from riskloom.operators.json_documents import replace_nan_with_null, with_parsed_json
from riskloom.operators.moments import merge_partial_stats

RECORD_SCHEMA = """
    batch_id string, timestamp string, model_version bigint, n_predictions bigint,
    n_class_0 bigint, n_class_1 bigint, proportion_class_1 double, avg_probability_class_1 double,
    total_historical_predictions bigint,
    feature_stats map<string, struct<
        mean: double, std: double, min: double, max: double, median: double>>"""
# The statistics stored per feature, and the fields of the flat summary.
FEATURE_STATISTICS = ("mean", "std", "min", "max", "median")
_POOLED_STATISTICS = ("mean", "std", "min", "max")
SUMMARY_FIELDS = (
    "timestamp",
    "model_version",
    "n_predictions",
    "proportion_class_1",
    "avg_probability_class_1",
)


def build_monitoring_records(
    totals: DataFrame, history: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Build one record per batch in ``history``, joining ``totals`` to exact feature statistics."""
    stat_fields = ", ".join(f"{name}_value AS {name}" for name in FEATURE_STATISTICS)
    entries = f"sort_array(collect_list(struct(column_name, struct({stat_fields}))))"
    feature_stats = (
        Distribution(history, features, ["batch_id"])
        .summary()
        .groupBy("batch_id")
        .agg(F.expr(f"map_from_entries({entries}) AS feature_stats"))
    )
    return totals.join(feature_stats, "batch_id").select(
        "batch_id",
        iso_text(F.col("run_time")).alias("timestamp"),
        F.expr("* EXCEPT (batch_id, run_time)"),
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten monitoring records to one row per batch and feature."""
    per_feature = records.selectExpr(
        "*", "explode(feature_stats) AS (feature_name, stats)"
    )
    handled_columns = ("batch_id", "timestamp", "feature_stats")
    return per_feature.select(
        "batch_id",
        "feature_name",
        parse_iso(F.col("timestamp")).alias("run_time"),
        *(name for name in records.columns if name not in handled_columns),
        *(F.expr(f"stats.{name} AS {name}_value") for name in FEATURE_STATISTICS),
    )


def running_statistics(predictions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mergeable statistics (all but the median) per batch and feature.

    This is a single aggregation, so it also runs on a stream, with one state row per output row.
    """
    melted = melt(
        predictions, features, ["batch_id", "prediction", "probability_class_1"]
    )
    return melted.groupBy("batch_id", F.col("column_name").alias("feature_name")).agg(
        F.count("*").alias("n_predictions"),
        class_1_share().alias("proportion_class_1"),
        F.avg("probability_class_1").alias("avg_probability_class_1"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` as an untrusted monitoring record.

    ``is_valid`` is true if the whole line is one JSON object. Missing or mistyped fields are
    null, as are all fields of a truncated line.
    """
    record = F.col("_record")
    fields = F.struct(
        json_values.is_object(record).alias("is_valid"),
        parse_iso(json_values.as_string(record, "$.timestamp")).alias("run_time"),
        *(
            json_values.as_integer(record, f"$.{name}").alias(name)
            for name in ("model_version", "n_predictions")
        ),
        *(
            json_values.as_number(record, f"$.{name}").alias(name)
            for name in ("proportion_class_1", "avg_probability_class_1")
        ),
    )
    return (
        with_parsed_json(lines, "_record", replace_nan_with_null(F.col("line_text")))
        .withColumn("_fields", pushdown_barrier(fields))
        .select(
            *lines.drop("line_text").columns,
            "_fields.*",
            json_values.as_map(record, "$.feature_stats").alias("feature_stats"),
        )
    )


def extract_logged_runs(lines: DataFrame) -> DataFrame:
    """Return records with a timestamp and at least one prediction, deduplicating lines per site."""
    distinct_lines = lines.select("site_name", "line_text").distinct()
    return parse_log_lines(distinct_lines).filter(
        "run_time IS NOT NULL AND n_predictions >= 1"
    )


def pooled_feature_trends(runs: DataFrame) -> DataFrame:
    """Pool per-run feature statistics into weekly statistics without reading the underlying rows.

    Runs of equal size have equal weight and are merged first, leaving one partial aggregate per size.
    """
    group_keys = ["week_start", "feature_name"]
    stats = [
        json_values.as_number(F.col("stats"), f"$.{name}").alias(name)
        for name in _POOLED_STATISTICS
    ]
    per_feature = runs.select(
        week_start(F.col("run_time")).alias("week_start"),
        F.col("n_predictions").alias("run_size"),
        F.expr("explode(feature_stats) AS (feature_name, stats)"),
    ).withColumn("stats", pushdown_barrier(F.struct(*stats)))
    within_run_squares = "sum((run_size - 1) * pow(coalesce(stats.std, 0), 2))"
    stats_by_size = (
        per_feature.filter("stats.mean IS NOT NULL")
        .groupBy(*group_keys, "run_size")
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("run_size").alias("n"),
            F.avg("stats.mean").alias("mean"),
            F.expr(
                f"{within_run_squares} + sum(run_size) * var_pop(stats.mean) AS squares"
            ),
            F.min("stats.min").alias("least"),
            F.max("stats.max").alias("greatest"),
        )
    )
    return merge_partial_stats(
        stats_by_size, group_keys, F.sum("n_runs").alias("n_runs")
    ).select(
        *group_keys,
        "n_runs",
        F.col("n_values").alias("n_predictions"),
        *(f"{name}_value" for name in _POOLED_STATISTICS),
    )
