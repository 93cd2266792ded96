"""Queries for monitoring records, drift detection and analysis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.diabetes import FEATURES
from riskloom.operators.estimates import approx_summary
from riskloom.operators.monitoring import (
    flatten_records,
    extract_logged_runs,
    pooled_feature_trends,
)
from riskloom.plans import monitoring
from riskloom.queries.inputs import load
from riskloom.session import new_workspace_path, repartition_small_scan


def monitoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log a monitoring record per batch, and read the log back as one row per batch and feature."""
    history = load(spark, sf_dir, "prediction_history")
    return flatten_records(
        monitoring.log_monitoring(history, new_workspace_path(spark, "monitoring"))
    )


def drift_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log each batch's feature drift relative to the training set."""
    reports = monitoring.log_drift(
        load(spark, sf_dir, "prediction_history"),
        load(spark, sf_dir, "training_examples"),
        new_workspace_path(spark, "monitoring"),
    )
    return reports.selectExpr("batch_id", "inline(features)")


def monitoring_log_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the five summary fields from each site log line, flagging malformed lines."""
    lines = repartition_small_scan(load(spark, sf_dir, "monitoring_log"))
    return monitoring.summarise_site_logs(
        lines, new_workspace_path(spark, "monitoring")
    )


def monitoring_feature_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the sites' per-run feature statistics into pooled weekly statistics."""
    return pooled_feature_trends(
        extract_logged_runs(load(spark, sf_dir, "monitoring_log"))
    )


def history_analysis_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regenerate the analysis reports and return the weekly comparison with the other sites."""
    reports = monitoring.publish_history_analysis(
        load(spark, sf_dir, "prediction_history"),
        load(spark, sf_dir, "monitoring_log"),
        new_workspace_path(spark, "analysis"),
    )
    return reports.table("weekly")


def approx_batch_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate medians of the served features and predicted probability per batch."""
    history = load(spark, sf_dir, "prediction_history")
    summary = approx_summary(history, ["probability_class_1", *FEATURES], ["batch_id"])
    return summary.filter("n_values > 0").select(
        "batch_id", "column_name", "n_values", "min_value", "median_value", "max_value"
    )
