"""Batch scoring and prediction history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.diabetes import FEATURES, ENTITY_KEY
from riskloom.operators import history, model, preparation
from riskloom.operators.monitoring import flatten_records
from riskloom.plans import scoring
from riskloom.plans.end_to_end import Deployment, bootstrap
from riskloom.plans.monitoring import score_and_monitor
from riskloom.plans.retention import AuditStore, apply_retention
from riskloom.queries.inputs import load, load_predictors_view, load_served_model
from riskloom.queries.run_times import (
    AUDIT_START,
    DAILY_RUNS,
    EXPORT_STEP,
    LAST_EXPORT_TIME,
    RUN_TIME,
)
from riskloom.session import new_workspace_path
from riskloom.sources.batches import PartitionedBatchStore
from riskloom.sources.csv_files import unpack_archive

PINNED_VERSION = 3
_SCORE_COLUMNS = (
    "prediction",
    "probability_class_0",
    "probability_class_1",
    "model_version",
)


def score_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run daily scoring on top of the existing history and return the new batch as stored."""
    deployment = Deployment(
        spark, new_workspace_path(spark, "deployment"), tables_dir=sf_dir
    )
    deployment.history.write(load(spark, sf_dir, "prediction_history"))
    versions_df = load(spark, sf_dir, "model_versions")
    return scoring.run_daily_scoring(
        deployment.snapshot(),
        versions_df,
        deployment.batch_files,
        deployment.history,
        RUN_TIME,
    ).batch


def score_and_monitor_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run daily scoring and monitoring for all patients and return batch statistics and drift."""
    deployment = Deployment(
        spark, new_workspace_path(spark, "deployment"), tables_dir=sf_dir
    )
    deployment.history.write(load(spark, sf_dir, "prediction_history"))
    statistics_df, drift_df = score_and_monitor(
        deployment.snapshot().view,
        load(spark, sf_dir, "model_versions"),
        deployment.batch_files,
        deployment.history,
        load(spark, sf_dir, "training_examples"),
        deployment.monitoring_dir,
        RUN_TIME,
    )
    feature_drift_df = drift_df.selectExpr("inline(features)").select(
        "feature_name", "psi", "mean_shift"
    )
    return (
        flatten_records(statistics_df)
        .drop("run_time")
        .join(feature_drift_df, "feature_name", "left")
    )


def csv_to_predictions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the archived CSV exports, train and register a model, and score its first batch."""
    workspace = new_workspace_path(spark, "deployment")
    exports_dir = f"{workspace}/exports"
    unpack_archive(load(spark, sf_dir, "intake_lines"), exports_dir)
    deployment = Deployment(spark, workspace)
    return bootstrap(
        deployment, exports_dir, LAST_EXPORT_TIME, EXPORT_STEP, RUN_TIME
    ).batch


def align_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the served model's input matrix from complete readings, in model feature order."""
    features = load_served_model(spark, sf_dir).features
    readings_df = preparation.filter_complete_rows(
        load(spark, sf_dir, "patient_features"), features
    )
    return preparation.align_features(readings_df, [ENTITY_KEY], features)


def score_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the class and class probabilities of every reading with the latest model."""
    scored_df = model.score_table(
        load(spark, sf_dir, "patient_features"), load_served_model(spark, sf_dir)
    )
    return scored_df.select("reading_id", ENTITY_KEY, *_SCORE_COLUMNS)


def score_pinned_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the training set with a pinned earlier model version, using its own feature list."""
    pinned_model = load_served_model(spark, sf_dir, PINNED_VERSION)
    scored_df = model.score_table(
        load(spark, sf_dir, "training_examples"), pinned_model
    )
    return scored_df.select("example_id", *_SCORE_COLUMNS)


def score_all_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each patient's latest reading and write the predictions as a single batch."""
    view = load_predictors_view(spark, sf_dir).only(FEATURES)
    batch_store = PartitionedBatchStore(spark, new_workspace_path(spark, "batches"))
    return scoring.score_population(
        view, load_served_model(spark, sf_dir), batch_store, RUN_TIME
    )


def daily_scoring_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill every past daily run with the latest model, using point-in-time features."""
    view = load_predictors_view(spark, sf_dir).only(FEATURES)
    history_store = PartitionedBatchStore(spark, new_workspace_path(spark, "history"))
    scoring.rescore_runs(
        view, load_served_model(spark, sf_dir), history_store, DAILY_RUNS
    )
    return history_store.read().select(
        "batch_id", ENTITY_KEY, "reading_id", "prediction", "probability_class_1"
    )


def history_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the prediction history: row and batch counts, time range and positive rate."""
    return history.history_summary(load(spark, sf_dir, "prediction_history"))


def batch_prediction_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return class counts, positive rate and the running total of predictions for each batch."""
    return history.batch_totals(load(spark, sf_dir, "prediction_history")).selectExpr(
        "batch_id",
        "n_predictions",
        "n_class_0",
        "n_class_1",
        "proportion_class_1 AS positive_rate",
        "total_historical_predictions",
    )


def history_since(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all predictions made after the audit start time."""
    return history.filter_predictions_since(
        load(spark, sf_dir, "prediction_history"), AUDIT_START
    )


def batch_file_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every batch to the audit store, apply 30-day retention and count the retained rows."""
    history_df = load(spark, sf_dir, "prediction_history")
    audit_store = AuditStore(spark, new_workspace_path(spark, "audit"))
    audit_store.add(history_df)
    return apply_retention(history_df, audit_store, RUN_TIME)


def approx_patients_scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct patients scored as of each batch."""
    distinct_counts_df = history.approx_distinct_entities(
        load(spark, sf_dir, "prediction_history"), ENTITY_KEY
    )
    return distinct_counts_df.withColumnsRenamed(
        {"batch_entities": "batch_patients", "entities_so_far": "patients_so_far"}
    )
