"""Queries for feature retrieval, snapshot materialization and feature audits."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import diabetes
from riskloom.diabetes import (
    FEATURES,
    ENTITY_KEY,
    LABEL_COLUMN,
    MEASUREMENT_COLUMNS,
    TIMESTAMP_COLUMN,
)
from riskloom.functions.times import timestamp_ntz_lit, micros_between
from riskloom.operators import feature_audits, latest
from riskloom.operators.retrieval import FeatureCatalog, FeatureSelection
from riskloom.plans.snapshots import Snapshot
from riskloom.plans.training_set import build_training_set
from riskloom.queries.inputs import load_latest_readings, load, load_predictors_view
from riskloom.queries.run_times import (
    DAILY_RUNS,
    DECEMBER,
    EARLIER_BUILD_TIME,
    FIRST_LOADED_DAY,
    RUN_TIME,
)
from riskloom.session import new_workspace_path, run_concurrently
from riskloom.sources.tables import DatasetStore


def feature_view_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the key, timestamp and model features from the feature view, with NaN as null."""
    return load_predictors_view(spark, sf_dir).only(FEATURES).rows()


def point_in_time_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each label to the model features of its patient's latest reading within the 2-day TTL."""
    labels = load(spark, sf_dir, "patient_outcomes")
    return (
        _load_catalog(spark, sf_dir)
        .select("model_inputs")
        .historical(labels, TIMESTAMP_COLUMN)
    )


def training_set_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the point-in-time training set as a named dataset and read it back."""
    return build_training_set(
        load(spark, sf_dir, "patient_outcomes"),
        _load_catalog(spark, sf_dir),
        [f"predictors:{name}" for name in FEATURES],
        DatasetStore(spark, new_workspace_path(spark, "datasets")),
        "diabetes_training_set",
    )


def multi_view_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Point-in-time join entity rows to measurements and diagnoses from separate feature views."""
    entities = load(spark, sf_dir, "entity_rows").select(
        "lookup_id", ENTITY_KEY, TIMESTAMP_COLUMN
    )
    return (
        _load_catalog(spark, sf_dir)
        .select("patient_record")
        .historical(entities, TIMESTAMP_COLUMN)
    )


def point_in_time_no_expiry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each label to its latest reading with no TTL, adding feature age to help choose one."""
    view_without_ttl = replace(
        load_predictors_view(spark, sf_dir).only(FEATURES), ttl=None
    )
    labels = load(spark, sf_dir, "patient_outcomes")
    joined = FeatureSelection([view_without_ttl], provenance=True).historical(
        labels, TIMESTAMP_COLUMN
    )
    age = micros_between(F.col("predictors_timestamp"), F.col(TIMESTAMP_COLUMN))
    return joined.withColumn("age_micros", age).drop("predictors_timestamp")


def point_in_time_as_known(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrieve historical features using only readings ingested by each entity row's timestamp."""
    entities = load(spark, sf_dir, "entity_rows").select(
        "lookup_id", ENTITY_KEY, TIMESTAMP_COLUMN
    )
    selection = _load_catalog(spark, sf_dir).select("model_inputs", provenance=True)
    return selection.historical(entities, TIMESTAMP_COLUMN, as_known=True).drop(
        "predictors_timestamp"
    )


def features_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrieve measurements as of the run time, ignoring each entity row's own timestamp."""
    entities = load(spark, sf_dir, "entity_rows").select(
        "lookup_id", ENTITY_KEY, timestamp_ntz_lit(RUN_TIME).alias("as_of_time")
    )
    selection = _load_catalog(spark, sf_dir).select("all_measures", provenance=True)
    return (
        selection.as_of(entities, RUN_TIME)
        .withColumnRenamed("predictors_timestamp", "feature_timestamp")
        .drop("reading_id")
    )


def derived_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute on-demand features from stored features and request data."""
    derived_columns = {
        "glucose_plus_val1": F.try_add("glucose", "val_to_add"),
        "bmi_plus_val2": F.try_add("bmi", "val_to_add_2"),
    }
    selection = _load_catalog(spark, sf_dir).select(
        ["predictors:glucose", "predictors:bmi"], derived_columns
    )
    features = selection.historical(
        load(spark, sf_dir, "entity_rows"), TIMESTAMP_COLUMN
    )
    return features.select("lookup_id", "glucose", "bmi", *derived_columns)


def latest_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each patient's latest row from the feature history, without using a snapshot."""
    return load_predictors_view(spark, sf_dir).newest()


def top_complete_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 highest patient IDs whose latest reading before the run time is complete."""
    readings = load_latest_readings(spark, sf_dir)
    return latest.top_complete_entities(
        readings, [ENTITY_KEY], FEATURES, diabetes.PATIENTS_PER_RUN
    )


def online_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up entity rows in both views' snapshots, returning nulls for unknown patients."""
    entities = load(spark, sf_dir, "entity_rows").select("lookup_id", ENTITY_KEY)
    feature_refs = [
        *diabetes.FEATURE_SERVICES["model_inputs"],
        f"target:{LABEL_COLUMN}",
    ]
    selection = _load_catalog(spark, sf_dir).select(feature_refs, provenance=True)
    get_snapshot = partial(Snapshot, new_workspace_path(spark, "snapshots"))
    materialize_tasks = (
        partial(get_snapshot(view).materialize, None, RUN_TIME)
        for view in selection.views
    )
    run_concurrently(spark, *materialize_tasks)
    features = selection.latest(entities, lambda view: get_snapshot(view).read())
    has_reading = F.col("predictors_timestamp").isNotNull().alias("has_reading")
    return features.select(
        "lookup_id", ENTITY_KEY, has_reading, *FEATURES, LABEL_COLUMN
    )


def materialize_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize December into one snapshot per view and full outer join the two."""
    root = new_workspace_path(spark, "snapshots")
    snapshots = [Snapshot(root, view) for view in _load_catalog(spark, sf_dir).views]
    run_concurrently(
        spark, *(partial(snapshot.materialize, *DECEMBER) for snapshot in snapshots)
    )
    readings, labels = (snapshot.read() for snapshot in snapshots)
    return readings.select(
        ENTITY_KEY,
        F.col(TIMESTAMP_COLUMN).alias("feature_timestamp"),
        *MEASUREMENT_COLUMNS,
    ).join(
        labels.select(
            ENTITY_KEY, F.col(TIMESTAMP_COLUMN).alias("outcome_timestamp"), LABEL_COLUMN
        ),
        ENTITY_KEY,
        "full",
    )


def materialize_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize a snapshot up to the day before the run time, then resume for the last day."""
    snapshot = Snapshot(
        new_workspace_path(spark, "snapshots"), load_predictors_view(spark, sf_dir)
    )
    snapshot.catch_up(replace(DAILY_RUNS, last=RUN_TIME - DAILY_RUNS.every))
    snapshot.catch_up(DAILY_RUNS)
    return snapshot.read().select(
        ENTITY_KEY, "reading_id", TIMESTAMP_COLUMN, *MEASUREMENT_COLUMNS
    )


def materialize_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the daily snapshot with late-arriving readings and report what changed."""
    view = load_predictors_view(spark, sf_dir).dated(FIRST_LOADED_DAY)
    snapshot = Snapshot(new_workspace_path(spark, "snapshots"), view)
    snapshot.catch_up(replace(DAILY_RUNS, first=FIRST_LOADED_DAY + DAILY_RUNS.every))
    changes = snapshot.backfill(FIRST_LOADED_DAY, RUN_TIME)
    old_reading_id = F.col("old.reading_id").alias("old_reading_id")
    return changes.select(
        ENTITY_KEY, "reading_id", TIMESTAMP_COLUMN, old_reading_id, "change_kind"
    )


def training_set_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count labels per day with complete, incomplete, expired or missing features."""
    labels = load(spark, sf_dir, "patient_outcomes")
    return feature_audits.label_coverage(
        labels, TIMESTAMP_COLUMN, load_predictors_view(spark, sf_dir).only(FEATURES)
    )


def dataset_version_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each day of the training set as new, modified or unchanged since the earlier build."""
    labels = load(spark, sf_dir, "patient_outcomes")
    view = load_predictors_view(spark, sf_dir).only(FEATURES)
    return feature_audits.training_set_changes(
        labels, TIMESTAMP_COLUMN, view, EARLIER_BUILD_TIME
    )


def serving_skew_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each batch's served features with historical retrieval to detect serving skew."""
    history = load(spark, sf_dir, "prediction_history")
    return feature_audits.serving_skew(
        history, load_predictors_view(spark, sf_dir).only(FEATURES)
    )


def snapshot_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the patients in each daily snapshot and those with fresh or complete features."""
    view = load_predictors_view(spark, sf_dir).only(FEATURES)
    return feature_audits.snapshot_freshness(view, DAILY_RUNS).select(
        F.to_date("run_time").alias("snapshot_day"),
        F.col("n_entities").alias("n_patients"),
        "n_fresh",
        "n_complete",
        "n_fresh_complete",
    )


def _load_catalog(spark: SparkSession, sf_dir: str) -> FeatureCatalog:
    return diabetes.build_feature_catalog(
        load(spark, sf_dir, "patient_features"), load(spark, sf_dir, "patient_outcomes")
    )
