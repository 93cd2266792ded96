"""Streaming jobs that each replay a stored table in micro-batches and run to completion."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import diabetes
from riskloom.diabetes import (
    FEATURES,
    ENTITY_KEY,
    LABEL_COLUMN,
    MEASUREMENT_COLUMNS,
    TIMESTAMP_COLUMN,
    build_predictors_view,
)
from riskloom.plans.snapshots import Snapshot
from riskloom.queries.inputs import load, load_predictors_view, load_served_model
from riskloom.queries.run_times import RUN_TIME
from riskloom.session import new_workspace_path, configure_session
from riskloom.sources.csv_files import unpack_archive
from riskloom.streaming import exports, features, predictions, requests
from riskloom.streaming.runner import StreamOutput
from riskloom.streaming.sources import REPLAY_MICRO_BATCHES, replay_table_as_stream
from riskloom.streaming.training_set import StreamingTrainingSet

STATE_PARTITIONS_SETTING = "spark.riskloom.statePartitions"


def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and score the request stream, writing each result exactly once."""
    output = _create_stream_output(spark, is_stateful=True)
    request_stream = _read_stream(spark, sf_dir, "scoring_requests")
    requests.score_requests(
        request_stream, load_served_model(spark, sf_dir), output
    ).awaitTermination()
    return output.appended().select(
        "request_id", "instance_index", "verdict", "score", "prediction", "confidence"
    )


def stream_model_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each streamed request with the model version that was current when it was received."""
    output = _create_stream_output(spark, is_stateful=True)
    requests.score_with_model_refresh(
        _read_stream(spark, sf_dir, "scoring_requests"),
        lambda: load(spark, sf_dir, "model_versions"),
        output,
    ).awaitTermination()
    scored_df = output.versions.accumulated("verdicts").filter("verdict = 'scored'")
    return scored_df.select(
        "request_id", "instance_index", "model_version", "score", "prediction"
    )


def stream_request_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate hourly traffic, failure and score metrics from the request stream."""
    output = _create_stream_output(spark, is_stateful=True)
    request_stream = _read_stream(spark, sf_dir, "scoring_requests")
    requests.monitor_requests(
        request_stream, load_served_model(spark, sf_dir), output
    ).awaitTermination()
    return output.versions.require().table("hourly")


def stream_feature_push(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Push readings to a history and a snapshot; return the snapshot with history row counts."""
    view = build_predictors_view(_read_stream(spark, sf_dir, "patient_features"))
    snapshot = Snapshot(new_workspace_path(spark, "snapshots"), view)
    features.push_features(snapshot).awaitTermination()
    history_counts_df = (
        features.read_pushed_history(snapshot)
        .groupBy(ENTITY_KEY)
        .agg(F.count("*").alias("n_history_rows"))
    )
    return (
        snapshot.read()
        .select(ENTITY_KEY, "reading_id", TIMESTAMP_COLUMN, *MEASUREMENT_COLUMNS)
        .join(history_counts_df, ENTITY_KEY)
    )


def stream_lookup_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score a stream of patient IDs by looking up their latest materialized features."""
    output = _create_stream_output(spark)
    snapshot = Snapshot(
        new_workspace_path(spark, "snapshots"),
        load_predictors_view(spark, sf_dir).only(FEATURES),
    )
    snapshot.materialize(None, RUN_TIME)
    lookup_stream = _read_stream(spark, sf_dir, "entity_rows").select(
        "lookup_id", ENTITY_KEY
    )
    model = load_served_model(spark, sf_dir)
    predictions.score_lookups(lookup_stream, snapshot, model, output).awaitTermination()
    scores_df = output.versions.accumulated("scores").replace(
        "unknown", "unknown_patient", "verdict"
    )
    return scores_df.select(
        "lookup_id", ENTITY_KEY, "verdict", "probability_class_1", "prediction"
    )


def stream_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the point-in-time training set from the label and reading streams."""
    label_stream = _read_stream(spark, sf_dir, "patient_outcomes")
    view = build_predictors_view(_read_stream(spark, sf_dir, "patient_features")).only(
        FEATURES
    )
    training_set = StreamingTrainingSet(
        label_stream, ["label_id"], TIMESTAMP_COLUMN, view, _create_stream_output(spark)
    )
    training_set.start().awaitTermination()
    feature_columns = [f"features.{name}" for name in ("reading_id", *FEATURES)]
    return training_set.read().select(
        "label_id", ENTITY_KEY, TIMESTAMP_COLUMN, LABEL_COLUMN, *feature_columns
    )


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the archived CSV exports from a landing directory and return per-file load counts."""
    output = _create_stream_output(spark)
    landing_dir = new_workspace_path(spark, "exports")
    lines_df = load(spark, sf_dir, "intake_lines")
    aliases = unpack_archive(lines_df, landing_dir)
    files_per_trigger = math.ceil(
        lines_df.filter("line_no = 1").count() / REPLAY_MICRO_BATCHES
    )
    query = exports.load_exports(
        landing_dir, output, files_per_delivery=files_per_trigger, aliases=aliases
    )
    query.awaitTermination()
    return exports.read_load_records(output)


def stream_batch_monitoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each batch's monitoring statistics from the prediction stream."""
    output = _create_stream_output(spark, is_stateful=True)
    prediction_stream = _read_stream(spark, sf_dir, "prediction_history")
    predictions.monitor_batches(prediction_stream, output).awaitTermination()
    return output.versions.require().table("statistics")


def _read_stream(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return replay_table_as_stream(
        configure_session(spark),
        diabetes.table_path(sf_dir, name),
        diabetes.SCHEMAS[name],
    )


def _create_stream_output(
    spark: SparkSession, is_stateful: bool = False
) -> StreamOutput:
    default_parallelism = str(spark.sparkContext.defaultParallelism)
    partitions = (
        int(spark.conf.get(STATE_PARTITIONS_SETTING, default_parallelism))
        if is_stateful
        else None
    )
    return StreamOutput(
        spark, new_workspace_path(spark, "stream"), partitions=partitions
    )
