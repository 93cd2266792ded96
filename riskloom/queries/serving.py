"""Validation, scoring and reporting queries for requests, JSON files and form entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.diabetes import CLASS_NAMES, FEATURES, FORM_DEFAULTS
from riskloom.functions.json_values import is_object
from riskloom.functions.scores import prediction_columns, confidence_band
from riskloom.functions.times import week_start
from riskloom.operators import requests, serving, validation
from riskloom.operators.drift import feature_range_report
from riskloom.plans.serving import (
    serve_batch_requests,
    serve_single_requests,
    score_files,
)
from riskloom.queries.inputs import load, load_served_model
from riskloom.session import new_workspace_path, repartition_small_scan

_INSTANCE_KEY = ("request_id", "instance_index")
_PREDICTION_COLUMNS = ("score", "prediction", "confidence")


def single_request_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a score or the first validation error for each single-patient request."""
    responses_df = serve_single_requests(
        load(spark, sf_dir, "scoring_requests"),
        load(spark, sf_dir, "model_versions"),
        new_workspace_path(spark, "responses"),
    )
    return responses_df.select(
        "request_id", "status_code", "error_code", *_PREDICTION_COLUMNS, "model_version"
    )


def batch_request_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predictions and errors for each batch request, in input order."""
    responses_df = serve_batch_requests(
        load(spark, sf_dir, "scoring_requests"),
        load(spark, sf_dir, "model_versions"),
        new_workspace_path(spark, "responses"),
    )
    return responses_df.drop("timestamp")


def json_file_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the submitted JSON files and report the invalid ones."""
    return score_files(
        repartition_small_scan(load(spark, sf_dir, "instance_files")),
        load_served_model(spark, sf_dir),
    )


def form_entry_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score manually entered forms, using defaults for values that can't be parsed as numbers."""
    raw_forms_df = repartition_small_scan(load(spark, sf_dir, "form_entries"))
    forms_df = validation.coerce_with_defaults(raw_forms_df, FORM_DEFAULTS)
    return (
        forms_df.withColumn("probability", load_served_model(spark, sf_dir).score())
        .select(
            "entry_id",
            *FEATURES,
            "n_defaults",
            *prediction_columns(F.col("probability"), CLASS_NAMES),
        )
        .withColumn("confidence_band", confidence_band(F.col("confidence")))
    )


def explode_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each batch request into indexed JSON instances, or one error row if rejected."""
    instances_df = requests.explode_request_instances(
        _load_requests(spark, sf_dir, requests.BATCH_ENDPOINT)
    )
    return instances_df.select(
        *_INSTANCE_KEY,
        "refusal",
        is_object(F.col("instance")).alias("is_object"),
        F.to_json("instance").alias("item"),
    )


def validate_instances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each instance's first error under the serving rules and the affected features."""
    features = load_served_model(spark, sf_dir).features
    validated_df = validation.validate_instances(
        _load_instances(spark, sf_dir), features
    )
    return validated_df.select(*_INSTANCE_KEY, "error_code", "error_features")


def validate_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate instances against the strict schema: cast numeric strings and reject negatives."""
    validated_df = validation.validate_strict(_load_instances(spark, sf_dir), FEATURES)
    return validated_df.select(*_INSTANCE_KEY, "error_code", "bad_features", *FEATURES)


def validate_batches_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each batch request's envelope against the strict schema."""
    return requests.validate_envelopes(
        _load_requests(spark, sf_dir, requests.BATCH_ENDPOINT)
    ).select("request_id", "error_code", "n_instances", "n_not_objects")


def feature_set_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the missing model features and the extra keys of each submitted JSON object."""
    features = load_served_model(spark, sf_dir).features
    diff_df = validation.feature_set_diff(_load_instances(spark, sf_dir), features)
    return diff_df.select(*_INSTANCE_KEY, "missing_features", "extra_features")


def score_instances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten accepted requests to one row per instance, with features and prediction if valid."""
    scored_df = serving.filter_accepted_instances(_scored(spark, sf_dir))
    feature_exprs = [
        f"double(if(is_valid, {name if name in scored_df.columns else 'NULL'}, NULL)) AS {name}"
        for name in FEATURES
    ]
    return scored_df.selectExpr(
        *_INSTANCE_KEY, "is_valid", *feature_exprs, *_PREDICTION_COLUMNS
    )


def response_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each batch request: instance counts, class shares, mean score and confidence."""
    scored_df = _scored(spark, sf_dir, requests.BATCH_ENDPOINT)
    return serving.response_summary(scored_df, CLASS_NAMES)


def confidence_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily predictions by predicted label and confidence band (six combinations)."""
    return serving.daily_confidence_bands(_scored(spark, sf_dir))


def request_error_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected requests and invalid instances per client."""
    return serving.client_error_report(_scored(spark, sf_dir))


def request_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report weekly drift of request feature values against the training set."""
    features_df = validation.extract_numeric_features(
        _load_instances(spark, sf_dir), FEATURES
    )
    weekly_df = features_df.withColumn("week_start", week_start(F.col("received_at")))
    return feature_range_report(
        weekly_df, ["week_start"], load(spark, sf_dir, "training_examples"), FEATURES
    )


def _load_requests(
    spark: SparkSession, sf_dir: str, endpoint: str | None = None
) -> DataFrame:
    return requests.deduplicate_requests(
        load(spark, sf_dir, "scoring_requests"), endpoint
    )


def _load_instances(spark: SparkSession, sf_dir: str) -> DataFrame:
    return serving.filter_accepted_instances(
        requests.explode_request_instances(_load_requests(spark, sf_dir))
    )


def _scored(spark: SparkSession, sf_dir: str, endpoint: str | None = None) -> DataFrame:
    instances_df = requests.explode_request_instances(
        _load_requests(spark, sf_dir, endpoint)
    )
    return serving.score_instances(
        instances_df, load_served_model(spark, sf_dir), CLASS_NAMES
    )
