"""Score instances, build responses and aggregate serving metrics."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import json_values
from riskloom.functions.columns import pushdown_barrier
from riskloom.functions.numbers import finite_or_null
from riskloom.functions.scores import (
    ClassNames,
    prediction_columns,
    confidence_band,
    is_positive,
    logistic_score,
)
from riskloom.functions.times import hour_start, iso_text
from riskloom.operators.model import LogisticModel
from riskloom.operators.requests import MAX_INSTANCES, explode_request_instances
from riskloom.operators.validation import explain_invalid, validate_instances

UNKNOWN_CLIENT = "unknown"
_RELEASES_SCHEMA = """array<struct<
    registered_at: timestamp_ntz, version: bigint, features: array<string>,
    coefficients: array<double>, intercept: double>>"""


def score_instances(
    instances: DataFrame, model: LogisticModel, class_names: ClassNames
) -> DataFrame:
    """Validate each instance and add its unrounded ``probability`` and prediction columns.

    An invalid instance gets an error code and null predictions without affecting other instances.
    """
    return (
        validate_instances(instances, model.features)
        .withColumns(
            {"probability": model.score(), "model_version": model.version_column()}
        )
        .select("*", *prediction_columns(F.col("probability"), class_names))
    )


def score_with_model_as_of(
    requests: DataFrame,
    releases: Sequence[tuple[LogisticModel, datetime]],
    class_names: ClassNames,
    max_instances: int = MAX_INSTANCES,
) -> DataFrame:
    """Score each request's instances with the highest model version registered as of its receipt.

    ``releases`` must be sorted by version. Requests that predate them all are refused as no_model.
    """
    release_records = [
        {"registered_at": registered_at.isoformat(), **vars(model)}
        for model, registered_at in releases
    ]
    available_releases = F.filter(
        F.from_json(F.lit(json.dumps(release_records)), _RELEASES_SCHEMA),
        lambda release: release["registered_at"] <= F.col("received_at"),
    )
    requests_with_model = requests.withColumn(
        "_model", F.try_element_at(available_releases, F.lit(-1))
    )

    model = F.col("_model")
    instance = F.col("instance")
    all_features = sorted(
        {name for release, _ in releases for name in release.features}
    )
    feature_map = F.map_from_arrays(
        F.lit(all_features).cast("array<string>"),
        F.array(
            *(
                json_values.as_numeric(instance, json_values.key_path(name))
                for name in all_features
            )
        ),
    ).cast("map<string,double>")
    values = F.transform(
        model["features"], lambda name: finite_or_null(F.col("_sent")[name])
    )
    probability = logistic_score(values, model["coefficients"], model["intercept"])
    scored = (
        explode_request_instances(requests_with_model, max_instances)
        .withColumn("_sent", pushdown_barrier(feature_map))
        .withColumns(
            {
                "probability": finite_or_null(probability),
                "model_version": model["version"],
                "refusal": F.when(model.isNull(), "no_model").otherwise(
                    F.col("refusal")
                ),
            }
        )
        .withColumn("is_valid", F.col("probability").isNotNull())
    )
    with_errors = explain_invalid(scored, model["features"]).drop("_model", "_sent")
    return with_errors.select(
        "*", *prediction_columns(F.col("probability"), class_names)
    )


def build_instance_results(scored: DataFrame) -> DataFrame:
    """Return each instance's status (scored, invalid or refused) with its prediction or error."""
    return scored.selectExpr(
        "request_id",
        "instance_index",
        "received_at",
        "if(refusal IS NOT NULL, 'refused', if(is_valid, 'scored', 'invalid')) AS verdict",
        "coalesce(refusal, error_code) AS reason",
        "error_features",
        "model_version",
        "score",
        "prediction",
        "confidence",
    )


def build_single_responses(scored: DataFrame, model: LogisticModel) -> DataFrame:
    """Build the response to each single-instance request: a prediction or a detailed error."""
    is_valid = F.col("is_valid")
    is_invalid = F.col("error_code").isNotNull()
    error_details = {
        "error_features": F.col("error_features"),
        "expected_features": F.lit(list(model.features)),
        "received_features": F.col("received_features"),
    }
    return scored.select(
        "request_id",
        _status_code(is_valid),
        F.coalesce("refusal", "error_code").alias("error_code"),
        "score",
        "prediction",
        "confidence",
        *_success_fields(is_valid),
        *(
            F.when(is_invalid, detail).alias(name)
            for name, detail in error_details.items()
        ),
    )


def build_batch_responses(scored: DataFrame) -> DataFrame:
    """Build the response to each batch request, with predictions and errors in input order.

    The collected arrays are bounded by the instance limit enforced during envelope validation.
    """
    is_served = F.col("refusal").isNull()
    prediction_sql = (
        "if(is_valid, struct(instance_index, score, prediction, confidence), NULL)"
    )
    error_sql = "if(error_code IS NOT NULL, struct(instance_index, error_code), NULL)"
    return (
        scored.groupBy("request_id", "received_at", "refusal", "model_version")
        .agg(
            F.expr(f"sort_array(collect_list({prediction_sql})) AS predictions"),
            F.expr(f"sort_array(collect_list({error_sql})) AS errors"),
        )
        .select(
            "request_id",
            _status_code(is_served),
            F.col("refusal").alias("error_code"),
            F.when(is_served, F.col("predictions")).alias("predictions"),
            F.when(is_served, F.size("predictions").cast("bigint")).alias("total"),
            F.expr("if(size(errors) > 0, errors, NULL) AS errors"),
            *_success_fields(is_served),
        )
    )


def response_summary(scored: DataFrame, class_names: ClassNames) -> DataFrame:
    """Aggregate instance counts, label shares, mean score and confidence per accepted request."""
    label_counts = {
        name: F.count_if(F.col("prediction") == name) for name in reversed(class_names)
    }
    n_scored = F.count_if("is_valid")
    return (
        filter_accepted_instances(scored)
        .groupBy("request_id")
        .agg(
            F.count("*").alias("n_sent"),
            n_scored.alias("n_scored"),
            F.expr("count_if(NOT is_valid) AS n_failed"),
            *(n.alias(f"n_{name}") for name, n in label_counts.items()),
            *(
                F.try_divide(n, n_scored).alias(f"{name}_share")
                for name, n in label_counts.items()
            ),
            F.avg("score").alias("mean_score"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )


def daily_confidence_bands(scored: DataFrame) -> DataFrame:
    """Count predictions by day, label and confidence band, with their share of the daily total."""
    band_counts = (
        scored.filter("is_valid")
        .groupBy(
            F.to_date("received_at").alias("request_day"),
            "prediction",
            confidence_band(F.col("confidence")).alias("confidence_band"),
        )
        .agg(F.count("*").alias("n_instances"))
    )
    daily_total = F.sum("n_instances").over(Window.partitionBy("request_day"))
    return band_counts.withColumn("day_share", F.col("n_instances") / daily_total)


def client_error_report(validated: DataFrame) -> DataFrame:
    """Count refused requests and invalid instances per client."""
    client = F.coalesce("client_name", F.lit(UNKNOWN_CLIENT)).alias("client_name")
    return (
        validated.groupBy(client)
        .agg(
            _request_count(),
            F.count("refusal").alias("n_refused"),
            _instance_count(),
            F.expr("count_if(refusal IS NULL AND NOT is_valid) AS n_invalid"),
        )
        .withColumn("invalid_share", F.try_divide("n_invalid", "n_instances"))
    )


def hourly_traffic(scored: DataFrame, class_names: ClassNames) -> DataFrame:
    """Aggregate requests, instances, predictions, positives and mean score by hour received."""
    return scored.groupBy(hour_start(F.col("received_at")).alias("hour_start")).agg(
        _request_count(),
        _instance_count(),
        F.count_if("is_valid").alias("n_scored"),
        F.count_if(is_positive(F.col("probability"))).alias(
            f"n_{class_names.positive}"
        ),
        F.avg("probability").alias("mean_score"),
    )


def filter_accepted_instances(instances: DataFrame) -> DataFrame:
    """Drop the placeholder rows of requests that have no instances."""
    return instances.filter("instance_index >= 0")


def _request_count() -> Column:
    """Count requests without a distinct count: each has exactly one row with index 0 or -1."""
    return F.expr("count_if(instance_index <= 0) AS n_requests")


def _instance_count() -> Column:
    return F.expr("count_if(instance_index >= 0) AS n_instances")


def _status_code(is_success: Column) -> Column:
    return F.when(is_success, 200).otherwise(400).alias("status_code")


def _success_fields(is_success: Column) -> list[Column]:
    """Return the model version and timestamp, using the request time so reruns are idempotent."""
    return [
        F.when(is_success, F.col("model_version")).alias("model_version"),
        F.when(is_success, iso_text(F.col("received_at"))).alias("timestamp"),
    ]
