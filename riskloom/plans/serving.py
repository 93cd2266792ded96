"""Batch jobs that score logged requests and input files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import diabetes
from riskloom.functions.scores import ClassNames
from riskloom.operators import serving
from riskloom.operators.model import LogisticModel
from riskloom.operators.requests import (
    BATCH_ENDPOINT,
    MAX_INSTANCES,
    SINGLE_ENDPOINT,
    deduplicate_requests,
    explode_file_instances,
    explode_request_instances,
)
from riskloom.sources.json_files import write_json_lines
from riskloom.sources.registry import load_model


def serve_single_requests(
    requests: DataFrame,
    model_versions: DataFrame,
    output_dir: str,
    model_name: str = diabetes.MODEL_NAME,
    names: ClassNames = diabetes.CLASS_NAMES,
) -> DataFrame:
    """Write one JSON response per single-instance request, and return the written responses."""
    model = load_model(model_versions, model_name)
    instances = explode_request_instances(
        deduplicate_requests(requests, SINGLE_ENDPOINT)
    )
    responses = serving.build_single_responses(
        serving.score_instances(instances, model, names), model
    )
    return write_json_lines(responses, output_dir, "single_responses")


def serve_batch_requests(
    requests: DataFrame,
    model_versions: DataFrame,
    output_dir: str,
    model_name: str = diabetes.MODEL_NAME,
    max_instances: int = MAX_INSTANCES,
    names: ClassNames = diabetes.CLASS_NAMES,
) -> DataFrame:
    """Write one JSON response per multi-instance request, and return the written responses."""
    model = load_model(model_versions, model_name)
    instances = explode_request_instances(
        deduplicate_requests(requests, BATCH_ENDPOINT), max_instances
    )
    responses = serving.build_batch_responses(
        serving.score_instances(instances, model, names)
    )
    return write_json_lines(responses, output_dir, "batch_responses", keep_nulls=True)


def score_files(
    files: DataFrame,
    model: LogisticModel,
    max_instances: int = MAX_INSTANCES,
    names: ClassNames = diabetes.CLASS_NAMES,
) -> DataFrame:
    """Score the instances in JSON documents. An invalid file yields one row with index -1."""
    scored = serving.score_instances(
        explode_file_instances(files, max_instances), model, names
    )
    error_code = F.coalesce("refusal", "error_code").alias("error_code")
    return scored.select(
        "file_name", "instance_index", error_code, "score", "prediction", "confidence"
    )
