"""Explode scoring requests and JSON files into one row per instance.

An *instance* is the JSON value sent to score one entity. Parsing and exploding are projections:
they need no shuffle and run unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import json_values
from riskloom.functions.numbers import strip
from riskloom.operators.json_documents import with_parsed_json

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
MAX_INSTANCES = 1000
NO_INSTANCE_INDEX = -1
_INSTANCES_JSON_PATH = "$.instances"


def deduplicate_requests(requests: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Deduplicate redelivered requests by ``request_id``, optionally filtering to one endpoint."""
    if endpoint is not None:
        requests = requests.filter(F.col("endpoint") == endpoint)
    return requests.dropDuplicates(["request_id"])


def is_json_content(content_type: Column) -> Column:
    media_type = F.lower(strip(F.substring_index(content_type, ";", 1)))
    return F.coalesce(
        media_type.rlike(r"(?s)\Aapplication/(.*\+)?json\z"), F.lit(False)
    )


def explode_request_instances(
    requests: DataFrame, max_instances: int = MAX_INSTANCES
) -> DataFrame:
    """Return one row per ``instance``, with its zero-based ``instance_index`` and request columns.

    A rejected request keeps one row, with index -1 and the rejection reason in ``refusal``.
    """
    body = F.col("_body")
    items = F.col("_items")
    endpoint = F.col("endpoint")
    is_single = endpoint == SINGLE_ENDPOINT
    rejection_reason = (
        F.when(~endpoint.isin(SINGLE_ENDPOINT, BATCH_ENDPOINT), "unknown_endpoint")
        .when(~is_json_content(F.col("content_type")), "bad_content_type")
        .when(
            items.isNull() & ~json_values.has_path(body, _INSTANCES_JSON_PATH),
            "no_instances",
        )
        .otherwise(_list_rejection_reason(items, max_instances))
    )
    parsed_df = with_parsed_json(requests, "_body", F.col("request_body")).withColumn(
        "_items",
        F.when(is_single, F.array(body)).otherwise(
            json_values.as_list(body, _INSTANCES_JSON_PATH)
        ),
    )
    return _explode_items(
        parsed_df.withColumn("refusal", rejection_reason).drop("_body", "request_body")
    )


def explode_file_instances(
    files: DataFrame, max_instances: int = MAX_INSTANCES
) -> DataFrame:
    """Explode files into one row per instance, like :func:`explode_request_instances`.

    Each ``file_text`` holds a single instance or a top-level array of instances.
    """
    body = F.col("_body")
    rejection_reason = F.when(body.isNull(), "bad_file").otherwise(
        _list_rejection_reason(F.col("_items"), max_instances)
    )
    parsed_df = with_parsed_json(files, "_body", F.col("file_text")).withColumn(
        "_items", F.coalesce(json_values.as_list(body), F.array(body))
    )
    return _explode_items(
        parsed_df.withColumn("refusal", rejection_reason).drop("_body", "file_text")
    )


def validate_envelopes(
    requests: DataFrame, max_instances: int = MAX_INSTANCES
) -> DataFrame:
    """Validate each body against the strict schema: an object with an ``instances`` array of objects.

    Adds the ``error_code`` of the first failed check, plus ``n_instances`` and ``n_not_objects``
    when ``instances`` is an array.
    """
    body = F.col("_body")
    items = F.col("_items")
    n_instances = F.col("n_instances")
    missing_list_error = (
        F.when(json_values.is_empty(body), "empty")
        .when(~json_values.is_object(body), "not_object")
        .when(~json_values.has_path(body, _INSTANCES_JSON_PATH), "no_instances")
        .otherwise("not_list")
    )
    error_code = (
        F.when(items.isNull(), missing_list_error)
        .when(n_instances == 0, "too_short")
        .when(n_instances > max_instances, "too_large")
        .when(F.col("n_not_objects") > 0, "item_not_object")
    )
    non_object_items = F.filter(items, lambda item: ~json_values.is_object(item))
    return (
        with_parsed_json(requests, "_body", F.col("request_body"))
        .withColumn("_items", json_values.as_list(body, _INSTANCES_JSON_PATH))
        .withColumn("n_instances", F.array_size(items))
        .withColumn("n_not_objects", F.array_size(non_object_items))
        .withColumn("error_code", error_code)
        .drop("_body", "_items")
    )


def _list_rejection_reason(items: Column, max_instances: int) -> Column:
    if max_instances < 1:
        raise ValueError("a request must be allowed at least one instance")
    size = F.coalesce(F.array_size(items), F.lit(0))
    return F.when(size == 0, "bad_list").when(size > max_instances, "too_large")


def _explode_items(parsed_df: DataFrame) -> DataFrame:
    exploded = parsed_df.selectExpr(
        "* EXCEPT (_items)",
        "posexplode_outer(if(refusal IS NULL, _items, NULL)) AS (instance_index, instance)",
    )
    return exploded.fillna(NO_INSTANCE_INDEX, ["instance_index"])
