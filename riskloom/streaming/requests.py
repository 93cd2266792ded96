"""Streaming scoring and monitoring of requests.

Requests may be redelivered or arrive arbitrarily late, so no watermark is used. Request ids stay
in the deduplication state indefinitely, and no request is dropped or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom import diabetes
from riskloom.functions.scores import ClassNames
from riskloom.operators import serving
from riskloom.operators.model import LogisticModel
from riskloom.operators.requests import deduplicate_requests, explode_request_instances
from riskloom.sources.registry import load_releases
from riskloom.sources.versioned import DraftVersion
from riskloom.streaming.runner import StreamOutput


def score_requests(
    requests_df: DataFrame,
    model: LogisticModel,
    output: StreamOutput,
    class_names: ClassNames = diabetes.CLASS_NAMES,
) -> StreamingQuery:
    """Append a result for each instance and each rejected request, with any rejection reason."""
    return output.append(
        serving.build_instance_results(_scored(requests_df, model, class_names))
    )


def score_with_model_refresh(
    requests_df: DataFrame,
    read_versions: Callable[[], DataFrame],
    output: StreamOutput,
    model_name: str = diabetes.MODEL_NAME,
    class_names: ClassNames = diabetes.CLASS_NAMES,
) -> StreamingQuery:
    """Score requests and append to ``verdicts``, reloading the model registry per micro-batch.

    The model version is selected as of the time a request was received, so a late request gets
    the same result as if it had been processed on time.
    """

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        releases = load_releases(read_versions(), model_name)
        scored_df = serving.score_with_model_as_of(batch_df, releases, class_names)
        draft.append({"verdicts": serving.build_instance_results(scored_df)})

    return output.publish_each(deduplicate_requests(requests_df), write_batch)


def monitor_requests(
    requests_df: DataFrame,
    model: LogisticModel,
    output: StreamOutput,
    class_names: ClassNames = diabetes.CLASS_NAMES,
) -> StreamingQuery:
    """Maintain the ``hourly`` table, counting a late request in the hour it was received."""
    hourly_df = serving.hourly_traffic(
        _scored(requests_df, model, class_names), class_names
    )
    return output.keep_current(hourly_df, "hourly")


def _scored(
    requests_df: DataFrame, model: LogisticModel, class_names: ClassNames
) -> DataFrame:
    return serving.score_instances(
        explode_request_instances(deduplicate_requests(requests_df)), model, class_names
    )
