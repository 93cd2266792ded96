"""Streaming scoring of entity ids, and monitoring of prediction batches as they are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import diabetes
from riskloom.operators.model import LogisticModel, score_table
from riskloom.operators.monitoring import running_statistics
from riskloom.operators.retrieval import FeatureSelection
from riskloom.plans.snapshots import Snapshot
from riskloom.sources.versioned import DraftVersion
from riskloom.streaming.runner import StreamOutput


def score_lookups(
    entities_df: DataFrame,
    snapshot: Snapshot,
    model: LogisticModel,
    output: StreamOutput,
) -> StreamingQuery:
    """Score each micro-batch of entities against the current snapshot and append to ``scores``.

    No rows are dropped; each gets a ``verdict`` of scored, incomplete or unknown.
    """
    selection = FeatureSelection([snapshot.view.only(model.features)], provenance=True)
    scoring_status = (
        F.when(F.col(f"{snapshot.view.name}_timestamp").isNull(), "unknown")
        .when(F.col("prediction").isNull(), "incomplete")
        .otherwise("scored")
    )

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        features_df = selection.latest(batch_df, lambda _: snapshot.read())
        draft.append(
            {
                "scores": score_table(features_df, model).withColumn(
                    "verdict", scoring_status
                )
            }
        )

    return output.publish_each(entities_df, write_batch)


def monitor_batches(
    predictions_df: DataFrame,
    output: StreamOutput,
    features: Sequence[str] = diabetes.FEATURES,
) -> StreamingQuery:
    """Maintain the ``statistics`` table, even when a prediction batch spans micro-batches."""
    return output.keep_current(
        running_statistics(predictions_df, features), "statistics"
    )
