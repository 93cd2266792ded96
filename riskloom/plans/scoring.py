"""Batch scoring jobs: daily scoring, full-population scoring, and rescoring of past runs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom import diabetes
from riskloom.functions.columns import quoted
from riskloom.functions.times import RunSchedule, batch_id_at, timestamp_ntz_lit
from riskloom.operators.history import history_summary
from riskloom.operators.latest import top_complete_entities
from riskloom.operators.model import LogisticModel, score_table, with_batch_metadata
from riskloom.operators.preparation import filter_complete_rows
from riskloom.operators.views import FeatureView
from riskloom.plans.snapshots import Snapshot
from riskloom.session import checkpoint
from riskloom.sources.batches import BATCH_ID_COLUMN, PartitionedBatchStore
from riskloom.sources.registry import load_model

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringReport:
    """Result of a scoring run: the stored batch, row counts per class, and the history summary."""

    batch: DataFrame
    class_sizes: dict[int, int]
    history: Row


def run_daily_scoring(
    snapshot: Snapshot,
    model_versions: DataFrame,
    batch_store: PartitionedBatchStore,
    history: PartitionedBatchStore,
    run_time: datetime,
    model_name: str = diabetes.MODEL_NAME,
    limit: int | None = diabetes.PATIENTS_PER_RUN,
) -> ScoringReport:
    """Refresh the snapshot and score the top ``limit`` complete entities, or all if it is None.

    The batch is written to both ``batch_store`` and ``history``, as Parquet and CSV. The batch id
    is derived from the run time, so a retry overwrites the batch instead of duplicating rows.
    """
    model = load_model(model_versions, model_name)
    view = snapshot.view
    snapshot.refresh(run_time)
    if limit is None:
        entities = filter_complete_rows(snapshot.read(), model.features)
    else:
        entities = top_complete_entities(
            snapshot.read(), view.keys, model.features, limit
        )

    batch = checkpoint(_score_batch(entities, view, model, run_time))
    class_sizes = dict(batch.groupBy("prediction").count().collect())
    if not class_sizes:
        raise ValueError(
            f"no entity has all of {', '.join(model.features)} at {run_time}"
        )
    for store in (batch_store, history):
        store.write(batch, gather=False)

    history_df = history.read()
    summary = history_summary(history_df).first()
    _log.info("scored at %s, rows per class %s; %s", run_time, class_sizes, summary)
    return ScoringReport(_filter_batch(history_df, run_time), class_sizes, summary)


def score_population(
    view: FeatureView,
    model: LogisticModel,
    batch_store: PartitionedBatchStore,
    run_time: datetime,
) -> DataFrame:
    """Score every entity whose latest row before ``run_time`` is complete, ignoring the TTL."""
    complete_rows = filter_complete_rows(
        view.dated(end=run_time).newest(), model.features
    )
    batch = _score_batch(complete_rows, view, model, run_time)
    batch_store.write(batch, gather=False, ids=[batch_id_at(run_time)])
    return _filter_batch(batch_store.read(), run_time)


def rescore_runs(
    view: FeatureView,
    model: LogisticModel,
    history: PartitionedBatchStore,
    schedule: RunSchedule,
) -> None:
    """Rescore past runs in one pass using point-in-time features, writing one batch per run."""
    complete_rows = filter_complete_rows(
        view.valid_at_each(schedule), model.features
    ).drop(view.time)
    batches = with_batch_metadata(
        score_table(complete_rows, model), F.col("run_time")
    ).drop("run_time")
    history.write(batches, ids=[batch_id_at(run_time) for run_time in schedule.times()])


def _filter_batch(batches: DataFrame, run_time: datetime) -> DataFrame:
    return batches.filter(F.col(BATCH_ID_COLUMN) == batch_id_at(run_time))


def _score_batch(
    df: DataFrame, view: FeatureView, model: LogisticModel, run_time: datetime
) -> DataFrame:
    features_df = df.select(*view.keys, *map(quoted, view.features))
    return with_batch_metadata(
        score_table(features_df, model), timestamp_ntz_lit(run_time)
    )
