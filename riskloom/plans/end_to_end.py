"""Run all four scheduled jobs in order, from CSV exports to a registered model and predictions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom import diabetes
from riskloom.operators.retrieval import FeatureCatalog
from riskloom.plans.content_store import ContentStore
from riskloom.plans.ingest import ingest_exports
from riskloom.plans.scoring import ScoringReport, run_daily_scoring
from riskloom.plans.snapshots import Snapshot
from riskloom.plans.training import train_model
from riskloom.plans.training_set import build_training_set
from riskloom.sources.batches import PartitionedBatchStore
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.runs import RunLog
from riskloom.sources.tables import DatasetStore
from riskloom.sources.versioned import VersionedFolder

FIRST_DATASET = "first-training-set"
FIRST_RUN = "first-training-run"


@dataclass(frozen=True)
class Deployment:
    """Storage locations shared by the jobs of one diabetes deployment, under a single root folder.

    Readings and labels come from ``tables_dir`` if it is set, otherwise from the ingested tables.
    """

    spark: SparkSession
    root: str
    tables_dir: str | None = None

    @property
    def ingested(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/ingested")

    @property
    def datasets(self) -> DatasetStore:
        return DatasetStore(self.spark, f"{self.root}/datasets")

    @property
    def runs(self) -> RunLog:
        return RunLog(self.spark, f"{self.root}/runs")

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, f"{self.root}/registry")

    @property
    def batch_files(self) -> PartitionedBatchStore:
        return PartitionedBatchStore(self.spark, f"{self.root}/predictions")

    @property
    def history(self) -> PartitionedBatchStore:
        return PartitionedBatchStore(self.spark, f"{self.root}/history")

    @property
    def contents(self) -> ContentStore:
        return ContentStore(self.spark, f"{self.root}/contents")

    @property
    def monitoring_dir(self) -> str:
        return f"{self.root}/monitoring"

    def readings(self) -> DataFrame:
        if self.tables_dir:
            return diabetes.load(self.spark, self.tables_dir, "patient_features")
        return self.ingested.require().table("features")

    def labels(self) -> DataFrame:
        if self.tables_dir:
            return diabetes.load(self.spark, self.tables_dir, "patient_outcomes")
        return self.ingested.require().table("labels")

    def catalog(self) -> FeatureCatalog:
        return diabetes.build_feature_catalog(self.readings(), self.labels())

    def snapshot(self) -> Snapshot:
        view = diabetes.build_predictors_view(self.readings()).only(diabetes.FEATURES)
        return Snapshot(f"{self.root}/snapshots", view)


def bootstrap(
    deployment: Deployment,
    input_dir: str,
    end: datetime,
    step: timedelta,
    run_time: datetime,
) -> ScoringReport:
    """Run a new deployment from raw exports through to its first batch of predictions.

    Each stage reads the previous stage's output and is skipped or a no-op if its own output exists.
    Repeating an interrupted call therefore resumes without duplicating a dataset, version or batch.
    """
    if not deployment.ingested.current():
        ingest_exports(deployment.spark, input_dir, deployment.ingested.root, end, step)
    datasets = deployment.datasets
    registry = deployment.registry
    if not datasets.exists(FIRST_DATASET):
        labels = deployment.labels()
        catalog = deployment.catalog()
        build_training_set(labels, catalog, "model_inputs", datasets, FIRST_DATASET)
    run = train_model(datasets, FIRST_DATASET, deployment.runs, FIRST_RUN)
    registry.register(diabetes.MODEL_NAME, run.model, run.run_id, run_time)
    outputs = deployment.batch_files, deployment.history
    return run_daily_scoring(
        deployment.snapshot(), registry.versions(), *outputs, run_time
    )
