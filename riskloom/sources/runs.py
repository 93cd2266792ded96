"""The training run log: one JSON record per run, including the trained model."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.model import LogisticModel
from riskloom.sources import files
from riskloom.sources.tables import validate_name

_RUN_SCHEMA = """
    run_id string,
    tags map<string, string>,
    params struct<
        penalty: string, solver: string, max_iter: int, test_share: double, seed: bigint,
        n_features: int, n_train_samples: bigint, n_test_samples: bigint,
        train_positive_ratio: double>,
    metrics struct<acc_train: double, acc_test: double, objective: double, n_iterations: int>,
    test_confusion struct<tn: bigint, fp: bigint, fn: bigint, tp: bigint>,
    model struct<features: array<string>, coefficients: array<double>, intercept: double>"""


@dataclass(frozen=True)
class TrainingRun:
    run_id: str
    tags: dict[str, str]
    params: dict[str, Any]
    metrics: dict[str, float]
    test_confusion: dict[str, int]
    model: LogisticModel


@dataclass(frozen=True)
class RunLog:
    """Writes each run atomically to ``<run_id>.json``, preventing duplicate or partial records."""

    spark: SparkSession
    root: str

    def get(self, run_id: str) -> TrainingRun | None:
        if not files.exists(self.spark, self._path(run_id)):
            return None
        record = json.loads(files.read_text(self.spark, self._path(run_id)))
        return TrainingRun(**{**record, "model": LogisticModel(**record["model"])})

    def append(self, run: TrainingRun) -> None:
        files.create_text_file_atomically(
            self.spark, self._path(run.run_id), json.dumps(asdict(run)) + "\n"
        )

    def read(self) -> DataFrame:
        """Read all runs into a DataFrame for comparison."""
        return self.spark.read.schema(_RUN_SCHEMA).json(self.root)

    def tracked(self) -> DataFrame:
        """Return the runs in tracking server format, using the dataset as the experiment name."""

        def build_entries_sql(column: str, value_sql: str) -> str:
            entries_sql = (
                f"map_entries(from_json(to_json({column}), 'map<string, string>'))"
            )
            return f"transform({entries_sql}, entry -> struct(entry.key AS name, {value_sql})) AS {column}"

        return self.read().selectExpr(
            "run_id",
            "tags.dataset AS experiment_name",
            "run_id AS run_name",
            "CAST(_metadata.file_modification_time AS timestamp_ntz) AS started_at",
            "'FINISHED' AS run_status",
            "'active' AS lifecycle_stage",
            build_entries_sql("tags", "entry.value AS value"),
            build_entries_sql("params", "entry.value AS value"),
            build_entries_sql(
                "metrics", "double(entry.value) AS value, 0 AS step, 0 AS logged_at"
            ),
        )

    def _path(self, run_id: str) -> str:
        return f"{self.root}/{validate_name(run_id)}.json"
