"""The model registry: a small table with one row per registered version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.model import LogisticModel
from riskloom.session import create_small_dataframe
from riskloom.sources.versioned import Version, VersionedFolder

REGISTRY_SCHEMA = """
    model_id string, model_name string, model_version bigint, registered_at timestamp_ntz,
    feature_names array<string>, coefficients array<double>, intercept double"""


def load_model(
    versions_df: DataFrame, name: str, version: int | None = None
) -> LogisticModel:
    """Load the given model version, or the latest by default. Raises ``LookupError`` if missing."""
    if version is not None:
        versions_df = versions_df.filter(F.col("model_version") == version)
    row = _order_versions_desc(versions_df, name).first()
    if not row:
        error_detail = "no version" if version is None else f"no version {version}"
        raise LookupError(f"model {name} has {error_detail}")
    return _model(row)


def load_releases(
    versions_df: DataFrame, name: str
) -> list[tuple[LogisticModel, datetime]]:
    """Load all versions of a model with their registration times, in ascending version order."""
    rows = _order_versions_desc(versions_df, name).collect()
    return [(_model(row), row.registered_at) for row in reversed(rows)]


def load_models(versions_df: DataFrame, name: str) -> list[LogisticModel]:
    """Load all versions of a model in ascending order. Raises ``LookupError`` if there are none."""
    models = [model for model, _ in load_releases(versions_df, name)]
    if not models:
        raise LookupError(f"model {name} has no version")
    return models


class ModelRegistry:
    """A file-based model registry. Registered versions are immutable."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def versions(self) -> DataFrame:
        return self._rows(self.folder.current())

    def adopt(self, versions_df: DataFrame) -> None:
        """Import versions from another registry, skipping any ``model_id`` that already exists."""
        draft = self.folder.draft()
        if draft.previous:
            existing_df = self._rows(draft.previous)
            versions_df = existing_df.unionByName(
                versions_df.join(existing_df, "model_id", "left_anti")
            )
        draft.write({"versions": versions_df}).publish()

    def register(
        self, name: str, model: LogisticModel, run_id: str, registered_at: datetime
    ) -> int:
        """Register the model as the next version of ``name`` and return its version number.

        Idempotent per run: if ``run_id`` is already registered, its existing version is returned.
        """
        model_id = f"{name}@{run_id}"
        draft = self.folder.draft()
        existing_df = self._rows(draft.previous)
        is_this_run = F.col("model_id") == model_id
        latest_version, existing_version = (
            existing_df.filter(F.col("model_name") == name)
            .agg(
                F.max("model_version"),
                F.max(F.when(is_this_run, F.col("model_version"))),
            )
            .first()
        )
        if existing_version is not None:
            return existing_version
        version = (latest_version or 0) + 1
        weights = (list(model.features), list(model.coefficients), model.intercept)
        new_df = create_small_dataframe(
            self.spark,
            [(model_id, name, version, registered_at, *weights)],
            REGISTRY_SCHEMA,
        )
        draft.write({"versions": existing_df.unionByName(new_df).coalesce(1)}).publish()
        return version

    def _rows(self, version: Version | None) -> DataFrame:
        if version is None:
            return create_small_dataframe(self.spark, [], REGISTRY_SCHEMA)
        return version.table("versions")


def _order_versions_desc(versions_df: DataFrame, name: str) -> DataFrame:
    model_versions_df = versions_df.filter(F.col("model_name") == name)
    return model_versions_df.orderBy(
        F.desc("model_version"), F.desc("registered_at"), F.desc("model_id")
    )


def _model(row: Row) -> LogisticModel:
    return LogisticModel(
        row.feature_names, row.coefficients, row.intercept, row.model_version
    )
