"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom import diabetes
from riskloom.diabetes import FEATURES, MODEL_NAME, build_predictors_view
from riskloom.operators.model import LogisticModel
from riskloom.operators.views import FeatureView
from riskloom.queries.run_times import RUN_TIME
from riskloom.session import configure_session
from riskloom.sources.registry import load_model


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Load a table by name, configuring the session first since callers may pass any session."""
    return diabetes.load(configure_session(spark), sf_dir, name)


def load_predictors_view(spark: SparkSession, sf_dir: str) -> FeatureView:
    return build_predictors_view(load(spark, sf_dir, "patient_features"))


def load_latest_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the model features from each patient's latest reading before the run time."""
    return (
        load_predictors_view(spark, sf_dir).only(FEATURES).dated(end=RUN_TIME).newest()
    )


def load_served_model(
    spark: SparkSession, sf_dir: str, version: int | None = None
) -> LogisticModel:
    return load_model(load(spark, sf_dir, "model_versions"), MODEL_NAME, version)
