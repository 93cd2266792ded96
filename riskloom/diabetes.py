"""Table schemas, features, feature views and serving defaults for the diabetes risk system.

Operators do not depend on this module. Jobs take their defaults from it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scores import ClassNames
from riskloom.operators.retrieval import FeatureCatalog
from riskloom.operators.views import FeatureView
from riskloom.sources.registry import REGISTRY_SCHEMA
from riskloom.sources.tables import read_parquet

ENTITY_KEY = "patient_id"
TIMESTAMP_COLUMN = "event_timestamp"
LABEL_COLUMN = "outcome"

# Patient measurements and their SQL types, in the column order of the CSV exports.
MEASUREMENT_COLUMNS = {
    "pregnancies": "bigint",
    "glucose": "bigint",
    "blood_pressure": "bigint",
    "skin_thickness": "bigint",
    "insulin": "bigint",
    "bmi": "double",
    "diabetes_pedigree_function": "double",
    "age": "bigint",
}
EXPORT_COLUMNS = {**MEASUREMENT_COLUMNS, LABEL_COLUMN: "bigint"}
# Measurements used as model features, in alphabetical order.
FEATURES = ("bmi", "diabetes_pedigree_function", "glucose", "insulin", "skin_thickness")
# Identifier and timestamp columns of a training set, which carry no clinical information.
METADATA_COLUMNS = (
    "example_id",
    "label_id",
    "reading_id",
    ENTITY_KEY,
    TIMESTAMP_COLUMN,
)
FEATURE_TTL = timedelta(days=2)

MODEL_NAME = "diabetes_model"
CLASS_NAMES = ClassNames(negative="no_diabetes", positive="diabetes")
PATIENTS_PER_RUN = 50
# Default values for entry form fields that are blank or can't be parsed.
FORM_DEFAULTS = {
    "bmi": 30.2,
    "diabetes_pedigree_function": 0.45,
    "glucose": 120.0,
    "insulin": 80.0,
    "skin_thickness": 28.0,
}

FEATURE_SERVICES = {
    "model_inputs": [f"predictors:{name}" for name in FEATURES],
    "all_measures": [f"predictors:{name}" for name in MEASUREMENT_COLUMNS],
    "patient_record": [
        *(f"predictors:{name}" for name in MEASUREMENT_COLUMNS),
        f"target:{LABEL_COLUMN}",
    ],
}


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"
_NAME_VALUE_ARRAY_TYPE = "array<struct<name: string, value: string>>"
SCHEMAS = {
    "intake_lines": _LINES_SCHEMA,
    "later_intake_lines": _LINES_SCHEMA,
    "patient_features": f"""
        reading_id bigint, patient_id bigint, event_timestamp timestamp_ntz,
        created_at timestamp_ntz, {_to_ddl(MEASUREMENT_COLUMNS)}""",
    "patient_outcomes": """
        label_id bigint, patient_id bigint, event_timestamp timestamp_ntz, outcome bigint""",
    "entity_rows": """
        lookup_id bigint, patient_id bigint, event_timestamp timestamp_ntz,
        val_to_add bigint, val_to_add_2 bigint""",
    "training_examples": """
        example_id bigint, patient_id bigint, event_timestamp timestamp_ntz, outcome bigint,
        diabetes_pedigree_function double, bmi double, skin_thickness bigint, insulin bigint,
        glucose bigint""",
    "model_versions": REGISTRY_SCHEMA,
    "prediction_history": """
        patient_id bigint, bmi double, diabetes_pedigree_function double, glucose bigint,
        insulin bigint, skin_thickness bigint, prediction bigint, probability_class_0 double,
        probability_class_1 double, prediction_timestamp timestamp_ntz, batch_id string,
        model_version bigint""",
    "scoring_requests": """
        request_id bigint, received_at timestamp_ntz, client_name string, endpoint string,
        content_type string, request_body string""",
    "instance_files": "file_id bigint, file_name string, file_text string",
    "form_entries": """
        entry_id bigint, entered_at timestamp_ntz, glucose string, bmi string,
        diabetes_pedigree_function string, insulin string, skin_thickness string""",
    "monitoring_log": "log_line_id bigint, site_name string, line_text string",
    "training_runs": f"""
        run_id bigint, experiment_name string, run_name string, started_at timestamp_ntz,
        ended_at timestamp_ntz, run_status string, lifecycle_stage string, tags {_NAME_VALUE_ARRAY_TYPE},
        params {_NAME_VALUE_ARRAY_TYPE}, model_id string,
        metrics array<struct<
            name: string, value: double, step: bigint, logged_at: timestamp_ntz>>""",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from ``folder`` using its declared schema."""
    return read_parquet(spark, table_path(folder, name), SCHEMAS[name])


def build_predictors_view(readings_df: DataFrame) -> FeatureView:
    """Build the feature view of patient measurements.

    ``reading_id`` and ``created_at`` are optional because newly ingested tables have neither.
    """
    return FeatureView(
        "predictors",
        readings_df,
        keys=[ENTITY_KEY],
        time=TIMESTAMP_COLUMN,
        features=MEASUREMENT_COLUMNS,
        ttl=FEATURE_TTL,
        tiebreak=["reading_id"] if "reading_id" in readings_df.columns else [],
        arrival="created_at" if "created_at" in readings_df.columns else None,
    )


def build_target_view(labels_df: DataFrame) -> FeatureView:
    """Build the feature view of diagnosis labels."""
    return FeatureView(
        "target",
        labels_df,
        keys=[ENTITY_KEY],
        time=TIMESTAMP_COLUMN,
        features={LABEL_COLUMN: "bigint"},
        ttl=FEATURE_TTL,
        tiebreak=["label_id"] if "label_id" in labels_df.columns else [],
    )


def build_feature_catalog(
    readings_df: DataFrame, labels_df: DataFrame
) -> FeatureCatalog:
    return FeatureCatalog(
        [build_predictors_view(readings_df), build_target_view(labels_df)],
        FEATURE_SERVICES,
    )
