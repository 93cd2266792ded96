"""Test reports on small synthetic inputs with hand-computed results for ties and boundaries."""

import json
import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.diabetes import FEATURES, MODEL_NAME, SCHEMAS, load, table_path
from riskloom.operators.lineage import compare_runs
from riskloom.queries import features, monitoring, training
from tests.support import assert_rows, day, logistic

DEFAULT_FEATURE_VALUES = dict.fromkeys(FEATURES, 1)


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(**tables):
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), table_path(tmp_path, name)
            )
        return str(tmp_path)

    return write_tables


def make_reading(reading_id, patient_id, at, **values):
    metadata = {
        "reading_id": reading_id,
        "patient_id": patient_id,
        "event_timestamp": at,
        "created_at": at,
    }
    return {**metadata, **DEFAULT_FEATURE_VALUES, **values}


def label(label_id, patient_id, at, outcome=1):
    return {
        "label_id": label_id,
        "patient_id": patient_id,
        "event_timestamp": at,
        "outcome": outcome,
    }


def prediction(batch_id, patient_id, at, predicted=1, version=1, **values):
    metadata = {
        "batch_id": batch_id,
        "patient_id": patient_id,
        "prediction_timestamp": at,
    }
    return {**metadata, "prediction": predicted, "model_version": version, **values}


def version(model_id, model_version, name=MODEL_NAME):
    weights = {"feature_names": ["bmi"], "coefficients": [1.0], "intercept": 0.0}
    return {
        "model_id": model_id,
        "model_name": name,
        "model_version": model_version,
        **weights,
    }


def run(run_id, accuracy, **fields):
    defaults = {"experiment_name": "e", "run_status": "FINISHED"}
    return {
        "run_id": run_id,
        "metrics": [("acc_test", accuracy, 0, None)],
        **defaults,
        **fields,
    }


def test_training_set_coverage_at_ttl_boundaries(spark, folder_of):
    readings = [
        make_reading(1, 1, day(3)),
        make_reading(2, 2, day(3, microseconds=-1)),
        make_reading(3, 3, day(5, microseconds=1)),
        make_reading(4, 4, day(5)),
        make_reading(5, 4, day(5), bmi=math.nan),
    ]
    labels = [label(patient_id, patient_id, day(5)) for patient_id in (1, 1, 2, 3, 4)]
    data_dir = folder_of(patient_features=readings, patient_outcomes=labels)
    coverage_df = features.training_set_coverage(spark, data_dir)
    assert_rows(coverage_df, [(date(2025, 1, 5), 5, 1, 1, 1, 2, 0.4)])


def test_day_is_modified_only_when_late_reading_supersedes_with_different_values(
    spark, folder_of
):
    late_arrival = {"created_at": day(15)}
    readings = [
        *(
            make_reading(10 * patient_id, patient_id, day(patient_id))
            for patient_id in (1, 2, 3)
        ),
        make_reading(11, 1, day(1), glucose=2, **late_arrival),
        make_reading(21, 2, day(2), **late_arrival),
        make_reading(29, 3, day(3), glucose=2, **late_arrival),
    ]
    labels = [label(n, n, day(n)) for n in (1, 2, 3, 15)]
    data_dir = folder_of(patient_features=readings, patient_outcomes=labels)
    assert_rows(
        features.dataset_version_status(spark, data_dir),
        [
            (date(2025, 1, 1), 1, 1, 1, "modified"),
            (date(2025, 1, 2), 1, 1, 0, "unchanged"),
            (date(2025, 1, 3), 1, 1, 0, "unchanged"),
            (date(2025, 1, 15), 0, 1, 0, "new"),
        ],
    )


def test_serving_skew_audit_ignores_unlogged_features_and_compares_expired_rows(
    spark, folder_of
):
    readings = [
        make_reading(1, 1, day(3)),
        make_reading(2, 2, day(2), bmi=None),
        make_reading(3, 3, day(6)),
    ]
    predictions = [
        prediction("a", 1, day(5), glucose=1, bmi=math.nan),
        prediction("a", 2, day(5), **DEFAULT_FEATURE_VALUES),
        prediction("a", 3, day(5), **DEFAULT_FEATURE_VALUES),
    ]
    data_dir = folder_of(patient_features=readings, prediction_history=predictions)
    assert_rows(features.serving_skew_audit(spark, data_dir), [("a", 3, 1, 1, 1, 1)])


def test_live_accuracy_uses_latest_prediction_as_of_label_time(spark, folder_of):
    predictions = [
        prediction("a", 1, day(2), predicted=0),
        prediction("b", 1, day(2), version=2),
        prediction("a", 2, day(1), version=None),
        prediction("c", 3, day(2, microseconds=1)),
    ]
    labels = [label(1, 1, day(2))] * 2 + [label(2, 2, day(90), 0), label(3, 3, day(2))]
    labels.append(label(4, 1, day(3), None))
    data_dir = folder_of(prediction_history=predictions, patient_outcomes=labels)
    accuracy_df = training.live_accuracy(spark, data_dir)
    assert_rows(accuracy_df, [(2, 1, 0, 0, 0, 1, 1.0), (-1, 1, 0, 1, 0, 0, 0.0)])


def test_confidence_on_band_boundary_falls_in_lower_band(spark, folder_of):
    cases = [
        (0.0, 0),
        (math.log(1.5), 1),
        (math.log(4), 1),
        (-2.0, 0),
        (None, 1),
        (5.0, None),
    ]
    examples = [{"bmi": bmi, "outcome": outcome} for bmi, outcome in cases]
    data_dir = folder_of(training_examples=examples, model_versions=[version("m", 1)])
    assert_rows(
        training.accuracy_by_confidence_band(spark, data_dir),
        [
            ("diabetes", "low", 2, 1, 0.5, 0.55),
            ("diabetes", "medium", 1, 1, 1.0, 0.8),
            ("diabetes", "high", 0, 0, None, None),
            ("no_diabetes", "low", 0, 0, None, None),
            ("no_diabetes", "medium", 0, 0, None, None),
            ("no_diabetes", "high", 1, 1, 1.0, round(logistic(2.0), 4)),
        ],
    )


def test_weeks_start_on_monday_and_runs_are_weighted_by_size(spark, folder_of):
    predictions = [
        prediction("a", 1, day(6, microseconds=-1), probability_class_1=0.9),
        prediction("b", 1, day(6), probability_class_1=0.8),
        *(
            prediction("c", patient_id, day(7), 0, probability_class_1=0.2)
            for patient_id in (1, 2, 3)
        ),
    ]
    record = {
        "timestamp": "2025-01-06T00:00:00",
        "n_predictions": 10,
        "proportion_class_1": 0.3,
    }
    log_lines = [
        {"site_name": site, "line_text": json.dumps(record)} for site in ("x", "x", "y")
    ]
    data_dir = folder_of(prediction_history=predictions, monitoring_log=log_lines)
    assert_rows(
        monitoring.history_analysis_report(spark, data_dir).drop(
            "first_run", "last_run"
        ),
        [
            (date(2024, 12, 30), "history", 1, 1, 1, 1.0, 0.9),
            (date(2025, 1, 6), "history", 1, 2, 4, 0.25, 0.35),
            (date(2025, 1, 6), "other_sites", None, 2, 20, 0.3, None),
        ],
    )


def test_tied_runs_share_rank_and_duplicate_keys_use_latest_entry(
    spark, folder_of, either_plan
):
    metrics = [
        (0.9, 1, day(9)),
        (0.5, 2, None),
        (0.4, 2, day(1)),
        (math.nan, 3, day(1)),
    ]
    run_details = {
        "tags": [
            ("dataset", "x"),
            ("dataset", None),
            ("Developer", "x"),
            ("algorithm", " lr"),
        ],
        "params": [
            ("max_iter", " 1e3 "),
            ("n_features", "4.5"),
            ("train_positive_ratio", "0,35"),
        ],
        "metrics": [
            ("acc_train", 0.5, None, None),
            *(("acc_test", *entry) for entry in metrics),
        ],
    }
    runs = [
        run(1, 0.7),
        run(1, 0.7),
        run(2, 0.7),
        run(3, None, **run_details),
        run(4, math.nan),
    ]
    runs += [run(5, 0.9, run_status="FAILED"), run(6, 0.9, lifecycle_stage="deleted")]
    data_dir = folder_of(training_runs=[*runs, run(7, 0.0, experiment_name="other")])
    run_log_df = training.training_run_log(spark, data_dir)
    expected_ranks = [(1, 1), (2, 1), (3, 3), (4, None), (5, None), (7, 1)]
    assert_rows(run_log_df.select("run_id", "test_rank"), expected_ranks)
    columns = "dataset developer algorithm max_iter n_features train_positive_ratio acc_gap".split()
    expected = (None, None, " lr", 1000, None, None, 0.1)
    assert_rows(run_log_df.where("run_id = 3").select(columns), [expected])
    assert compare_runs(load(spark, data_dir, "training_runs"), "other").count() == 1


def test_lineage_keeps_unused_and_unregistered_versions(spark, folder_of):
    predictions = [
        prediction("a", 1, day(1)),
        prediction("a", 1, day(1)),
        prediction("b", 2, day(2)),
    ]
    data_dir = folder_of(
        model_versions=[version("x", 1), version("y", 3), version("z", 1, "other")],
        training_runs=[
            run(1, 0.9, model_id="x"),
            run(2, 0.6, model_id="x"),
            run(3, 0.5),
        ],
        prediction_history=[
            *predictions,
            *(prediction("c", 1, day(3), version=n) for n in (2, None)),
        ],
    )
    assert_rows(
        training.model_lineage(spark, data_dir).drop(
            "registered_at", "experiment_name", "dataset"
        ),
        [
            (MODEL_NAME, 1, "x", False, 2, 0.6, 3, 2, 2, day(1), day(2)),
            (MODEL_NAME, 2, None, False, None, None, 1, 1, 1, day(3), day(3)),
            (MODEL_NAME, -1, None, False, None, None, 1, 1, 1, day(3), day(3)),
            (MODEL_NAME, 3, "y", True, None, None, 0, 0, 0, None, None),
            ("other", 1, "z", True, None, None, 0, 0, 0, None, None),
        ],
    )
