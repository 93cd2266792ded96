import math
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.diabetes import FEATURES
from riskloom.functions.times import RunSchedule
from riskloom.operators import history as history_reports
from riskloom.operators.model import LogisticModel, score_table
from riskloom.operators.views import FeatureView
from riskloom.plans import end_to_end
from riskloom.plans.retention import AuditStore, apply_retention
from riskloom.plans.scoring import rescore_runs, run_daily_scoring, score_population
from riskloom.plans.snapshots import Snapshot
from riskloom.queries import scoring
from riskloom.queries.common_sql import LATEST_MODEL, READINGS, format_each
from riskloom.queries.ingest_sql import INGESTED_TABLES
from riskloom.sources.batches import PartitionedBatchStore
from riskloom.sources.registry import REGISTRY_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_rows,
    fit_reference_model,
    day,
    logistic,
    table,
    write_export,
)

MODEL = LogisticModel(["x"], [1.0], 0.0, 4)


@pytest.fixture
def view(spark):
    rows = [
        (1, day(1), 1.0),
        (2, day(4), -1.0),
        (3, day(4), 2.0),
        (4, day(3), 2.0),
        (4, day(4), math.nan),
        (5, day(5), 2.0),
    ]
    source_df = table(spark, "key bigint, at timestamp_ntz, x double", rows)
    return FeatureView(
        "v", source_df, ["key"], "at", {"x": "double"}, timedelta(days=2)
    )


@pytest.fixture
def run_daily(spark, view, tmp_path):
    snapshot = Snapshot(f"{tmp_path}/snapshots", view)
    output_stores = [
        PartitionedBatchStore(spark, f"{tmp_path}/{name}")
        for name in ("batches", "history")
    ]

    def run(run_time, name="m", feature="x", count=50):
        versions_df = versions(spark, feature)
        return run_daily_scoring(
            snapshot, versions_df, *output_stores, run_time, name, count
        )

    return run


def versions(spark, feature):
    return table(
        spark, REGISTRY_SCHEMA, [("id", "m", 4, day(0), [feature], [1.0], 0.0)]
    )


def test_score_table_scores_extreme_values_and_returns_null_for_missing(spark):
    df = table(spark, "x double", [[1e308], [-1e308], [0.0], [math.nan], [None]])
    expected = [
        (1, 0.0, 1.0, 4),
        (0, 1.0, 0.0, 4),
        (0, 0.5, 0.5, 4),
        *[(None, None, None, 4)] * 2,
    ]
    assert_rows(score_table(df, MODEL).drop("x"), expected)
    with pytest.raises(ValueError, match="missing model features: x"):
        score_table(spark.range(1), MODEL)


def test_daily_scoring_is_idempotent_and_summarizes_history(spark, run_daily, tmp_path):
    for _ in range(2):
        report = run_daily(day(5))
    assert_rows(report.batch.select("key", "prediction"), [(2, 0), (3, 1)])
    assert report.class_sizes == {0: 1, 1: 1}

    report = run_daily(day(6), count=2)
    assert_rows(
        report.batch.select("key", "batch_id"), [(n, "20250106_000000") for n in (5, 3)]
    )
    assert tuple(report.history) == (4, 2, day(5), day(6), 0.75)
    batch_store, history_store = (
        PartitionedBatchStore(spark, f"{tmp_path}/{name}")
        for name in ("batches", "history")
    )
    for stored_df in (
        history_store.read_csv(),
        batch_store.read(),
        batch_store.read_csv(),
    ):
        assert_rows(stored_df, history_store.read().collect())


def test_failed_daily_scoring_writes_no_batch(run_daily, tmp_path):
    with pytest.raises(LookupError):
        run_daily(day(0), name="absent")
    with pytest.raises(ValueError, match="no entity has"):
        run_daily(day(0))
    with pytest.raises(ValueError, match="features: other"):
        run_daily(day(5), feature="other")
    assert [path.name for path in tmp_path.iterdir()] == ["snapshots"]


def test_align_features_uses_model_feature_order(spark, tables, duck):
    [(feature_names,)] = duck.sql(
        f"SELECT feature_names FROM {LATEST_MODEL}"
    ).fetchall()
    not_null_predicate = format_each("{0} IS NOT NULL", feature_names, " AND ")
    expected_sql = f"SELECT {format_each('{0}', feature_names)} FROM {READINGS} WHERE {not_null_predicate}"
    assert_matches_sql(scoring.align_features(spark, tables), duck, expected_sql)


def test_score_population_ignores_ttl(spark, view, tmp_path):
    output_store = PartitionedBatchStore(spark, str(tmp_path))
    for _ in range(2):
        batch_df = score_population(view, MODEL, output_store, day(5))
    assert_rows(batch_df.select("key"), [(1,), (2,), (3,)])
    assert_rows(output_store.read_csv(), batch_df.collect())


def test_rescoring_one_day_overwrites_only_its_batch(spark, view, tmp_path):
    history_store = PartitionedBatchStore(spark, str(tmp_path))
    rescore_runs(view, MODEL, history_store, RunSchedule(day(3), day(4)))
    rescore_runs(
        view,
        LogisticModel(["x"], [-1.0], 0.0, 5),
        history_store,
        RunSchedule(day(4), day(4)),
    )
    expected = [
        (1, day(3), 1, 4),
        (4, day(3), 1, 4),
        (2, day(4), 1, 5),
        (3, day(4), 0, 5),
    ]
    stored_df = history_store.read().select(
        "key", "prediction_timestamp", "prediction", "model_version"
    )
    assert_rows(stored_df, expected)


def test_rerun_with_no_predictions_soft_deletes_its_batch(spark, view, tmp_path):
    history_store = PartitionedBatchStore(spark, str(tmp_path))
    all_nan_view = replace(view, source=view.source.withColumn("x", F.lit(math.nan)))
    rescore_runs(view, MODEL, history_store, RunSchedule(day(3), day(5)))
    rescore_runs(all_nan_view, MODEL, history_store, RunSchedule(day(4), day(4)))
    assert score_population(all_nan_view, MODEL, history_store, day(5)).isEmpty()
    for stored_df in (history_store.read(), history_store.read_csv()):
        assert_rows(stored_df.select("prediction_timestamp"), [(day(3),)] * 2)
    assert len(history_store.withdrawn_paths()) == 4
    assert score_population(view, MODEL, history_store, day(5)).count() == 3
    assert all("20250104" in path for path in history_store.withdrawn_paths())


def make_prediction_log_df(spark, rows):
    return table(
        spark,
        "batch_id string, prediction_timestamp timestamp_ntz, prediction int",
        rows,
    )


def test_empty_history_summary_and_exclusive_audit_cutoff(spark):
    assert_rows(
        history_reports.history_summary(make_prediction_log_df(spark, [])),
        [(0, 0, None, None, None)],
    )
    rows = [("a", day(1), 0), ("a", day(1, microseconds=1), 1)]
    assert_rows(
        history_reports.filter_predictions_since(
            make_prediction_log_df(spark, rows), day(1)
        ),
        rows[1:],
    )


def test_approx_distinct_entities_ignores_duplicates_and_row_order(spark):
    df = spark.range(0, 300_000, numPartitions=1).selectExpr(
        "string(id div 100000) AS batch_id", "id % 150000 AS key"
    )
    baseline_df = history_reports.approx_distinct_entities(df, "key").drop(
        "total_historical_predictions"
    )
    with_duplicates_df = history_reports.approx_distinct_entities(
        df.union(df).repartition(5), "key"
    )
    assert_rows(with_duplicates_df.select(*baseline_df.columns), baseline_df.collect())
    cumulative_counts = [
        row.entities_so_far for row in baseline_df.orderBy("batch_id").collect()
    ]
    assert cumulative_counts == pytest.approx([100_000, 150_000, 150_000], rel=0.03)


AUDIT_ROWS = [
    ("old", day(2), 0),
    ("mixed", day(1), 0),
    ("mixed", day(3), 1),
    ("new", day(20), 1),
]


def test_retention_deletes_expired_batches_written_by_same_run(spark, tmp_path):
    history_df = make_prediction_log_df(spark, AUDIT_ROWS)
    audit_store = AuditStore(spark, str(tmp_path))
    audit_store.add(history_df)
    expected = [("old", 1, day(2), False, 0), ("mixed", 2, day(3), True, 2)]
    assert_rows(
        apply_retention(history_df, audit_store, day(32)),
        [*expected, ("new", 1, day(20), True, 1)],
    )

    paths_before = sorted(tmp_path.rglob("*"))
    apply_retention(history_df, audit_store, day(32))
    assert sorted(tmp_path.rglob("*")) == paths_before

    apply_retention(history_df, audit_store, day(40))
    assert_rows(
        spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))), AUDIT_ROWS[3:]
    )
    assert_rows(audit_store.read("csv"), AUDIT_ROWS[3:])
    assert (
        apply_retention(history_df, audit_store, day(99))
        .agg(F.sum("n_audit_rows"))
        .first()[0]
        == 0
    )
    assert audit_store.expired_paths() == []


def test_later_retention_run_copies_no_data_and_lists_expired_paths(spark, tmp_path):
    history_df = make_prediction_log_df(spark, AUDIT_ROWS)
    apply_retention(history_df, AuditStore(spark, str(tmp_path)), day(32))
    files_before = sorted(tmp_path.rglob("part-*"))

    reopened_store = AuditStore(spark, str(tmp_path))
    report_df = apply_retention(history_df, reopened_store, day(40)).select(
        "batch_id", "is_kept", "n_audit_rows"
    )
    assert_rows(report_df, [("old", False, 0), ("mixed", False, 2), ("new", True, 1)])
    assert sorted(tmp_path.rglob("part-*")) == files_before
    parquet_path, _ = reopened_store.expired_paths()
    assert_rows(spark.read.parquet(parquet_path), AUDIT_ROWS[1:3])


def test_bootstrap_resumes_after_failure_without_repeating_steps(
    spark, tmp_path, monkeypatch
):
    deployment = end_to_end.Deployment(spark, f"{tmp_path}/site")
    args = (
        deployment,
        write_export(tmp_path, 80),
        day(1),
        timedelta(minutes=1),
        day(2),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(end_to_end, "run_daily_scoring", lambda *_: 1 / 0)
        end_to_end.bootstrap(*args)
    for _ in range(2):
        report = end_to_end.bootstrap(*args)
    assert sorted(row.patient_id for row in report.batch.collect()) == list(
        range(30, 80)
    )
    assert deployment.ingested.current().number == deployment.runs.read().count() == 1
    assert deployment.registry.versions().count() == report.history.n_batches == 1


def test_initial_predictions_approximate_reference_model_fit_on_all_data(
    spark, tables, duck
):
    batch_pdf = (
        scoring.csv_to_predictions_job(spark, tables)
        .toPandas()
        .sort_values("patient_id")
    )
    complete_pdf = (
        duck.sql(f"{INGESTED_TABLES} ORDER BY 1").df().dropna(subset=list(FEATURES))
    )
    columns = ["patient_id", *FEATURES]
    assert (
        batch_pdf[columns].to_numpy(float)
        == complete_pdf[columns].tail(50).to_numpy(float)
    ).all()

    labelled_pdf = complete_pdf[complete_pdf.outcome.isin([0, 1])]
    coefficients, intercept = fit_reference_model(
        labelled_pdf[list(FEATURES)].to_numpy(float),
        labelled_pdf.outcome.to_numpy(float),
    )
    expected = logistic(
        batch_pdf[list(FEATURES)].to_numpy(float) @ coefficients + intercept
    )
    assert np.abs(batch_pdf.probability_class_1 - expected).mean() < 1.5 / math.sqrt(
        len(labelled_pdf)
    )
    assert set(batch_pdf.model_version) == {1}
