"""Tests for monitoring and drift. All log lines, including the malformed ones, are synthetic."""

import json
import math
from datetime import date

import numpy as np

from riskloom.operators import drift
from riskloom.operators.monitoring import (
    flatten_records,
    extract_logged_runs,
    pooled_feature_trends,
)
from riskloom.operators.views import FeatureView
from riskloom.plans import monitoring
from riskloom.sources.batches import PartitionedBatchStore
from riskloom.sources.csv_files import read_csv
from riskloom.sources.registry import REGISTRY_SCHEMA
from tests.support import assert_rows, day, read_json_lines, table

HISTORY_SCHEMA = """
    batch_id string, prediction_timestamp timestamp_ntz, model_version bigint, prediction bigint,
    probability_class_1 double, a double, b bigint"""
FIRST_BATCH = [
    ("1", day(1), 1, 0, 0.2, 30.4, 31),
    ("1", day(1, microseconds=27), None, 0, 0.3, 30.1, 0),
]
SECOND_BATCH = [("2", day(2), None, 1, 0.9, math.nan, 5)]


def make_log_lines_df(spark, texts):
    rows = [(n, "site", text) for n, text in enumerate(texts)]
    return table(spark, "log_line_id bigint, site_name string, line_text string", rows)


def test_each_batch_is_logged_once_across_incremental_runs(spark, tmp_path):
    for rows in (FIRST_BATCH, FIRST_BATCH + SECOND_BATCH, FIRST_BATCH + SECOND_BATCH):
        records_df = monitoring.log_monitoring(
            table(spark, HISTORY_SCHEMA, rows), str(tmp_path), ["a", "b"]
        )
    first_batch_stats = (day(1, microseconds=27), 1, 2, 2, 0, 0.0, 0.25, 2)
    second_batch_stats = (day(2), None, 1, 0, 1, 1.0, 0.9, 3)
    assert_rows(
        flatten_records(records_df),
        [
            (
                "1",
                "a",
                *first_batch_stats,
                30.25,
                0.21213203435596223,
                30.1,
                30.4,
                30.25,
            ),
            ("1", "b", *first_batch_stats, 15.5, 21.920310216782973, 0.0, 31.0, 15.5),
            ("2", "a", *second_batch_stats, *[None] * 5),
            ("2", "b", *second_batch_stats, 5.0, None, 5.0, 5.0, 5.0),
        ],
    )
    timestamps = {record["timestamp"] for record in read_json_lines(tmp_path)}
    assert timestamps == {"2025-01-01T00:00:00.000027", "2025-01-02T00:00:00"}
    summary_df = read_csv(spark, f"{tmp_path}/monitoring_summary")
    assert_rows(summary_df.drop("timestamp"), [(1, 2, 0.0, 0.25), (None, 1, 1.0, 0.9)])


def test_incremental_runs_skip_files_of_logged_batches(spark, tmp_path):
    history = PartitionedBatchStore(spark, f"{tmp_path}/history")
    baseline_df = table(spark, HISTORY_SCHEMA, FIRST_BATCH)
    for rows in (FIRST_BATCH, SECOND_BATCH):
        # Corrupt the batches that are already logged so that any attempt to read them fails.
        for path in (tmp_path / "history").rglob("*.parquet"):
            path.write_text("damaged")
        history.write(table(spark, HISTORY_SCHEMA, rows))
        records_df = monitoring.log_monitoring(
            history.read(), f"{tmp_path}/logs", ["b"]
        )
        reports_df = monitoring.log_drift(
            history.read(), baseline_df, f"{tmp_path}/logs", ["b"]
        )
    assert_rows(
        records_df.select("batch_id", "total_historical_predictions"),
        [("1", 2), ("2", 3)],
    )
    assert reports_df.count() == 2


def test_daily_run_is_idempotent_on_retry(spark, tmp_path):
    rows = [(1, day(1), 0.0), (2, day(2), 4.0)]
    readings_df = table(spark, "key int, at timestamp_ntz, x double", rows)
    view = FeatureView("v", readings_df, ["key"], "at", {"x": "double"})
    versions_df = table(
        spark, REGISTRY_SCHEMA, [("id", "m", 1, day(0), ["x"], [1.0], 0.0)]
    )
    output_stores = [
        PartitionedBatchStore(spark, f"{tmp_path}/{name}")
        for name in ("batches", "history")
    ]
    log_dir = tmp_path / "logs"
    for run_time in (day(1), day(2), day(3), day(3)):
        stats_df, drift_df = monitoring.score_and_monitor(
            view, versions_df, *output_stores, readings_df, str(log_dir), run_time, "m"
        )
    metric_columns = (
        "n_class_0",
        "n_class_1",
        "total_historical_predictions",
        "feature_stats.x.median",
    )
    assert_rows(stats_df.select(*metric_columns), [(1, 1, 3, 2.0)])
    assert_rows(drift_df, [("20250103_000000", [("x", 2, 2, 0.0, 0.0)])])
    assert len(read_json_lines(log_dir / "run_statistics" / "20250103_000000")) == 1
    for name in ("run_statistics", "run_drift", "monitoring_history", "drift_history"):
        assert len(read_json_lines(log_dir / name)) == 2


def test_drift_is_zero_for_baseline_and_clamps_out_of_range_values(spark):
    baseline_df = table(
        spark, "a double, b bigint", [(0.0, 5), (1.0, 5), (math.nan, None)]
    )
    rows = [("same", 0.0, 5), ("same", 1.0, 5), ("far", 1e9, None), ("far", 0.75, None)]
    df = table(spark, "g string, a double, b bigint", rows)
    psi = (5 / 6 - 1 / 2) * math.log(5 / 3) + (1 / 6 - 1 / 2) * math.log(1 / 3)
    assert_rows(
        drift.drift_report(df, ["g"], baseline_df, ["a", "b"], bins=2),
        [
            ("same", "a", 2, 2, 0.0, 0.0),
            ("same", "b", 2, 2, 0.0, None),
            ("far", "a", 2, 2, psi, ((1e9 + 0.75) / 2 - 0.5) / math.sqrt(0.5)),
        ],
    )
    ranges_df = drift.feature_range_report(df, ["g"], baseline_df, ["a"])
    assert_rows(
        ranges_df,
        [("same", "a", 2, 0, 0.5, 0.5), ("far", "a", 2, 1, (1e9 + 0.75) / 2, 0.5)],
    )


def test_drift_reports_are_written_and_logged_once(spark, tmp_path):
    baseline_df = table(spark, HISTORY_SCHEMA, FIRST_BATCH)
    for rows in (FIRST_BATCH, FIRST_BATCH + SECOND_BATCH, FIRST_BATCH + SECOND_BATCH):
        log_df = monitoring.log_drift(
            table(spark, HISTORY_SCHEMA, rows), baseline_df, str(tmp_path), ["a", "b"]
        )
    assert_rows(
        log_df.select("batch_id", "features.feature_name"),
        [("1", ["a", "b"]), ("2", ["b"])],
    )
    for batch_id in "12":
        assert (
            len(read_json_lines(tmp_path / "drift_reports" / f"batch_id={batch_id}"))
            == 1
        )


def test_site_log_parsing_nulls_mistyped_fields_and_flags_malformed_lines(
    spark, tmp_path
):
    valid_line = '{"timestamp": "2025-01-01T00:00:00", "n_predictions": 2, "proportion_class_1": 1}'
    mistyped_line = (
        '{"timestamp": 5, "model_version": "1", "n_predictions": 2.5, "Model_Version": 1,'
        ' "proportion_class_1": true, "avg_probability_class_1": NaN}'
    )
    lines_df = make_log_lines_df(
        spark,
        [
            valid_line,
            mistyped_line,
            valid_line[:-1],
            valid_line + valid_line,
            f"[{valid_line}]",
            " \t",
        ],
    )
    assert_rows(
        monitoring.summarise_site_logs(lines_df, str(tmp_path)).drop("site_name"),
        [
            (0, True, day(1), None, 2, 1.0, None),
            (1, True, *[None] * 5),
            *((n, False, *[None] * 5) for n in (2, 3, 4)),
        ],
    )
    assert read_csv(spark, f"{tmp_path}/monitoring_summary").count() == 2


def test_pooled_statistics_match_row_level_statistics(spark):
    runs = [1e6 + np.array(values) for values in ([1.0], [2.0, 4.0], [0.5, 9.0, 3.25])]

    def make_log_line(run_index, values):
        std = values.std(ddof=1) if len(values) > 1 else math.nan
        stats = {
            "mean": values.mean(),
            "std": std,
            "min": values.min(),
            "max": values.max(),
        }
        features = {"x": stats, "no mean": {"mean": "3"}, "no object": 4}
        record = {
            "timestamp": day(6 + 3 * run_index).isoformat(),
            "n_predictions": len(values),
        }
        return json.dumps({**record, "feature_stats": features})

    texts = [make_log_line(*run) for run in enumerate(runs)]
    trends_df = pooled_feature_trends(
        extract_logged_runs(make_log_lines_df(spark, [*texts, texts[0], "stopped"]))
    )
    all_values = np.concatenate(runs)
    expected_stats = (
        all_values.mean(),
        all_values.std(ddof=1),
        all_values.min(),
        all_values.max(),
    )
    assert_rows(trends_df, [(date(2025, 1, 6), "x", 3, 6, *expected_stats)])
