"""Streaming tests that restart queries between micro-batches and inject failures around commits."""

import contextlib
import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.diabetes import SCHEMAS
from riskloom.operators import skew
from riskloom.operators.model import LogisticModel
from riskloom.operators.monitoring import running_statistics
from riskloom.operators.retrieval import FeatureSelection
from riskloom.operators.views import FeatureView
from riskloom.plans.ingest import ExportLayout
from riskloom.plans.snapshots import Snapshot
from riskloom.queries.streams import stream_model_refresh
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.versioned import DraftVersion
from riskloom.streaming import exports, features, predictions, requests
from riskloom.streaming.runner import StreamOutput
from riskloom.streaming.sources import read_parquet_stream, replay_table_as_stream
from riskloom.streaming.training_set import StreamingTrainingSet
from tests.support import assert_rows, day, collect_stage_metrics, table

MODEL = LogisticModel(["x"], [1.0], 0.0, 1)
READINGS_SCHEMA = "key bigint, at timestamp_ntz, id bigint, x double"


class LandingZone:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = read_parquet_stream(spark, self.folder, schema)
        self.one_by_one = read_parquet_stream(
            spark, self.folder, schema, files_per_delivery=1
        )

    def read(self):
        return self.spark.read.parquet(self.folder)

    def deliver(self, *rows):
        table(self.spark, self.schema, rows, 1).write.parquet(
            self.folder, mode="append"
        )


@pytest.fixture
def output(spark, tmp_path):
    return StreamOutput(spark, f"{tmp_path}/out")


@pytest.fixture
def run_with_failures(monkeypatch):
    """Run a query three times: fail just before the commit, fail just after it, then succeed."""
    publish = DraftVersion.publish

    def fail_before_commit(draft, **metadata):
        raise RuntimeError("stopped before the commit")

    def fail_after_commit(draft, **metadata):
        publish(draft, **metadata)
        raise RuntimeError("stopped after the commit")

    def run(start_query):
        for commit in (fail_before_commit, fail_after_commit, publish):
            monkeypatch.setattr(DraftVersion, "publish", commit)
            expect_failure = pytest.raises(StreamingQueryException, match="stopped")
            with contextlib.nullcontext() if commit is publish else expect_failure:
                start_query().awaitTermination()

    return run


def make_request(
    request_id, timestamp, body='{"x": 0}', content_type="application/json"
):
    return request_id, timestamp, "client", "/predict", content_type, body


def make_feature_view(source):
    return FeatureView(
        "v", source, ["key"], "at", {"x": "double"}, timedelta(days=2), ["id"]
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_emits_all_rows_across_multiple_micro_batches(
    spark, tmp_path, output, n_files
):
    spark.range(0, 90, numPartitions=n_files).write.parquet(f"{tmp_path}/table")
    query = output.append(
        replay_table_as_stream(spark, f"{tmp_path}/table", "id bigint")
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [30, 30, 30]
    assert_rows(output.appended(), [(n,) for n in range(90)])


def test_retention_deletes_only_superseded_versions_from_current_run(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "in", "n int")
    output = StreamOutput(spark, f"{tmp_path}/out", copies_kept=1)
    count_df = landing.one_by_one.groupBy().count()
    for _ in range(2):
        landing.deliver([1])
        landing.deliver([2])
        output.keep_current(count_df, "total").awaitTermination()
    retained_versions = [
        path.parent.name.split("-")[0] for path in (tmp_path / "out").glob("v*/total")
    ]
    assert sorted(retained_versions) == ["v2", "v4"]
    assert_rows(output.versions.require().table("total"), [(4,)])


def test_late_and_duplicate_requests_get_exactly_one_verdict(spark, tmp_path, output):
    landing = LandingZone(spark, tmp_path / "in", SCHEMAS["scoring_requests"])
    first_batch = [
        make_request(1, day(300)),
        make_request(2, day(300), "{"),
        make_request(3, day(9), content_type=None),
    ]
    oversized_bodies = [
        '{"x": ' + "9" * 1001 + "}",
        '{"x": 0, "deep": ' + "[" * 2000 + "]" * 2000 + "}",
    ]
    first_batch += [
        make_request(request_id, day(1), body)
        for request_id, body in enumerate(oversized_bodies, 5)
    ]
    for rows in (first_batch, [first_batch[0], make_request(4, day(-300))]):
        landing.deliver(*rows)
        requests.score_requests(landing.stream, MODEL, output).awaitTermination()
    assert_rows(
        output.appended().select(
            "request_id", "instance_index", "verdict", "reason", "score"
        ),
        [
            (1, 0, "scored", None, 0.5),
            (2, 0, "invalid", "empty", None),
            (3, -1, "refused", "bad_content_type", None),
            (4, 0, "scored", None, 0.5),
            (5, 0, "invalid", "not_finite", None),
            (6, 0, "scored", None, 0.5),
        ],
    )


def test_running_stream_picks_up_new_model_versions(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "in", SCHEMAS["scoring_requests"])
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    output = StreamOutput(spark, f"{tmp_path}/out", every="100 milliseconds")
    query = requests.score_with_model_refresh(
        landing.stream, registry.versions, output, "m"
    )
    try:
        landing.deliver(make_request(0, day(0)))
        query.processAllAvailable()
        registry.register("m", MODEL, "a", day(1))
        landing.deliver(make_request(1, day(1)))
        query.processAllAvailable()
        registry.register("m", LogisticModel(["y", "x"], [1.0, 5.0], 0.0), "b", day(5))
        landing.deliver(
            make_request(2, day(2)),
            make_request(3, day(5)),
            make_request(4, day(5), '{"x":0,"y":1}'),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    verdicts_df = output.versions.accumulated("verdicts")
    assert_rows(
        verdicts_df.select("request_id", "model_version", "reason", "score"),
        [
            (0, None, "no_model", None),
            (1, 1, None, 0.5),
            (2, 1, None, 0.5),
            (3, 2, "missing_features", None),
            (4, 2, None, 0.7311),
        ],
    )


def test_builtin_streaming_query_configures_session_before_start(spark, data_root):
    assert not stream_model_refresh(
        spark.newSession(), str(data_root / "sf0.001")
    ).isEmpty()


def test_hourly_metrics_deduplicate_requests(
    spark, tmp_path, output, run_with_failures
):
    landing = LandingZone(spark, tmp_path / "in", SCHEMAS["scoring_requests"])
    first_batch = [make_request(1, day(1, minutes=59)), make_request(2, day(9), "[]")]
    for rows in (first_batch, [first_batch[0], make_request(3, day(1))]):
        landing.deliver(*rows)
        run_with_failures(
            lambda: requests.monitor_requests(landing.stream, MODEL, output)
        )
    expected = [(day(1), 2, 2, 2, 2, 0.5), (day(9), 1, 1, 0, 0, None)]
    assert_rows(output.versions.require().table("hourly"), expected)


def test_push_features_keeps_history_and_snapshot_consistent(
    spark, tmp_path, run_with_failures
):
    landing = LandingZone(spark, tmp_path / "in", READINGS_SCHEMA)
    snapshot = Snapshot(f"{tmp_path}/snapshots", make_feature_view(landing.stream))
    initial_rows = [(1, day(5), 1, 1.0), (2, day(1), 2, 2.0)]
    later_rows = [(1, day(4), 3, 3.0), (2, day(1), 4, None), initial_rows[0]]
    for rows in (initial_rows, later_rows[:1], later_rows[1:]):
        landing.deliver(*rows)
        run_with_failures(lambda: features.push_features(snapshot))
    assert_rows(snapshot.read(), [initial_rows[0], later_rows[1]])
    assert_rows(features.read_pushed_history(snapshot), initial_rows + later_rows)


def test_late_readings_update_features_of_stored_labels(
    spark, tmp_path, output, run_with_failures
):
    labels = LandingZone(
        spark, tmp_path / "labels", "n int, key bigint, at timestamp_ntz"
    )
    readings = LandingZone(spark, tmp_path / "readings", READINGS_SCHEMA)

    training_set = StreamingTrainingSet(
        labels.stream, ["n"], "at", make_feature_view(readings.stream), output
    )
    start_query = training_set.start

    def collect_matches():
        return sorted(
            map(tuple, training_set.read().select("n", "features.id").collect())
        )

    labels.deliver((1, 1, day(5)), (2, 2, day(5)), (3, 1, day(30)))
    readings.deliver((1, day(4), 10, 1.0), (3, day(-50), 11, 1.0))
    run_with_failures(start_query)
    assert collect_matches() == [(1, 10), (2, None), (3, None)]

    readings.deliver((1, day(3), 12, 1.0), (2, day(3), 13, 1.0), (2, day(6), 14, 1.0))
    start_query().awaitTermination()
    assert collect_matches() == [(1, 10), (2, 13), (3, None)]

    labels.deliver((1, 1, day(5)), (4, 3, day(-48)), (4, 3, day(-48)))
    readings.deliver((1, day(4), 15, None))
    run_with_failures(start_query)
    assert collect_matches() == [(1, 15), (2, 13), (3, None), (4, 11)]


@pytest.mark.parametrize("ttl", [timedelta(days=2), None])
def test_streaming_training_set_matches_batch_for_random_arrival_order(
    spark, tmp_path, ttl
):
    rng = random.Random(1)
    labels = LandingZone(
        spark, tmp_path / "labels", "key bigint, at timestamp_ntz, n int"
    )
    readings = LandingZone(spark, tmp_path / "readings", READINGS_SCHEMA)
    events = [
        (rng.randrange(4), day(1, hours=12 * rng.randrange(60)), n) for n in range(130)
    ]
    for _ in range(5):
        labels.deliver(*rng.choices(events[:60], k=15))
        readings.deliver(*((*row, 1.0) for row in rng.choices(events[60:], k=15)))

    view = replace(make_feature_view(readings.one_by_one), ttl=ttl)
    output = StreamOutput(spark, f"{tmp_path}/out", copies_kept=1)
    training_set = StreamingTrainingSet(labels.one_by_one, ["n"], "at", view, output)
    training_set.start().awaitTermination()
    batch_selection = FeatureSelection(
        [replace(view, source=readings.read())], provenance=True
    )
    expected_df = batch_selection.historical(labels.read().distinct(), "at").select(
        "n", "id"
    )
    assert_rows(training_set.read().select("n", "features.id"), expected_df.collect())


def test_micro_batch_prunes_time_partitions_and_removes_scratch_files(
    spark, tmp_path, output, shared, monkeypatch
):
    labels = LandingZone(
        spark, tmp_path / "labels", "key bigint, at timestamp_ntz, n int"
    )
    readings = LandingZone(spark, tmp_path / "readings", READINGS_SCHEMA)
    training_set = StreamingTrainingSet(
        labels.stream, ["n"], "at", make_feature_view(readings.stream), output
    )
    labels.deliver(*((1, day(7 * week), week) for week in range(50)))
    readings.deliver(*((1, day(7 * week - 1), week, 1.0) for week in range(50)))
    training_set.start().awaitTermination()

    input_files = []
    original_stored = StreamingTrainingSet._stored

    def spy_stored(*args):
        df = original_stored(*args)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(StreamingTrainingSet, "_stored", spy_stored)
    labels.deliver((1, day(343), 50))
    readings.deliver((1, day(343), 98, 1.0), (1, day(7), 99, 1.0))
    training_set.start().awaitTermination()
    assert 0 < len(input_files) <= 6 and not any(shared.rglob("part-*"))
    assert_rows(
        training_set.read().filter("n != features.id").select("n"), [(1,), (49,), (50,)]
    )


def test_large_micro_batch_avoids_sizing_scan_and_copying_stored_rows(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 999)
    labels = LandingZone(
        spark, tmp_path / "labels", "key bigint, at timestamp_ntz, n int"
    )
    readings = LandingZone(spark, tmp_path / "readings", READINGS_SCHEMA)
    training_set = StreamingTrainingSet(
        labels.stream, ["n"], "at", make_feature_view(readings.stream), output
    )
    for id_offset in (0, 1000):
        labels.deliver(*((key, day(5), id_offset + key) for key in range(1000)))
        readings.deliver(*((key, day(4), id_offset + key, 1.0) for key in range(1000)))
        stages = collect_stage_metrics(
            spark, lambda: training_set.start().awaitTermination()
        )

    n_staged = 2000
    n_sampled = 4000
    n_joined = 4000
    n_appended = 1000
    n_read = sum(stage.inputRecords() for stage in stages)
    assert n_read == pytest.approx(
        n_staged + n_sampled + n_joined + n_appended, abs=100
    )
    expected = [(n, 1000 + n % 1000) for n in range(2000)]
    assert_rows(training_set.read().select("n", "features.id"), expected)


@pytest.mark.parametrize(
    "most_keys", [0, 100], ids=["whole periods", "reduced to keys"]
)
def test_training_set_handles_empty_batches_single_source_batches_nulls_and_duplicates(
    spark, tmp_path, output, monkeypatch, most_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_keys)
    labels = LandingZone(
        spark, tmp_path / "labels", "key bigint, at timestamp_ntz, n int"
    )
    readings = LandingZone(spark, tmp_path / "readings", READINGS_SCHEMA)
    training_set = StreamingTrainingSet(
        labels.stream, ["n"], "at", make_feature_view(readings.stream), output
    )
    labels_with_nulls = [
        (1, day(5), 1),
        (None, day(5), 2),
        (1, None, 3),
        (None, None, None),
    ]
    readings_with_nulls = [
        (1, day(3), 7, None),
        (None, day(5), 8, 1.0),
        (1, None, 9, 1.0),
        (None,) * 4,
    ]
    for landing, rows in [
        (labels, []),
        (labels, labels_with_nulls * 2),
        (readings, readings_with_nulls * 2),
        (readings, []),
        (labels, [*labels_with_nulls, (1, day(4), 4)]),
    ]:
        landing.deliver(*rows)
        training_set.start().awaitTermination()
    expected = [(1, 7), (2, None), (3, None), (None, None), (4, 7)]
    assert_rows(training_set.read().select("n", "features.id"), expected)


def test_missing_checkpoint_raises_unless_new_source_is_set(spark, tmp_path):
    first_landing, second_landing = (
        LandingZone(spark, tmp_path / name, READINGS_SCHEMA)
        for name in ("first", "second")
    )
    first_landing.deliver((1, day(1), 1, 1.0))
    second_landing.deliver((2, day(1), 2, 2.0))
    features.push_features(
        Snapshot(f"{tmp_path}/out", make_feature_view(first_landing.stream))
    ).awaitTermination()
    (tmp_path / "out" / "v" / "progress").rename(tmp_path / "lost")

    snapshot = Snapshot(f"{tmp_path}/out", make_feature_view(second_landing.stream))
    with pytest.raises(FileExistsError, match="progress"):
        features.push_features(snapshot)
    features.push_features(snapshot, new_source=True).awaitTermination()
    assert_rows(features.read_pushed_history(snapshot).select("key"), [(1,), (2,)])


def test_lookups_use_current_snapshot(spark, tmp_path, output, run_with_failures):
    rows = [(1, day(1), 1, 9.0), (2, day(1), 2, None), (3, day(3), 3, -9.0)]
    snapshot = Snapshot(
        f"{tmp_path}/snapshots", make_feature_view(table(spark, READINGS_SCHEMA, rows))
    )
    landing = LandingZone(spark, tmp_path / "in", "key bigint")
    for end_time, keys in [(day(2), [1, 2, 3, None]), (day(4), [3])]:
        snapshot.refresh(end_time)
        landing.deliver(*([key] for key in keys))
        run_with_failures(
            lambda: predictions.score_lookups(landing.stream, snapshot, MODEL, output)
        )
    assert_rows(
        output.versions.accumulated("scores").select("key", "verdict", "prediction"),
        [
            (1, "scored", 1),
            (2, "incomplete", None),
            (3, "unknown", None),
            (None, "unknown", None),
            (3, "scored", 0),
        ],
    )


def test_each_export_is_loaded_exactly_once(spark, tmp_path, output, run_with_failures):
    # The malformed exports are synthetic test data.
    file_batches = [
        {"a.csv": "x,y\n1,1\n\n1,1\nbad,0\n", "b.csv": "x,y"},
        {"copy.csv": "x,y\n1,1\n\n1,1\nbad,0\n", "swapped.csv": "y,x\n0,1"},
        {"unlabelled.csv": "x,z\n" + "1,1\n" * 30_000},
    ]
    layout = ExportLayout({"x": "double", "y": "bigint"}, "y")
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for files in file_batches:
        for name, text in files.items():
            (input_dir / name).write_text(text)
        run_with_failures(lambda: exports.load_exports(str(input_dir), output, layout))
    assert_rows(
        exports.read_load_records(output),
        [
            ("a.csv", 1, 1, 2, 2),
            ("b.csv", 0, 0, 0, 0),
            ("copy.csv", 1, 1, 2, 2),
            ("swapped.csv", 0, 0, 1, 0),
            ("unlabelled.csv", 0, 30_001, 0, 0),
        ],
    )
    assert output.versions.accumulated("rows").count() == 5
    reason_counts_df = (
        output.versions.accumulated("quarantine").groupBy("reason").count()
    )
    assert_rows(reason_counts_df, [("not_numeric", 2), ("wrong_header", 30_001)])


def test_incremental_batch_statistics_match_full_recompute(
    spark, tmp_path, output, run_with_failures
):
    schema = "batch_id string, prediction int, probability_class_1 double, x double"
    rows = [("a", n % 2, n / 10, None if n == 3 else float(n * n)) for n in range(8)]
    rows += [("b", 1, 0.9, None), rows[0]]
    landing = LandingZone(spark, tmp_path / "in", schema)
    for chunk in (rows[:3], rows[3:]):
        landing.deliver(*chunk)
        run_with_failures(
            lambda: predictions.monitor_batches(landing.stream, output, ["x"])
        )
    expected = running_statistics(table(spark, schema, rows), ["x"]).collect()
    assert_rows(output.versions.require().table("statistics"), expected)
