"""Tests for the physical plan properties that determine whether a query scales."""

import contextlib
import io
import re

import pytest

from riskloom.operators.retrieval import FeatureSelection
from riskloom.operators.views import FeatureView
from riskloom.plans.snapshots import Snapshot
from riskloom.queries import features, ingest, profile, scoring, serving
from riskloom.session import settings, repartition_small_scan
from tests.support import day, get_executed_plan


@pytest.fixture
def plan_of(spark, data_root):
    def explain(query):
        df = query(spark, str(data_root / "sf0.001"))
        with contextlib.redirect_stdout(io.StringIO()) as buffer:
            df.explain("formatted")
        return buffer.getvalue()

    return explain


def count_shuffles(plan):
    """Count shuffles, excluding round-robin repartitions that only parallelize small scans."""
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) - plan.count(
        "RoundRobin"
    )


def test_scan_is_repartitioned_only_when_it_underutilizes_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    parallel_df = spark.range(0, 100, numPartitions=cores)
    assert repartition_small_scan(parallel_df) is parallel_df
    assert (
        2
        * repartition_small_scan(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        >= cores
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (scoring.score_table, 0),
        (serving.json_file_scoring, 0),
        (serving.form_entry_scoring, 0),
        (serving.score_instances, 1),
        (serving.response_summary, 1),
        (features.point_in_time_join, 1),
        (features.multi_view_join, 1),
        (profile.table_overview, 1),
    ],
)
def test_plan_has_no_extra_shuffles_python_udfs_or_cross_joins(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert count_shuffles(plan) == shuffles
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        serving.confidence_bands,
        serving.feature_set_diff,
        serving.validate_batches_strict,
    ],
)
def test_request_body_is_parsed_in_a_single_operator(plan_of, query):
    assert len(re.findall(".*parseJson.*", plan_of(query))) == 1


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThan(prediction_timestamp" in plan_of(scoring.history_since)
    assert "GreaterThanOrEqual(event_timestamp" in plan_of(features.features_as_of)
    read_schemas = " ".join(
        re.findall("ReadSchema.*", plan_of(features.derived_features))
    )
    assert "glucose" in read_schemas and "insulin" not in read_schemas


@pytest.mark.parametrize(
    "query", [ingest.align_by_position, features.point_in_time_no_expiry]
)
def test_row_level_windows_are_partitioned_by_slice_and_salt(
    plan_of, small_hot_keys, query
):
    plan = plan_of(query)
    assert re.search(r"hashpartitioning\(.*_slice#\d+, _salt#\d+", plan)
    assert not re.search("Cartesian|NestedLoop", plan)
    # Only slice IDs and per-slice totals may be shuffled to a single partition.
    for columns in re.findall(r"Input \[\d+\]: (.*)\nArguments: SinglePartition", plan):
        assert set(re.findall(r"(\w+)#", columns)) == {
            "_into",
            "_slice",
            "row_position",
        }


def test_sliced_as_of_join_scans_each_input_once(spark, data_root, small_hot_keys):
    plan = get_executed_plan(
        features.point_in_time_join(spark, str(data_root / "sf0.001"))
    )
    assert plan.count("FileScan") == 2 and "ReusedExchange" in plan


def test_lookup_semi_joins_incremental_snapshot_before_any_shuffle(spark, tmp_path):
    source_df = spark.range(5000).selectExpr(
        "id AS key",
        "timestamp_ntz'2025-01-01' + (id div 4990) * INTERVAL 1 DAY AS at",
        "id AS x",
    )
    snapshot = Snapshot(
        str(tmp_path), FeatureView("v", source_df, ["key"], "at", {"x": "bigint"})
    )
    for end in (day(2), day(3)):
        snapshot.refresh(end)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            keys_df = spark.range(3).toDF("key")
            lookup_df = FeatureSelection([snapshot.view]).latest(
                keys_df, lambda _: snapshot.read()
            )
            plan_above_scan = get_executed_plan(lookup_df).split("FileScan")[0]
        assert re.search(
            "BroadcastHashJoin.*LeftSemi", plan_above_scan.split("Exchange")[-1]
        )
