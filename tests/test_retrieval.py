import math
import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.functions.times import RunSchedule
from riskloom.operators import feature_audits
from riskloom.operators.latest import top_complete_entities
from riskloom.operators.retrieval import FeatureCatalog, FeatureSelection
from riskloom.operators.views import FeatureView
from riskloom.plans.snapshots import Snapshot
from riskloom.plans.training_set import build_training_set
from riskloom.sources.tables import DatasetStore
from tests.support import assert_rows, day, table

TTL = timedelta(days=2)
READINGS_SCHEMA = (
    "key bigint, at timestamp_ntz, id bigint, arrived timestamp_ntz, x double"
)
SPINE_SCHEMA = "key bigint, at timestamp_ntz"


def make_feature_view(spark, rows, name="readings", ttl=TTL):
    source_df = table(spark, READINGS_SCHEMA, rows)
    return FeatureView(
        name, source_df, ["key"], "at", {"x": "double"}, ttl, ["id"], "arrived"
    )


def make_on_time_readings(*rows):
    return [
        (key, event_time, reading_id, event_time, x)
        for reading_id, (key, event_time, x) in enumerate(rows)
    ]


def make_random_readings(seed):
    """Generate readings with a hot key, tied times, late and early arrivals, nulls and duplicates."""
    rng = random.Random(seed)
    rows = []
    for reading_id in range(400):
        event_time = day(1, hours=6 * rng.randrange(40))
        arrival_time = event_time + timedelta(hours=rng.choice([0, 0, 0, 30, 100, -20]))
        key = rng.choice([0, rng.randrange(30)])
        rows.append(
            (
                key,
                event_time,
                reading_id,
                arrival_time,
                rng.choice([None, float(reading_id), float(reading_id)]),
            )
        )
    return rows + rows[:20]


def newest(rows):
    return max(rows, key=lambda row: row[1:3], default=[None] * 5)


def test_ttl_bounds_are_inclusive_and_future_readings_are_excluded(spark, either_plan):
    view = make_feature_view(
        spark,
        make_on_time_readings(
            (1, day(1), 10.0), (1, day(5), 20.0), (1, day(6), math.nan)
        ),
    )
    expected = [
        (1, day(1, microseconds=-1), None),
        (1, day(1), 10.0),
        (1, day(3), 10.0),
        (1, day(3, microseconds=1), None),
        (1, day(5), 20.0),
        (1, day(5), 20.0),
        (1, day(6), None),
        (2, day(5), None),
        (None, day(5), None),
        (1, None, None),
    ]
    spine_df = table(spark, SPINE_SCHEMA, [row[:2] for row in expected])
    assert_rows(FeatureSelection([view]).historical(spine_df, "at"), expected)


@pytest.mark.parametrize(
    ("ttl", "as_known"), [(TTL, False), (TTL, True), (None, False)]
)
def test_historical_retrieval_matches_brute_force(spark, either_plan, ttl, as_known):
    readings = make_random_readings(1)
    rng = random.Random(2)
    readings.append((None, day(4), 999, day(4), 1.0))
    spine_rows = [
        (rng.randrange(35), day(0, hours=3 * rng.randrange(100))) for _ in range(200)
    ]
    spine_rows += (
        [(0, as_of) for _, as_of in spine_rows]
        + [(0, day(5))] * 300
        + [(None, day(5))] * 200
    )

    def compute_expected_row(key, as_of):
        candidates = [
            row
            for row in readings
            if key is not None and row[0] == key and row[1] <= as_of
            if ttl is None or row[1] >= as_of - ttl
            if not as_known or row[3] <= as_of
        ]
        _, event_time, reading_id, _, x = newest(candidates)
        return key, as_of, event_time, reading_id, x

    selection = FeatureSelection(
        [make_feature_view(spark, readings, ttl=ttl)], provenance=True
    )
    result_df = selection.historical(
        table(spark, SPINE_SCHEMA, spine_rows), "at", as_known
    )
    assert_rows(result_df, [compute_expected_row(*row) for row in spine_rows])


def test_each_view_in_bundle_uses_its_own_ttl_and_join_keys(spark):
    short_ttl_view = make_feature_view(
        spark, make_on_time_readings((1, day(1), 1.0)), "short", timedelta(hours=1)
    )
    long_ttl_view = replace(
        short_ttl_view, name="long", ttl=TTL, features={"id": "int"}, tiebreak=[]
    )
    wards_df = table(
        spark, "ward string, since timestamp_ntz, beds int", [("a", day(-50), 9)]
    )
    ward_view = FeatureView("ward", wards_df, ["ward"], "since", {"beds": "bigint"})
    catalog = FeatureCatalog(
        [short_ttl_view, long_ttl_view, ward_view],
        {"all": ["short:x", "long:id", "ward:beds"]},
    )
    spine_df = table(spark, f"{SPINE_SCHEMA}, ward string", [(1, day(2), "a")])
    assert_rows(
        catalog.select("all").historical(spine_df, "at"), [(1, day(2), "a", None, 0, 9)]
    )


@pytest.mark.parametrize("wanted", ["no_bundle", ["other:x"], ["readings:y"], ["x"]])
def test_unknown_feature_references_are_rejected(spark, wanted):
    with pytest.raises(ValueError, match="unknown|no feature"):
        FeatureCatalog([make_feature_view(spark, [])]).select(wanted)


def test_feature_name_colliding_with_spine_column_is_rejected(spark):
    spine_df = table(spark, f"{SPINE_SCHEMA}, x double", [])
    with pytest.raises(ValueError, match="named x"):
        FeatureSelection([make_feature_view(spark, [])]).historical(spine_df, "at")


def test_derived_features_apply_to_all_retrieval_modes(spark):
    view = make_feature_view(
        spark, make_on_time_readings((1, day(1), 10.0), (1, day(8), 20.0))
    )
    selection = FeatureSelection([view], {"total": F.col("x") + F.col("extra")})
    spine_df = table(spark, f"{SPINE_SCHEMA}, extra int", [(1, day(2), 5)])
    assert selection.historical(spine_df, "at").first().total == 15
    assert selection.as_of(spine_df, day(8)).first().total == 25
    assert selection.as_of(spine_df, day(7)).first().total is None
    assert selection.latest(spine_df, FeatureView.newest).first().total == 25


@pytest.mark.parametrize("ttl", [TTL, timedelta(hours=5), None])
def test_valid_at_each_matches_valid_at_per_run(spark, ttl):
    view = make_feature_view(spark, make_random_readings(3), ttl=ttl)
    expected = [
        (*row, day(n)) for n in range(3, 9) for row in view.valid_at(day(n)).collect()
    ]
    assert_rows(view.valid_at_each(RunSchedule(day(3), day(8))), expected)


def test_snapshot_freshness_matches_brute_force(spark):
    readings = make_random_readings(4)

    def compute_expected_counts(run_time):
        latest_rows = [
            newest(r for r in readings if r[0] == key and r[1] < run_time)
            for key in range(30)
        ]
        flags = [
            (row[1] >= run_time - TTL, row[4] is not None)
            for row in latest_rows
            if row[1]
        ]
        n_fresh, n_complete = (sum(flag[index] for flag in flags) for index in (0, 1))
        return run_time, len(flags), n_fresh, n_complete, sum(map(all, flags))

    result_df = feature_audits.snapshot_freshness(
        make_feature_view(spark, readings), RunSchedule(day(0), day(15))
    )
    assert_rows(result_df, [compute_expected_counts(day(n)) for n in range(16)])


def test_top_complete_entities_skips_rows_with_missing_features(spark):
    df = table(
        spark, "key int, x double", [(0, 0.0), (5, 1.0), (2000, 1.0), (3000, math.nan)]
    )
    assert top_complete_entities(df, ["key"], ["x"], 2).collect() == [
        (2000, 1.0),
        (5, 1.0),
    ]
    assert top_complete_entities(df, ["key"], ["x"], 50).count() == 3


def test_training_set_is_overwritten_only_when_replace_is_set(spark, tmp_path):
    datasets = DatasetStore(spark, str(tmp_path))
    labels_df = table(spark, SPINE_SCHEMA, [(1, day(2))])

    def build(x, **options):
        catalog = FeatureCatalog(
            [make_feature_view(spark, make_on_time_readings((1, day(1), x)))]
        )
        return build_training_set(
            labels_df, catalog, ["readings:x"], datasets, "a", "at", **options
        )

    assert build(1.0).first().x == 1
    with pytest.raises(FileExistsError):
        build(2.0)
    assert datasets.load("a").first().x == 1
    assert build(3.0, replace=True).first().x == 3


def test_refresh_looks_back_one_ttl_then_resumes_incrementally(spark, tmp_path):
    rows = make_on_time_readings(
        (1, day(1), 1.0), (2, day(3), 2.0), (3, day(4), 3.0), (3, day(5), None)
    )
    snapshot = Snapshot(str(tmp_path), make_feature_view(spark, rows))
    snapshot.refresh(day(5))
    assert_rows(snapshot.read().select("key", "x"), [(2, 2.0), (3, 3.0)])

    resumed_snapshot = Snapshot(str(tmp_path), make_feature_view(spark, rows))
    resumed_snapshot.refresh(day(9))
    resumed_snapshot.refresh(day(9))
    assert_rows(resumed_snapshot.read().select("key", "x"), [(2, 2.0), (3, None)])
    assert (resumed_snapshot.end_time(), resumed_snapshot.folder.current().number) == (
        day(9),
        2,
    )
    with pytest.raises(ValueError, match="before the stored end"):
        resumed_snapshot.refresh(day(8))
    with pytest.raises(ValueError, match="before the start"):
        resumed_snapshot.materialize(day(2), day(1))


def test_catch_up_matches_daily_refreshes_of_arrived_readings(spark, tmp_path):
    readings = make_random_readings(5)
    for n in range(3, 8):
        arrived_readings = [row for row in readings if row[3] < day(n)]
        daily_snapshot = Snapshot(
            f"{tmp_path}/daily", make_feature_view(spark, arrived_readings)
        )
        daily_snapshot.refresh(day(n))

    catch_up_snapshot = Snapshot(f"{tmp_path}/once", make_feature_view(spark, readings))
    catch_up_snapshot.catch_up(RunSchedule(day(3), day(4)))
    catch_up_snapshot.catch_up(RunSchedule(day(3), day(7)))
    assert_rows(catch_up_snapshot.read(), daily_snapshot.read().collect())


def test_backfill_upserts_late_readings_idempotently_and_preserves_end_time(
    spark, tmp_path
):
    late_readings = [
        (1, day(2), 7, day(6), 5.0),
        (2, day(1), 8, day(6), 6.0),
        (3, day(2), 9, day(6), 7.0),
    ]
    rows = make_on_time_readings((1, day(1), 1.0), (2, day(2), 2.0)) + late_readings
    snapshot = Snapshot(str(tmp_path), make_feature_view(spark, rows))
    snapshot.catch_up(RunSchedule(day(2), day(4)))
    changes_df = snapshot.backfill(day(0), day(3)).select("key", "x", "change_kind")
    assert_rows(
        changes_df, [(1, 5.0, "updated"), (2, 2.0, "unchanged"), (3, 7.0, "inserted")]
    )
    assert_rows(
        snapshot.backfill(day(0), day(3)).select("change_kind"), [("unchanged",)] * 3
    )
    assert snapshot.end_time() == day(4)


def test_small_increment_does_not_rewrite_snapshot(spark, tmp_path):
    rows = [(key, day(1), 0.0) for key in range(100)] + [
        (7, day(n), float(n)) for n in (2, 3, 4)
    ]
    source_df = table(spark, "key bigint, at timestamp_ntz, x double", rows)
    snapshot = Snapshot(
        str(tmp_path), FeatureView("v", source_df, ["key"], "at", {"x": "double"})
    )
    for end_day in (2, 3, 4, 5):
        snapshot.refresh(day(end_day))
    assert spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count() == 103
    assert_rows(snapshot.read().agg(F.count("x"), F.sum("x")), [(100, 4.0)])
