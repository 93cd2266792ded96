import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.operators.positions import align_by_row, assign_row_ids, event_time
from riskloom.operators.running import running_max, running_sum
from riskloom.operators.skew import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    find_hot_keys,
    salted_lookup_join,
    deterministic_salt,
)
from riskloom.session import settings
from tests.support import assert_rows, day, table

SCHEMA = "key string, at bigint, x bigint"


def make_skewed_rows(seed):
    """Generate rows with two hot keys (one null), a hot timestamp, nulls and many rare keys."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(60))]),
            rng.choice([None, 500, 500, *[rng.randrange(1000)] * 5]),
            rng.choice([None, rng.randrange(-5, 1000)]),
        )
        for _ in range(1500)
    ]


@pytest.mark.parametrize(
    ("operator", "combine"), [(running_sum, sum), (running_max, max)]
)
def test_running_aggregates_match_brute_force(spark, either_plan, operator, combine):
    rows = make_skewed_rows(1)

    def nulls_first_key(timestamp):
        return -math.inf if timestamp is None else timestamp

    def compute_running_aggregate(key, timestamp):
        window_values = [
            x
            for k, t, x in rows
            if k == key
            and nulls_first_key(t) <= nulls_first_key(timestamp)
            and x is not None
        ]
        return combine(window_values) if window_values else None

    result_df = operator(table(spark, SCHEMA, rows), ["key"], "at", ["x"])
    assert_rows(
        result_df,
        [
            (key, timestamp, compute_running_aggregate(key, timestamp))
            for key, timestamp, _ in rows
        ],
    )


def test_hot_key_with_one_third_of_rows_is_split_into_balanced_slices(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id * id AS at"
    )
    hot_keys = find_hot_keys(df, ["key"], "at")
    slice_sizes_df = df.groupBy("key", hot_keys.slice_number("at")).count()
    assert len(hot_keys.cuts) == 1
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 600_000 / 20


def test_running_sum_is_correct_with_thousands_of_slices(spark):
    df = spark.range(0, 2_000_000, numPartitions=4).selectExpr("id", "1L AS n")
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        hot_keys = find_hot_keys(df, [], "id")
    [split_points] = hot_keys.cuts.values()
    assert len(split_points) == pytest.approx(16_000, rel=0.05)
    assert running_sum(df, [], "id", ["n"], hot_keys).filter("n != id + 1").isEmpty()


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not find_hot_keys(
        spark.range(300_000).selectExpr("id % 1000 AS key"), ["key"]
    )


def test_salted_lookup_join_matches_left_join(spark, either_plan):
    skewed_df = table(spark, SCHEMA, make_skewed_rows(2), partitions=7)
    lookup_df = table(
        spark, "key string, y int", [("hot", 1), ("3", 2), ("unused", 3), (None, 4)]
    )
    assert_rows(
        salted_lookup_join(skewed_df, lookup_df, ["key"]),
        skewed_df.join(lookup_df, "key", "left").collect(),
    )


def test_salted_lookup_join_matches_hot_key_across_integer_types(spark, small_hot_keys):
    df = spark.range(500).selectExpr("7 AS key", "id")
    assert (
        salted_lookup_join(df, spark.sql("SELECT 7L AS key, 1 AS y"), ["key"])
        .dropna()
        .count()
        == 500
    )


def test_broadcasts_only_tables_within_row_limit(spark):
    small_df = spark.range(MAX_BROADCAST_ROWS)
    large_df = spark.range(MAX_BROADCAST_ROWS + 1)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_salt_is_independent_of_row_order_on_task_retry(spark):
    source_df = spark.range(0, 400, numPartitions=2)
    ascending_df, descending_df = (
        df.withColumn("salt", deterministic_salt(df, F.lit(8)))
        for df in (source_df, source_df.sortWithinPartitions(F.desc("id")))
    )
    assert_rows(ascending_df, descending_df.collect())
    assert ascending_df.select("salt").distinct().count() == 8


@pytest.mark.parametrize(
    ("n_rows", "partitions"), [(0, 1), (1, 2), (17, 1), (5000, 1), (5000, 9)]
)
def test_row_ids_are_dense_under_any_partitioning(spark, n_rows, partitions):
    ids = sorted(random.Random(3).sample(range(-(10**15), 10**15), n_rows))
    df = table(spark, "id bigint", [[value] for value in ids], partitions)
    assert_rows(
        assign_row_ids(df, "id", "n"), [(value, n) for n, value in enumerate(ids)]
    )


def test_event_times_end_at_the_given_time(spark):
    times_df = spark.range(3).select(
        event_time(F.col("id"), 3, day(9, hours=7), timedelta(days=1))
    )
    assert_rows(times_df, [(day(n, hours=7),) for n in (7, 8, 9)])
    with pytest.raises(ValueError, match="before the year 1"):
        event_time(F.col("id"), 1_000_000, day(9), timedelta(days=1))


def test_align_by_row_pads_shorter_table_with_nulls(spark):
    left_df = table(spark, "a bigint", [[30], [10], [20]])
    right_df = table(spark, "b bigint, note string", [(7, None), (5, "x")])
    expected = [(0, 10, 5, "x"), (1, 20, 7, None), (2, 30, None, None)]
    assert_rows(align_by_row(left_df, "a", right_df, "b"), expected)
