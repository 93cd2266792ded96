import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions import numbers, scores, times
from riskloom.functions.columns import all_non_missing, numeric_columns, require_columns
from riskloom.session import create_small_dataframe
from tests.support import day

# This local time does not exist in the session time zone because of daylight saving time.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 250)
NUMERIC_STRINGS = st.from_regex(
    r"[+-]?[019]{1,20}(\.[05]{0,3})?(e-?[0-9])?", fullmatch=True
)


def apply_column_function(spark, function, sql_type, values):
    df = create_small_dataframe(spark, [[value] for value in values], f"x {sql_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def assert_function_outputs(spark, function, sql_type, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, sql_type, cases)))
        == cases
    )


def test_parse_decimal_accepts_only_decimal_notation(spark):
    valid = {
        "1": 1.0,
        "-0.5": -0.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E+2": 100.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "1e",
        "12d",
        "1f",
        "0x10",
        "nan",
        "Infinity",
        "1e999",
    ]
    invalid += ["3,1", "\u0663", "1\n"]
    assert_function_outputs(
        spark, numbers.parse_decimal, "string", valid | dict.fromkeys(invalid)
    )


def test_integer_parsing_does_not_lose_precision(spark):
    max_long = 2**63 - 1
    valid = {
        "35.0": 35,
        "1e3": 1000,
        "-0.0": 0,
        "0e99999": 0,
        "120e-1": 12,
        f"{max_long}.000": max_long,
    }
    invalid = [
        "35.5",
        "35.0000000000000000000001",
        "1e-999999999",
        "1e19",
        str(max_long + 1),
        "0.9",
        "x",
    ]
    assert_function_outputs(
        spark, numbers.parse_whole, "string", valid | dict.fromkeys(invalid)
    )


@settings(max_examples=15, deadline=None)
@given(st.lists(NUMERIC_STRINGS, min_size=1))
def test_integer_parsing_matches_python_decimal(spark, texts):
    decimals = [Decimal(text) for text in texts]
    expected = [
        int(x) if x == int(x) and -(2**63) <= x < 2**63 else None for x in decimals
    ]
    assert (
        apply_column_function(spark, numbers.parse_whole, "string", texts) == expected
    )


def test_strip_removes_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        numbers.strip,
        "string",
        {"\u2003\t1 2\xa0\r\n": "1 2", "\u200b1": "\u200b1"},
    )


def test_percentage_rounds_half_to_even(spark):
    cases = {2469: 12.34, 2471: 12.36, 1: 0.0, 3: 0.02, 20000: 100.0}
    assert_function_outputs(
        spark, lambda x: numbers.percentage(x, F.lit(20000), 2), "bigint", cases
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.hour_start, datetime(2024, 3, 10, 2)),
        (times.week_start, date(2024, 3, 4)),
        (lambda ts: times.week_start(ts, "Sunday"), date(2024, 3, 10)),
        (times.iso_text, "2024-03-10T02:30:15.00025"),
        (lambda ts: times.parse_iso(times.iso_text(ts)), DST_GAP_TIMESTAMP),
        (times.batch_label, "20240310_023015"),
        (times.epoch_micros, 1710037815000250),
    ],
)
def test_time_functions_ignore_session_time_zone(spark, function, expected):
    assert_function_outputs(
        spark, function, "timestamp_ntz", {DST_GAP_TIMESTAMP: expected, None: None}
    )


def test_parse_iso_rejects_malformed_and_timezone_aware_timestamps(spark):
    texts = ["2025", "2025-01-01T00:00:00Z", "2025-13-01T00:00:00", "now"]
    assert_function_outputs(spark, times.parse_iso, "string", dict.fromkeys(texts))


def test_run_schedule_maps_timestamps_to_run_indices(spark):
    schedule = times.RunSchedule(day(2), day(4))
    timestamps = [
        day(-9),
        day(1, hours=5),
        day(2),
        day(2, microseconds=1),
        day(4),
        day(9),
    ]
    assert schedule.n_runs == 3
    assert apply_column_function(
        spark, schedule.run_after, "timestamp_ntz", timestamps
    ) == [0, 0, 1, 1, 3, 8]
    assert apply_column_function(
        spark, schedule.run_at_or_after, "timestamp_ntz", timestamps
    ) == [0, 0, 0, 1, 2, 7]
    for last_run, interval_days in [(day(1), 1), (day(4, hours=1), 1), (day(4), 0)]:
        with pytest.raises(ValueError):
            times.RunSchedule(day(2), last_run, timedelta(days=interval_days))


def test_score_at_threshold_has_positive_label_but_predicted_class_0(spark):
    class_names = scores.ClassNames("no", "yes")
    assert_function_outputs(
        spark, scores.predicted_class, "double", {0.5: 0, 0.51: 1, None: None}
    )
    labels = {0.5: "yes", 0.49999: "no", None: None}
    assert_function_outputs(
        spark, lambda score: scores.score_label(score, class_names), "double", labels
    )


def test_confidence_band_uses_rounded_confidence(spark):
    bands = {
        0.80004: "medium",
        0.80006: "high",
        0.2: "medium",
        0.4: "low",
        0.5: "low",
        None: None,
    }
    assert_function_outputs(
        spark,
        lambda s: scores.confidence_band(scores.score_confidence(s)),
        "double",
        bands,
    )


def test_column_helpers(spark):
    rows = [(1, math.nan, "a"), (2, 0.0, None), (3, None, "c")]
    df = create_small_dataframe(spark, rows, "id int, `a.b` double, s string")
    assert numeric_columns(df, exclude=["id", "absent"]) == ["a.b"]
    assert [row.id for row in df.filter(all_non_missing(["id", "a.b"])).collect()] == [
        2
    ]
    with pytest.raises(ValueError, match="missing features: x, y"):
        require_columns(df, ["y", "id", "x"], "features")
