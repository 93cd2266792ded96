"""Test helpers: small DataFrames, order-insensitive assertions and a NumPy reference model."""

import json
import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa

from riskloom.diabetes import EXPORT_COLUMNS
from riskloom.session import create_small_dataframe


def plain(value):
    """Recursively convert rows, structs and maps to nested tuples and lists."""
    if isinstance(value, dict):
        return tuple(plain(item) for item in value.values())
    if isinstance(value, tuple):
        return tuple(plain(item) for item in value)
    if isinstance(value, list):
        return [plain(item) for item in value]
    return value


def is_close(actual, expected):
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return "(" + ",".join(map(_sort_key, value)) + ")"
    if isinstance(value, float):
        return f"{value + 0.0:.6g}"
    return str(value)


def assert_same_rows(actual, expected):
    actual = sorted(map(plain, actual), key=_sort_key)
    expected = sorted(map(plain, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_rows(df, expected):
    assert_same_rows(df.collect(), expected)


def _type_name(data_type):
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return [_type_name(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _type_name(field.type) for field in data_type}
    return str(data_type).removeprefix("large_").removesuffix("_view")


def assert_matches_sql(df, duckdb_conn, sql):
    assert_same_table(df.toArrow(), duckdb_conn.sql(sql).to_arrow_table())


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    schemas = [
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got columns {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def day(day_number, **offset):
    """Return the given day of January 2025 plus an offset; out-of-range days roll over."""
    return datetime(2024, 12, 31) + timedelta(days=day_number, **offset)


def table(spark, schema, rows, partitions=3):
    """Create a DataFrame and repartition it so that tests cannot rely on row order."""
    return create_small_dataframe(spark, rows, schema).repartition(partitions)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark, action):
    """Run an action and return Spark's metrics for each stage it ran, in any thread or stream."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    stages = map(context.statusStore().lastStageAttempt, tracked_stage_ids)
    return [stage for stage in stages if stage.numCompleteTasks()]


def logistic(margin):
    return 0.5 * (1 + np.tanh(margin / 2))


def objective(features, labels, coefficients, intercept):
    margins = features @ np.array(coefficients) + intercept
    loss = np.sum(np.logaddexp(0, margins) - labels * margins)
    return loss + np.dot(coefficients, coefficients) / 2


def fit_reference_model(features, labels):
    """Minimise :func:`objective` with iteratively reweighted least squares (IRLS) in NumPy."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        scores = logistic(design @ weights)
        hessian = design.T @ (design * (scores * (1 - scores))[:, None]) + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (scores - labels) + penalty @ weights
        )
    return weights[:-1], weights[-1]


def read_json_lines(directory):
    """Recursively read all records from Spark's JSON Lines part files in a local directory."""
    texts = [path.read_text() for path in directory.rglob("part-*.json")]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def write_export(directory, n_rows):
    """Write a CSV export of synthetic patient records to a new subdirectory and return its path."""
    lines = [
        f"1,{80 + n},70,20,{n % 7},30.5,0.4,40,{int(n % 5 < n / 25)}"
        for n in range(n_rows)
    ]
    (directory / "exports").mkdir()
    (directory / "exports" / "a.csv").write_text(
        "\n".join([",".join(EXPORT_COLUMNS), *lines])
    )
    return str(directory / "exports")
