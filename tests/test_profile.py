import math
import random

import numpy as np
import pandas as pd
import pytest

from riskloom.diabetes import FEATURES, MEASUREMENT_COLUMNS
from riskloom.operators import correlation, overview
from riskloom.operators.distribution import Distribution, find_outliers
from riskloom.operators.estimates import approx_summary
from riskloom.plans.profile import profile_dataset
from riskloom.queries import monitoring, profile, scoring
from riskloom.sources.tables import DatasetStore
from tests.support import assert_rows, table

SCHEMA = (
    "id bigint, y int, wide double, few bigint, twice double, same double, none double"
)
COLUMNS = ["wide", "few", "twice", "same", "none"]


@pytest.fixture(scope="module")
def rows():
    """Generate heavy-tailed, low-cardinality, perfectly correlated, constant and NaN columns."""
    rng = random.Random(1)
    records = []
    for row_id in range(900):
        discrete = rng.choice([0, 0, 1, 2, 3, 50, None])
        heavy_tailed = rng.choice(
            [None, math.nan, *[rng.paretovariate(2) * rng.choice([1, -1])] * 8]
        )
        correlated = None if discrete is None else 1e9 + 2.0 * discrete
        records.append(
            (
                row_id,
                rng.choice([0, 0, 1, None]),
                heavy_tailed,
                discrete,
                correlated,
                0.1,
                math.nan,
            )
        )
    return records


@pytest.fixture
def df(spark, rows):
    return table(spark, SCHEMA, rows)


@pytest.fixture
def frame(rows):
    return pd.DataFrame(rows, columns=["id", "y", *COLUMNS], dtype=float)


def compute_box_plot_stats(values):
    q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
    is_low = values < q1 - 1.5 * (q3 - q1)
    is_high = values > q3 + 1.5 * (q3 - q1)
    inliers = values[~is_low & ~is_high]
    whiskers = min(inliers.min(), q1), max(inliers.max(), q3)
    return (
        int(values.count()),
        q1,
        median,
        q3,
        *whiskers,
        int(is_low.sum()),
        int(is_high.sum()),
    )


def assert_within_rank_error(values, quantile, estimate):
    rank_error = 0.001 + 2 / values.count()
    low, high = values.quantile(
        [max(quantile - rank_error, 0), min(quantile + rank_error, 1)]
    )
    assert low <= estimate <= high


def test_summary_matches_pandas(df, frame, either_plan):
    summary_pdf = frame[COLUMNS].describe().replace(math.nan, None)
    expected = [
        (name, int(stats.iloc[0]), *stats.iloc[1:], int(frame[name].isna().sum()))
        for name, stats in summary_pdf.items()
    ]
    assert_rows(Distribution(df, COLUMNS).summary(), expected)


def test_quartiles_are_exact_across_slice_boundaries(spark, small_hot_keys):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(size) / 7 for _ in range(size)] for size in range(30, 42)
    }
    df = table(
        spark,
        "g int, x double",
        [(g, x) for g, values in groups.items() for x in values],
    )
    summary_df = (
        Distribution(df, ["x"], ["g"]).summary().select("g", "q1", "median_value", "q3")
    )
    assert_rows(
        summary_df, [(g, *np.quantile(x, [0.25, 0.5, 0.75])) for g, x in groups.items()]
    )


def test_histograms_match_numpy(df, frame, either_plan):
    result_df = Distribution(df, ["wide", "same", "none"]).histograms(bins=7)
    expected = []
    for name in ("wide", "same"):
        counts, edges = np.histogram(frame[name].dropna(), 7)
        expected += [
            (name, n, edges[n], edges[n + 1], int(counts[n])) for n in range(7)
        ]
    assert_rows(result_df.drop("mean_value", "median_value"), expected)


def test_box_stats_by_class_match_pandas(df, frame, either_plan):
    expected = [
        (name, int(label), *compute_box_plot_stats(group[name]))
        for label, group in frame.groupby("y")
        for name in COLUMNS[:-1]
    ]
    assert_rows(Distribution(df, COLUMNS, ["y"]).box_stats(), expected)


def test_find_outliers_excludes_boundary_values_and_deduplicates(spark):
    values = (
        [(1, 0.1)] * 10 + [(2, 0.3)] * 10 + [(3, 0.6), (4, 0.61), (4, 0.61), (5, -9.0)]
    )
    df = table(spark, "id int, `a b.c` double", values)
    outliers_df = find_outliers(
        df, ["a b.c"], ["id"], Distribution(df, ["a b.c"]).summary()
    )
    assert_rows(outliers_df, [(4, "a b.c", 0.61, "high"), (5, "a b.c", -9.0, "low")])


def test_correlations_match_pandas(df, frame):
    non_constant_pdf = frame[["wide", "few", "twice"]]
    correlations = {
        pair: pytest.approx(r) for pair, r in non_constant_pdf.corr().stack().items()
    }
    expected = [
        (a, b, len(frame[[a, b]].dropna()), correlations.get((a, b)))
        for position, a in enumerate(COLUMNS)
        for b in COLUMNS[:position]
    ]
    assert_rows(correlation.correlation_matrix(df, COLUMNS), expected)
    with pytest.raises(ValueError, match="two columns"):
        correlation.correlation_matrix(df, ["wide"])


def test_top_correlations_exclude_perfect_and_null_correlations(spark):
    matrix_df = table(
        spark,
        "column_a string, column_b string, correlation double",
        [("b", "a", 0.2), ("c", "a", -0.9), ("c", "b", 1 - 1e-15), ("d", "a", None)],
    )
    expected_symmetric = [(1, "a", "c", -0.9), (2, "c", "a", -0.9), (3, "a", "b", 0.2)]
    assert_rows(correlation.top_correlations(matrix_df, 3), expected_symmetric)
    expected_unique = [(1, "c", "a", -0.9), (2, "b", "a", 0.2)]
    assert_rows(
        correlation.top_correlations(matrix_df, unique_pairs=True), expected_unique
    )


def test_overview_counts_nan_as_missing_and_measures_strings_in_bytes(spark):
    df = table(
        spark, "n int, x double, s string", [(1, math.nan, "é"), (0, None, None)]
    )
    overview_df = overview.table_overview(df)
    columns = [
        ("n", 0, "int", 2, 0),
        ("x", 1, "double", 0, 2),
        ("s", 2, "string", 1, 1),
    ]
    assert_rows(overview_df, [(*column, 2, 3, 26) for column in columns])
    assert_rows(
        overview.missing_report(overview_df), [("x", 2, 100.0, 1), ("s", 1, 50.0, 2)]
    )


def test_class_percentages_include_null_labels_in_denominator(spark):
    df = table(spark, "y int", [[None]] * 4 + [[1], [0]])
    assert_rows(
        overview.class_distribution(df, "y"), [(0, 1, 16.67, 1), (1, 1, 16.67, 2)]
    )


def test_empty_table_yields_one_row_per_column(spark):
    empty_df = table(spark, "x double", [])
    summary_df = overview.numeric_summary(
        Distribution(empty_df, ["x"]).summary(), ["x"]
    )
    assert_rows(summary_df, [("x", 0, *[None] * 7, 0, None)])
    assert_rows(overview.table_overview(empty_df), [("x", 0, "double", 0, 0, 0, 1, 0)])


def test_profile_writes_all_reports_and_warns_on_missing_label_column(
    spark, df, tmp_path
):
    datasets = DatasetStore(spark, f"{tmp_path}/datasets")
    datasets.save("d", df)
    full_profile = profile_dataset(datasets, "d", f"{tmp_path}/out", "y", ["id"])
    assert (
        all(not full_profile.table(name).isEmpty() for name in full_profile.schemas)
        and len(full_profile.schemas) == 11
    )
    column_stats = {
        row.column_name: row for row in full_profile.table("columns").collect()
    }
    assert (column_stats["id"].mean_value, column_stats["id"].n_outliers) == (
        None,
        None,
    )
    assert (column_stats["none"].n_missing, column_stats["none"].n_outliers) == (900, 0)
    assert (column_stats["y"].label_corr, column_stats["same"].label_corr) == (1, None)

    partial_profile = profile_dataset(
        datasets, "d", f"{tmp_path}/out", "absent", ["id"]
    )
    assert set(full_profile.schemas) - set(partial_profile.schemas) == {
        "class_distribution",
        "box_stats_by_class",
    }
    assert "absent" in partial_profile.facts["warnings"][0]


def test_approx_quantiles_stay_within_rank_error_on_sorted_skewed_input(
    spark, monkeypatch
):
    monkeypatch.setattr("riskloom.operators.estimates._SKETCHES_PER_MERGE", 5)
    df = spark.range(0, 200_000, numPartitions=23).selectExpr("exp(id / 1e4) AS x")
    values = pd.Series(np.exp(np.arange(200_000) / 1e4))
    row = approx_summary(df, ["x"]).first()
    assert (row.mean_value, row.std_value) == pytest.approx(
        (values.mean(), values.std()), rel=1e-9
    )
    for quantile, estimate in [(0.25, row.q1), (0.5, row.median_value), (0.75, row.q3)]:
        assert_within_rank_error(values, quantile, estimate)


def test_approx_numeric_summary_matches_pandas(spark, tables):
    readings_pdf = pd.read_parquet(f"{tables}/patient_features.parquet")
    result = profile.approx_numeric_summary(spark, tables).collect()
    assert sorted(row.column_name for row in result) == sorted(MEASUREMENT_COLUMNS)
    for row in result:
        values = readings_pdf[row.column_name]
        exact_stats = [
            row.n_values,
            row.mean_value,
            row.std_value,
            row.min_value,
            row.max_value,
        ]
        assert exact_stats == pytest.approx(
            values.agg(["count", "mean", "std", "min", "max"]).tolist()
        )
        for quantile, estimate in [
            (0.25, row.q1),
            (0.5, row.median_value),
            (0.75, row.q3),
        ]:
            assert_within_rank_error(values, quantile, estimate)


def test_approx_box_stats_count_outliers_using_returned_quartiles(spark, tables):
    examples_pdf = pd.read_parquet(f"{tables}/training_examples.parquet")
    result = profile.approx_box_stats_by_class(spark, tables).collect()
    assert len(result) == 2 * len(FEATURES)
    for row in result:
        values = examples_pdf[examples_pdf.outcome == row.outcome][
            row.column_name
        ].dropna()
        iqr_margin = 1.5 * (row.q3 - row.q1) + 1e-9
        assert row.n_values == len(values)
        assert (
            row.n_outliers
            == (~values.between(row.q1 - iqr_margin, row.q3 + iqr_margin)).sum()
        )
        for quantile, estimate in [
            (0.25, row.q1),
            (0.5, row.median_value),
            (0.75, row.q3),
        ]:
            assert_within_rank_error(values, quantile, estimate)


def test_approx_batch_medians_stay_within_rank_error(spark, tables):
    history_pdf = pd.read_parquet(f"{tables}/prediction_history.parquet")
    unpivoted_pdf = history_pdf.melt(
        "batch_id", ["probability_class_1", *FEATURES]
    ).dropna()
    groups = unpivoted_pdf.groupby(["batch_id", "variable"]).value
    result = monitoring.approx_batch_medians(spark, tables).collect()
    assert len(result) == groups.ngroups
    for row in result:
        values = groups.get_group((row.batch_id, row.column_name))
        assert row.n_values == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert_within_rank_error(values, 0.5, row.median_value)


def test_approx_distinct_patient_counts_stay_within_tolerance(spark, tables):
    history_pdf = pd.read_parquet(f"{tables}/prediction_history.parquet")
    result = scoring.approx_patients_scored(spark, tables).collect()
    assert len(result) == history_pdf.batch_id.nunique()
    for row in result:
        cumulative_pdf = history_pdf[history_pdf.batch_id <= row.batch_id]
        batch_pdf = cumulative_pdf[cumulative_pdf.batch_id == row.batch_id]
        assert row.total_historical_predictions == len(cumulative_pdf)
        assert row.batch_patients == pytest.approx(
            batch_pdf.patient_id.nunique(), rel=0.05, abs=2
        )
        assert row.patients_so_far == pytest.approx(
            cumulative_pdf.patient_id.nunique(), rel=0.05, abs=2
        )
