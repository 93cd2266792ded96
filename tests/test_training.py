import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskloom.diabetes import FEATURES, MEASUREMENT_COLUMNS
from riskloom.operators import evaluation, preparation
from riskloom.operators.logistic import fit_logistic, fit_logistic_models
from riskloom.operators.model import LogisticModel, score_table
from riskloom.operators.split import allocate_class_quotas, stratified_split
from riskloom.plans.training import TrainingConfig, fit_with_holdout, train_model
from riskloom.plans.weekly_training import replay_weekly_training
from riskloom.queries import training
from riskloom.queries.common_sql import LATEST_READINGS
from riskloom.queries.features_sql import LABELLED_READINGS
from riskloom.sources.runs import RunLog
from riskloom.sources.tables import DatasetStore
from tests.support import (
    assert_rows,
    fit_reference_model,
    day,
    logistic,
    objective,
    table,
)

SCHEMA = "id bigint, y bigint, small double, big double, same double"
FEATURE_NAMES = ["big", "same", "small"]
RECIPE = TrainingConfig(label="y", bookkeeping=["id", "at"])
INVALID_ROWS = [
    (-1, None, 1.0, 1.0, 7.0),
    (-2, 2, 1.0, 1.0, 7.0),
    (-3, 1, math.nan, 1.0, None),
]


def generate_examples(n_rows, seed=0):
    """Generate two features on very different scales, a constant feature and a noisy label."""
    rng = np.random.default_rng(seed)
    small = rng.normal(0, 0.2, n_rows)
    big = rng.normal(5000, 300, n_rows)
    labels = (rng.random(n_rows) < logistic(6 * small + (big - 5100) / 200)).astype(int)
    return pd.DataFrame(
        {"id": range(n_rows), "y": labels, "small": small, "big": big, "same": 7.0}
    )


def make_examples_df(spark, pdf):
    return table(spark, SCHEMA, [*pdf.itertuples(index=False), *INVALID_ROWS])


def filter_valid_rows(pdf, features=FEATURES):
    return pdf[pdf.outcome.isin([0, 1])].dropna(subset=list(features))


def to_numpy_arrays(pdf, features=FEATURES, label="outcome"):
    return pdf[list(features)].to_numpy(float), pdf[label].to_numpy(float)


def compute_min_objective(inputs, labels):
    return objective(inputs, labels, *fit_reference_model(inputs, labels))


@pytest.fixture
def examples(tables):
    return pd.read_parquet(f"{tables}/training_examples.parquet")


def test_feature_preparation_excludes_label_and_metadata_columns(spark):
    df = table(spark, "id int, zebra int, y int, apple int, mango int", [])
    assert preparation.get_feature_columns(df, "y", ["id", "absent"]) == [
        "apple",
        "mango",
        "zebra",
    ]
    assert preparation.align_features(df, ["id", "y"]).columns == [
        "apple",
        "mango",
        "zebra",
    ]
    assert preparation.align_features(df, ["id"], ["zebra", "apple"]).columns == [
        "zebra",
        "apple",
    ]
    with pytest.raises(ValueError, match="missing features: kiwi"):
        preparation.align_features(df, ["id"], ["apple", "kiwi"])
    with pytest.raises(ValueError, match="not usable as features: id"):
        TrainingConfig("y", ["id"], features=["id", "apple"]).features_of(df)


def test_class_quotas_use_largest_remainder_method():
    assert allocate_class_quotas({0: 500, 1: 268}, 0.25) == {0: 125, 1: 67}
    assert allocate_class_quotas({1: 5, 0: 5}, 0.25) == {0: 2, 1: 1}
    assert allocate_class_quotas({0: 7, 1: 2}, 0.25) == {0: 2, 1: 1}
    assert allocate_class_quotas({0: 100}, 0.07) == {0: 7}
    assert allocate_class_quotas({}, 0.25) == {}


@pytest.mark.parametrize(
    "n_negative, n_positive", [(500, 268), (1, 1), (0, 9), (90_001, 40_000)]
)
def test_stratified_split_has_exact_class_sizes(spark, n_negative, n_positive):
    df = spark.range(-3, n_negative + n_positive).selectExpr(
        "id", f"if(id < 0, NULL, int(id >= {n_negative})) AS y"
    )
    split = stratified_split(df, "y", ["id"])
    quotas = Counter(allocate_class_quotas({0: n_negative, 1: n_positive}, 0.25))
    assert Counter(dict(split.part("test").groupBy("y").count().collect())) == quotas
    assert Counter(split.test_sizes) == quotas
    assert Counter(split.train_sizes) + quotas == Counter(
        {0: n_negative, 1: n_positive}
    )
    assert split.rows.count() == n_negative + n_positive


def test_split_depends_on_seed_but_not_partitioning(spark):
    def collect_test_ids(n_partitions, seed):
        df = spark.range(8000).selectExpr("id", "id % 2 AS y").repartition(n_partitions)
        split = stratified_split(df, "y", ["id"], seed=seed)
        return {row.id for row in split.part("test").collect()}

    test_ids = collect_test_ids(1, 42)
    assert test_ids == collect_test_ids(7, 42)
    assert len(test_ids & collect_test_ids(1, 43)) == pytest.approx(500, abs=100)
    assert sum(row_id < 1600 for row_id in test_ids) == pytest.approx(400, abs=80)


def test_duplicate_rows_are_assigned_to_same_split(spark):
    df = spark.range(700).selectExpr("id % 99 AS id", "0 AS y")
    split = stratified_split(df, "y", ["id"])
    assert split.rows.distinct().count() == 99
    assert (
        split.part("test").count() == split.test_sizes[0] == pytest.approx(175, abs=7)
    )


@pytest.mark.parametrize("n_rows", [12, 3000])
def test_fit_converges_to_minimum_objective(spark, n_rows):
    pdf = generate_examples(n_rows)
    inputs, labels = to_numpy_arrays(pdf, FEATURE_NAMES, "y")
    fit = fit_logistic(make_examples_df(spark, pdf), ["small", "same", "big"], "y")
    assert (fit.model.features, fit.n_rows) == (FEATURE_NAMES, n_rows)
    assert fit.model.coefficients == pytest.approx(
        fit_reference_model(inputs, labels)[0], rel=1e-3, abs=1e-6
    )
    assert fit.objective == pytest.approx(
        compute_min_objective(inputs, labels), rel=1e-9
    )
    recomputed_objective = objective(
        inputs, labels, fit.model.coefficients, fit.model.intercept
    )
    assert fit.objective == pytest.approx(recomputed_objective, rel=1e-10)


def test_fit_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        fit_logistic(
            make_examples_df(spark, generate_examples(30).assign(y=1)),
            FEATURE_NAMES,
            "y",
        )


def test_batched_fits_match_individual_fits(spark, monkeypatch):
    monkeypatch.setattr("riskloom.operators.logistic.MODELS_PER_PASS", 2)
    separable_pdf = generate_examples(40, 1).assign(
        y=lambda pdf: (pdf.big > 5000).astype(int)
    )
    outlier_pdf = generate_examples(200, 2)
    outlier_pdf.loc[0, ["big", "y"]] = [1e7, 0]
    pdfs = [generate_examples(500), separable_pdf, outlier_pdf]
    rows = [
        (*row, index) for index, pdf in enumerate(pdfs) for row in pdf.itertuples(False)
    ]
    df = table(spark, f"{SCHEMA}, model_index int", rows)
    fits = fit_logistic_models(df, FEATURE_NAMES, "y", [Counter(pdf.y) for pdf in pdfs])
    for index, fit in enumerate(fits):
        individual_fit = fit_logistic(
            df.where(F.col("model_index") == index), FEATURE_NAMES, "y"
        )
        assert fit.objective == pytest.approx(individual_fit.objective, rel=1e-7)
        assert fit.n_iterations < 40


def test_scores_match_spark_ml(spark):
    df = VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features").transform(
        make_examples_df(spark, generate_examples(200)).where("id >= 0")
    )
    spark_ml_model = LogisticRegression(
        labelCol="y", predictionCol="expected", maxIter=5
    ).fit(df)
    model = LogisticModel(
        FEATURE_NAMES, list(spark_ml_model.coefficients), spark_ml_model.intercept
    )
    for row in score_table(spark_ml_model.transform(df), model).collect():
        assert [row.probability_class_0, row.probability_class_1] == pytest.approx(
            row.probability
        )
        assert row.prediction == row.expected


def test_holdout_rows_do_not_leak_into_fit(spark):
    pdf = generate_examples(400)
    fit, scored_df = fit_with_holdout(make_examples_df(spark, pdf), RECIPE)
    holdout_ids = [row.id for row in scored_df.where("split_name = 'test'").collect()]
    pdf.loc[holdout_ids, "small"] *= -50
    refit, _ = fit_with_holdout(make_examples_df(spark, pdf), RECIPE)
    assert refit.objective == pytest.approx(fit.objective, rel=1e-10)


def test_train_model_logs_run_and_model_idempotently(spark, tmp_path):
    datasets = DatasetStore(spark, f"{tmp_path}/d")
    run_log = RunLog(spark, f"{tmp_path}/runs")
    datasets.save("d", make_examples_df(spark, generate_examples(1001)))
    run = train_model(datasets, "d", run_log, "first", RECIPE, {"environment": "test"})
    assert run == train_model(datasets, "d", run_log, "first", RECIPE)
    [record] = run_log.read().collect()
    assert (record.tags["dataset"], record.tags["environment"]) == ("d", "test")
    assert (record.params.n_train_samples, record.params.n_test_samples) == (750, 251)
    assert record.model.features == FEATURE_NAMES and sum(record.test_confusion) == 251
    assert record.metrics.acc_test > 0.7
    with pytest.raises(ValueError, match="missing label"):
        train_model(datasets, "d", run_log, "second", TrainingConfig(label="absent"))


def test_weekly_training_skips_empty_weeks_and_single_class_history(spark):
    events = [
        (day(1), 0),
        (day(5), 1),
        (day(11, hours=23), 0),
        (day(12), 1),
        (day(27), 0),
    ]
    df = table(
        spark,
        "at timestamp_ntz, y int, x int",
        [(timestamp, y, y) for timestamp, y in events],
    )
    weeks_df = replay_weekly_training(df, "at", RECIPE).select(
        "cutoff_day", "n_train", "n_test"
    )
    assert_rows(weeks_df, [(day(12).date(), 3, 1), (day(26).date(), 4, 1)])
    assert replay_weekly_training(df.where("y = 0"), "at", RECIPE).isEmpty()


def test_accuracy_ignores_nulls_and_confusion_matrix_keeps_zero_counts(spark):
    pairs = [*zip([0, 1, 0, 1, 0], [0, 1, 1, 0, 0]), (None, 1), (1, None)]
    scored_df = table(spark, "y int, prediction int", pairs)
    assert evaluation.accuracy(scored_df, "y").first().accuracy == 0.6
    matrix_df = evaluation.confusion_matrix(scored_df.where("y = 0"), "y")
    assert_rows(matrix_df, [(0, 0, 2), (0, 1, 1), (1, 0, 0), (1, 1, 0)])


def test_evaluation_includes_models_with_no_valid_rows(spark):
    df = table(spark, "y int, a double, b double", [(1, 1.0, None)])
    models = [
        LogisticModel([name], [1.0], 0.0, version) for version, name in enumerate("ab")
    ]
    expected = [(0, 1, 1, 1, 1.0), (1, 1, 0, 0, None)]
    assert_rows(evaluation.accuracy_by_model(df, "y", models), expected)
    disagreement_df = evaluation.model_disagreement(df, models[:1], models[1])
    assert_rows(disagreement_df, [(0, 0, 0, 0, None, None)])
    assert evaluation.model_disagreement(df, [], models[0]).isEmpty()


def assert_near_optimal_on_all_rows(pdf, run, n_train, n_test):
    inputs, labels = to_numpy_arrays(pdf, run.feature_names)
    assert (n_train + n_test, n_test) == (len(pdf), math.ceil(len(pdf) / 4))
    n_correct = np.sum((inputs @ run.coefficients + run.intercept > 0) == labels)
    assert run.acc_train * n_train + run.acc_test * n_test == pytest.approx(n_correct)
    assert (
        objective(inputs, labels, run.coefficients, run.intercept)
        < compute_min_objective(inputs, labels) + 10
    )


def test_train_job_on_saved_dataset(spark, tables, examples):
    [run] = training.train_job(spark, tables).collect()
    valid_pdf = filter_valid_rows(examples)
    assert_near_optimal_on_all_rows(
        valid_pdf, run, run.n_train_samples, run.n_test_samples
    )
    quotas = allocate_class_quotas(Counter(valid_pdf.outcome), 0.25)
    assert (run.test_tn + run.test_fp, run.test_fn + run.test_tp) == (
        quotas[0],
        quotas[1],
    )
    assert (
        run.train_positive_ratio
        == (valid_pdf.outcome.sum() - quotas[1]) / run.n_train_samples
    )


def test_glucose_feature_improves_accuracy(spark, tables, examples):
    baseline_run, glucose_run = sorted(
        training.feature_list_comparison(spark, tables).collect()
    )
    for run in (baseline_run, glucose_run):
        assert_near_optimal_on_all_rows(
            filter_valid_rows(examples), run, run.n_train, run.n_test
        )
    assert (
        "glucose" not in baseline_run.feature_names
        and glucose_run.acc_test > baseline_run.acc_test
    )


def test_saved_split_contains_each_labelled_row_once(spark, tables, examples):
    split_pdf = training.stratified_split(spark, tables).toPandas()
    labelled_pdf = filter_valid_rows(examples, [])
    assert sorted(split_pdf.example_id) == sorted(labelled_pdf.example_id)
    quotas = allocate_class_quotas(Counter(labelled_pdf.outcome), 0.25)
    assert Counter(split_pdf[split_pdf.split_name == "test"].outcome) == quotas


def test_holdout_predictions_use_model_fitted_on_train_split(spark, tables, examples):
    scored_pdf = training.holdout_predictions(spark, tables).toPandas().merge(examples)
    coefficients, intercept = fit_reference_model(
        *to_numpy_arrays(scored_pdf[scored_pdf.split_name == "train"])
    )
    expected = logistic(to_numpy_arrays(scored_pdf)[0] @ coefficients + intercept)
    assert len(scored_pdf) == len(filter_valid_rows(examples))
    assert np.abs(scored_pdf.probability_class_1 - expected).max() < 1e-5


def test_full_table_fits_converge_to_minimum_objective(spark, tables, duck, examples):
    terms = {
        row.term_name: row for row in training.fit_logistic(spark, tables).collect()
    }
    coefficients, intercept = fit_reference_model(
        *to_numpy_arrays(filter_valid_rows(examples))
    )
    actual = [terms[name].coefficient for name in (*FEATURES, "intercept")]
    assert actual == pytest.approx([*coefficients, intercept], rel=1e-4)

    [fit] = training.fit_from_feature_history(spark, tables).collect()
    valid_pdf = filter_valid_rows(
        duck.sql(f"SELECT * FROM {LABELLED_READINGS}").df(), MEASUREMENT_COLUMNS
    )
    assert (fit.n_rows, fit.n_positive) == (len(valid_pdf), valid_pdf.outcome.sum())
    assert fit.objective == pytest.approx(
        compute_min_objective(*to_numpy_arrays(valid_pdf, sorted(MEASUREMENT_COLUMNS))),
        rel=1e-9,
    )


def test_weekly_models_are_optimal_on_rows_before_cutoff(spark, tables, examples):
    valid_pdf = filter_valid_rows(examples)
    weeks = training.weekly_retraining(spark, tables).collect()
    assert len(weeks) == valid_pdf.event_timestamp.dt.to_period("W-SAT").nunique() - 1
    for week in weeks:
        days_since_cutoff = (
            valid_pdf.event_timestamp - pd.Timestamp(week.cutoff_day)
        ).dt.days
        train_data, (inputs, labels) = to_numpy_arrays(
            valid_pdf[days_since_cutoff < 0]
        ), to_numpy_arrays(valid_pdf[days_since_cutoff.between(0, 6)])
        assert (week.n_train, week.n_test) == (len(train_data[1]), len(labels))
        assert week.objective == pytest.approx(
            compute_min_objective(*train_data), rel=1e-9
        )
        assert week.objective == pytest.approx(
            objective(*train_data, week.coefficients, week.intercept)
        )
        assert week.acc_test == np.mean(
            (inputs @ week.coefficients + week.intercept > 0) == labels
        )


def test_registry_serves_retrained_model(spark, tables, duck, examples):
    scored_pdf = training.retrain_register_score(spark, tables).toPandas()
    latest_pdf = (
        duck.sql(f"SELECT * FROM {LATEST_READINGS}").df().dropna(subset=list(FEATURES))
    )
    joined_pdf = scored_pdf.merge(latest_pdf)
    coefficients, intercept = fit_reference_model(
        *to_numpy_arrays(filter_valid_rows(examples))
    )
    expected = logistic(
        joined_pdf[list(FEATURES)].to_numpy(float) @ coefficients + intercept
    )
    versions_by_model = pd.read_parquet(f"{tables}/model_versions.parquet").groupby(
        "model_name"
    )
    assert len(joined_pdf) == len(scored_pdf) == len(latest_pdf)
    assert set(scored_pdf.model_version) == {
        versions_by_model.model_version.max()["diabetes_model"] + 1
    }
    assert np.abs(joined_pdf.probability_class_1 - expected).max() < 1e-5
