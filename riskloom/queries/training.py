"""Model training and evaluation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.diabetes import (
    CLASS_NAMES,
    FEATURES,
    ENTITY_KEY,
    LABEL_COLUMN,
    MEASUREMENT_COLUMNS,
    MODEL_NAME,
    TIMESTAMP_COLUMN,
)
from riskloom.operators import evaluation, lineage, logistic
from riskloom.operators.model import score_table
from riskloom.operators.preparation import (
    filter_complete_rows,
    filter_labelled_rows,
    filter_trainable_rows,
)
from riskloom.operators.retrieval import FeatureSelection
from riskloom.plans import training
from riskloom.plans.weekly_training import replay_weekly_training
from riskloom.queries.inputs import (
    load_latest_readings,
    load,
    load_predictors_view,
    load_served_model,
)
from riskloom.queries.run_times import RUN_TIME
from riskloom.session import (
    checkpoint,
    new_workspace_path,
    create_small_dataframe,
    repartition_small_scan,
)
from riskloom.sources.registry import ModelRegistry, load_model, load_models
from riskloom.sources.runs import RunLog
from riskloom.sources.tables import DatasetStore


def train_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on the saved training set and return the logged run."""
    run_log = RunLog(spark, new_workspace_path(spark, "runs"))
    training.train_model(
        DatasetStore(spark, sf_dir), "training_examples", run_log, "weekly"
    )
    return run_log.read().selectExpr(
        "params.n_features",
        "params.n_train_samples",
        "params.n_test_samples",
        "params.train_positive_ratio",
        "model.features AS feature_names",
        "model.coefficients",
        "model.intercept",
        "metrics.acc_train",
        "metrics.acc_test",
        *(
            f"test_confusion.{cell} AS test_{cell}"
            for cell in evaluation.CONFUSION_CELLS
        ),
    )


def feature_list_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a feature ablation by training with and without glucose on the same split."""
    run_log = RunLog(spark, new_workspace_path(spark, "runs"))
    feature_lists = {
        "all": FEATURES,
        "no-glucose": [name for name in FEATURES if name != "glucose"],
    }
    training.compare_feature_lists(
        DatasetStore(spark, sf_dir), "training_examples", run_log, feature_lists
    )
    return run_log.read().selectExpr(
        "params.n_features",
        "model.features AS feature_names",
        "params.n_train_samples AS n_train",
        "params.n_test_samples AS n_test",
        "model.coefficients",
        "model.intercept",
        "metrics.acc_train",
        "metrics.acc_test",
    )


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a stratified 75/25 train/test split and return each labelled row's assignment."""
    splits = training.write_split(
        _load_training_examples(spark, sf_dir), new_workspace_path(spark, "split")
    )
    train_df, test_df = (
        splits.table(name).select(
            "example_id", LABEL_COLUMN, F.lit(name).alias("split_name")
        )
        for name in ("train", "test")
    )
    return train_df.unionByName(test_df)


def split_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and class balance of the train and test splits used for training."""
    split = training.TrainingConfig().split(
        filter_trainable_rows(
            _load_training_examples(spark, sf_dir), FEATURES, LABEL_COLUMN
        )
    )
    return split.rows.groupBy("split_name").agg(
        F.count("*").alias("n_samples"),
        F.sum(LABEL_COLUMN).alias("n_positive"),
        F.avg(LABEL_COLUMN).alias("positive_ratio"),
    )


def holdout_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the prediction, label and split assignment for every trainable row."""
    _, scored_df = training.fit_with_holdout(_load_training_examples(spark, sf_dir))
    return scored_df.select(
        "example_id", LABEL_COLUMN, "split_name", "probability_class_1", "prediction"
    )


def fit_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic regression on the full training set and return one coefficient per term."""
    fit = logistic.fit_logistic(
        _load_training_examples(spark, sf_dir), FEATURES, LABEL_COLUMN
    )
    terms = [
        ("intercept", fit.model.intercept),
        *zip(fit.model.features, fit.model.coefficients),
    ]
    return create_small_dataframe(
        spark,
        [(*term, fit.n_rows, fit.objective) for term in terms],
        "term_name string, coefficient double, n_rows bigint, objective double",
    )


def fit_from_feature_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a model on all eight measurements, retrieved per label with a point-in-time join."""
    labels_df = filter_labelled_rows(
        load(spark, sf_dir, "patient_outcomes"), LABEL_COLUMN
    )
    joined_df = FeatureSelection([load_predictors_view(spark, sf_dir)]).historical(
        labels_df, TIMESTAMP_COLUMN
    )
    train_df = checkpoint(
        filter_trainable_rows(
            joined_df, list(MEASUREMENT_COLUMNS), LABEL_COLUMN
        ).select(LABEL_COLUMN, *MEASUREMENT_COLUMNS)
    )
    fit = logistic.fit_logistic(train_df, list(MEASUREMENT_COLUMNS), LABEL_COLUMN)
    model_fields = (fit.model.features, fit.model.coefficients, fit.model.intercept)
    return create_small_dataframe(
        spark,
        [(fit.n_rows, fit.class_sizes[1], *model_fields, fit.objective)],
        "n_rows bigint, n_positive bigint, feature_names array<string>, "
        "coefficients array<double>, intercept double, objective double",
    )


def weekly_retraining(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the Sunday training runs, evaluating each model on the following week."""
    return replay_weekly_training(
        repartition_small_scan(_load_training_examples(spark, sf_dir)), TIMESTAMP_COLUMN
    )


def retrain_register_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain, register in a copy of the registry, and score all patients with its latest model."""
    registry = ModelRegistry(spark, new_workspace_path(spark, "registry"))
    registry.adopt(load(spark, sf_dir, "model_versions"))
    fit = logistic.fit_logistic(
        _load_training_examples(spark, sf_dir), FEATURES, LABEL_COLUMN
    )
    registry.register(MODEL_NAME, fit.model, "full-refit", RUN_TIME)
    model = load_model(registry.versions(), MODEL_NAME)
    scored_df = score_table(
        filter_complete_rows(load_latest_readings(spark, sf_dir), model.features), model
    )
    return scored_df.select(
        ENTITY_KEY, "reading_id", "model_version", "probability_class_1", "prediction"
    )


def accuracy_by_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the training set accuracy of every version of the served model."""
    models = load_models(load(spark, sf_dir, "model_versions"), MODEL_NAME)
    return evaluation.accuracy_by_model(
        _load_training_examples(spark, sf_dir), LABEL_COLUMN, models
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the served model's confusion matrix on the training set."""
    scored_df = score_table(
        _load_training_examples(spark, sf_dir), load_served_model(spark, sf_dir)
    )
    return evaluation.confusion_matrix(scored_df, LABEL_COLUMN)


def accuracy_by_confidence_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check calibration by computing accuracy in the high, medium and low confidence bands."""
    model = load_served_model(spark, sf_dir)
    return evaluation.accuracy_by_confidence(
        _load_training_examples(spark, sf_dir), LABEL_COLUMN, model, CLASS_NAMES
    )


def version_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count patients whose predicted class differs between each earlier version and the latest."""
    *earlier_models, latest_model = load_models(
        load(spark, sf_dir, "model_versions"), MODEL_NAME
    )
    disagreement_df = evaluation.model_disagreement(
        load_latest_readings(spark, sf_dir), earlier_models, latest_model
    )
    return disagreement_df.withColumnRenamed("n_rows", "n_patients")


def live_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate logged predictions against subsequent diagnoses, per model version."""
    diagnoses_df = checkpoint(
        filter_labelled_rows(
            load(spark, sf_dir, "patient_outcomes"), LABEL_COLUMN
        ).distinct()
    )
    history_df = load(spark, sf_dir, "prediction_history")
    accuracy_df = evaluation.live_accuracy(
        history_df, diagnoses_df, [ENTITY_KEY], TIMESTAMP_COLUMN, LABEL_COLUMN
    )
    return accuracy_df.withColumnRenamed("n_rows", "n_labels")


def training_run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the logged runs with their tags, parameters and accuracies, ranked per experiment."""
    return lineage.compare_runs(load(spark, sf_dir, "training_runs"))


def model_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link each model version to its training run and the predictions it served."""
    table_names = ("model_versions", "training_runs", "prediction_history")
    lineage_df = lineage.model_lineage(
        *(load(spark, sf_dir, name) for name in table_names), MODEL_NAME, ENTITY_KEY
    )
    return lineage_df.withColumnRenamed("n_entities", "n_patients")


def _load_training_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "training_examples")
