"""Training jobs: split the data, fit and evaluate models, and log the runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from riskloom import diabetes
from riskloom.operators.evaluation import CONFUSION_CELLS, accuracy
from riskloom.operators.logistic import MAX_ITERATIONS, FitResult, fit_logistic
from riskloom.operators.model import score_table
from riskloom.operators.preparation import get_feature_columns, filter_trainable_rows
from riskloom.operators.split import (
    SEED,
    TEST_FRACTION,
    TrainTestSplit,
    stratified_split,
)
from riskloom.session import run_concurrently
from riskloom.sources.runs import RunLog, TrainingRun
from riskloom.sources.tables import DatasetStore
from riskloom.sources.versioned import Version, VersionedFolder


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``features`` defaults to all columns except the label and metadata."""

    label: str = diabetes.LABEL_COLUMN
    bookkeeping: Sequence[str] = diabetes.METADATA_COLUMNS
    features: Sequence[str] | None = None
    test_share: float = TEST_FRACTION
    seed: int = SEED
    max_iterations: int = MAX_ITERATIONS

    def features_of(self, df: DataFrame) -> list[str]:
        available_features = get_feature_columns(df, self.label, self.bookkeeping)
        invalid_features = sorted(set(self.features or ()) - set(available_features))
        if invalid_features:
            raise ValueError(f"not usable as features: {', '.join(invalid_features)}")
        return sorted(self.features or available_features)

    def split(self, df: DataFrame) -> TrainTestSplit:
        """Return a stratified split keyed on the metadata columns, or all columns if none exist."""
        id_cols = [name for name in self.bookkeeping if name in df.columns] or sorted(
            df.columns
        )
        return stratified_split(df, self.label, id_cols, self.test_share, self.seed)


def write_split(
    df: DataFrame, output_dir: str, config: TrainingConfig = TrainingConfig()
) -> Version:
    """Publish the labelled rows as the tables ``train`` and ``test``."""
    split = config.split(df)
    draft = VersionedFolder(df.sparkSession, output_dir).draft()
    draft.write({name: split.part(name) for name in ("train", "test")})
    return draft.publish(test_share=config.test_share, seed=config.seed)


def fit_with_holdout(
    df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[FitResult, DataFrame]:
    """Split the trainable rows, fit on the train set, and return the fit and both sets scored."""
    features = config.features_of(df)
    split = config.split(filter_trainable_rows(df, features, config.label))
    return _fit_and_score(split, features, config)


def train_model(
    datasets: DatasetStore,
    name: str,
    run_log: RunLog,
    run_id: str,
    config: TrainingConfig = TrainingConfig(),
    tags: Mapping[str, str] | None = None,
) -> TrainingRun:
    """Train on a saved dataset and log the run. An existing run is returned without retraining."""
    return compare_feature_lists(
        datasets, name, run_log, {run_id: config.features}, config, tags
    )[0]


def compare_feature_lists(
    datasets: DatasetStore,
    name: str,
    run_log: RunLog,
    feature_lists: Mapping[str, Sequence[str] | None],
    config: TrainingConfig = TrainingConfig(),
    tags: Mapping[str, str] | None = None,
) -> list[TrainingRun]:
    """Train and log one run per feature list, all on the same rows and train/test split."""
    pending_run_ids = [
        run_id for run_id in feature_lists if run_log.get(run_id) is None
    ]
    if pending_run_ids:
        df = datasets.load(name)
        features_by_run = {
            run_id: replace(config, features=names).features_of(df)
            for run_id, names in feature_lists.items()
        }
        all_features = sorted(
            {feature for names in features_by_run.values() for feature in names}
        )
        split = config.split(filter_trainable_rows(df, all_features, config.label))

        def train(run_id: str) -> None:
            fit, scored = _fit_and_score(split, features_by_run[run_id], config)
            run_log.append(
                _build_training_run(
                    run_id, fit, scored, config, {"dataset": name, **(tags or {})}
                )
            )

        run_concurrently(
            df.sparkSession, *(partial(train, run_id) for run_id in pending_run_ids)
        )
    return [run_log.get(run_id) for run_id in feature_lists]


def _fit_and_score(
    split: TrainTestSplit, features: Sequence[str], config: TrainingConfig
) -> tuple[FitResult, DataFrame]:
    fit = fit_logistic(
        split.part("train"),
        features,
        config.label,
        split.train_sizes,
        config.max_iterations,
    )
    return fit, score_table(split.rows, fit.model)


def _build_training_run(
    run_id: str,
    fit: FitResult,
    scored: DataFrame,
    config: TrainingConfig,
    tags: Mapping[str, str],
) -> TrainingRun:
    test_metrics, train_metrics = sorted(
        accuracy(scored, config.label, ["split_name"]).collect()
    )
    return TrainingRun(
        run_id,
        tags={
            "model_type": "classification",
            "algorithm": "logistic_regression",
            **tags,
        },
        params={
            "penalty": "l2",
            "solver": "lbfgs",
            "max_iter": config.max_iterations,
            "test_share": config.test_share,
            "seed": config.seed,
            "n_features": len(fit.model.features),
            "n_train_samples": train_metrics.n_rows,
            "n_test_samples": test_metrics.n_rows,
            "train_positive_ratio": fit.class_sizes[1] / fit.n_rows,
        },
        metrics={
            "acc_train": train_metrics.accuracy,
            "acc_test": test_metrics.accuracy,
            "objective": fit.objective,
            "n_iterations": fit.n_iterations,
        },
        test_confusion={cell: test_metrics[f"n_{cell}"] for cell in CONFUSION_CELLS},
        model=fit.model,
    )
