"""Queries for profiling the feature history and the saved training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.diabetes import METADATA_COLUMNS, FEATURES, ENTITY_KEY, LABEL_COLUMN
from riskloom.functions.columns import numeric_columns
from riskloom.operators import correlation, overview
from riskloom.operators.distribution import Distribution, find_outliers
from riskloom.operators.estimates import approx_box_stats, approx_summary
from riskloom.plans.profile import profile_dataset
from riskloom.queries.inputs import load
from riskloom.session import new_workspace_path, repartition_small_scan
from riskloom.sources.tables import DatasetStore


def profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all profiling reports for the training set and return the per-column summary."""
    reports = profile_dataset(
        DatasetStore(spark, sf_dir),
        "training_examples",
        new_workspace_path(spark, "profile"),
        label=LABEL_COLUMN,
        exclude=METADATA_COLUMNS,
    )
    return reports.table("columns").withColumnRenamed("label_corr", "outcome_corr")


def table_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the feature history's size and each column's data type and missing value count."""
    return overview.table_overview(load(spark, sf_dir, "patient_features"))


def missing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the feature history columns that have missing values by descending missing count."""
    return overview.missing_report(table_overview(spark, sf_dir))


def numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each measurement's exact count, mean, stddev, min, max, quartiles and missing rate."""
    readings, measurement_columns = _load_measures(spark, sf_dir)
    return overview.numeric_summary(
        Distribution(readings, measurement_columns).summary(), measurement_columns
    )


def histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of 30 equal-width bins for each measurement, with its mean and median."""
    return Distribution(*_load_measures(spark, sf_dir)).histograms()


def box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for each measurement."""
    return Distribution(*_load_measures(spark, sf_dir)).box_stats()


def outlier_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the values outside each measurement's box plot whiskers, with their reading IDs."""
    readings, measurement_columns = _load_measures(spark, sf_dir)
    summary = Distribution(readings, measurement_columns).summary()
    return find_outliers(
        readings, measurement_columns, ["reading_id", ENTITY_KEY], summary
    ).select("reading_id", "column_name", ENTITY_KEY, "outlier_value", "fence_side")


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between the measurement columns."""
    readings, measurement_columns = _load_measures(spark, sf_dir)
    return correlation.correlation_matrix(
        repartition_small_scan(readings), measurement_columns
    )


def top_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten strongest correlations among the training set's features and label."""
    examples = load(spark, sf_dir, "training_examples")
    matrix = correlation.correlation_matrix(
        examples, numeric_columns(examples, METADATA_COLUMNS)
    )
    return correlation.top_correlations(matrix)


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each class's label count and percentage of all rows."""
    return overview.class_distribution(
        load(spark, sf_dir, "patient_outcomes"), LABEL_COLUMN
    )


def box_stats_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for each training set feature, grouped by class."""
    return Distribution(
        load(spark, sf_dir, "training_examples"), FEATURES, [LABEL_COLUMN]
    ).box_stats()


def approx_numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each measurement in one pass, using approximate quartiles with bounded rank error."""
    readings, measurement_columns = _load_measures(spark, sf_dir)
    return overview.fill_missing_column_stats(
        approx_summary(readings, measurement_columns), measurement_columns
    )


def approx_box_stats_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles per feature and class, and the outliers based on them."""
    return approx_box_stats(
        load(spark, sf_dir, "training_examples"), FEATURES, [LABEL_COLUMN]
    )


def _load_measures(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[str]]:
    readings = load(spark, sf_dir, "patient_features")
    return readings, numeric_columns(readings, exclude=METADATA_COLUMNS)
