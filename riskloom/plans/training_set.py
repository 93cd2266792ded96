"""Build and save a point-in-time correct training set from labels and feature views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom import diabetes
from riskloom.operators.retrieval import FeatureCatalog
from riskloom.sources.tables import DatasetStore


def build_training_set(
    labels: DataFrame,
    catalog: FeatureCatalog,
    features: str | Sequence[str],
    datasets: DatasetStore,
    name: str,
    time: str = diabetes.TIMESTAMP_COLUMN,
    replace: bool = False,
) -> DataFrame:
    """Point-in-time join features to the labels, save the result and return the saved dataset.

    ``features`` is a feature bundle name or a list of ``view:feature`` references. Model lineage
    relies on the dataset name, so an existing dataset is only overwritten if ``replace`` is set.
    """
    selection = catalog.select(features)
    if not replace and datasets.exists(name):
        raise FileExistsError(f"dataset {name} is already saved in {datasets.root}")
    datasets.save(name, selection.historical(labels, time), replace)
    return datasets.load(name)
