"""Separate label, feature and metadata columns, and filter rows for training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import all_non_missing, quoted, require_columns


def split_target(
    df: DataFrame, label: str, join_keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split into one DataFrame without the label and one with just ``join_keys`` and the label."""
    require_columns(df, [label], "label")
    return df.drop(label), df.select(*map(quoted, [*join_keys, label]))


def get_feature_columns(
    df: DataFrame, label: str, metadata_columns: Sequence[str]
) -> list[str]:
    """Return the sorted feature column names. Metadata columns absent from ``df`` are ignored."""
    require_columns(df, [label], "label")
    return sorted(name for name in df.columns if name not in (label, *metadata_columns))


def align_features(
    df: DataFrame, keys: Sequence[str], features: Sequence[str] | None = None
) -> DataFrame:
    """Select ``features`` in the given order, defaulting to all non-key columns sorted by name."""
    features = features or sorted(name for name in df.columns if name not in keys)
    require_columns(df, features, "features")
    return df.select(*map(quoted, features))


def filter_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep the rows in which no feature is null or NaN."""
    require_columns(df, features, "features")
    return df.filter(all_non_missing(features))


def filter_labelled_rows(df: DataFrame, label: str) -> DataFrame:
    """Keep the rows whose label is 0 or 1."""
    require_columns(df, [label], "label")
    return df.filter(F.col(quoted(label)).isin(0, 1))


def filter_trainable_rows(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Keep labelled rows with complete features. Nothing is imputed, and zeros count as present."""
    return filter_complete_rows(filter_labelled_rows(df, label), features)
