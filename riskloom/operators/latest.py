"""Selection of the latest record per key, either overall or as of each scheduled run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted
from riskloom.operators.preparation import filter_complete_rows


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    This is an aggregation, so each task shuffles at most one row per key.
    """
    value_cols = [quoted(name) for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*map(quoted, df.columns))


def latest_record_spans(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    first_run: Column,
    n_runs: int,
) -> DataFrame:
    """Return each key's latest records with their validity interval, ``from_run <= run < to_run``.

    ``first_run`` is the first run in which a row is visible. Rows are deduplicated per key and
    run beforehand, so each window partition has at most ``n_runs`` rows.
    """
    visible = df.withColumn("from_run", first_run).filter(F.col("from_run") < n_runs)
    to_run = F.lead("from_run", default=n_runs).over(
        Window.partitionBy(*keys).orderBy("from_run")
    )
    return latest_per_key(visible, [*keys, "from_run"], order_by).withColumn(
        "to_run", to_run
    )


def top_complete_entities(
    snapshot: DataFrame, keys: Sequence[str], features: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows with complete features, in descending key order."""
    return (
        filter_complete_rows(snapshot, features)
        .orderBy(*map(F.desc, keys))
        .limit(limit)
    )
