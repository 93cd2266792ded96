"""Profile a saved dataset and write one table per report."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import numeric_columns
from riskloom.operators import correlation, overview
from riskloom.operators.distribution import STATISTICS, Distribution, find_outliers
from riskloom.session import run_concurrently
from riskloom.sources.tables import DatasetStore
from riskloom.sources.versioned import DraftVersion, Version, VersionedFolder

_log = logging.getLogger(__name__)


def profile_dataset(
    datasets: DatasetStore,
    name: str,
    output_dir: str,
    label: str | None = None,
    exclude: Sequence[str] = (),
) -> Version:
    """Publish all profiling reports as one version, including the ``columns`` summary table.

    ``exclude`` lists id and timestamp columns. They appear in ``overview`` and ``missing`` and
    identify rows in ``outliers``, but get no statistics. The class reports require a label. If the
    label column does not exist, a warning is logged and added to the version's ``warnings``, and
    the other reports are still written.
    """
    df = datasets.load(name)
    warnings = []
    if label is not None and label not in df.columns:
        warnings.append(
            f"dataset {name} has no column {label}; the class reports are skipped"
        )
        _log.warning(warnings[-1])
        label = None
    columns = numeric_columns(df, exclude)
    id_cols = [column for column in df.columns if column in exclude]

    draft = VersionedFolder(datasets.spark, output_dir).draft()
    run_concurrently(
        datasets.spark,
        lambda: _write_distributions(draft, df, columns, id_cols),
        lambda: _write_class_reports(draft, df, columns, label),
        lambda: _write_correlations(draft, df, columns),
        lambda: _write_overview(draft, df),
    )
    return draft.write({"columns": _build_column_summary(draft, label)}).publish(
        dataset=name, warnings=warnings
    )


def _write_overview(draft: DraftVersion, df: DataFrame) -> None:
    draft.write({"overview": overview.table_overview(df)})
    draft.write({"missing": overview.missing_report(draft.table("overview"))})


def _write_distributions(
    draft: DraftVersion, df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> None:
    distribution = Distribution(df, columns)
    draft.write(
        {
            "numeric_summary": overview.numeric_summary(
                distribution.stored_summary, columns
            ),
            "histograms": distribution.histograms(),
            "box_stats": distribution.box_stats(),
            "outliers": find_outliers(
                df, columns, id_cols, distribution.stored_summary
            ),
        }
    )


def _write_correlations(
    draft: DraftVersion, df: DataFrame, columns: Sequence[str]
) -> None:
    if len(columns) >= 2:
        draft.write({"correlations": correlation.correlation_matrix(df, columns)})
        draft.write(
            {
                "top_correlations": correlation.top_correlations(
                    draft.table("correlations")
                )
            }
        )


def _write_class_reports(
    draft: DraftVersion, df: DataFrame, columns: Sequence[str], label: str | None
) -> None:
    if label is not None:
        features = [column for column in columns if column != label]
        draft.write(
            {
                "class_distribution": overview.class_distribution(df, label),
                "box_stats_by_class": Distribution(df, features, [label]).box_stats(),
            }
        )


def _build_column_summary(reports: Version, label: str | None) -> DataFrame:
    """Return one row per column with the key metrics from each report."""
    metric_dfs = [
        reports.table("numeric_summary").select("column_name", "n_values", *STATISTICS),
        reports.table("box_stats").select("column_name", "n_low", "n_high"),
    ]
    label_corr = F.lit(None).cast("double")
    if label is not None and "correlations" in reports.schemas:
        symmetric_corr = reports.table("correlations").selectExpr(
            "stack(2, column_a, column_b, column_b, column_a) AS (column_name, other)",
            "correlation",
        )
        metric_dfs.append(symmetric_corr.filter(F.col("other") == label))
        label_corr = F.col("correlation")
    is_non_constant_label = (F.col("column_name") == label) & F.expr(
        "min_value < max_value"
    )

    summary = reports.table("overview")
    for metric_df in metric_dfs:
        summary = summary.join(metric_df, "column_name", "left")
    return summary.select(
        "column_name",
        "n_rows",
        "n_missing",
        *STATISTICS,
        F.expr("if(n_values = 0, 0, n_low + n_high) AS n_outliers"),
        F.when(is_non_constant_label, 1.0).otherwise(label_corr).alias("label_corr"),
    )
