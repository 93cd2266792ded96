"""Basic table profiling: size, data types, missing values and class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskloom.functions.columns import nan_to_null, quoted, require_columns
from riskloom.functions.numbers import percentage
from riskloom.session import create_small_dataframe

# Bytes per value for fixed-width types.
_TYPE_SIZE_BYTES = {
    "boolean": 1,
    "byte": 1,
    "short": 2,
    "integer": 4,
    "float": 4,
    "date": 4,
    "long": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
    "decimal": 16,
}


def table_overview(df: DataFrame) -> DataFrame:
    """Return each column's data type and present and missing counts, along with the table size."""
    totals = df.agg(
        F.array(*(F.count(nan_to_null(df, name)) for name in df.columns)).alias(
            "present"
        ),
        F.count("*").alias("n_rows"),
        F.expr(
            f"coalesce(sum(0L + {' + '.join(map(_cell_bytes_sql, df.schema))}), 0) AS table_bytes"
        ),
    )
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
    return totals.select(
        "*", F.posexplode("present").alias("column_position", "n_present")
    ).select(
        F.get(names, "column_position").alias("column_name"),
        "column_position",
        F.get(types, "column_position").alias("data_type"),
        "n_present",
        F.expr("n_rows - n_present AS n_missing"),
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
        "table_bytes",
    )


def missing_report(overview: DataFrame) -> DataFrame:
    """Rank the columns of a :func:`table_overview` that have missing values, most missing first."""
    rank_window = Window.orderBy(F.desc("n_missing"), "column_name")
    return overview.filter("n_missing > 0").select(
        "column_name",
        "n_missing",
        _missing_pct("n_rows"),
        F.row_number().over(rank_window).alias("missing_rank"),
    )


def numeric_summary(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``missing_pct`` to a distribution summary, with a row per column even for an empty table."""
    return fill_missing_column_stats(summary, columns).select(
        "*", _missing_pct("n_values + n_missing")
    )


def fill_missing_column_stats(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of zero counts and null statistics for each column absent from an ungrouped summary."""
    names_df = create_small_dataframe(
        summary.sparkSession, [[name] for name in columns], "column_name string"
    )
    count_columns = [
        name for name in ("n_values", "n_missing") if name in summary.columns
    ]
    return names_df.join(F.broadcast(summary), "column_name", "left").fillna(
        0, count_columns
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return the row count, percentage and size rank of each class.

    Unlabelled rows are included in the denominator, so the percentages can sum to less than 100.
    """
    require_columns(df, [label], "label")
    class_sizes = df.groupBy(nan_to_null(df, label).alias(label)).agg(
        F.count("*").alias("n_rows")
    )
    label_col = F.col(quoted(label))
    # These unpartitioned windows only process one row per class.
    rank_window = Window.orderBy(label_col.isNull(), F.desc("n_rows"), label_col)
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return class_sizes.select(
        "*",
        percentage(F.col("n_rows"), F.sum("n_rows").over(total_window), 2).alias(
            "row_pct"
        ),
        F.row_number().over(rank_window).alias("size_rank"),
    ).filter(label_col.isNotNull())


def _missing_pct(row_count_sql: str) -> Column:
    return F.expr(f"try_divide(100D * n_missing, {row_count_sql}) AS missing_pct")


def _cell_bytes_sql(field: StructField) -> str:
    width = _TYPE_SIZE_BYTES.get(field.dataType.typeName())
    return str(
        width or f"coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"
    )
