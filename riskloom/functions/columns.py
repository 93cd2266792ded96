"""Helpers for quoting, validating and selecting columns, and for handling missing values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "columns"
) -> None:
    """Raise a ``ValueError`` listing any of ``names`` that are missing from ``df``."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"missing {description}: {', '.join(missing)}")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, skipping those in ``exclude``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def present_double(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return F.expr(f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)")


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a column of any type, preserving the type."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.expr(
            f"nanvl({quoted(name)}, CAST(NULL AS {data_type.simpleString()}))"
        )
    return F.expr(quoted(name))


def all_non_missing(names: Sequence[str]) -> Column:
    """Return true where none of the given numeric columns is null or NaN."""
    conditions = [
        f"{quoted(name)} IS NOT NULL AND NOT isnan({quoted(name)})" for name in names
    ]
    return F.expr(" AND ".join(conditions) or "true")


def is_in_strings(name: str, values: Iterable[str]) -> Column:
    """Like ``isin`` for strings, but built as a single SQL expression to avoid per-value JVM calls.

    The predicate supports partition pruning.
    """
    literals = ", ".join(f"string(x'{value.encode().hex()}')" for value in values)
    return F.expr(f"{quoted(name)} IN ({literals})" if literals else "false")


def pushdown_barrier(value: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive expression into downstream filters.

    Spark does not push a predicate on a generator's output below the generator. Use this as the
    top-level expression in ``withColumn``.
    """
    return F.explode(F.array(value))
