"""Pearson correlations between columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import present_double, require_columns
from riskloom.session import create_small_dataframe

TOP_CORRELATIONS = 10
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-12


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the strict lower triangle of the correlation matrix in one pass.

    The correlation is null if either column is constant. The column pair is a grouping key, so the
    generated code stays small for any number of columns.
    """
    require_columns(df, columns)
    if len(columns) < 2:
        raise ValueError("correlations need at least two columns")
    index_pairs = [(a, b) for a in range(len(columns)) for b in range(a)]
    pair_structs = ", ".join(f"struct({a}, {b})" for a, b in index_pairs)
    # Detect constant columns with min/max, since rounding can leave their variance just above zero.
    pearson_sql = """CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) END"""
    pair_stats = (
        df.select(F.array(*map(present_double, columns)).alias("row"))
        .selectExpr("row", f"inline(array({pair_structs})) AS (a, b)")
        .selectExpr("a", "b", "row[a] AS x", "row[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.expr(pearson_sql).alias("r"))
    )
    column_pairs = create_small_dataframe(
        df.sparkSession,
        [(a, b, columns[a], columns[b]) for a, b in index_pairs],
        "a int, b int, column_a string, column_b string",
    )
    return column_pairs.join(pair_stats, ["a", "b"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n_pairs",
        "if(abs(r) > 1, sign(r), r) AS correlation",
    )


def top_correlations(
    matrix: DataFrame, count: int = TOP_CORRELATIONS, unique_pairs: bool = False
) -> DataFrame:
    """Return the strongest correlations by absolute value, excluding perfect ones.

    Each pair is listed in both orders unless ``unique_pairs`` is set.
    """
    entries = matrix.filter(F.abs("correlation") < _PERFECT_CORRELATION_THRESHOLD)
    if not unique_pairs:
        entries = entries.selectExpr(
            "stack(2, column_a, column_b, column_b, column_a) AS (column_a, column_b)",
            "correlation",
        )
    sort_order = [F.abs("correlation").desc(), "column_a", "column_b"]
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return (
        entries.orderBy(*sort_order)
        .limit(count)
        .select(rank.alias("strength_rank"), "column_a", "column_b", "correlation")
    )
