"""Running sums and maxima that stay parallel under key skew.

A plain window sorts each key in one task. Here a hot key is range-partitioned into slices on the
order column, each slice is its own window partition, and the aggregate of the preceding slices is
joined in as an offset from a small broadcast table. Row numbering and as-of joins build on this.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted
from riskloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    deterministic_salt,
    get_shuffle_parallelism,
)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Replace each column with its cumulative sum per key, ordered by ``order``, including ties."""
    return _cumulative_aggregate(
        df, keys, order, columns, hot, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`running_sum`, but compute the cumulative maximum."""
    return _cumulative_aggregate(df, keys, order, columns, hot, F.max, F.greatest)


def _cumulative_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    hot: HotKeys | None,
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    hot = find_hot_keys(df, keys, order) if hot is None else hot
    if not hot:
        cumulative_window = Window.partitionBy(*keys).orderBy(order)
        return df.withColumns(
            {name: aggregate(name).over(cumulative_window) for name in columns}
        )

    key_aliases = [f"_key{index}" for index in range(len(keys))]
    partitioned_df = _repartition_by_slice(
        df, keys, key_aliases, hot.slice_number(order)
    )
    slice_id = F.struct(*key_aliases, "_slice")
    is_boundary = _is_boundary_slice(F.col("_slice"))

    # Rows in a boundary slice share one result. Their offset holds it in full, so they can be salted.
    key_window = Window.partitionBy(*key_aliases).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_columns = [
        merge(
            aggregate(name).over(preceding_window), F.when(is_boundary, F.col(name))
        ).alias(name)
        for name in columns
    ]
    # Safe to broadcast: one row per slice, and the slice count is bounded regardless of table size.
    offsets_df = (
        partitioned_df.filter("_is_hot")
        .groupBy(*key_aliases, "_slice")
        .agg(*(aggregate(name).alias(name) for name in columns))
        .select(slice_id.alias("_into"), F.struct(*offset_columns).alias("_carried"))
    )

    slice_window = Window.partitionBy(*key_aliases, "_slice", "_salt").orderBy(order)
    result_columns = {
        name: F.when(is_boundary, F.col("_carried")[name]).otherwise(
            merge(F.col("_carried")[name], F.col(name))
        )
        for name in columns
    }
    return (
        partitioned_df.withColumns(
            {name: aggregate(name).over(slice_window) for name in columns}
        )
        .join(F.broadcast(offsets_df), slice_id == F.col("_into"), "left")
        .withColumns(result_columns)
        .select(*map(quoted, df.columns))
    )


def _repartition_by_slice(
    df: DataFrame, keys: Sequence[str], key_aliases: Sequence[str], slice_number: Column
) -> DataFrame:
    """Repartition by key, slice and salt, in one shuffle shared by the windows and the offsets.

    Spark only reuses an exchange between identical plans. Packing each row into a struct prevents
    either consumer's filters and column pruning from being pushed below the shuffle.
    """
    salt = F.when(
        _is_boundary_slice(F.col("_slice")),
        deterministic_salt(df, F.lit(get_shuffle_parallelism(df.sparkSession))),
    )
    packed_row = F.struct(
        *map(quoted, df.columns), F.col("_slice").isNotNull().alias("_is_hot")
    )
    key_columns = (F.col(key).alias(alias) for key, alias in zip(keys, key_aliases))
    return (
        df.withColumn("_slice", slice_number)
        .select(*key_columns, "_slice", salt.alias("_salt"), packed_row.alias("_row"))
        .repartition(*key_aliases, "_slice", "_salt")
        .select(*key_aliases, "_slice", "_salt", F.inline(F.array("_row")))
    )


def _is_boundary_slice(slice_number: Column) -> Column:
    return slice_number % 2 != 0
