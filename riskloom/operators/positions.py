"""Sequential row ids, synthetic event times and positional joins."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import timestamp_ntz_lit
from riskloom.operators.running import running_sum


def assign_row_ids(df: DataFrame, order: str, id_column: str) -> DataFrame:
    """Add consecutive zero-based ids as ``id_column``, ordered by the unique column ``order``."""
    with_ones = df.withColumn(id_column, F.lit(1).cast("bigint"))
    return running_sum(with_ones, [], order, [id_column]).withColumn(
        id_column, F.col(id_column) - 1
    )


def event_time(row_id: Column, n_rows: int, end: datetime, step: timedelta) -> Column:
    """Map row ids 0 to ``n_rows - 1`` to timestamps one ``step`` apart, ending at ``end``."""
    if step <= timedelta(0):
        raise ValueError("the step must be positive")
    if n_rows - 1 > (end - datetime.min) // step:
        raise ValueError(f"{n_rows} steps of {step} reach back before the year 1")
    return timestamp_ntz_lit(end) - F.lit(step) * (n_rows - 1 - row_id)


def align_by_row(
    left: DataFrame,
    left_order: str,
    right: DataFrame,
    right_order: str,
    id_column: str = "row_position",
) -> DataFrame:
    """Full outer join two tables on row position, padding the shorter one with nulls."""
    return assign_row_ids(left, left_order, id_column).join(
        assign_row_ids(right, right_order, id_column), id_column, "full"
    )
