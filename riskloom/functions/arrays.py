"""Helpers for building array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    This holds however often ``func`` references it, even inside higher-order functions.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as its cumulative sum or maximum.

    The stride doubles on each pass (Hillis-Steele), so n elements take log n passes. Appending
    one element at a time would copy the array n times.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), items, scan_step)

    return bind_once(values, scan)
