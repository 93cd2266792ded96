"""Strict parsing of strings into numbers.

A plain cast is too lenient for user-entered or exported values: it accepts ``12d``, ``0x1p3``,
``nan`` and ``inf``. These functions accept only decimal notation and return null otherwise.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode and ASCII whitespace characters. The highest is U+3000.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN doubles with null."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a finite double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint, returning null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer in any decimal notation, such as ``35.0`` or ``1e3``, as a bigint."""
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    # Rounding is lossless if and only if the significant digits are unchanged.
    is_exact = _significant_digits(text) == _significant_digits(rounded.cast("string"))
    magnitude = F.abs(parse_decimal(text))
    return F.coalesce(
        parse_integer(text),
        F.when(magnitude.between(1, 1e19), F.when(is_exact, rounded)).when(
            (magnitude == 0) & (_significant_digits(text) == ""), 0
        ),
    )


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[eE].*|[^0-9]", ""), F.lit("0"))


def percentage(count: Column, total: Column, decimals: int) -> Column:
    """Compute ``100 * count / total`` in decimal arithmetic, rounding half to even."""
    unrounded = count.cast("decimal(15,0)") * 100 / total.cast("decimal(19,0)")
    return F.bround(unrounded, decimals).cast("double")
