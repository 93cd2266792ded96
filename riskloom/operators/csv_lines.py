"""Validation, parsing and type inference for the lines of CSV exports.

Cells may be double-quoted, and surrounding whitespace is ignored. Empty cells, ``NA`` and
missing trailing cells are null. Line 1 of a file is its header.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import bind_once
from riskloom.functions.columns import pushdown_barrier, quoted
from riskloom.functions.numbers import parse_decimal, parse_integer, parse_whole, strip
from riskloom.session import stage

NULL_VALUES = ("", "NA")
# Ordered from narrowest to widest.
CELL_TYPES = ("bigint", "double", "string")
WRONG_HEADER = "wrong_header"
_HEADER_TYPE = "struct<names: array<string>, places: array<int>>"
_PLAIN_CELL_PATTERNS = {
    "bigint": "[0-9]{0,18}+",
    "double": r"[0-9]{0,18}+(?:\.[0-9]++)?+",
    "string": "[0-9]*+",
}
_CELL_AND_COMMA_PATTERN = r'((?:[^,"]++|"[^"]*+"|")*+),'
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'


def split_cells(text: Column) -> Column:
    """Split a line into unquoted, stripped cells. Commas inside quotes are not delimiters."""
    raw_cells = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_CELL_AND_COMMA_PATTERN)
    )
    unquoted = F.transform(
        raw_cells,
        lambda cell: F.replace(
            F.regexp_replace(strip(cell), _QUOTED_PATTERN, "$1"),
            F.lit('""'),
            F.lit('"'),
        ),
    )
    return F.transform(
        F.when(text.contains('"'), unquoted).otherwise(F.split(text, ",")), strip
    )


def parse_header(text: Column, columns: Mapping[str, str], exact_names: bool) -> Column:
    """Parse a header into its ``names`` and the positions (``places``) of the declared columns.

    Positions are zero-based, with -1 for a missing column. Returns null for the default header,
    which lists exactly the declared columns in order.
    """

    def normalize_names(names: Column) -> Column:
        if exact_names:
            return names
        return F.transform(names, lambda name: F.lower(F.translate(name, "_ ", "")))

    def build_header(names: Column) -> Column:
        expected = normalize_names(F.lit(list(columns)))
        actual = normalize_names(names)
        positions = F.transform(
            expected, lambda name: F.array_position(actual, name) - 1
        )
        return F.when(actual != expected, F.struct(names, positions).cast(_HEADER_TYPE))

    return bind_once(split_cells(F.ltrim(text, F.lit("\ufeff"))), build_header)


def validate_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Validate every line of a lines table, assuming all files have the default header."""
    return mark_headers(
        parse_lines(lines.withColumn("header", F.lit(None).cast(_HEADER_TYPE)), columns)
    )


def parse_lines(
    lines: DataFrame, columns: Mapping[str, str], required_column: str | None = None
) -> DataFrame:
    """Parse each ``line_text`` using its ``header`` and the name-to-type mapping in ``columns``.

    Adds ``status`` (blank, rejected or accepted). Rejected lines get a ``reason`` and
    ``column_name``. Accepted lines get a typed ``values`` struct and ``other_values`` as
    ``name=text``. If a header lacks ``required_column``, all of its lines are rejected.
    """
    unsupported = sorted(set(columns.values()) - set(CELL_TYPES))
    if unsupported:
        raise ValueError(f"cells can't be read as {', '.join(unsupported)}")
    names = F.lit(list(columns))
    types = F.lit(list(columns.values()))
    text = F.col("line_text")
    header = F.col("header")
    error_index = F.col("_bad")
    source_cells = F.col("_written")
    cells = F.col("_cells")

    is_plain = F.col("_plain").isNotNull()
    has_extra_cells = F.size(source_cells) > F.coalesce(
        F.array_size(header.names), F.lit(len(columns))
    )
    lacks_required = (
        header.places[list(columns).index(required_column)] < 0
        if required_column
        else F.lit(False)
    )
    status = (
        F.when(is_plain, "accepted")
        .when(lacks_required, "rejected")
        .when(_is_blank(text), "blank")
        .when(has_extra_cells | (error_index >= 0), "rejected")
        .otherwise("accepted")
    )
    reason = (
        F.when(lacks_required, WRONG_HEADER)
        .when(has_extra_cells, "too_many_cells")
        .when(parse_decimal(F.get(cells, error_index)).isNull(), "not_numeric")
        .otherwise("not_whole")
    )
    reordered = bind_once(
        source_cells, lambda row: F.transform(header.places, lambda i: F.get(row, i))
    )
    return (
        lines.withColumn(
            "_plain", F.when(header.isNull(), _split_plain_cells(text, columns))
        )
        .withColumn("_written", F.when(~is_plain, split_cells(text)))
        .withColumn(
            "_cells", F.when(header.isNull(), source_cells).otherwise(reordered)
        )
        .withColumn("_parsed", F.zip_with(cells, types, _parse_cell))
        .withColumn(
            "_bad",
            F.array_position(F.transform("_parsed", _is_parse_failure), True) - 1,
        )
        .withColumn("status", pushdown_barrier(status))
        .withColumn("reason", F.when(F.col("status") == "rejected", reason))
        .withColumns(
            {
                "column_name": F.when(
                    F.col("reason").startswith("not_"), F.get(names, error_index)
                ),
                "values": _typed_values(columns),
                "other_values": _undeclared_column_values(header, source_cells),
            }
        )
        .drop("header", "_plain", "_written", "_cells", "_parsed", "_bad")
    )


def mark_headers(parsed: DataFrame) -> DataFrame:
    """Set the status of each file's first line to ``header``, unless the header was rejected."""
    status = f"if(line_no > 1 OR reason <=> '{WRONG_HEADER}', status, 'header')"
    return parsed.withColumn("status", F.expr(status))


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with the details a data provider needs to correct them."""
    return validated.filter("status = 'rejected'").select(
        "file_name", "line_no", "reason", "column_name", "line_text"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, or null if all its cells are null.

    Lines with more cells than their header are ignored. ``35.0`` makes a column a double.
    """
    text, shape = F.col("line_text"), F.col("shape")
    names = split_cells(text).alias("names")
    headers = stage(lines.filter("line_no = 1").select("file_name", names))
    # Digits only affect the type in exponents and very long numbers. Masking them elsewhere reduces
    # a file's lines to a few distinct shapes before any cell parsing or shuffle.
    masked_text = F.when(text.rlike("[eE]|[0-9]{19}"), text).otherwise(
        F.regexp_replace(text, "[0-9]+", "0")
    )
    cell_types = F.transform(split_cells(shape), _narrowest_type)
    patterns = (
        lines.filter("line_no > 1")
        .groupBy("file_name", masked_text.alias("shape"))
        .count()
        .withColumn("pattern", F.when(~_is_blank(shape), cell_types))
    )
    return (
        headers.join(patterns, "file_name", "left")
        .selectExpr(
            "file_name",
            "if(array_size(pattern) <= size(names), count, 0) AS n",
            "pattern",
            "posexplode(names) AS (position, column_name)",
        )
        .withColumn("type", F.expr("if(n > 0, get(pattern, position), NULL)"))
        .groupBy("file_name", "position", "column_name")
        .agg(
            F.get(F.lit(list(CELL_TYPES)), F.max("type")).alias("inferred_type"),
            F.expr("sum(if(type IS NULL, 0, n)) AS n_values"),
            F.expr("sum(if(type IS NULL, n, 0)) AS n_nulls"),
        )
        .drop("position")
    )


def _is_blank(text: Column) -> Column:
    return F.coalesce(strip(text) == "", F.lit(True))


def _split_plain_cells(text: Column, columns: Mapping[str, str]) -> Column:
    """Split a line of unquoted numbers, or return null for any other line.

    This is the fast path for most lines: a single regex match replaces all other checks.
    """
    pattern = ",".join(_PLAIN_CELL_PATTERNS[sql_type] for sql_type in columns.values())
    is_plain = text.rlike(rf"\A(?!\s*\z){pattern}\r?\z")
    return F.when(is_plain, F.split(F.btrim(text, F.lit("\r")), ","))


def _typed_values(columns: Mapping[str, str]) -> Column:
    plain_exprs, parsed_exprs = [], []
    for position, (name, sql_type) in enumerate(columns.items()):
        plain_exprs.append(
            f"CAST(nullif(_plain[{position}], '') AS {sql_type}) AS {quoted(name)}"
        )
        parsed_exprs.append(f"_parsed[{position}].{sql_type} AS {quoted(name)}")
    return F.expr(f"""CASE WHEN _plain IS NOT NULL THEN struct({", ".join(plain_exprs)})
                 WHEN status = 'accepted' THEN struct({", ".join(parsed_exprs)}) END""")


def _undeclared_column_values(header: Column, cells: Column) -> Column:
    def format_entry(name: Column, position: Column) -> Column:
        is_undeclared_value = ~F.array_contains(header.places, position) & ~F.get(
            cells, position
        ).isin(*NULL_VALUES)
        return F.when(
            is_undeclared_value, F.concat(name, F.lit("="), F.get(cells, position))
        )

    return F.coalesce(
        F.array_compact(F.transform(header.names, format_entry)), F.array()
    )


def _parse_cell(cell: Column, sql_type: Column) -> Column:
    return F.when(
        ~cell.isin(*NULL_VALUES),
        F.struct(
            F.when(sql_type == "bigint", parse_whole(cell)).alias("bigint"),
            F.when(sql_type == "double", parse_decimal(cell)).alias("double"),
            F.when(sql_type == "string", cell).alias("string"),
        ),
    )


def _is_parse_failure(parsed: Column) -> Column:
    has_no_value = (
        parsed["bigint"].isNull()
        & parsed["double"].isNull()
        & parsed["string"].isNull()
    )
    return parsed.isNotNull() & has_no_value


def _narrowest_type(cell: Column) -> Column:
    """Return the index in ``CELL_TYPES`` of the narrowest type that can hold the cell."""
    return (
        F.when(cell.isin(*NULL_VALUES), None)
        .when(parse_integer(cell).isNotNull(), 0)
        .when(parse_decimal(cell).isNotNull(), 1)
        .otherwise(2)
    )
