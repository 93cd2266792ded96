"""Content fingerprints for tables and files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from riskloom.functions.columns import pushdown_barrier, quoted
from riskloom.functions.times import epoch_micros

LINES_PER_CHUNK = 256
_HEX_DIGITS = 15
_DIGESTS_PER_BATCH = 10_000
_DIGEST_SCHEMA = "file_name string, first_line bigint, n_lines bigint, size_bytes bigint, content_md5 string"


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and a ``fingerprint`` that ignores row order and file layout.

    The fingerprint is the exact sum of a 60-bit hash of each row, so duplicate rows all contribute.
    """
    row_text = F.array_join(F.array(*map(_canonical_text, df.schema)), "|", "")
    row_hash = F.conv(F.substring(F.md5(row_text), 1, _HEX_DIGITS), 16, 10).cast(
        "bigint"
    )
    return df.select(pushdown_barrier(row_hash).alias("number")).selectExpr(
        "count(*) AS n_rows",
        "coalesce(sum(CAST(number AS DECIMAL(38, 0))), 0) AS fingerprint",
    )


def chunk_file_lines(
    lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Concatenate each file's lines into numbered, newline-delimited chunks of bounded length."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("line_no", "line_id", "line_text"))
    )
    chunk_no = F.floor((F.col("line_no") - 1) / lines_per_chunk).alias("chunk_no")
    return lines.groupBy("file_name", chunk_no).agg(
        F.min("line_id").alias("first_line"),
        F.count("*").alias("n_lines"),
        F.array_join(sorted_lines["line_text"], "\n").alias("text"),
    )


def file_digests(chunks: DataFrame) -> DataFrame:
    """Compute each file's first line id, line count, size and MD5 digest.

    MD5 can't be parallelized, so one task processes all of a file's chunks in order. They are
    streamed: the task holds one batch of chunks and a running digest, never the whole file.
    """

    # Nested functions are pickled by value, so executors don't need this package installed.
    def digest_file(file_name: str, file_chunks: Iterator[dict]) -> dict:
        first = next(file_chunks)
        digest = hashlib.md5(first["data"], usedforsecurity=False)
        first_line = first["first_line"]
        n_lines = first["n_lines"]
        size = len(first["data"])
        for chunk in file_chunks:
            digest.update(b"\n" + chunk["data"])
            first_line = min(first_line, chunk["first_line"])
            n_lines += chunk["n_lines"]
            size += 1 + len(chunk["data"])
        return {
            "file_name": file_name,
            "first_line": first_line,
            "n_lines": n_lines,
            "size_bytes": size,
            "content_md5": digest.hexdigest(),
        }

    def digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_rows = (chunk for batch in batches for chunk in batch.to_pylist())
        digests = (
            digest_file(*group)
            for group in groupby(chunk_rows, itemgetter("file_name"))
        )
        for rows in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows))

    return (
        chunks.repartition("file_name")
        .sortWithinPartitions("file_name", "chunk_no")
        .selectExpr(
            "file_name", "first_line", "n_lines", "CAST(text AS BINARY) AS data"
        )
        .mapInArrow(digest_files, _DIGEST_SCHEMA)
    )


def _canonical_text(field: StructField) -> Column:
    """Convert a field to a string: timestamps as epoch microseconds, floats with nine decimals."""
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, TimestampNTZType):
        value = epoch_micros(value)
    elif isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        return _format_nine_decimals(quoted(field.name))
    return value.cast("string")


def _format_nine_decimals(column: str) -> Column:
    """Format a floating-point column in fixed-point notation with nine decimals.

    ``format_string`` is slow, so exact multiples of 1e-9 below 1e6 in magnitude take a fast path.
    """
    scaled = f"rint(abs({column}) * 1e9)"
    fraction_digits = f"lpad(bigint({scaled}) % 1000000000, 9, '0')"
    return F.expr(
        f"""CASE WHEN abs({column}) < 1e6 AND {scaled} / 1e9 = abs({column})
                 THEN concat(if({column} < 0, '-', ''), bigint(abs({column})), '.', {fraction_digits})
                 WHEN {column} IS NOT NULL THEN format_string('%.9f', double({column})) END"""
    )
