"""Read and write CSV files with headers, as typed DataFrames or as numbered lines.

A *lines table* has the columns ``line_id`` (increasing in file order, then line order),
``file_name``, ``line_no`` (1-based) and ``line_text``. Ingestion uses this format because Spark's
CSV reader exposes neither the position of a malformed line nor the original line order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskloom.functions.columns import pushdown_barrier, quoted
from riskloom.functions.times import FULL_PRECISION_OPTIONS
from riskloom.operators.fingerprints import chunk_file_lines
from riskloom.operators.running import running_sum
from riskloom.operators.skew import broadcast_if_small
from riskloom.sources import files, raw_files
from riskloom.sources.scratch import ScratchDirectory

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **FULL_PRECISION_OPTIONS,
}
MAX_BROADCAST_HEADERS = 50_000


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read well-formed CSV files with headers.

    If no schema is given, types are inferred and integer columns are widened to bigint.
    """
    files.require(spark, path)
    if spark.read.text(path).isEmpty():
        raise ValueError(f"the input {path} is empty")
    reader = spark.read.options(**CSV_OPTIONS)
    if schema:
        return reader.schema(schema).csv(path, enforceSchema=False, mode="FAILFAST")
    df = reader.csv(path, inferSchema=True)
    int_columns = [name for name, sql_type in df.dtypes if sql_type == "int"]
    return df.withColumns(
        {name: F.col(quoted(name)).cast("bigint") for name in int_columns}
    )


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` to ``<folder>/<name>`` as CSV with headers and return the path."""
    path = f"{folder}/{name}"
    df.write.options(**CSV_OPTIONS).mode("overwrite").csv(path)
    return path


def scan_folder(
    spark: SparkSession, folder: str, scratch: ScratchDirectory
) -> DataFrame:
    """Run :func:`scan_lines` on all files currently in ``folder``, including hidden files."""
    files.require(spark, folder)
    scanned_df = scan_lines(spark.read, folder)
    if not files.has_hidden_files(spark, folder, raw_files.METADATA_FILE_PATTERN):
        return scanned_df
    files_df = raw_files.list_files(spark, folder, scratch.stage)
    hidden_files_df = files_df.filter(
        F.col("file_name").rlike(f"(?:^|/){files.HIDDEN_NAME_PATTERN}")
    )
    path = F.concat(F.lit(f"{files.absolute_path(spark, folder)}/"), "file_name")
    uri = F.concat(F.lit("hidden:"), F.replace(path, F.lit("%"), F.lit("%25")))
    return scanned_df.union(
        raw_files.read_lines(hidden_files_df, folder).select(uri, F.lit(0), "line_text")
    )


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read raw lines with their file path and block offset, for :func:`assign_line_numbers`."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def attach_header(
    scanned_df: DataFrame, header: Column, scratch: ScratchDirectory
) -> DataFrame:
    """Add a ``header`` column derived from each file's first line, preserving order within blocks.

    ``header`` should evaluate to null for the standard header. Lines are shuffled only if more
    than ``MAX_BROADCAST_HEADERS`` files have a nonstandard one.
    """
    nonstandard_headers_df = scratch.stage(
        scanned_df.filter("block = 0")
        .withColumn("row", F.monotonically_increasing_id())
        .groupBy("path")
        .agg(F.min_by("line_text", "row").alias("line_text"))
        .select("path", pushdown_barrier(header).alias("header"))
        .filter("header IS NOT NULL")
    )
    n_nonstandard = nonstandard_headers_df.count()
    if not n_nonstandard:
        return scanned_df.withColumn(
            "header", F.lit(None).cast(nonstandard_headers_df.schema["header"].dataType)
        )
    if n_nonstandard <= MAX_BROADCAST_HEADERS:
        return scanned_df.join(F.broadcast(nonstandard_headers_df), "path", "left")
    indexed_df = scanned_df.withColumn("row", F.monotonically_increasing_id())
    joined_df = indexed_df.join(nonstandard_headers_df, "path", "left").repartition(
        "path", "block"
    )
    return joined_df.sortWithinPartitions("path", "block", "row").drop("row")


def assign_line_numbers(
    scanned_df: DataFrame,
    folder: str,
    scratch: ScratchDirectory,
    id_condition: Column | None = None,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Build a lines table without shuffling the lines or processing a whole file in one task.

    ``line_id`` is a contiguous 0-based sequence over the lines matching ``id_condition`` (all lines
    by default) and is null for the rest. Tasks read blocks sequentially, so a line's number is its
    position in the block plus the line counts of the preceding blocks. ``scanned_df`` may have
    extra columns, but its rows must not have been filtered or reordered. It is materialized first
    because a second scan could split the files into different blocks.

    Files are ordered by name. ``aliases`` maps each ``stored_name`` to the ``file_name`` to
    report.
    """
    # Each call creates an independent counter that only increments on rows where it is evaluated.
    row_counter = F.monotonically_increasing_id()
    id_counter = F.monotonically_increasing_id()
    counters = {
        "row": row_counter,
        "tally": (
            id_counter if id_condition is None else F.when(id_condition, id_counter)
        ),
    }
    indexed_df = scratch.stage(scanned_df.withColumns(counters))
    offsets_df = broadcast_if_small(
        scratch.stage(_compute_block_offsets(indexed_df, folder, aliases))
    )
    return indexed_df.join(offsets_df, ["path", "block"], "left").selectExpr(
        "tally + id_offset AS line_id",
        "file_name",
        "row + no_offset AS line_no",
        *(quoted(name) for name in scanned_df.columns if name not in ("path", "block")),
    )


def unpack_archive(lines_df: DataFrame, folder: str) -> DataFrame:
    """Restore an archived lines table to files, named so that they sort in delivery order.

    Returns the ``aliases`` DataFrame that maps the stored names to the original file names.
    """
    sort_key = F.lpad((F.col("line_id") + F.expr(f"{2**63}BD")).cast("string"), 20, "0")
    aliases = lines_df.filter("line_no = 1").select(
        F.concat(sort_key, F.lit(".csv")).alias("stored_name"), "file_name"
    )
    chunks_df = chunk_file_lines(lines_df).join(aliases, "file_name")
    raw_files.write_files(
        chunks_df.withColumn("file_name", F.col("stored_name")), folder, b"\n"
    )
    return aliases


def _compute_block_offsets(
    rows: DataFrame, folder: str, aliases: DataFrame | None
) -> DataFrame:
    """Return each block's file name and the offsets that convert task counters to line numbers."""
    stored_name = files.relative_path(rows.sparkSession, F.col("path"), folder).alias(
        "stored_name"
    )
    cumulative_lines = F.sum(F.count("*")).over(
        Window.partitionBy("path").orderBy("block")
    )
    blocks_df = rows.groupBy("path", "block").agg(
        stored_name,
        F.struct(stored_name, "block").alias("place"),
        F.count("tally").alias("counted"),
        F.max("tally").alias("last_tally"),
        (cumulative_lines - F.max("row")).alias("no_offset"),
    )
    offsets_df = running_sum(blocks_df, [], "place", ["counted"])
    file_name = F.col("stored_name")
    if aliases is not None:
        offsets_df = offsets_df.join(aliases, "stored_name", "left")
        file_name = F.coalesce("file_name", file_name)
    id_offset = F.expr("counted - 1 - last_tally AS id_offset")
    return offsets_df.select(
        "path", "block", file_name.alias("file_name"), id_offset, "no_offset"
    )
