"""File stream sources for landing directories and for replaying stored tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskloom.session import new_workspace_path
from riskloom.sources.tables import read_parquet

REPLAY_MICRO_BATCHES = 3


def create_file_stream_reader(
    spark: SparkSession, files_per_delivery: int | None = None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_delivery)
        if files_per_delivery
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``input_dir``, reading each file once."""
    return (
        create_file_stream_reader(spark, files_per_delivery)
        .schema(schema)
        .parquet(input_dir)
    )


def replay_table_as_stream(
    spark: SparkSession, path: str, schema: str, n_batches: int = REPLAY_MICRO_BATCHES
) -> DataFrame:
    """Replay a stored table as several micro-batches to backfill a streaming job.

    The table is read in place unless it has too few files, in which case it is first copied and
    split into more.
    """
    df = read_parquet(spark, path, schema)
    n_files = _count_input_files(df)
    if n_files < n_batches:
        path = new_workspace_path(spark, "replay")
        rows_per_file = math.ceil(df.count() / n_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        n_files = _count_input_files(read_parquet(spark, path, schema))
    return read_parquet_stream(spark, path, schema, math.ceil(n_files / n_batches))


def _count_input_files(df: DataFrame) -> int:
    """Count input files in the JVM to avoid transferring the file listing to Python."""
    return len(df._jdf.inputFiles())
