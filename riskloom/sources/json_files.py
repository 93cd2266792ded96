"""File I/O for JSON documents, JSON Lines tables and append-only logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import is_in_strings
from riskloom.session import create_small_dataframe
from riskloom.sources import files, raw_files

_MAX_LISTED_BATCHES = 100_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name`` and ``file_text`` for each file under ``folder``, including hidden files.

    Byte-order marks are stripped. The text is null if the file can't be read or decompressed.
    """
    documents_df = raw_files.read_texts(raw_files.list_files(spark, folder), folder)
    return documents_df.withColumn("file_text", F.ltrim("file_text", F.lit("\ufeff")))


def write_json_lines(
    df: DataFrame, folder: str, name: str, keep_nulls: bool = False
) -> DataFrame:
    """Write ``df`` to ``<folder>/<name>`` as JSON Lines and read it back."""
    path = f"{folder}/{name}"
    df.write.json(path, mode="overwrite", ignoreNullFields=not keep_nulls)
    return df.sparkSession.read.schema(df.schema).json(path)


@dataclass(frozen=True)
class BatchLog:
    """An append-only JSON Lines log with one record per ``batch_id``."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).json(self.path, mode="FAILFAST")

    def unlogged(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``batch_id`` is not yet in the log.

        Filtering on literal IDs enables partition pruning for tables partitioned by batch.
        """
        if not files.exists(self.spark, self.path):
            return df
        logged_df = self.read().select("batch_id")
        logged_ids = [row.batch_id for row in logged_df.take(_MAX_LISTED_BATCHES)]
        df = df.filter(~is_in_strings("batch_id", logged_ids))
        has_all_ids = len(logged_ids) < _MAX_LISTED_BATCHES
        return df if has_all_ids else df.join(logged_df, "batch_id", "left_anti")

    def append(self, records_df: DataFrame) -> None:
        """Append records for new batches. Reruns are idempotent, even after a partial write."""
        self.unlogged(records_df).write.json(
            self.path, mode="append", ignoreNullFields=False
        )
