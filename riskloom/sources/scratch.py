"""Temporary storage for intermediate tables, scoped to a single pipeline step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import new_workspace_path
from riskloom.sources import files


class ScratchDirectory:
    """A temporary directory under the shared directory, deleted when the ``with`` block exits.

    The path is randomly generated and never supplied by the caller, so cleanup can only delete
    tables created in the block. Data needed after the block must be written elsewhere.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_workspace_path(spark, "scratch")

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Parquet table so that it survives executor loss."""
        path = self.new_path()
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
