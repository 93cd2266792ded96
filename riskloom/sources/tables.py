"""Read Parquet tables with declared schemas, and store named training datasets."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files
from riskloom.sources.versioned import VersionedFolder


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table that must exist. Schema columns missing from a file are read as null."""
    files.require(spark, path)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def validate_name(name: str) -> str:
    """Return ``name`` if it is safe to use as a path segment, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"{name!r} is not a name of letters, digits, '_', '.' and '-'")
    return name


@dataclass(frozen=True)
class DatasetStore:
    """Stores named datasets in one directory. An interrupted save leaves the dataset unchanged."""

    spark: SparkSession
    root: str

    def exists(self, name: str) -> bool:
        return bool(self._folder(name).current()) or files.exists(
            self.spark, self._plain(name)
        )

    def save(self, name: str, df: DataFrame, replace: bool = False) -> None:
        draft = self._folder(name).draft()
        if not replace and self.exists(name):
            raise FileExistsError(f"dataset {name} is already saved in {self.root}")
        draft.write({"rows": df}).publish()

    def load(self, name: str) -> DataFrame:
        """Load a saved dataset, falling back to an externally written ``<name>.parquet`` table."""
        version = self._folder(name).current()
        if version:
            return version.table("rows")
        if not files.exists(self.spark, self._plain(name)):
            raise FileNotFoundError(f"no dataset {name} is saved in {self.root}")
        return read_parquet(self.spark, self._plain(name))

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{validate_name(name)}")

    def _plain(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"
