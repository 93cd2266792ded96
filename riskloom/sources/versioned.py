"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Plain Parquet has no transactions, and a job can't overwrite its own input. Each version is
therefore written to a new subdirectory and is committed only once its marker file exists::

    <root>/_versions/3.json         commit marker: subdirectory name, schemas and metadata
    <root>/v3-<random>/<table>/     ordinary Parquet

An append-only table is stored as a single partitioned Parquet table shared by all versions::

    <root>/<table>/_version=3/_attempt=v3-<random>/

A run can delete only the data it wrote itself. Versions from earlier runs stay readable until
the directory's owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.columns import is_in_strings
from riskloom.session import run_concurrently
from riskloom.sources import files


@dataclass
class Version:
    """A set of tables committed together, with their commit metadata (``facts``).

    ``layers`` maps each incrementally written table to its subdirectories, oldest first, and the
    number of changed rows merged into each. ``accumulating`` holds the schemas of the append-only
    tables, and ``abandoned`` lists the append attempts that were never committed.
    """

    spark: SparkSession
    root: str
    number: int
    folder: str
    schemas: dict[str, Any] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    layers: dict[str, dict[str, int]] = field(default_factory=dict)
    accumulating: dict[str, Any] = field(default_factory=dict)
    abandoned: list[str] = field(default_factory=list)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.folder}"

    def folders_of(self, name: str) -> dict[str, int]:
        return dict(self.layers.get(name, {self.folder: 1}))

    def table(self, name: str, folders: Iterable[str] | None = None) -> DataFrame:
        paths = [
            f"{self.root}/{folder}/{name}"
            for folder in folders or self.folders_of(name)
        ]
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            *paths
        )


@dataclass
class DraftVersion(Version):
    """The uncommitted version after ``previous``, invisible to readers until it is published."""

    previous: Version | None = None

    def write(self, tables: Mapping[str, DataFrame]) -> DraftVersion:
        self.schemas.update(
            {name: df.schema.jsonValue() for name, df in tables.items()}
        )
        return self._save(tables, lambda name: f"{self.path}/{name}")

    def append(self, tables: Mapping[str, DataFrame]) -> DraftVersion:
        """Append rows to append-only tables."""
        self.accumulating.update(
            {name: df.schema.jsonValue() for name, df in tables.items()}
        )
        partition_path = f"_version={self.number}/_attempt={self.folder}"
        return self._save(tables, lambda name: f"{self.root}/{name}/{partition_path}")

    def next_layer(self, name: str, changes_df: DataFrame) -> DataFrame:
        """Return the next layer of ``name``, which adds ``changes_df`` without a full rewrite.

        The newest layer is compacted into the result while it has fewer than twice as many changed
        rows. Each layer is thus at most half the size of the previous one, and a small change never
        rewrites a large layer.
        """
        retained_layers = self.previous.folders_of(name) if self.previous else {}
        n_changes = max(changes_df.count(), 1)
        while retained_layers and list(retained_layers.values())[-1] < 2 * n_changes:
            folder, layer_size = retained_layers.popitem()
            changes_df = changes_df.unionByName(
                self.previous.table(name, [folder]), True
            )
            n_changes += layer_size
        self.layers[name] = {**retained_layers, self.folder: n_changes}
        return changes_df

    def publish(self, **facts: Any) -> Version:
        """Commit this version, raising ``FileExistsError`` if another writer committed first.

        Metadata is inherited from the previous version unless overridden in ``facts``.
        """
        append_schemas = (
            self.previous.accumulating if self.previous else {}
        ) | self.accumulating
        marker = {
            "folder": self.folder,
            "schemas": self.schemas,
            "facts": {**(self.previous.facts if self.previous else {}), **facts},
            "layers": self.layers,
            "accumulating": append_schemas,
            "abandoned": self._abandoned(append_schemas),
        }
        files.create_text_file_atomically(
            self.spark, _version_marker_path(self.root, self.number), json.dumps(marker)
        )
        return Version(self.spark, self.root, self.number, **marker)

    def discard(self, name: str) -> None:
        """Delete a table that this draft wrote to its own randomly named subdirectory."""
        if name in self.schemas:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{self.path}/{name}"
            )
            fs.delete(hadoop_path, True)

    def _save(
        self, tables: Mapping[str, DataFrame], get_path: Callable[[str], str]
    ) -> DraftVersion:
        writes = [
            partial(df.write.parquet, get_path(name)) for name, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)
        return self

    def _abandoned(self, table_names: Iterable[str]) -> list[str]:
        partitions = (
            f"{self.root}/{name}/_version={self.number}" for name in table_names
        )
        entries = (
            entry
            for path in partitions
            for entry in files.list_entry_names(self.spark, path)
        )
        other_attempts = {entry.removeprefix("_attempt=") for entry in entries} - {
            self.folder
        }
        return [
            *(self.previous.abandoned if self.previous else []),
            *sorted(other_attempts),
        ]


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def current(self) -> Version | None:
        number = self._latest_number()
        return self._version(number) if number else None

    def require(self, number: int | None = None) -> Version:
        """Return the given version (default: current), raising if it was never published."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        if number is not None and not 1 <= number <= version.number:
            raise LookupError(f"there is no version {number} in {self.root}")
        return version if number is None else self._version(number)

    def accumulated(self, name: str, with_version: bool = False) -> DataFrame:
        """Read all committed rows of an append-only table, optionally with ``_version``."""
        latest = self.require()
        schema = StructType.fromJson(latest.accumulating[name])
        reader = self.spark.read.schema(
            schema.add("_version", "long").add("_attempt", "string")
        )
        df = reader.parquet(f"{self.root}/{name}").filter(
            f"_version <= {latest.number}"
        )
        df = df.filter(~is_in_strings("_attempt", latest.abandoned)).drop("_attempt")
        return df if with_version else df.drop("_version")

    def draft(self) -> DraftVersion:
        previous = self.current()
        number = previous.number + 1 if previous else 1
        folder = f"v{number}-{uuid.uuid4().hex[:12]}"
        return DraftVersion(self.spark, self.root, number, folder, previous=previous)

    def _version(self, number: int) -> Version:
        marker = json.loads(
            files.read_text(self.spark, _version_marker_path(self.root, number))
        )
        return Version(self.spark, self.root, number, **marker)

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so this takes few probes even for a long-running stream.
        """
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, _version_marker_path(self.root, latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _version_marker_path(root: str, number: int) -> str:
    return f"{root}/_versions/{number}.json"
