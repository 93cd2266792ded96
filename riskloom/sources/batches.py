"""Partitioned storage for prediction batches, as Parquet plus a CSV copy with headers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskloom.functions.columns import is_in_strings, quoted, require_columns
from riskloom.session import cached, run_concurrently, create_small_dataframe
from riskloom.sources import files
from riskloom.sources.csv_files import CSV_OPTIONS
from riskloom.sources.versioned import Version, VersionedFolder

BATCH_ID_COLUMN = "batch_id"


class PartitionedBatchStore:
    """Stores batches in ``<root>/parquet`` and ``<root>/csv``, both partitioned by ``batch_id``.

    Write cost depends only on the new batches, not on the size of the history. The merged schema
    is stored alongside the data, so readers don't have to merge the footers of every file. A new
    store is initialized with ``declared_schema``, if given.
    """

    def __init__(
        self, spark: SparkSession, root: str, declared_schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._declared = declared_schema or StructType()
        self._columns = VersionedFolder(spark, f"{root}/columns")

    def write(
        self, df: DataFrame, gather: bool = True, ids: Collection[str] = ()
    ) -> None:
        """Write batches, overwriting only the partitions with matching batch IDs.

        Columns are matched by name and may be missing or new. ``gather`` rebalances the rows to
        reduce the number of files per batch, which is unnecessary for a single batch. ``ids`` lists
        the batches this run covers: any that is already stored but has no rows in ``df`` is marked
        as withdrawn (soft-deleted).
        """
        require_columns(df, [BATCH_ID_COLUMN])
        schema = self._admit(df.schema)
        # Unlike a repartition, a rebalance also splits a batch that is too large for one task.
        rebalanced_df = df.hint("rebalance", BATCH_ID_COLUMN) if gather else df
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name not in df.columns
        }
        aligned_df = rebalanced_df.withColumns(missing_columns).select(
            *map(quoted, schema.names)
        )
        withdrawn_ids = self._withdrawn()
        candidate_ids = self._stored_among(withdrawn_ids | set(ids))
        # Both writers need the rows sorted by batch. Run the Parquet write first to populate the
        # cache, since concurrent jobs could each compute the same partition.
        with cached(aligned_df.sortWithinPartitions(BATCH_ID_COLUMN)) as sorted_df:
            partition_overwrite_writer(sorted_df).parquet(f"{self.root}/parquet")
            _, missing_ids = run_concurrently(
                self.spark,
                lambda: partition_overwrite_writer(sorted_df)
                .options(**CSV_OPTIONS)
                .csv(f"{self.root}/csv"),
                lambda: _find_missing_batch_ids(sorted_df, candidate_ids),
            )
        if missing_ids != withdrawn_ids:
            self._columns.draft().publish(withdrawn=sorted(missing_ids))

    def withdrawn_paths(self) -> list[str]:
        """Return the partition paths of withdrawn batches, which reads skip and are safe to delete."""
        withdrawn_ids = self._withdrawn()
        partitions = (
            f"{fmt}/{BATCH_ID_COLUMN}={batch_id}"
            for batch_id in withdrawn_ids
            for fmt in ("parquet", "csv")
        )
        paths = (f"{self.root}/{partition}" for partition in sorted(partitions))
        return [path for path in paths if files.exists(self.spark, path)]

    def read(self) -> DataFrame:
        """Read all batches. Columns missing from a batch are null in its rows."""
        return self._read("parquet")

    def read_csv(self) -> DataFrame:
        """Read the CSV copy. The schema is append-only, so older files only lack trailing columns."""
        return self._read("csv", **CSV_OPTIONS)

    def _read(self, file_format: str, **options: str) -> DataFrame:
        schema = self._schema(self._columns.current())
        if not schema:
            raise FileNotFoundError(f"no batch has been written to {self.root}")
        path = f"{self.root}/{file_format}"
        if not files.exists(self.spark, path):
            return create_small_dataframe(self.spark, [], schema.toDDL())
        df = self.spark.read.load(path, file_format, schema, **options)
        return df.filter(~is_in_strings(BATCH_ID_COLUMN, self._withdrawn())).select(
            *map(quoted, schema.names)
        )

    def _withdrawn(self) -> set[str]:
        version = self._columns.current()
        return set(version.facts.get("withdrawn", []) if version else [])

    def _stored_among(self, ids: set[str]) -> set[str]:
        """Return the IDs that have an existing partition, since only those can be withdrawn."""
        parquet_dir = f"{self.root}/parquet"
        return {
            batch_id
            for batch_id in ids
            if files.exists(self.spark, f"{parquet_dir}/{BATCH_ID_COLUMN}={batch_id}")
        }

    def _admit(self, incoming_schema: StructType) -> StructType:
        """Merge new columns into the stored schema and return it. Type changes are rejected."""
        draft = self._columns.draft()
        current_schema = self._schema(draft.previous)
        column_types = {field.name: field.dataType for field in current_schema}
        for field in incoming_schema:
            stored_type = column_types.setdefault(
                field.name, field.dataType
            ).simpleString()
            if stored_type != field.dataType.simpleString():
                raise ValueError(f"column {field.name} is stored as {stored_type}")
        merged_schema = StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )
        if draft.previous is None or len(merged_schema) > len(current_schema):
            draft.publish(schema=merged_schema.jsonValue())
        return merged_schema

    def _schema(self, version: Version | None) -> StructType:
        return (
            StructType.fromJson(version.facts["schema"]) if version else self._declared
        )


def partition_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer that replaces only the batches in ``df``."""
    writer = df.write.partitionBy(BATCH_ID_COLUMN).mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")


def _find_missing_batch_ids(df: DataFrame, ids: set[str]) -> set[str]:
    if not ids:
        return set()
    matched_rows = (
        df.filter(is_in_strings(BATCH_ID_COLUMN, ids))
        .select(BATCH_ID_COLUMN)
        .distinct()
        .collect()
    )
    return ids - {row[BATCH_ID_COLUMN] for row in matched_rows}
