"""Retention policy for the audit store, which holds only recent batches. The history keeps all."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.columns import is_in_strings, quoted
from riskloom.functions.times import timestamp_ntz_lit
from riskloom.operators.skew import broadcast_if_small
from riskloom.session import (
    cached,
    checkpoint,
    run_concurrently,
    create_small_dataframe,
)
from riskloom.sources import files
from riskloom.sources.batches import BATCH_ID_COLUMN
from riskloom.sources.csv_files import CSV_OPTIONS
from riskloom.sources.versioned import VersionedFolder

AUDIT_RETENTION_PERIOD = timedelta(days=30)
_FORMATS = {"parquet": {}, "csv": CSV_OPTIONS}


class AuditStore:
    """Store each batch as Parquet and CSV in a numbered partition (*slot*) tracked by a manifest.

    A slot expires when its batch expires or is rewritten with different rows. Expired slots are
    deleted only if this instance wrote them. Files from earlier runs are never deleted here:
    :meth:`expired_paths` lists them until the directory's owner removes them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._manifests = VersionedFolder(spark, root)
        self._own_slots: set[str] = set()

    def add(self, batches: DataFrame) -> None:
        """Write new or changed batches and leave all others untouched."""
        row_hash = F.xxhash64(*map(quoted, sorted(batches.columns))).cast(
            "decimal(38,0)"
        )
        digests = dict(
            batches.groupBy(BATCH_ID_COLUMN)
            .agg(F.sum(row_hash).cast("string"))
            .collect()
        )
        entries = self._held()
        changed_ids = sorted(
            batch_id
            for batch_id in digests
            if digests[batch_id] != entries.get(batch_id, {}).get("digest")
        )
        if not changed_ids and self._manifests.current():
            return
        draft = self._manifests.draft()
        slot_lookup = create_small_dataframe(
            self.spark,
            list(enumerate(changed_ids)),
            f"_slot int, {BATCH_ID_COLUMN} string",
        )
        rows_with_slot = batches.filter(
            is_in_strings(BATCH_ID_COLUMN, changed_ids)
        ).join(broadcast_if_small(slot_lookup), BATCH_ID_COLUMN)
        self._write(
            rows_with_slot.select(*map(quoted, batches.columns), "_slot"), draft.folder
        )
        new_entries = {
            batch_id: {
                "slot": f"{draft.folder}/_slot={slot_index}",
                "digest": digests[batch_id],
            }
            for slot_index, batch_id in enumerate(changed_ids)
        }
        self._own_slots.update(entry["slot"] for entry in new_entries.values())
        self._hold({**entries, **new_entries}, schema=batches.schema.jsonValue())

    def keep_only(self, batch_ids: Collection[str]) -> None:
        """Expire all batches not in ``batch_ids``."""
        entries = self._held()
        if entries.keys() - set(batch_ids):
            self._hold(
                {
                    batch_id: entry
                    for batch_id, entry in entries.items()
                    if batch_id in batch_ids
                }
            )

    def expired_paths(self) -> list[str]:
        """List slot paths the manifest doesn't reference, including those of interrupted runs."""
        active_slots = {entry["slot"] for entry in self._held().values()}
        return [
            f"{self.root}/{file_format}/{run_dir}/{name}"
            for file_format in _FORMATS
            for run_dir in files.list_entry_names(
                self.spark, f"{self.root}/{file_format}"
            )
            for name in files.list_entry_names(
                self.spark, f"{self.root}/{file_format}/{run_dir}"
            )
            if name.startswith("_slot=") and f"{run_dir}/{name}" not in active_slots
        ]

    def read(self, file_format: str = "parquet") -> DataFrame:
        """Read all stored rows, including those in slots the manifest doesn't reference."""
        schema = StructType.fromJson(self._manifests.require().facts["schema"])
        options = {"recursiveFileLookup": True, **_FORMATS[file_format]}
        return self.spark.read.load(
            f"{self.root}/{file_format}", file_format, schema, **options
        )

    def _write(self, rows_with_slot: DataFrame, folder: str) -> None:
        with cached(rows_with_slot.hint("rebalance", "_slot")) as df:

            def save(file_format: str) -> None:
                path = f"{self.root}/{file_format}/{folder}"
                df.write.save(
                    path, file_format, partitionBy="_slot", **_FORMATS[file_format]
                )

            run_concurrently(self.spark, lambda: save("parquet"), lambda: save("csv"))

    def _hold(self, entries: dict[str, dict[str, str]], **metadata: object) -> None:
        """Publish the manifest before deleting slots, so a crash can orphan files but not lose data."""
        self._manifests.draft().publish(batches=entries, **metadata)
        expired_slots = self._own_slots - {entry["slot"] for entry in entries.values()}
        for file_format, slot in product(_FORMATS, expired_slots):
            fs, path = files.resolve_hadoop_path(
                self.spark, f"{self.root}/{file_format}/{slot}"
            )
            fs.delete(path, True)
        self._own_slots -= expired_slots

    def _held(self) -> dict[str, dict[str, str]]:
        manifest = self._manifests.current()
        return manifest.facts["batches"] if manifest else {}


def apply_retention(
    history: DataFrame,
    audit_store: AuditStore,
    now: datetime,
    period: timedelta = AUDIT_RETENTION_PERIOD,
) -> DataFrame:
    """Retain batches last scored within ``period`` before ``now``, and expire the rest.

    Returns one row per batch with ``n_rows``, ``last_prediction``, ``is_kept`` and
    ``n_audit_rows``, the number of rows still readable from the audit store. The job is
    idempotent: a rerun writes and deletes nothing.
    """
    batch_stats = checkpoint(
        history.groupBy(BATCH_ID_COLUMN)
        .agg(
            F.count("*").alias("n_rows"),
            F.max("prediction_timestamp").alias("last_prediction"),
        )
        .withColumn(
            "is_kept", F.col("last_prediction") > timestamp_ntz_lit(now - period)
        )
    )
    retained_ids = {
        row[BATCH_ID_COLUMN] for row in batch_stats.filter("is_kept").collect()
    }
    audit_store.add(history.filter(is_in_strings(BATCH_ID_COLUMN, retained_ids)))
    audit_store.keep_only(retained_ids)
    return batch_stats.join(
        audit_store.read().groupBy(BATCH_ID_COLUMN).count(), BATCH_ID_COLUMN, "left"
    ).selectExpr(
        BATCH_ID_COLUMN,
        "n_rows",
        "last_prediction",
        "is_kept",
        "coalesce(count, 0) AS n_audit_rows",
    )
