"""Queries for ingesting, validating and versioning raw data."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.diabetes import EXPORT_COLUMNS, ENTITY_KEY, TIMESTAMP_COLUMN
from riskloom.operators import csv_lines, fingerprints
from riskloom.operators.positions import align_by_row
from riskloom.operators.skew import broadcast_if_small
from riskloom.plans.content_store import ContentStore, read_folder_lines
from riskloom.plans.ingest import ingest_exports, load_by_header
from riskloom.queries.inputs import load
from riskloom.queries.run_times import EXPORT_STEP, LAST_EXPORT_TIME
from riskloom.session import (
    new_workspace_path,
    run_concurrently,
    repartition_small_scan,
)
from riskloom.sources.csv_files import unpack_archive
from riskloom.sources.raw_files import write_files
from riskloom.sources.scratch import ScratchDirectory

_VERSIONED_TABLES = ("patient_features", "patient_outcomes", "training_examples")


def ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the archived CSV exports and join the resulting feature and label tables."""
    workspace = new_workspace_path(spark, "ingest")
    with ScratchDirectory(spark) as scratch:
        exports_dir = scratch.new_path()
        aliases = unpack_archive(load(spark, sf_dir, "intake_lines"), exports_dir)
        tables = ingest_exports(
            spark,
            exports_dir,
            workspace,
            LAST_EXPORT_TIME,
            EXPORT_STEP,
            aliases=aliases,
        )
    return tables.table("features").join(
        tables.table("labels"), [ENTITY_KEY, TIMESTAMP_COLUMN]
    )


def csv_load_by_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the later exports into one table, mapping columns by each file's own header."""
    with ScratchDirectory(spark) as scratch:
        exports_dir = scratch.new_path()
        write_files(
            fingerprints.chunk_file_lines(load(spark, sf_dir, "later_intake_lines")),
            exports_dir,
        )
        return load_by_header(
            spark, exports_dir, new_workspace_path(spark, "ingest")
        ).table("rows")


def csv_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each export's column types from all of its values to detect schema violations."""
    return csv_lines.infer_column_types(load(spark, sf_dir, "intake_lines"))


def csv_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the CSV lines that fail validation, with their location and rejection reason."""
    lines = repartition_small_scan(load(spark, sf_dir, "intake_lines"))
    return csv_lines.rejected_lines(csv_lines.validate_lines(lines, EXPORT_COLUMNS))


def file_content_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each export by checksum and size, and store the deduplicated contents."""
    store = ContentStore(spark, new_workspace_path(spark, "contents"))
    return store.add(load(spark, sf_dir, "intake_lines")).drop("first_version")


def file_version_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify files as new, modified, deleted or unchanged in the later delivery."""
    store = ContentStore(spark, new_workspace_path(spark, "contents"))
    store.add(load(spark, sf_dir, "intake_lines"))
    return store.status(load(spark, sf_dir, "later_intake_lines"))


def file_version_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add both deliveries to one store, restore each version to files and read the lines back."""
    store = ContentStore(spark, new_workspace_path(spark, "contents"))
    for table_name in ("intake_lines", "later_intake_lines"):
        store.add(load(spark, sf_dir, table_name))

    def restore_and_read(version: int) -> DataFrame:
        restore_dir = new_workspace_path(spark, "restored")
        store.restore(version, restore_dir)
        manifest = broadcast_if_small(
            store.manifest(version).select("file_name", "first_version")
        )
        # Broadcast the manifest if it is small; otherwise the hint forces a sort-merge join. Without
        # it, Spark would broadcast the lines, because it estimates their size from the file listing.
        lines = (
            read_folder_lines(spark, restore_dir)
            .hint("merge")
            .join(manifest, "file_name")
        )
        return lines.selectExpr(
            f"{version}L AS data_version",
            "file_name",
            "line_no",
            "line_text",
            "first_version",
        )

    v1_lines, v2_lines = run_concurrently(
        spark, partial(restore_and_read, 1), partial(restore_and_read, 2)
    )
    return v1_lines.union(v2_lines)


def table_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute content fingerprints that version the feature, label and training tables."""
    fingerprint_dfs = [
        fingerprints.table_fingerprint(
            repartition_small_scan(load(spark, sf_dir, name))
        ).select(F.lit(name).alias("table_name"), "*")
        for name in _VERSIONED_TABLES
    ]
    return reduce(DataFrame.unionByName, fingerprint_dfs)


def align_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join form entries, which have no join key, to entity rows by row position."""
    forms = load(spark, sf_dir, "form_entries").select("entry_id", "entered_at")
    entities = load(spark, sf_dir, "entity_rows").select(
        "lookup_id", ENTITY_KEY, TIMESTAMP_COLUMN
    )
    return align_by_row(forms, "entry_id", entities, "lookup_id")
