"""Ingest raw CSV exports into tables, resolving column positions from each file's header."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import diabetes
from riskloom.operators import csv_lines
from riskloom.operators.positions import event_time
from riskloom.operators.preparation import split_target
from riskloom.sources.csv_files import assign_line_numbers, scan_folder, attach_header
from riskloom.sources.scratch import ScratchDirectory
from riskloom.sources.versioned import Version, VersionedFolder


@dataclass(frozen=True)
class ExportLayout:
    """The export schema in default column order, and the names of the columns added on ingestion.

    A header must include the label. Other columns may be missing, extra or in any order. Unless
    ``exact_names`` is set, ``BloodPressure`` and ``blood_pressure`` refer to the same column.
    """

    columns: Mapping[str, str] = field(default_factory=diabetes.EXPORT_COLUMNS.copy)
    label: str = diabetes.LABEL_COLUMN
    key: str = diabetes.ENTITY_KEY
    time: str = diabetes.TIMESTAMP_COLUMN
    exact_names: bool = False

    def __post_init__(self) -> None:
        if self.columns.get(self.label) != "bigint":
            raise ValueError(
                f"the label {self.label} must be one of the bigint columns"
            )


def ingest_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    end: datetime,
    step: timedelta,
    layout: ExportLayout = ExportLayout(),
    aliases: DataFrame | None = None,
) -> Version:
    """Load all exports under ``input_dir`` and publish ``features``, ``labels`` and ``quarantine``.

    The exports have no IDs or timestamps. Accepted lines get sequential IDs from 0 in file name
    order, and timestamps one ``step`` apart ending at ``end``. A rerun replaces all three tables
    atomically. For ``aliases`` see :func:`assign_line_numbers`.
    """
    with ScratchDirectory(spark) as scratch:
        scanned = scan_folder(spark, input_dir, scratch)
        validated = validate_exports(scanned, input_dir, layout, scratch, aliases)
        line_status = F.expr(f"if(reason = '{csv_lines.WRONG_HEADER}', reason, status)")
        status_counts = dict(validated.groupBy(line_status).count().collect())
        if csv_lines.WRONG_HEADER in status_counts:
            file_name = _headers_missing_label(validated).first().file_name
            raise ValueError(f"the header of {file_name} has no column {layout.label}")
        if not status_counts.keys() & {"accepted", "rejected"}:
            raise ValueError(f"the input {input_dir} is empty")

        timestamp = event_time(
            F.col("line_id"), status_counts.get("accepted", 0), end, step
        )
        keyed = validated.filter("line_id IS NOT NULL").select(
            F.col("line_id").alias(layout.key), timestamp.alias(layout.time), "values.*"
        )
        features, labels = split_target(keyed, layout.label, [layout.key, layout.time])
        quarantine = csv_lines.rejected_lines(validated)
        draft = VersionedFolder(spark, output_dir).draft()
        draft.write({"features": features, "labels": labels, "quarantine": quarantine})
        return draft.publish(n_lines=status_counts)


def load_by_header(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    label_col: str = diabetes.LABEL_COLUMN,
) -> Version:
    """Load exports with differing headers into one table, ``rows``, matching column names exactly.

    Values of undeclared columns are kept in ``other_values``. A file without the label column does
    not fail the job: it is listed in ``unlabelled_files``, and its lines go to ``quarantine``.
    """
    layout = ExportLayout(
        {**diabetes.MEASUREMENT_COLUMNS, label_col: "bigint"},
        label_col,
        exact_names=True,
    )
    with ScratchDirectory(spark) as scratch:
        validated = validate_exports(
            scan_folder(spark, input_dir, scratch), input_dir, layout, scratch
        )
        accepted = validated.filter("status = 'accepted'")
        tables = {
            "rows": accepted.select("file_name", "line_no", "values.*", "other_values"),
            "quarantine": csv_lines.rejected_lines(validated),
            "unlabelled_files": _headers_missing_label(validated),
        }
        return VersionedFolder(spark, output_dir).draft().write(tables).publish()


def validate_exports(
    scanned: DataFrame,
    input_dir: str,
    layout: ExportLayout,
    scratch: ScratchDirectory,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Validate scanned lines against their headers and give accepted ones a 0-based ``line_id``.

    Header lines never get an ID, because the label column's name is not numeric. Only rejected
    lines keep their raw text.
    """
    header = csv_lines.parse_header(
        F.col("line_text"), layout.columns, layout.exact_names
    )
    parsed = csv_lines.parse_lines(
        attach_header(scanned, header, scratch), layout.columns, layout.label
    )
    pruned = parsed.withColumn(
        "line_text", F.expr("if(status = 'rejected', line_text, NULL)")
    )
    is_accepted = F.col("status") == "accepted"
    return csv_lines.mark_headers(
        assign_line_numbers(pruned, input_dir, scratch, is_accepted, aliases)
    )


def _headers_missing_label(validated: DataFrame) -> DataFrame:
    headers = validated.filter(f"line_no = 1 AND reason = '{csv_lines.WRONG_HEADER}'")
    return headers.selectExpr("file_name", "line_text AS header")
