"""Streaming ingestion of CSV exports from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.csv_lines import rejected_lines
from riskloom.plans.ingest import ExportLayout, validate_exports
from riskloom.session import create_small_dataframe
from riskloom.sources.csv_files import scan_lines
from riskloom.sources.scratch import ScratchDirectory
from riskloom.sources.versioned import DraftVersion
from riskloom.streaming.runner import StreamOutput
from riskloom.streaming.sources import create_file_stream_reader

_LOADS_SCHEMA = "file_name string, n_blank bigint, n_rejected bigint, n_loaded bigint, n_positive bigint"


def load_exports(
    input_dir: str,
    output: StreamOutput,
    layout: ExportLayout = ExportLayout(),
    files_per_delivery: int | None = None,
    aliases: DataFrame | None = None,
) -> StreamingQuery:
    """Ingest each file atomically and exactly once into ``rows``, ``quarantine`` and ``loads``.

    A file whose header lacks the label column doesn't fail the stream; all its lines are
    quarantined. As with any file source, a name starting with ``_`` or ``.`` marks an in-progress
    upload, and the file is loaded once it is renamed.
    """

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        with ScratchDirectory(draft.spark) as scratch:
            validated_df = validate_exports(
                batch_df, input_dir, layout, scratch, aliases
            )
            is_accepted = F.col("status") == "accepted"
            load_stats_df = validated_df.groupBy("file_name").agg(
                F.expr("count_if(status = 'blank') AS n_blank"),
                F.expr("count_if(status = 'rejected') AS n_rejected"),
                F.count_if(is_accepted).alias("n_loaded"),
                F.count_if(is_accepted & (F.col("values")[layout.label] == 1)).alias(
                    "n_positive"
                ),
            )
            accepted_df = validated_df.filter(is_accepted).select(
                "file_name", "line_no", "values.*"
            )
            draft.append(
                {
                    "rows": accepted_df,
                    "quarantine": rejected_lines(validated_df),
                    "loads": load_stats_df,
                }
            )

    lines_df = scan_lines(
        create_file_stream_reader(output.spark, files_per_delivery), input_dir
    )
    return output.publish_each(lines_df, write_batch)


def read_load_records(output: StreamOutput) -> DataFrame:
    """Return one record per file loaded so far."""
    if output.versions.current() is None:
        return create_small_dataframe(output.spark, [], _LOADS_SCHEMA)
    return output.versions.accumulated("loads")
