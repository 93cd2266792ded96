"""Jobs that write monitoring logs, drift reports and analysis reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import diabetes
from riskloom.functions.numbers import strip
from riskloom.functions.times import batch_id_at, iso_text, week_start
from riskloom.operators import monitoring
from riskloom.operators.distribution import bin_index
from riskloom.operators.drift import drift_report
from riskloom.operators.history import batch_totals, history_summary
from riskloom.operators.views import FeatureView
from riskloom.plans.scoring import score_population
from riskloom.session import cached, checkpoint, run_concurrently, stage
from riskloom.sources.batches import PartitionedBatchStore, partition_overwrite_writer
from riskloom.sources.csv_files import write_csv
from riskloom.sources.json_files import BatchLog, write_json_lines
from riskloom.sources.registry import load_model
from riskloom.sources.versioned import Version, VersionedFolder

_DRIFT_SCHEMA = """
    batch_id string,
    features array<struct<
        feature_name: string, n_batch: bigint, n_baseline: bigint, psi: double,
        mean_shift: double>>"""
_SCORE_BINS = 20


def log_monitoring(
    history: DataFrame, monitoring_dir: str, features: Sequence[str] = diabetes.FEATURES
) -> DataFrame:
    """Append a record for each unlogged batch, rewrite the CSV summary and return the full log.

    Only new batches are read. Row counts for previously logged batches come from the log.
    """
    log = _monitoring_log(history.sparkSession, monitoring_dir)
    new_batches = log.unlogged(history)
    records = monitoring.build_monitoring_records(
        batch_totals(new_batches, log.read()), new_batches, features
    )
    return _append_monitoring_records(log, records, monitoring_dir)


def log_drift(
    history: DataFrame,
    baseline: DataFrame,
    monitoring_dir: str,
    features: Sequence[str] = diabetes.FEATURES,
) -> DataFrame:
    """Write and log a drift report for each unlogged batch, and return the full log.

    The log is appended last, so retrying an interrupted run just rewrites the same reports.
    """
    log = _drift_log(history.sparkSession, monitoring_dir)
    reports = checkpoint(
        _build_drift_reports(log.unlogged(history), baseline, features)
    )
    repartitioned = reports.repartition(
        history.sparkSession.sparkContext.defaultParallelism
    )
    partition_overwrite_writer(repartitioned).json(
        f"{monitoring_dir}/drift_reports", ignoreNullFields=False
    )
    log.append(reports)
    return log.read()


def score_and_monitor(
    view: FeatureView,
    model_versions: DataFrame,
    batch_store: PartitionedBatchStore,
    history: PartitionedBatchStore,
    baseline: DataFrame,
    monitoring_dir: str,
    run_time: datetime,
    model_name: str = diabetes.MODEL_NAME,
) -> tuple[DataFrame, DataFrame]:
    """Score the population, add it to the history, and write run statistics and a drift report.

    Both files are named after the batch id, appended to their logs, and read back as the result.
    A retry overwrites the batch and both files without duplicating log entries. Rows of earlier
    batches are not scanned.
    """
    spark = history.spark
    features = list(view.features)
    batch_id = batch_id_at(run_time)
    batch = score_population(
        view, load_model(model_versions, model_name), batch_store, run_time
    )
    history.write(batch, gather=False, ids=[batch_id])

    def write_statistics() -> DataFrame:
        n_rows = F.lit(history.read().count()).cast("bigint")
        totals = batch_totals(batch).withColumn("total_historical_predictions", n_rows)
        record = monitoring.build_monitoring_records(totals, batch, features)
        written = write_json_lines(
            record, monitoring_dir, f"run_statistics/{batch_id}", True
        )
        _append_monitoring_records(
            _monitoring_log(spark, monitoring_dir), written, monitoring_dir
        )
        return written

    def write_drift_report() -> DataFrame:
        report = _build_drift_reports(batch, baseline, features)
        written = write_json_lines(
            report, monitoring_dir, f"run_drift/{batch_id}", True
        )
        _drift_log(spark, monitoring_dir).append(written)
        return written

    return tuple(run_concurrently(spark, write_statistics, write_drift_report))


def summarise_site_logs(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the summary fields of valid records as CSV and return all parsed non-blank lines."""
    non_blank_lines = lines.filter(strip(F.col("line_text")) != "")
    parsed = stage(monitoring.parse_log_lines(non_blank_lines).drop("feature_stats"))
    valid = parsed.filter("is_valid").withColumn(
        "timestamp", iso_text(F.col("run_time"))
    )
    write_csv(
        valid.select(*monitoring.SUMMARY_FIELDS), output_dir, "monitoring_summary"
    )
    return parsed


def publish_history_analysis(
    history: DataFrame, log_lines: DataFrame, analysis_dir: str
) -> Version:
    """Regenerate the analysis reports from the prediction history and the other sites' logs.

    ``weekly`` shows whether prediction drift is local or affects other sites too, and whether it
    coincides with a new model version. ``sites`` and ``batches`` show where and when it occurred,
    ``score_histogram`` shows the score distribution, and ``feature_trends`` shows input drift.
    """
    runs = monitoring.extract_logged_runs(log_lines)
    score_bin = bin_index(F.col("probability_class_1"), F.lit(0), F.lit(1), _SCORE_BINS)
    score_histogram = history.groupBy(
        "model_version", (score_bin / _SCORE_BINS).alias("score_from")
    ).agg(F.count("*").alias("n_predictions"))

    draft = VersionedFolder(history.sparkSession, analysis_dir).draft()
    with cached(runs):
        draft.write(
            {
                "summary": history_summary(history),
                "batches": batch_totals(history),
                "score_histogram": score_histogram,
                "sites": _aggregate_runs(runs, ["site_name"]),
                "feature_trends": monitoring.pooled_feature_trends(runs),
            }
        )
        draft.write({"weekly": _weekly_summary(draft.table("batches"), runs)})
    return draft.publish()


def _monitoring_log(spark: SparkSession, monitoring_dir: str) -> BatchLog:
    return BatchLog(
        spark, f"{monitoring_dir}/monitoring_history", monitoring.RECORD_SCHEMA
    )


def _drift_log(spark: SparkSession, monitoring_dir: str) -> BatchLog:
    return BatchLog(spark, f"{monitoring_dir}/drift_history", _DRIFT_SCHEMA)


def _append_monitoring_records(
    log: BatchLog, records: DataFrame, monitoring_dir: str
) -> DataFrame:
    """Append records to the monitoring log, rewrite its CSV summary, and return the full log."""
    log.append(records)
    all_records = log.read()
    write_csv(
        all_records.select(*monitoring.SUMMARY_FIELDS),
        monitoring_dir,
        "monitoring_summary",
    )
    return all_records


def _build_drift_reports(
    batches: DataFrame, baseline: DataFrame, features: Sequence[str]
) -> DataFrame:
    feature_drift = drift_report(batches, ["batch_id"], baseline, features)
    entries = F.sort_array(
        F.collect_list(F.struct(*feature_drift.drop("batch_id").columns))
    )
    return feature_drift.groupBy("batch_id").agg(entries.alias("features"))


def _weekly_summary(local_batches: DataFrame, site_runs: DataFrame) -> DataFrame:
    local_runs = local_batches.withColumn("origin", F.lit("history"))
    other_site_runs = site_runs.drop("feature_stats").withColumn(
        "origin", F.lit("other_sites")
    )
    all_runs = local_runs.unionByName(other_site_runs, allowMissingColumns=True)
    runs_with_week = all_runs.withColumn("week_start", week_start(F.col("run_time")))
    return _aggregate_runs(runs_with_week, ["week_start", "origin", "model_version"])


def _aggregate_runs(runs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count runs and predictions per group, and average the rates weighted by prediction count."""
    weighted_rates = [
        F.expr(
            f"try_divide(sum(n_predictions * {rate}),"
            f" sum(if({rate} IS NULL, 0, n_predictions))) AS {rate}"
        )
        for rate in ("proportion_class_1", "avg_probability_class_1")
    ]
    return runs.groupBy(*group_cols).agg(
        F.count("*").alias("n_runs"),
        F.sum("n_predictions").alias("n_predictions"),
        *weighted_rates,
        F.min("run_time").alias("first_run"),
        F.max("run_time").alias("last_run"),
    )
