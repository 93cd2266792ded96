"""Check that each query expressible in SQL returns the same columns and rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from riskloom.queries import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    profile,
    profile_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_same_table

QUERY_SQL_PAIRS = [
    (ingest.ingest_job, ingest_sql.INGESTED_TABLES),
    (ingest.csv_type_inference, ingest_sql.CSV_TYPE_INFERENCE),
    (ingest.csv_rejected_lines, ingest_sql.CSV_REJECTED_LINES),
    (ingest.file_content_versions, ingest_sql.FILE_CONTENT_VERSIONS),
    (ingest.file_version_status, ingest_sql.FILE_VERSION_STATUS),
    (ingest.file_version_restore, ingest_sql.RESTORED_LINES),
    (ingest.csv_load_by_header, ingest_sql.ROWS_BY_HEADER),
    (ingest.table_fingerprint, ingest_sql.TABLE_FINGERPRINT),
    (ingest.align_by_position, ingest_sql.ALIGN_BY_POSITION),
    (features.feature_view_select, features_sql.FEATURE_VIEW_SELECT),
    (features.point_in_time_join, features_sql.TRAINING_SET),
    (features.training_set_job, features_sql.TRAINING_SET),
    (features.multi_view_join, features_sql.MULTI_VIEW_JOIN),
    (features.point_in_time_no_expiry, features_sql.POINT_IN_TIME_NO_EXPIRY),
    (features.point_in_time_as_known, features_sql.POINT_IN_TIME_AS_KNOWN),
    (features.features_as_of, features_sql.FEATURES_AS_OF),
    (features.derived_features, features_sql.DERIVED_FEATURES),
    (features.latest_per_key, features_sql.LATEST_PER_KEY),
    (features.top_complete_entities, features_sql.TOP_COMPLETE_ENTITIES),
    (features.online_lookup, features_sql.ONLINE_LOOKUP),
    (features.materialize_range, features_sql.MATERIALIZE_RANGE),
    (features.materialize_incremental, features_sql.MATERIALIZE_INCREMENTAL),
    (features.materialize_backfill, features_sql.MATERIALIZE_BACKFILL),
    (features.training_set_coverage, features_sql.TRAINING_SET_COVERAGE),
    (features.dataset_version_status, features_sql.DATASET_VERSION_STATUS),
    (features.serving_skew_audit, features_sql.SERVING_SKEW_AUDIT),
    (features.snapshot_freshness, features_sql.SNAPSHOT_FRESHNESS),
    (profile.profile_job, profile_sql.TRAINING_SET_PROFILE),
    (profile.table_overview, profile_sql.TABLE_OVERVIEW),
    (profile.missing_report, profile_sql.MISSING_REPORT),
    (profile.numeric_summary, profile_sql.NUMERIC_SUMMARY),
    (profile.histograms, profile_sql.HISTOGRAMS),
    (profile.box_stats, profile_sql.BOX_STATS),
    (profile.outlier_values, profile_sql.OUTLIER_VALUES),
    (profile.correlation_matrix, profile_sql.CORRELATION_MATRIX),
    (profile.top_correlations, profile_sql.TOP_CORRELATIONS),
    (profile.class_distribution, profile_sql.CLASS_DISTRIBUTION),
    (profile.box_stats_by_class, profile_sql.BOX_STATS_BY_CLASS),
    (training.split_summary, training_sql.SPLIT_SUMMARY),
    (training.accuracy_by_version, training_sql.ACCURACY_BY_VERSION),
    (training.confusion_matrix, training_sql.CONFUSION_MATRIX),
    (training.accuracy_by_confidence_band, training_sql.ACCURACY_BY_CONFIDENCE_BAND),
    (training.version_disagreement, training_sql.VERSION_DISAGREEMENT),
    (training.live_accuracy, training_sql.LIVE_ACCURACY),
    (training.training_run_log, training_sql.TRAINING_RUN_LOG),
    (training.model_lineage, training_sql.MODEL_LINEAGE),
    (scoring.score_job, scoring_sql.DAILY_BATCH),
    (scoring.score_and_monitor_job, scoring_sql.DAILY_MONITORING),
    (scoring.score_table, scoring_sql.SCORE_TABLE),
    (scoring.score_pinned_version, scoring_sql.SCORE_PINNED_VERSION),
    (scoring.score_all_patients, scoring_sql.SCORE_ALL_PATIENTS),
    (scoring.daily_scoring_backfill, scoring_sql.DAILY_SCORING_BACKFILL),
    (scoring.history_summary, scoring_sql.HISTORY_SUMMARY),
    (scoring.batch_prediction_counts, scoring_sql.BATCH_PREDICTION_COUNTS),
    (scoring.history_since, scoring_sql.HISTORY_SINCE),
    (scoring.batch_file_retention, scoring_sql.BATCH_FILE_RETENTION),
    (serving.single_request_job, serving_sql.SINGLE_RESPONSES),
    (serving.batch_request_job, serving_sql.BATCH_RESPONSES),
    (serving.json_file_scoring, serving_sql.JSON_FILE_SCORING),
    (serving.form_entry_scoring, serving_sql.FORM_ENTRY_SCORING),
    (serving.validate_instances, serving_sql.VALIDATE_INSTANCES),
    (serving.validate_strict, serving_sql.VALIDATE_STRICT),
    (serving.validate_batches_strict, serving_sql.VALIDATE_BATCHES_STRICT),
    (serving.feature_set_diff, serving_sql.FEATURE_SET_DIFF),
    (serving.score_instances, serving_sql.SCORE_INSTANCES),
    (serving.response_summary, serving_sql.RESPONSE_SUMMARY),
    (serving.confidence_bands, serving_sql.CONFIDENCE_BANDS),
    (serving.request_error_report, serving_sql.REQUEST_ERROR_REPORT),
    (serving.request_drift, serving_sql.REQUEST_DRIFT),
    (monitoring.monitoring_job, monitoring_sql.MONITORING_RECORDS),
    (monitoring.drift_job, monitoring_sql.BATCH_DRIFT),
    (monitoring.monitoring_log_summary, monitoring_sql.MONITORING_LOG_SUMMARY),
    (monitoring.monitoring_feature_trends, monitoring_sql.MONITORING_FEATURE_TRENDS),
    (monitoring.history_analysis_report, monitoring_sql.HISTORY_ANALYSIS_REPORT),
    (streams.stream_score_requests, streams_sql.STREAM_SCORE_REQUESTS),
    (streams.stream_model_refresh, streams_sql.STREAM_MODEL_REFRESH),
    (streams.stream_request_monitor, streams_sql.STREAM_REQUEST_MONITOR),
    (streams.stream_feature_push, streams_sql.STREAM_FEATURE_PUSH),
    (streams.stream_lookup_scoring, streams_sql.STREAM_LOOKUP_SCORING),
    (streams.stream_training_set, streams_sql.STREAM_TRAINING_SET),
    (streams.stream_csv_ingest, streams_sql.STREAM_CSV_INGEST),
    (streams.stream_batch_monitoring, streams_sql.STREAM_BATCH_MONITORING),
]


@pytest.fixture(scope="module")
def results_in(spark, request):
    """Return a function that runs the selected queries and caches their futures per data directory.

    Queries run concurrently to keep all cores busy.
    """
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }

    @cache
    def run_queries(data_dir):
        def run_query(query):
            return query(spark, data_dir).toArrow()

        with ThreadPoolExecutor(4) as pool:
            return {
                query: pool.submit(run_query, query)
                for query, _ in QUERY_SQL_PAIRS
                if query in selected_queries
            }

    return run_queries


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(results_in, tables, duck, query, sql):
    assert_same_table(
        results_in(tables)[query].result(), duck.sql(sql).to_arrow_table()
    )
