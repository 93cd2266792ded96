"""DuckDB reference SQL that computes the streaming queries' final results from stored tables."""

from riskloom.queries.common_sql import (
    MEASURE_COLUMNS_SQL,
    FEATURE_COLUMNS_SQL,
    LATEST_READINGS,
    SERVED_VERSIONS,
    select_latest_readings,
)
from riskloom.queries.features_sql import LABELLED_READINGS
from riskloom.queries.ingest_sql import LINE_VALIDATION_CTES
from riskloom.queries.monitoring_sql import BATCHES, SERVED_VALUES
from riskloom.queries.scoring_sql import score_rows_sql
from riskloom.queries.serving_sql import (
    INSTANCE_CTES,
    WITH_PREDICTIONS,
    validate_and_score_ctes,
)

STREAM_SCORE_REQUESTS = f"""{WITH_PREDICTIONS}
SELECT request_id, instance_index,
       CASE WHEN refusal IS NOT NULL THEN 'refused' WHEN is_valid THEN 'scored' ELSE 'invalid' END
           AS verdict,
       score, prediction, confidence
FROM answers
"""

_INSTANCES_WITH_MODEL_AS_OF = f"""(
    SELECT * FROM instances JOIN {SERVED_VERSIONS} ON registered_at <= received_at
    QUALIFY model_version = max(model_version) OVER (PARTITION BY request_id))"""

STREAM_MODEL_REFRESH = f"""
WITH {INSTANCE_CTES}, {validate_and_score_ctes(_INSTANCES_WITH_MODEL_AS_OF)}
SELECT request_id, instance_index, model_version, score, prediction FROM answers WHERE is_valid
"""

STREAM_REQUEST_MONITOR = f"""{WITH_PREDICTIONS}
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT request_id) AS n_requests,
       count(*) - count(refusal) AS n_instances, count(s) AS n_scored,
       count(*) FILTER (s >= 0.5) AS n_diabetes, avg(s) AS mean_score
FROM answers GROUP BY hour_start
"""

STREAM_FEATURE_PUSH = f"""
SELECT patient_id, reading_id, event_timestamp, {MEASURE_COLUMNS_SQL}, n_history_rows
FROM {select_latest_readings("true")}
JOIN (SELECT patient_id, count(*) AS n_history_rows FROM patient_features GROUP BY ALL)
  USING (patient_id)
"""

STREAM_LOOKUP_SCORING = f"""
SELECT lookup_id, patient_id,
       CASE WHEN reading_id IS NULL THEN 'unknown_patient' WHEN s IS NULL THEN 'incomplete'
            ELSE 'scored' END AS verdict,
       s AS probability_class_1, (s > 0.5)::BIGINT AS prediction
FROM entity_rows LEFT JOIN {score_rows_sql(LATEST_READINGS)} USING (patient_id)
"""

STREAM_TRAINING_SET = f"""
SELECT DISTINCT label_id, patient_id, event_timestamp, outcome, reading_id, {FEATURE_COLUMNS_SQL}
FROM {LABELLED_READINGS}
"""

STREAM_CSV_INGEST = f"""
WITH {LINE_VALIDATION_CTES}
SELECT file_name, count(*) FILTER (is_blank AND line_no > 1) AS n_blank,
       count(reason) AS n_rejected, count(v.line_id) - count(reason) AS n_loaded,
       count(*) FILTER (reason IS NULL AND outcome = 1) AS n_positive
FROM lines l LEFT JOIN verdicts v ON v.line_id = l.line_id GROUP BY file_name
"""

STREAM_BATCH_MONITORING = f"""
SELECT batch_id, column_name AS feature_name, n_predictions, proportion_class_1,
       avg_probability_class_1, count(x) AS n_values, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM {BATCHES} JOIN {SERVED_VALUES} USING (batch_id) GROUP BY ALL
"""
