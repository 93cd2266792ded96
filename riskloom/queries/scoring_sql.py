"""DuckDB reference SQL for the batch scoring and prediction history queries."""

from riskloom.queries.common_sql import (
    DAILY_RUNS,
    EXAMPLES,
    FEATURE_COLUMNS_SQL,
    LATEST_MODEL,
    LATEST_READINGS,
    READINGS,
    RUN_TIME,
    SERVED_VERSIONS,
    select_latest_readings,
    score,
)
from riskloom.queries.monitoring_sql import BATCH_DRIFT, MONITORING_RECORDS

_CLASS_COLUMNS = """(s > 0.5)::BIGINT AS prediction, 1 - s AS probability_class_0,
    s AS probability_class_1"""


def score_rows_sql(relation: str, model: str = LATEST_MODEL) -> str:
    return f"(SELECT r.*, m.model_version, {score('m', 'r')} AS s FROM {relation} r, {model} m)"


def _score_batch_sql(snapshot: str) -> str:
    return f"""
SELECT patient_id, {FEATURE_COLUMNS_SQL}, {_CLASS_COLUMNS}, {RUN_TIME} AS prediction_timestamp,
       '20250201_000000' AS batch_id, model_version
FROM {score_rows_sql(snapshot)} WHERE s IS NOT NULL
"""


_IN_LAST_TWO_DAYS = (
    f"event_timestamp >= DATE '2025-01-30' AND event_timestamp < {RUN_TIME}"
)

DAILY_BATCH = (
    _score_batch_sql(select_latest_readings(_IN_LAST_TWO_DAYS))
    + "ORDER BY patient_id DESC LIMIT 50"
)

SCORE_ALL_PATIENTS = _score_batch_sql(LATEST_READINGS)

# Reuse the monitoring queries by shadowing prediction_history with a CTE of only the new batch.
DAILY_MONITORING = f"""
SELECT feature_name,
       * EXCLUDE (feature_name, run_time, n_batch, n_baseline) REPLACE (
           n_predictions + (SELECT count(*) FROM prediction_history)
               AS total_historical_predictions)
FROM (WITH prediction_history AS ({SCORE_ALL_PATIENTS})
      SELECT * FROM ({MONITORING_RECORDS}) LEFT JOIN ({BATCH_DRIFT}) USING (batch_id, feature_name))
"""

SCORE_TABLE = f"SELECT reading_id, patient_id, {_CLASS_COLUMNS}, model_version FROM {score_rows_sql(READINGS)}"

SCORE_PINNED_VERSION = f"""
SELECT example_id, {_CLASS_COLUMNS}, model_version
FROM {score_rows_sql(EXAMPLES, f"(SELECT * FROM {SERVED_VERSIONS} WHERE model_version = 3)")}
"""

_DAILY_VALID_READINGS = f"""(
    SELECT * FROM {DAILY_RUNS}
    JOIN {READINGS} ON event_timestamp BETWEEN run_time - INTERVAL 48 HOUR AND run_time
    QUALIFY row_number() OVER (
        PARTITION BY run_time, patient_id ORDER BY event_timestamp DESC, reading_id DESC) = 1)"""

DAILY_SCORING_BACKFILL = f"""
SELECT strftime(run_time, '%Y%m%d_%H%M%S') AS batch_id, patient_id, reading_id,
       (s > 0.5)::BIGINT AS prediction, s AS probability_class_1
FROM {score_rows_sql(_DAILY_VALID_READINGS)} WHERE s IS NOT NULL
"""

HISTORY_SUMMARY = """
SELECT count(*) AS n_predictions, count(DISTINCT batch_id) AS n_batches,
       min(prediction_timestamp) AS first_prediction, max(prediction_timestamp) AS last_prediction,
       avg((prediction = 1)::INT) AS proportion_class_1
FROM prediction_history
"""

BATCH_PREDICTION_COUNTS = """
SELECT batch_id, count(*) AS n_predictions, count(*) FILTER (prediction = 0) AS n_class_0,
       count(*) FILTER (prediction = 1) AS n_class_1, n_class_1 / n_predictions AS positive_rate,
       (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS total_historical_predictions
FROM prediction_history GROUP BY batch_id
"""

HISTORY_SINCE = f"""
SELECT patient_id, {FEATURE_COLUMNS_SQL}, prediction, probability_class_0, probability_class_1,
       prediction_timestamp, batch_id, model_version
FROM prediction_history WHERE prediction_timestamp > TIMESTAMP '2025-01-01'
"""

BATCH_FILE_RETENTION = """
SELECT batch_id, count(*) AS n_rows, max(prediction_timestamp) AS last_prediction,
       last_prediction > TIMESTAMP '2025-01-02' AS is_kept, if(is_kept, n_rows, 0) AS n_audit_rows
FROM prediction_history GROUP BY batch_id
"""
