"""DuckDB reference SQL for the feature queries."""

from riskloom.diabetes import MEASUREMENT_COLUMNS
from riskloom.queries.common_sql import (
    FEATURES_NOT_NULL,
    DAILY_RUNS,
    MEASURE_COLUMNS_SQL,
    FEATURE_COLUMNS_SQL,
    HISTORY,
    LATEST_READINGS,
    READINGS,
    RUN_TIME,
    format_each,
    select_latest_readings,
)

_WITHIN_TTL = "r.event_timestamp >= s.event_timestamp - INTERVAL 48 HOUR"
_IN_DECEMBER = (
    "event_timestamp >= DATE '2024-12-01' AND event_timestamp < DATE '2025-01-01'"
)
_IN_LOADED_RANGE = (
    f"event_timestamp >= DATE '2024-10-31' AND event_timestamp < {RUN_TIME}"
)


def _matched(spine: str, condition: str = _WITHIN_TTL) -> str:
    """Build a point-in-time left join of each spine row to the latest reading meeting `condition`."""
    return f"""(
    SELECT s.*, r.reading_id, r.event_timestamp AS read_at, {format_each("r.{0}", MEASUREMENT_COLUMNS)}
    FROM (SELECT *, row_number() OVER () AS spine_row FROM {spine}) s
    LEFT JOIN {READINGS} r
      ON r.patient_id = s.patient_id AND r.event_timestamp <= s.event_timestamp AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY spine_row ORDER BY r.event_timestamp DESC, r.reading_id DESC) = 1)"""


def _select_latest_labels(condition: str) -> str:
    return f"""(
    SELECT * FROM patient_outcomes WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY event_timestamp DESC, label_id DESC) = 1)"""


_VIEW_COLUMNS = "patient_id, event_timestamp, reading_id"

FEATURE_VIEW_SELECT = f"SELECT {_VIEW_COLUMNS}, {FEATURE_COLUMNS_SQL} FROM {READINGS}"

LATEST_PER_KEY = f"SELECT {_VIEW_COLUMNS}, {MEASURE_COLUMNS_SQL} FROM {select_latest_readings('true')}"

TOP_COMPLETE_ENTITIES = f"""
SELECT {_VIEW_COLUMNS}, {FEATURE_COLUMNS_SQL} FROM {LATEST_READINGS} WHERE {FEATURES_NOT_NULL}
ORDER BY patient_id DESC LIMIT 50
"""

LABELLED_READINGS = _matched("patient_outcomes")

TRAINING_SET = f"""
SELECT label_id, patient_id, event_timestamp, outcome, {FEATURE_COLUMNS_SQL} FROM {LABELLED_READINGS}
"""

MULTI_VIEW_JOIN = f"""
SELECT lookup_id, s.patient_id, s.event_timestamp, {MEASURE_COLUMNS_SQL}, r.outcome
FROM {_matched("entity_rows")} s
LEFT JOIN patient_outcomes r
  ON r.patient_id = s.patient_id AND r.event_timestamp <= s.event_timestamp AND {_WITHIN_TTL}
QUALIFY row_number() OVER (
    PARTITION BY lookup_id ORDER BY r.event_timestamp DESC, r.label_id DESC) = 1
"""

POINT_IN_TIME_NO_EXPIRY = f"""
SELECT label_id, patient_id, event_timestamp, outcome, reading_id, {FEATURE_COLUMNS_SQL},
       epoch_us(event_timestamp) - epoch_us(read_at) AS age_micros
FROM {_matched("patient_outcomes", "true")}
"""

POINT_IN_TIME_AS_KNOWN = f"""
SELECT lookup_id, patient_id, event_timestamp, reading_id, {FEATURE_COLUMNS_SQL}
FROM {_matched("entity_rows", _WITHIN_TTL + " AND r.created_at <= s.event_timestamp")}
"""

FEATURES_AS_OF = f"""
SELECT lookup_id, patient_id, {RUN_TIME} AS as_of_time, r.event_timestamp AS feature_timestamp,
       {MEASURE_COLUMNS_SQL}
FROM entity_rows
LEFT JOIN {select_latest_readings(f"event_timestamp BETWEEN DATE '2025-01-30' AND {RUN_TIME}")} r
  USING (patient_id)
"""

DERIVED_FEATURES = f"""
SELECT lookup_id, glucose, bmi, glucose + val_to_add AS glucose_plus_val1,
       bmi + val_to_add_2 AS bmi_plus_val2
FROM {_matched("entity_rows")}
"""

ONLINE_LOOKUP = f"""
SELECT lookup_id, patient_id, reading_id IS NOT NULL AS has_reading, {FEATURE_COLUMNS_SQL}, outcome
FROM entity_rows
LEFT JOIN {LATEST_READINGS} r USING (patient_id)
LEFT JOIN {_select_latest_labels(f"event_timestamp < {RUN_TIME}")} l USING (patient_id)
"""

MATERIALIZE_RANGE = f"""
SELECT patient_id, r.event_timestamp AS feature_timestamp, {MEASURE_COLUMNS_SQL},
       l.event_timestamp AS outcome_timestamp, outcome
FROM {select_latest_readings(_IN_DECEMBER)} r
FULL JOIN {_select_latest_labels(_IN_DECEMBER)} l USING (patient_id)
"""

_DAILY_SNAPSHOT = select_latest_readings(
    f"{_IN_LOADED_RANGE} AND created_at < greatest(event_timestamp::DATE + 1, DATE '2024-11-02')"
)
_ON_TIME_SNAPSHOT = select_latest_readings(
    f"{_IN_LOADED_RANGE} AND created_at < event_timestamp::DATE + 1"
)

MATERIALIZE_INCREMENTAL = f"""
SELECT patient_id, reading_id, event_timestamp, {MEASURE_COLUMNS_SQL} FROM {_DAILY_SNAPSHOT}
"""

MATERIALIZE_BACKFILL = f"""
SELECT patient_id, n.reading_id, n.event_timestamp, o.reading_id AS old_reading_id,
       CASE WHEN o.reading_id IS NULL THEN 'inserted'
            WHEN o.reading_id <> n.reading_id THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM {select_latest_readings(_IN_LOADED_RANGE)} n LEFT JOIN {_ON_TIME_SNAPSHOT} o USING (patient_id)
"""

TRAINING_SET_COVERAGE = f"""
SELECT event_timestamp::DATE AS label_day, count(*) AS n_labels,
       count(*) FILTER (reading_id IS NULL) AS n_no_reading,
       count(*) FILTER (expired) AS n_expired,
       count(*) FILTER (NOT expired AND NOT ({FEATURES_NOT_NULL})) AS n_incomplete,
       count(*) FILTER (NOT expired AND {FEATURES_NOT_NULL}) AS n_complete,
       n_complete / n_labels AS complete_share
FROM (SELECT *, read_at < event_timestamp - INTERVAL 48 HOUR AS expired
      FROM {_matched("patient_outcomes", "true")})
GROUP BY label_day
"""

DATASET_VERSION_STATUS = f"""
WITH earlier AS (
    SELECT DISTINCT label_id, {FEATURE_COLUMNS_SQL}
    FROM {_matched("patient_outcomes", _WITHIN_TTL + " AND r.created_at < DATE '2025-01-15'")}
    WHERE event_timestamp < DATE '2025-01-15')
SELECT event_timestamp::DATE AS label_day, count(o.label_id) AS n_old, count(*) AS n_new,
       count(o.label_id) FILTER ({format_each("(o.{0} IS DISTINCT FROM n.{0})", separator=" OR ")})
           AS n_changed,
       CASE WHEN n_old = 0 THEN 'new' WHEN n_changed > 0 THEN 'modified' ELSE 'unchanged' END
           AS day_status
FROM {LABELLED_READINGS} n LEFT JOIN earlier o ON o.label_id = n.label_id
GROUP BY label_day
"""

_SERVED_ROWS = f"""(
    SELECT batch_id, patient_id, prediction_timestamp AS event_timestamp,
           {format_each("{0} AS served_{0}")}
    FROM {HISTORY})"""
_HAS_SERVING_SKEW = format_each(
    "(served_{0} IS NOT NULL AND served_{0} IS DISTINCT FROM {0})", separator=" OR "
)

SERVING_SKEW_AUDIT = f"""
SELECT batch_id, count(*) AS n_rows, count(*) - count(reading_id) AS n_no_reading,
       count(reading_id) FILTER ({_HAS_SERVING_SKEW}) AS n_different,
       count(reading_id) FILTER (NOT ({_HAS_SERVING_SKEW})) AS n_same,
       count(*) FILTER (read_at < event_timestamp - INTERVAL 48 HOUR) AS n_expired
FROM {_matched(_SERVED_ROWS, "true")}
GROUP BY batch_id
"""

SNAPSHOT_FRESHNESS = f"""
WITH snapshots AS (
    SELECT run_time, patient_id, event_timestamp >= run_time - INTERVAL 48 HOUR AS fresh,
           {FEATURES_NOT_NULL} AS complete
    FROM {DAILY_RUNS} d LEFT JOIN {READINGS} r ON event_timestamp < run_time
    QUALIFY row_number() OVER (
        PARTITION BY run_time, patient_id ORDER BY event_timestamp DESC, reading_id DESC) = 1)
SELECT run_time::DATE AS snapshot_day, count(patient_id) AS n_patients,
       count(*) FILTER (fresh) AS n_fresh, count(*) FILTER (complete) AS n_complete,
       count(*) FILTER (fresh AND complete) AS n_fresh_complete
FROM snapshots GROUP BY run_time
"""
