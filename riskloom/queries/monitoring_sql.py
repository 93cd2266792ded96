"""DuckDB reference SQL for the monitoring queries."""

from riskloom.diabetes import FEATURES
from riskloom.queries.common_sql import (
    json_field,
    json_number,
    unpivot_columns,
    parse_strict_json,
    strip_whitespace,
)

SERVED_VALUES = unpivot_columns("prediction_history", FEATURES, "batch_id")

BATCHES = """(
    SELECT batch_id, max(prediction_timestamp) AS run_time, max(model_version) AS model_version,
           count(*) AS n_predictions, count(*) FILTER (prediction = 0) AS n_class_0,
           count(*) FILTER (prediction = 1) AS n_class_1,
           n_class_1 / n_predictions AS proportion_class_1,
           avg(probability_class_1) AS avg_probability_class_1,
           (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS total_historical_predictions
    FROM prediction_history GROUP BY batch_id)"""

MONITORING_RECORDS = f"""
SELECT batch_id, column_name AS feature_name, b.* EXCLUDE (batch_id), avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value,
       median(x) AS median_value
FROM {BATCHES} b JOIN {SERVED_VALUES} USING (batch_id) GROUP BY ALL
"""

BATCH_DRIFT = f"""
WITH trained AS (SELECT * FROM {unpivot_columns("training_examples", FEATURES)} WHERE x IS NOT NULL),
baseline AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi, avg(x) AS baseline_mean,
           stddev_samp(x) AS deviation
    FROM trained GROUP BY ALL),
binned AS (
    SELECT batch_id, column_name, x, greatest(0, least(29, floor(30 * (x - lo) / (hi - lo)))) AS bin
    FROM (SELECT * FROM {SERVED_VALUES} WHERE x IS NOT NULL UNION ALL SELECT NULL, * FROM trained)
    JOIN baseline USING (column_name)),
shares AS (
    SELECT batch_id, column_name, b, count(*) AS n, avg(x) AS mean,
           (count(*) FILTER (bin = b) + 0.5::DOUBLE) / (count(*) + 15) AS share
    FROM binned, range(30) bins(b) GROUP BY ALL)
SELECT p.batch_id, column_name AS feature_name, p.n AS n_batch, q.n AS n_baseline,
       sum((p.share - q.share) * ln(p.share / q.share)) AS psi,
       max((p.mean - baseline_mean) / nullif(deviation, 0)) AS mean_shift
FROM shares p JOIN shares q USING (column_name, b) JOIN baseline USING (column_name)
WHERE p.batch_id IS NOT NULL AND q.batch_id IS NULL GROUP BY ALL
"""


def _record_field(key: str, json_expr: str = "record") -> str:
    return json_field(json_expr, repr(key))


def _integer_field(key: str) -> str:
    return f"""if(json_type({_record_field(key)}) IN ('BIGINT', 'UBIGINT'),
        TRY_CAST({_record_field(key)} AS BIGINT), NULL) AS {key}"""


_LOG_RECORD_CTES = rf"""
documents AS (
    SELECT *, {parse_strict_json("line_text", lenient="inf")} AS document,
           if(json_type(document) = 'OBJECT', document, NULL) AS record
    FROM monitoring_log WHERE {strip_whitespace("line_text")} <> ''),
records AS (
    SELECT *, ({_record_field("timestamp")}) ->> '$' AS stamp,
           if(regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?'),
              TRY_CAST(stamp AS TIMESTAMP), NULL) AS run_time,
           {_integer_field("model_version")}, {_integer_field("n_predictions")},
           {json_number(_record_field("proportion_class_1"))} AS logged_share,
           {json_number(_record_field("avg_probability_class_1"))} AS logged_mean,
           if(isnan(logged_share), NULL, logged_share) AS proportion_class_1,
           if(isnan(logged_mean), NULL, logged_mean) AS avg_probability_class_1
    FROM documents),
runs AS (
    SELECT DISTINCT ON (site_name, line_text) * FROM records
    WHERE run_time IS NOT NULL AND n_predictions >= 1)
"""

MONITORING_LOG_SUMMARY = f"""
WITH {_LOG_RECORD_CTES}
SELECT log_line_id, site_name, record IS NOT NULL AS is_valid, run_time, model_version,
       n_predictions, proportion_class_1, avg_probability_class_1
FROM records
"""


def _statistic_field(key: str) -> str:
    number_expr = json_number(_record_field(key, "stats"))
    return f"if(isnan({number_expr}), NULL, {number_expr})"


MONITORING_FEATURE_TRENDS = f"""
WITH {_LOG_RECORD_CTES},
listed AS (
    SELECT date_trunc('week', run_time)::DATE AS week_start, n_predictions AS n,
           unnest(json_keys(feature_stats)) AS feature_name,
           unnest(json_extract(feature_stats, '$.*')) AS stats
    FROM (SELECT *, {_record_field("feature_stats")} AS feature_stats FROM runs)),
entries AS (
    SELECT *, sum(n * m) OVER pool / sum(n) OVER pool AS pooled
    FROM (SELECT *, {_statistic_field("mean")} AS m, coalesce({_statistic_field("std")}, 0) AS s,
                 {_statistic_field("min")} AS low, {_statistic_field("max")} AS high
          FROM listed)
    WHERE m IS NOT NULL WINDOW pool AS (PARTITION BY week_start, feature_name))
SELECT week_start, feature_name, count(*) AS n_runs, sum(n)::BIGINT AS n_predictions,
       max(pooled) AS mean_value,
       sqrt(sum((n - 1) * s * s + n * pow(m - pooled, 2)) / nullif(sum(n) - 1, 0)) AS std_value,
       min(low) AS min_value, max(high) AS max_value
FROM entries GROUP BY week_start, feature_name
"""

HISTORY_ANALYSIS_REPORT = f"""
WITH {_LOG_RECORD_CTES}
SELECT date_trunc('week', run_time)::DATE AS week_start, origin, model_version, count(*) AS n_runs,
       sum(r.n_predictions)::BIGINT AS n_predictions,
       weighted_avg(r.proportion_class_1, r.n_predictions) AS proportion_class_1,
       weighted_avg(r.avg_probability_class_1, r.n_predictions) AS avg_probability_class_1,
       min(run_time) AS first_run, max(run_time) AS last_run
FROM (SELECT *, 'history' AS origin FROM {BATCHES}
      UNION ALL BY NAME SELECT *, 'other_sites' AS origin FROM runs) r
GROUP BY 1, 2, 3
"""
